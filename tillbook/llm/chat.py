"""Format conversations as training windows of a limited number of tokens.

A window holds whole turns. It opens with the conversation's system turn and some turns of history that earlier
windows end with, so that new turns have context; only new assistant turns count towards the loss. Control
strings inside a text get a backslash, which reading takes away again.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 2048  # tokens of a window
HISTORY = 512  # tokens of turns repeated from earlier windows
OPEN, CLOSE = "<s>", "</s>"
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more where there are some already."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(window: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(_read_role(role), unescape(text)) for role, text in _TURN.findall(window)]


def spans(tokens: list[int], system: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Choose the turns of each window by prefix sums of their tokens.

    The first `system` turns stand in every window. Yields the first repeated turn, the first new turn and the end
    of each window. A window takes as many new turns as fit beside the system turn and the history, and one at least.
    """
    sums = [0]
    for n in tokens:
        sums.append(sums[-1] + n)
    new = system
    while True:
        since = max(system, bisect_left(sums, sums[new] - history)) if new > system else new
        room = budget - sums[system] + sums[since]
        end = max(bisect_right(sums, room) - 1, min(new + 1, len(tokens)))
        while since < new and sums[end] > room:  # a long new turn: less history
            since += 1
            room = budget - sums[system] + sums[since]
        yield since, new, end
        new = end
        if new >= len(tokens):
            return


def _windows(conv_id, turns: list[tuple[str, str]], tokens: list[int], budget: int, history: int) -> Iterator[tuple]:
    system = int(bool(turns) and turns[0][0] == "system")
    for number, (since, new, end) in enumerate(spans(tokens, system, budget, history)):
        chosen = [*range(system), *range(since, end)]
        text, loss = [], []
        at = 0
        for turn in chosen:
            role, body = turns[turn]
            head, body = f"{OPEN}{_role(role)}\n", escape(body)
            if role == "assistant" and turn >= new:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            text += [head, body, CLOSE]
            at += len(head) + len(body) + len(CLOSE)
        repeated = new - since + (system if number else 0)
        yield conv_id, number, "".join(text), loss, repeated


def format_chats(conversations: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format whole conversations into windows of about `budget` tokens.

    `conversations` has conv_id, turn, role and text; null roles and texts count as empty, and turns with the same
    number follow each other by role and text. Returns conv_id, window, text, loss (start and end of each span of
    text that is trained on) and repeated_turns (leading turns that are context from before: the system turn and
    history). A single turn beyond the budget gets a window of its own. Text is not cut anywhere. Rows without a
    conv_id form one conversation. A conversation is read by one task, as each window follows from the last.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Tokenizer.from_file(tokenizer)
        encoder.encode_special_tokens = True

        def finished() -> Iterator[tuple]:
            current, turns, tokens = None, [], []
            for part in parts:
                ids, _, roles, texts = (c.to_pylist() for c in part.columns)
                sizes = [len(e.ids) for e in encoder.encode_batch_fast([f"{r}\n{t}" for r, t in zip(roles, texts, strict=True)], add_special_tokens=False)]
                for conv_id, role, text, size in zip(ids, roles, texts, sizes, strict=True):
                    if turns and conv_id != current:
                        yield from _windows(current, turns, tokens, budget, history)
                        turns, tokens = [], []
                    current = conv_id
                    turns.append((role, text))
                    tokens.append(size + 2)  # and the marks around the turn
            if turns:
                yield from _windows(current, turns, tokens, budget, history)

        held, size = [], 0
        kinds = [pa.int64(), pa.int32(), pa.string(), _SPANS, pa.int32()]
        names = ["conv_id", "window", "text", "loss", "repeated_turns"]
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)
        for window in finished():
            held.append(window)
            size += len(window[2])
            if size > _BATCH_CHARS:
                yield pack()
                held, size = [], 0
        if held:
            yield pack()

    sorted_rows = rows.repartition("conv_id").sortWithinPartitions(*order)
    return sorted_rows.mapInArrow(write, "conv_id long, window int, text string, loss array<struct<start:long,end:long>>, repeated_turns int")


def read_chats(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: a row per turn that is new in its window.

    Returns conv_id, window, place (of the turn in its window), role, text and in_loss.
    """

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.bool_()]
        names = ["conv_id", "window", "place", "role", "text", "in_loss"]
        for part in parts:
            out = []
            for row in part.to_pylist():
                starts = {span["start"] for span in row["loss"]}
                for place, turn in enumerate(_TURN.finditer(row["text"])):
                    if place >= row["repeated_turns"]:
                        out.append((row["conv_id"], row["window"], place, _read_role(turn[1]), unescape(turn[2]), turn.start(2) in starts))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return windows.mapInArrow(read, "conv_id long, window int, place int, role string, text string, in_loss boolean")
