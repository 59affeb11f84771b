"""Token ids of whole texts with a tokenizer file whose vocabulary marks the ends of words.

Such a tokenizer cuts a text into words and merges the bytes of each, the last one together with a mark. Here the words
of a text are cut by the file's own pattern, a character stands for the mark, and a faster library merges the bytes.
Texts with characters for which the two could differ go to the file's tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array

import numpy as np
import regex

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already

_END = "\x01"  # stands for the end of a word
_BLOCK = re.compile(r"(?s).{1,1000000}\S*")  # text encoded at a time, up to the end of a word
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
_ODD = re.compile(f"[{_END}\x1c-\x1fΣ]")  # white space for Python only; and a letter with two small forms


def _byte_letters() -> dict[str, int]:
    """The bytes behind the characters of a byte-level vocabulary: printable ones stand for themselves, the others
    for the characters from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts with a tokenizer file whose words end at white space and at signs."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        suffix, letters = parts["model"]["end_of_word_suffix"], _byte_letters()
        ranks = {}
        for token, rank in parts["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(suffix)
                ranks[bytes(letters[c] for c in word) + (_END.encode() if word != token else b"")] = rank
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        # The same for texts of few kinds of letters, which is twice as fast.
        self.ascii_words, self.latin_words = (
            re.compile(f"[{letters}]+|" + pattern.replace(r"\p{L}", letters).replace(r"\p{N}", digits))
            for letters, digits in (("a-z", "0-9"), ("a-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼-¾"))
        )
        self.merged = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as the tokenizer itself gives them without special tokens."""
        if _ODD.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        found = [np.zeros(0, np.uint32)]
        for block in _BLOCK.findall(text):
            plain = unicodedata.normalize("NFC", block).lower()
            pattern = self.ascii_words if plain.isascii() else self.words if _BEYOND_LATIN.search(plain) else self.latin_words
            words = pattern.findall(plain)
            found.append(np.frombuffer(array("I", self.merged.encode_ordinary(_END.join([*words, ""]))), np.uint32))
        return np.concatenate(found)


_open: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, opened once per worker."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]
