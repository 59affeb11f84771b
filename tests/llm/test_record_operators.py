"""Packing, archives, main text, chat windows and nearest vectors: round trips and brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import chat, main_text, nearest, packing, warc
from tillbook.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_cached_tokens_are_the_tokenizer_s_own(tokenizer):
    own = WordTokenizer(tokenizer)
    odd = ["it's **'still' x''s 12_3 don’t é ́b ½a² a\x1cb <|endoftext|> hi", "ΑΣ Σ’s ǅ İi 中文字 テスト", "'", "''re we''ll_'s", "", " \n", "é'S 'LL", "👍🏽'll", "Ʋª ÀÞ×÷ß ²¼ Ǆ", "".join(map(chr, range(0xA0, 0x250)))]
    for text in odd * 2:
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once_without_padding(spark, tokenizer):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["store", "ledger", "month", "total"], k=rng.randint(0, 300))) for _ in range(300)] + [None, "", "sales " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    pieces = packing.pack(docs, tokenizer, capacity=256).collect()
    encoder = WordTokenizer(tokenizer)
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        joined = [i for p in own for i in p.ids]
        assert joined == [*encoder.encode(text or "").tolist(), 2] and {p.doc_tokens for p in own} == {len(joined)}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids)
        assert at <= 256 and at & (at - 1) == 0
    assert sum(len(p.ids) for p in pieces) / len(sequences) > 200
    assert packing.pack(docs.limit(0), tokenizer).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, tokenizer, capacity=1000)


def test_archives_read_back(spark):
    pages = [(1, "http://a/%0A", "<p>é"), (2, "http://a/\r\nb", "<p>é"), (3, None, None), (4, "http://c", ""), (5, "http://d", "x\r\n\r\ny" * 50_000)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.write_archives(df)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 2, 5), 2: ("response", None, 5), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 300_000)
    }
    assert found[1].payload_digest == found[2].payload_digest and [found[i].url for i in (1, 2, 3)] == [p[1] for p in pages[:3]]
    assert found[5].html == pages[4][2]
    assert [r.page_id for r in warc.read_records(index.where("page_id = 5")).collect()] == [5]
    assert warc.read_records(warc.write_archives(df.limit(0))).count() == 0


def test_neighbouring_ranges_are_read_together():
    assert list(warc.coalesce([(0, 5), (5, 5), (12, 3), (100, 1)], gap=4)) == [[(0, 5), (5, 5), (12, 3)], [(100, 1)]]


def test_main_text_by_markup_and_by_neighbours(spark):
    article = (
        "<html><head><title>T</title></head><body><nav>Menu</nav><div class='cookie-notice'>Cookies</div><article><header><h1>Big &amp; small</h1></header>"
        "<p>One<br>two <b>three</b>\n four<script>var t='</p>';</script><p>Five &eacute;<aside>Advert</aside><form>Sign up</form>"
        "<div id='comments'><p>First!</div></article><footer>&copy; us"
    )
    plain = "<body><div>Site name</div><div>Story {0}</div><div>More of {0}</div><div>All about us</div>"
    pages = [(1, "http://h/a", article), (2, "http://i/1", plain.format(1)), (3, "http://i/2?x", plain.format(2)), (4, "http://i/3", plain.format(3)), (5, None, None), (6, "no url", "")]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "Big & small\nOne two three four\nFive é", 2: "Story 1\nMore of 1", 3: "Story 2\nMore of 2", 4: "Story 3\nMore of 3", 5: "", 6: ""}


def test_names_of_blocks_do_not_hide_an_article(spark):
    pages = [
        '<div class="content has-sidebar"><article><p>Text</p><p class="share-price">Up 3%</p><div class="share-buttons">Send</div></article></div>',
        '<div class="sidebar-layout"><main><p>Text</p><span class="social-security">Rates</span><p class="ad">Buy</p></main><div class="related"><article>Card</article></div></div>',
        '<nav><article>Menu card</article></nav><article class="widget">Text</article>',
    ]
    rows = spark.createDataFrame([(i, f"http://h/{i}", html, "x") for i, html in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.main_text(rows).collect()}
    assert found == {0: "Text\nUp 3%", 1: "Text\nRates", 2: "Text"}
    assert main_text.main_text(rows.limit(0)).collect() == []


def test_copies_and_quotes_are_not_taken_for_a_template(spark):
    page = lambda *lines: "<body>" + "".join(f"<div>{line}</div>" for line in ("Site name", *lines, "All about us"))
    bodies = [("Story 1",), ("Story 1",), ("Story 2", "A quote"), ("Story 3", "A quote"), ("Story 4",), ("Story 4",), ("Story 4",)]
    pages = [(i, f"http://h/{i}", page(*lines)) for i, lines in enumerate(bodies)] + [(i, f"http://mirror/{i}", page("Same")) for i in (10, 11)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found == {i: "\n".join(lines) for i, lines in enumerate(bodies)} | dict.fromkeys((10, 11), "Site name\nSame\nAll about us")


def test_pages_with_an_article_are_compared_too(spark):
    page = "<body><div>Site name</div><main>{}</main><div>Only {}</div><div>All about us</div>"
    mains = ["<p>Story 0</p><p>Follow us</p>", "<p>Story 1</p><p>Follow us</p>", "", "<p>Follow us</p><p>Story 3</p>"]
    pages = [(i, f"http://h/{i}", page.format(main, i)) for i, main in enumerate(mains)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: (r.text, r.shared_blocks) for r in main_text.main_text(rows).collect()}
    # Page 2 has an empty main element: its text is what the site's other pages don't have.
    assert found.pop(2) == ("Only 2", 0)
    assert {i: text for i, (text, _) in found.items()} == {0: "Story 0\nFollow us", 1: "Story 1\nFollow us", 3: "Follow us\nStory 3"}
    three = spark.createDataFrame([pages[i] for i in (0, 1, 3)], rows.schema).coalesce(1)
    assert {r.page_id: r.shared_blocks for r in main_text.main_text(three).collect()} == {0: 1, 1: 1, 3: 1}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(0, 8))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = main_text.shared_lines(a, b)
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_chat_windows_round_trip(spark, tokenizer):
    # Made-up turns, some of them with a chat template's control strings.
    rng = random.Random(7)
    marks = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s>", "hello there", "", "<s>user\n"]
    rows = [(c, t, ("system", "user", "assistant")[min(t, 1 + t % 2) if c % 2 else 1 + t % 2], " ".join(rng.choices(marks, k=rng.randint(0, 30)))) for c in range(20) for t in range(c)]
    rows += [(50, 0, None, None), (50, 1, "assistant", "x " * 5000), (50, 2, "a\\nb\nc", "end")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(df, tokenizer, budget=200, history=50).cache()
    back = chat.read_chats(windows).orderBy("conv_id", "window", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in back] == [(c, r or "", t or "") for c, _, r, t in sorted(rows, key=lambda r: r[:2])]
    assert all(r.in_loss == (r.role == "assistant") for r in back)
    assert windows.where("repeated_turns > 0").count() > 0
    assert chat.format_chats(df.limit(0), tokenizer).count() == 0


def test_windows_stay_within_their_budget():
    rng = random.Random(8)
    for _ in range(500):
        tokens = [rng.randint(1, 60) for _ in range(rng.randint(1, 30))]
        system = rng.randint(0, 1)
        covered = system
        for since, new, end in chat.spans(tokens, system, 100, 30):
            assert new == covered and system <= since <= new and sum(tokens[since:new]) <= 30
            assert sum(tokens[:system]) + sum(tokens[since:end]) <= 100 or end == new + 1
            covered = end
        assert covered == len(tokens)


@pytest.mark.parametrize("pivot_queries", [500, 2])  # one pivot, and many
def test_top_k_matches_brute_force(spark, monkeypatch, pivot_queries):
    monkeypatch.setattr(nearest, "PIVOT_QUERIES", pivot_queries)
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 7)
    monkeypatch.setattr(nearest, "SLICE_VECTORS", 100)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(5, 8))
    data = {i: (centres[i % 5] + rng.normal(size=8) * 0.1).tolist() for i in range(400)}
    data |= {i: data[0] for i in range(400, 440)}  # ties
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, data[1]), (3, data[3])]
    df = spark.createDataFrame([*data.items(), *odd], "vec_id long, embedding array<double>")
    vectors = df.select("vec_id", nearest.quantised(F.col("embedding"), 64.0).alias("vector"))
    found: dict[int, list] = {}
    for r in nearest.top_k(vectors, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in data.items()}
    want = {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:10] for q in whole if q % 20 == 0}
    assert found == want
    few = nearest.top_k(vectors.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0, k=10)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2]
    assert nearest.top_k(vectors.where("vec_id = 1"), F.col("vec_id") == 0).count() == 0
