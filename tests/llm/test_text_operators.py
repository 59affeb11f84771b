"""Near duplicates, benchmark leaks, repeated lines, licences and toxicity, over small invented texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.llm import decontamination, licences, lines, near_duplicates, toxicity
from tillbook.llm.graph import components
from tillbook.llm.words import shingle_hashes, word_hashes

DOCUMENTS = "doc_id long, text string, lang string, node string"  # `node` clashes with a name used inside


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def shingles(text: str) -> Counter:
    w = text.split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def jaccard(a: str, b: str) -> float:
    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_word_hashes_do_not_depend_on_neighbours_or_blocks():
    texts = ["One two", None, "", "two, ONE!", "é two" * 3, "x" * 700_000 + " two"]
    hashes, rows = word_hashes(pa.array(texts))
    per_row = [hashes[a:b].tolist() for a, b in zip(rows[:-1], rows[1:], strict=True)]
    assert [len(r) for r in per_row[:5]] == [2, 0, 0, 2, 4]
    assert per_row[3] == per_row[0][::-1]
    assert per_row[5][-1] == per_row[0][1]
    found, offsets = shingle_hashes(hashes, rows)
    assert offsets.tolist()[:5] == [0, 1, 1, 1, 2] and len(set(found[:2].tolist())) == 2


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = words(rng, 150)
        for copy in range(4):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(150)] = "changed"
            rows.append((group * 10 + copy, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "..."), (503, "a b"), (504, "a b"), (505, " ".join(words(rng, 30_000))), (None, "no id here at all")]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCUMENTS)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(found) == len(rows)
    for i, a in rows[:48]:
        for j, b in rows[:48]:
            if jaccard(a, b) >= 0.85:
                assert found[i] == found[j]
            if i // 10 != j // 10:
                assert found[i] != found[j]
    assert found[500] == found[501] == 500 and found[502] == 502 and found[504] == 503 and found[505] == 505
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(found.values()) and kept.count() == len(set(found.values()))


def test_all_texts_of_a_crowded_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda text: F.array(F.lit(7).cast("long")))
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    rng = random.Random(13)
    rows = []
    for group in range(15):
        base = words(rng, 100)
        rows += [(2 * group, " ".join(base), "en", "x"), (2 * group + 1, " ".join([*base[:50], "changed", *base[51:]]), "en", "x")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(30)}


def test_many_texts_that_are_not_alike_enough_make_few_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda text: F.array(F.lit(7).cast("long")))
    compared, similar = [], near_duplicates.similar
    monkeypatch.setattr(near_duplicates, "similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    rng = random.Random(14)
    base = words(rng, 100)
    rows = [(i, " ".join([*base, *(f"own{i}x{n}" for n in range(30))]), "en", "x") for i in range(60)]
    rows += [(i + 100, f"{rows[i][1]} end", "en", "x") for i in range(20, 25)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.class_id for r in found} == {r[0]: r[0] % 100 for r in rows}
    assert sum(compared) < 4 * len(rows)


def test_columns_may_have_any_name_and_few_tables_are_left(spark, tmp_path):
    rng = random.Random(4)
    line = " ".join(words(rng, 12))
    rows = [(i, f"{' '.join(words(rng, 60))}\n{line}", "x", i, "y", "z") for i in range(3)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, removed string, `_id` long, node string, row string")
    spark.conf.set("spark.tillbook.output.dir", str(tmp_path))
    try:
        shorter = lines.drop_repeated_lines(docs).collect()
        assert sorted(r.text.count("\n") for r in shorter) == [0, 0, 1, 1] and {(r.removed, r.node, r.row) for r in shorter} == {("x", "y", "z")}
        kept = near_duplicates.drop_near_duplicates(docs).collect()
        assert sorted(map(tuple, kept)) == sorted(rows)
    finally:
        spark.conf.unset("spark.tillbook.output.dir")
    assert len(list(tmp_path.glob("tillbook/*/run-*"))) <= 14  # the tables that the results are read from


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_one_very_large_group_of_copies_is_one_class(spark):
    rng = random.Random(9)
    base = words(rng, 120)
    rows = [(i, " ".join([*base[: i % 100], "new", *base[i % 100 + 1 :]]), "en", "x") for i in range(400)]
    classes = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).select("class_id").distinct().collect()
    assert [r.class_id for r in classes] == [0]


def test_leaks_are_found_whole_or_slightly_cut(spark):
    rng = random.Random(1)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate((5, 15, 37, 60, 300))] + [(90, "one two"), (91, None)]
    filler = lambda n: " ".join(words(rng, n))
    rows = [(i, f"{filler(200)} {text.upper()}, {filler(50)}") for i, text in items[:5]]
    rows += [(10, " ".join(items[3][1].split()[2:])), (11, filler(70_000) + " " + items[2][1]), (12, filler(500)), (13, None), (14, ""), (15, items[2][1][: len(items[2][1]) // 2])]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCUMENTS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(5)} | {(10, 3), (11, 2)}
    in_blocks = decontamination.leaks(benchmark, at_once=2)
    assert {(r.doc_id, r.item_id) for r in docs.select("doc_id", F.inline(in_blocks)).collect()} == found
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {12, 13, 14, 15}
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_passages_cut_at_one_end_are_found():
    rng = random.Random(14)
    for size in (16, 25, 31, 49, 61, 95, 232):
        texts = [words(rng, size) for _ in range(30)]
        cut = (size - 4) // 9  # as many as leave a similarity of 0.8
        items = decontamination.Items(list(range(30)), [" ".join(t) for t in texts])
        passages = [t[cut:] if i % 2 else t[: size - cut] for i, t in enumerate(texts)]
        found = items.search(pa.array([" ".join([*words(rng, 50), *p, *words(rng, 50)]) for p in passages]), 0.8)
        assert [[hit["item_id"] for hit in hits] for hits in found] == [[i] for i in range(30)]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_banded_distance_matches_the_full_table():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 7))) for _ in range(2))
        for edits in range(4):
            assert lines.within(a, b, edits) == (distance(a, b) <= edits)


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_lines_match_brute_force(spark, edits):
    rng = random.Random(4)
    texts = set()
    for _ in range(60):
        line = "".join(rng.choice("abcdé ") for _ in range(rng.randint(22, 60))).strip()
        for _ in range(4):
            texts.add(line)
            at = rng.randrange(len(line))
            line = rng.choice([line[:at] + line[at + 1 :], line[:at] + "x" + line[at + 1 :], line[:at] + "w" + line[at:]])
    texts = sorted(t for t in texts if len(t) >= lines.LEAST_CHARS)
    found = lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "line long, plain string"), edits)
    want = {(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if distance(texts[i], texts[j]) <= edits}
    assert {(r.a, r.b) for r in found.collect()} == want


def test_longer_lines_may_differ_in_more_words(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for size in (5, 8, 15, 16, 40, 70, 150):
        allowed = (size // 8).bit_length()
        for changes in (allowed, allowed + 1):
            line = words(rng, size)
            other = list(line)
            for at in rng.sample(range(size), changes):
                other[at] = "replacement"
            first = len(rows)
            rows += [(first, " ".join(line)), (first + 1, " ".join(other))]
            want |= {first: first, first + 1: first if changes == allowed else first + 1}
    base = words(rng, 12)
    variants = [base, *([*base[:n], "another", *base[n + 1 :]] for n in range(12)), [*base[:5], *base[6:]], ["first", *base]]
    rows += [(100 + n, " ".join(line)) for n, line in enumerate(variants)]
    want |= {100 + n: 100 for n in range(len(variants))}
    found = lines.repeated_lines(spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCUMENTS)).collect()
    assert {r.doc_id: r.class_doc_id for r in found} == want


def test_repeated_lines_and_their_removal(spark):
    notice = "This notice stands at the end of every page of the site"
    own = [f"Line {n} of its own, which is rather longer than the notice that all the pages repeat, {n * 7919}" * 2 for n in range(8)]
    rows = [(1, f"{own[0]}\n{notice}."), (2, f"{own[1]}\n\n{notice}!\nYes."), (3, f"{own[2]}\nYes."), (4, notice), (5, None), (6, ""), (7, f"{own[0]}\n{own[0]}")]
    rows += [(8, "\n".join(own[3:8])), (9, "\n".join([*own[3:8], "And a line more"]))]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCUMENTS)
    found = {(r.doc_id, r.line_no): (r.class_doc_id, r.class_line_no, r.links) for r in lines.repeated_lines(docs).collect()}
    assert found[2, 2] == (1, 1, 2) and found[4, 0][:2] == (1, 1) and found[3, 1] == (2, 3, 0) and (2, 1) not in found
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert kept[2] == f"{own[1]}\n\nYes."
    assert {i: t for i, t in kept.items() if i != 2} == {i: t for i, t in rows if i != 2}  # copies are left whole
    assert lines.repeated_lines(docs.limit(0)).count() == lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_like_no_other_are_stored_once(spark, monkeypatch):
    rng, stored = random.Random(15), []
    rows = [(i, "\n".join(" ".join(words(rng, n)) for n in (5, 12, 25, 50)), "en", "x") for i in range(20)]
    save = lines.saved
    monkeypatch.setattr(lines, "saved", lambda table, name: stored.append(save(table, name).count()) or save(table, name))
    assert lines.repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).where("class_lines = 1").count() == sum(stored) == 80


def test_lines_of_repeated_words_are_compared_only_if_about_as_long(spark, monkeypatch):
    compared, pairs = [], lines._pairs
    monkeypatch.setattr(lines, "_pairs", lambda met, near: compared.append(pairs(met, near).count()) or pairs(met, near))
    rows = [(i, " ".join(["word"] * n), "en", "x") for i, n in enumerate([*range(66, 127, 10), 70])]
    found = {r.doc_id: r.class_doc_id for r in lines.repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found == {**{i: i for i in range(7)}, 7: 0}
    assert sum(compared) <= 1


def test_only_near_duplicates_keep_their_repeated_lines(spark):
    rng = random.Random(12)
    line = lambda n: " ".join(words(rng, n))
    header, footer, body = line(30), line(30), [line(60) for _ in range(5)]
    short, half = line(40), [*body[:2], line(60), line(60)]
    rows = [(1, [header, line(50), footer]), (2, [header, short, footer]), (3, [header, *body, footer]), (4, [header, *body, "changed", footer]), (5, half)]
    docs = spark.createDataFrame([(i, "\n".join(t), "en", "x") for i, t in rows], DOCUMENTS)
    kept = {r.doc_id: r.text.split("\n") for r in lines.drop_repeated_lines(docs).collect()}
    assert kept == {1: rows[0][1], 2: [short], 3: body, 4: [*body, "changed"], 5: half[2:]}


def test_licences_in_other_spellings(spark):
    mit = licences.KNOWN_LICENCES[6][1]
    rows = [(1, "Copyright (c) 2020 Example\n" + mit.upper().replace("\n", "  \n ")), (2, "text\nreleased under the MIT licence\nmore"), (3, "the MIT License"), (4, None), (5, ""), (6, "All rights reserved.")]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCUMENTS)
    found = {(r.doc_id, r.license, r.whole_text, r.lines) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert found == {(1, "MIT", True, 0), (2, "MIT", False, 1), (6, "LicenseRef-all-rights-reserved", True, 1)}


def test_licence_files_with_headings_and_owners(spark):
    mit, bsd = licences.KNOWN_LICENCES[6][1], dict(licences.stored_licences())["BSD-3-Clause"]
    # Made-up owners; the headings are the usual ones.
    files = [
        "MIT License\n\nCopyright (c) 2020 Example\n\n" + mit, "The MIT License (MIT)\nCopyright © Example Ltd.\n" + mit, "Copyright Example and others\n" + mit,
        "BSD 3-Clause License\n\nCopyright (c) 2021, Example\nAll rights reserved.\n\n" + bsd, 'BSD 3-Clause "New" or "Revised" License\n' + bsd, "MIT License",
    ]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(files)], DOCUMENTS)
    found = licences.find_licences(docs, licences.known_licences(spark)).where("whole_text").collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "BSD-3-Clause"), (4, "BSD-3-Clause")}


def test_full_licence_texts_are_known(spark):
    texts = {name: text for name, text in licences.stored_licences()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = [(i, "Copyright 2021 Example\n\n" + text.upper(), "en", "x") for i, text in enumerate(texts.values())]
    found = licences.find_licences(spark.createDataFrame(rows, DOCUMENTS), licences.known_licences(spark)).where("whole_text").collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(texts))


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among made-up words.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        text = words(rng, 80)
        if i % 4 == 0:
            for _ in range(5):
                text[rng.randrange(80)] = rng.choice(["zorkface", "blunderwit"])
        rows.append((i, " ".join(text), "en", "x"))
    docs = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    assert scored.columns == [*docs.columns, "toxicity"]
    found = {r.doc_id: r.toxicity for r in scored.collect()}
    right = sum((found[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 95 and found[1000] == found[1001] and 0 < found[1000] < 1
    assert toxicity.train(docs, labels.limit(0)).intercept == 0


def test_scores_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(8)
    model = toxicity.fit(pa.array(["good words here", "bad zork words"] * 5), pa.array([0, 1] * 5).to_numpy())
    texts = pa.array([" ".join(words(rng, 4000)), "zork " * 3000])
    whole = toxicity.raw_scores(texts, model)
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 1000)
    assert abs(toxicity.raw_scores(texts, model) - whole).max() < 1e-3


def test_components_of_chains_stars_and_cycles(spark):
    # A long chain in shuffled order, a star around its largest node, a cycle, and a pair.
    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)]
    edges = [*chain, *[(299, n) for n in range(200, 240)], (300, 301), (301, 302), (302, 300), (401, 400)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(101), 0), **dict.fromkeys([*range(200, 240), 299], 200), **dict.fromkeys((300, 301, 302), 300), 400: 400, 401: 400}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_counting_character_runs_takes_little_memory(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 1 << 15)
    rng = random.Random(3)
    texts = pa.array(["".join(rng.choices("abcdefghijklmnop ", k=20_000)) for _ in range(40)])
    tracemalloc.start()
    try:
        rows, slots, values = toxicity._counted(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(rows) == len(slots) == len(values)
    assert peak < 32 * len(rows)  # the result itself takes 12 bytes each


def test_fitting_holds_only_the_runs_that_tell_texts_apart(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 1 << 15)
    rng = random.Random(4)
    # The same words in every text, and a made-up insult in every fourth.
    common = words(rng, 6000)
    texts = pa.array([" ".join(rng.sample(common, len(common))) + " zorkface" * (i % 4 == 0) for i in range(80)])
    toxic = np.arange(80) % 4 == 0
    entries = len(toxicity._counted(texts)[0])
    tracemalloc.start()
    try:
        model = toxicity.fit(texts, toxic, steps=20)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    scores = toxicity.raw_scores(texts, model)
    assert scores[toxic].min() > scores[~toxic].max()
    assert peak < 12 * entries  # all of them would take 12 bytes each, and more to choose from them
