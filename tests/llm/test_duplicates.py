"""Near copies, repeated lines and benchmark leaks against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from pagepulse.llm import decontaminate, line_dedup, simhash
from pagepulse.llm.components import connected_components

WORDS = [f"w{i}" for i in range(60)]


def test_fingerprints_and_classes(spark):
    random.seed(1)
    base = " ".join(random.choices(WORDS, k=400))
    texts = [None, "", " \n", "One", "one", "a b", "a b c", base, base.upper(), *(base.replace(f"w{i} ", "x ", 1) for i in range(40))]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)).collect()}
    prints = {}
    for key, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == prints
    for key in prints:
        group, todo = {key}, [key]
        while todo:
            near = {k for k in prints if (prints[k] ^ prints[todo[-1]]).bit_count() <= 2} - group
            todo.pop()
            group |= near
            todo += near
        assert found[key].component_id == min(group)


def test_bit_planes_count_distances():
    random_bits = np.random.default_rng(3)
    a = random_bits.integers(0, 2**64, 5000, np.uint64)
    b = a ^ (np.uint64(1) << random_bits.integers(0, 64, 5000, np.uint64)) ^ (random_bits.integers(0, 8, 5000, np.uint64))
    for radius in (1, 2, 3, 4):
        assert (simhash.planes_within(a, b, radius) == (np.bitwise_count(a ^ b) <= radius)).all()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def brute_repeated(rows, similarity=0.8, least=1):
    found, seen = set(), []
    for key, text in sorted(rows):
        for number, line in enumerate(text.split("\n")):
            words = set(re.findall(r"\w+", line.lower()))
            if len(words) >= least:
                if any(len(words & other) >= similarity * len(words | other) - 1e-9 for other in seen):
                    found.add((key, number))
                seen.append(words)
    return found


def test_repeated_lines(spark):
    random.seed(3)
    base = [random.choices(WORDS, k=random.randrange(1, 25)) for _ in range(30)]

    def line():
        words = list(random.choice(base))
        for _ in range(random.choice([0, 0, 1, 2])):
            words[random.randrange(len(words))] = random.choice(WORDS)
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(random.randrange(6)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(5)
    expected = brute_repeated(rows)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == expected
    # With one rival a line most are decided in the second round.
    assert {tuple(r) for r in line_dedup.repeated_lines(docs, most_rivals=1).collect()} == expected


def test_rivals_of_similar_size_in_any_order():
    random.seed(4)
    rows = [(word, i * 7 % 90, i % 3, random.randint(4, 60)) for word in (1, 2, 5) for i in random.sample(range(90), 80)]
    rows += [(9, 1, 0, 5), (9, 0, 0, 4), (9, 2, 0, 100), (9, 3, 0, 80)]
    words, ids, lines, sizes = (np.array(c) for c in zip(*rows, strict=True))
    none = np.zeros(len(rows), np.int64)
    batch = pa.record_batch({"word": words, "id": ids, "line": lines.astype(np.int32), "size": sizes.astype(np.int32),
                             "place": none.astype(np.int32), "even": none, "odd": none, "asks": none == 0})
    expected = {(*a[1:3], *b[1:3]) for a in rows for b in rows
                if a[0] == b[0] and a[1:3] > b[1:3] and 5 * min(a[3], b[3]) >= 4 * max(a[3], b[3])}
    found = {tuple(r.values())[:4] for b in line_dedup.rivals(iter([batch]), 0.8, None) for r in b.to_pylist()}
    assert found == expected
    first = [r for b in line_dedup.rivals(iter([batch]), 0.8, 2) for r in b.to_pylist()]
    assert {tuple(r.values())[:4] for r in first} < expected
    assert {(r["id"], r["line"]) for r in first} == {pair[:2] for pair in expected}


def test_second_round_reads_only_lines_that_may_match(spark, monkeypatch):
    # Made-up lines: a few near copies and many short lines share one rare word; long lines make the other words common.
    random.seed(5)
    common = [f"n{i}" for i in range(150)]
    near = [["rare", *common] for _ in range(8)]
    for line in near:
        for at in random.sample(range(1, 151), 9):
            line[at] = f"x{random.randrange(10**6)}"
    others = [["rare", *random.sample(common, 5 + n % 3)] for n in range(300)]
    rows = [(i, " ".join(words)) for i, words in enumerate([common[i:i + 10] * 400 for i in range(0, 150, 10)] + others + near)]
    long, short, rivals = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0), line_dedup.rivals

    def counted(batches, similarity, most):
        def seen():
            for batch in batches:
                if not most:
                    sizes = batch["size"].to_numpy()
                    long.add(int((sizes > 100).sum()))
                    short.add(int((sizes < 100).sum()))
                yield batch
        return rivals(seen(), similarity, most)

    monkeypatch.setattr(line_dedup, "rivals", counted)
    docs = spark.createDataFrame(rows, "id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs, most_rivals=1).collect()} == brute_repeated(rows)
    assert long.value > 0
    assert short.value == 0


def test_removing_lines_keeps_every_document(spark):
    rows = [(2, "The same line here\nonly in two"), (1, "the SAME line, here!\n\nx\nx"), (3, None), (4, ""), (5, "the same line here"), (None, "the same line here")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, removed_lines int")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {1: ("the SAME line, here!\n\nx", 1), 2: ("only in two", 1), 3: (None, 0), 4: ("", 0), 5: ("", 1), None: ("the same line here", 0)}
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_leaks(spark):
    items = [(1, "If the train takes 40 min to reach the town of Arden then how far is Arden from the station"),
             (2, "a plain question about nothing at all in this world"), (3, None), (4, "too short")]
    docs = [(1, "so: if the train takes 90 min to reach the town of Birk then how far is Birk from the station ok"),
            (2, "so: if the train takes 90 min to reach the town of Birk then how far is Colm from the station ok"),
            (3, "x, a plain question about nothing at all in this world. a plain question about nothing at all in this world"),
            (4, None), (5, ""), (6, "too short"), (7, "a plain question about something else")]
    found = decontaminate.benchmark_leaks(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item int"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.word, r.other_values) for r in found.collect()} == {(1, 1): (1, True), (3, 2): (1, False)}


def test_repeated_lines_without_spaces(spark):
    docs = spark.createDataFrame([(1, "今日は天気がいいです。\n--"), (2, "明日は雨です。\n今日は天気がいいです。\n--")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {1: "今日は天気がいいです。\n--", 2: "明日は雨です。\n--"}


def leaks_of(spark, item, *texts):
    found = decontaminate.benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame([(1, item)], "item_id long, text string"))
    return {r.doc_id: (r.word, r.matched, r.other_values) for r in found.collect()}


def test_benchmark_leaks_in_capitals(spark):
    item = "a plain question about the 3 towns near Arden and nothing else"
    assert leaks_of(spark, item, "well, " + item.upper(), "Well, " + item.title(), "A PLAIN ANSWER ABOUT THE 3 TOWNS") == {0: (1, 1.0, False), 1: (1, 1.0, False)}


def test_benchmark_leaks_with_values_of_several_words(spark):
    item = "a shop sells 950 pens on monday then 800 pens to Arden and at last 700 pens more so how many in all"
    changed = "a shop sells 1,200 pens on monday then 1,050 pens to New Birk and at last 2.5 pens more so how many in all"
    assert leaks_of(spark, item, "in 3,000 words: " + changed, changed.replace("shop", "farm")) == {0: (4, 1.0, True), 1: (0, 17 / 19, True)}


def test_benchmark_leaks_beside_long_runs_of_names_and_numbers(spark):
    item = "a plain question about the 3 towns near Arden and nothing else"
    assert leaks_of(spark, item, "see Arden" + " Birk" * 20_000 + ". " + item, "see 1" + ",2" * 20_000 + ". " + item) == {
        0: (20_002, 1.0, False), 1: (20_002, 1.0, False)}
