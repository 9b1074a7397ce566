"""Chat examples, nearest neighbours, toxicity and web archive records."""

from __future__ import annotations

import gzip
import random
import time
import zlib

import numpy as np
from pyspark.sql import functions as F

from pagepulse.llm import chat, neighbours, toxicity, web_archive


def test_chat_round_trip(spark):
    # Turns made up for the test, full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user", r"<\|end|> <\\/s> \\", "", None, "<<SYS>> \n", "日本語 😀"]
    rows = [(c, t, r, x, 1) for c in range(3) for t, (r, x) in enumerate(zip(["system", "user", "assistant", "assistant", None, "assistant", "a%0A\nb"], texts[c:] + texts[:c], strict=True))]
    rows.append((9, 0, "user", "only a question", 1))
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, example int"))
    assert examples.groupBy("conv_id").count().orderBy("conv_id").collect() == [(0, 4), (1, 4), (2, 4), (9, 1)]
    found = {r.conv_id: r for r in chat.read_examples(examples).collect()}
    for key in (0, 1, 2, 9):
        turns = [(r or "", x or "") for c, _, r, x, _ in rows if c == key]
        assert [tuple(t) for t in found[key].turns] == turns
        assert found[key].trained == [x for r, x in turns if r == "assistant"]


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    random_numbers = np.random.default_rng(1)
    vectors = random_numbers.normal(size=(2000, 24)).astype(np.float32)
    vectors[5:900] = vectors[4]  # one vector that nearly half of all rows share
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5050, [], 0), (5100, [0.0] * 24, 0), (5150, [None] * 24, 0), (5200, [float("nan")] * 24, 0), (5250, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, part_rows=700).collect()
    wide = vectors.astype(float)
    unit = wide / np.linalg.norm(wide, axis=1)[:, None]
    hits = 0
    for query in range(0, 2000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(2000), -np.round(scores, 12)))[:5]
        own = [r for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own], atol=1e-12)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 200
    assert {r.query_id for r in found} == set(range(0, 2000, 50))


def test_few_vectors_are_all_found(spark):
    random_numbers = np.random.default_rng(2)
    for count in (0, 1, 3, 6, 40):
        rows = [(i, v.tolist()) for i, v in enumerate(random_numbers.normal(size=(count, 64)))]
        found = neighbours.nearest(spark.createDataFrame([*rows, *rows[:1]], "vec_id long, embedding array<double>"), "true").collect()
        assert len(found) == count * min(5, max(count - 1, 0))
        for query, vector in rows:
            cosine = lambda v: float(np.dot(v, vector) / np.linalg.norm(v) / np.linalg.norm(vector))
            best = sorted(((-cosine(v), i) for i, v in rows if i != query))[:5]
            own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
            assert count > 6 or [i for _, i in own] == [i for _, i in best]


def test_toxicity_on_held_out_texts(spark):
    # Insults made up for the test; half of them only in inflected forms.
    random.seed(5)
    words, insults = [f"{a}{b}" for a in "kelo mira tasu" .split() for b in range(300)], ["grumbol", "fnarkish", "snivelor"]

    def text(toxic):
        out = random.choices(words, k=random.randrange(20, 200))
        for _ in range(3 * toxic):
            out.insert(random.randrange(len(out)), random.choice(insults) + random.choice(["", "s", "en"]))
        return " ".join(out)

    rows = [(i, text(i % 3 == 0), "en" if i % 2 else None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(400, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels, F.lit(True))).collect()
    assert len(scored) == 602
    assert all(0 <= r.toxicity <= 1 for r in scored)
    assert np.mean([r.is_toxic == (r.doc_id % 3 == 0) for r in scored if 400 <= r.doc_id < 600]) > 0.95
    assert not any(r.is_toxic for r in scored if r.doc_id >= 1000)
    nothing = toxicity.fit(docs.limit(0), labels.limit(0), F.lit(True))
    assert not any(r.is_toxic for r in toxicity.with_toxicity(docs, nothing).collect())


def test_toxicity_thresholds_count_all_labels(spark):
    # Texts made up for the test. The sample is far too small to show both classes of each language.
    rows = [(i, "kelo grumbol" if i % 2 else "kelo mira", "en" if i % 3 else "xx") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    assert set(toxicity.fit(docs, labels, F.lit(True), most=4).thresholds) == {None, "en", "xx"}
    # Ten clean documents for each toxic one at the same score: flagging them all costs more than missing one.
    clean, toxic = np.zeros((2, toxicity.SCORE_STEPS + 1), int)
    clean[[100, 6000]], toxic[[6000, 9000]] = (50, 10), (1, 5)
    assert 0.6 < toxicity.best_threshold(clean, toxic) <= 0.9


def response(payload: bytes, *headers: str) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html", *headers, "", ""]).encode() + payload
    return (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:a>\r\nWARC-Target-URI: http://a.example/\r\n"
            b"WARC-Payload-Digest: sha1:KEEP\r\nContent-Length: " + str(len(block)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_web_archive_records(spark):
    page = b"<title>T &amp; t</title><script>no</script><p>One  <b>two</b></p><p>3 &lt; 4<a href='/x'>link</a>"
    rows = [(1, response(page)), (2, response(gzip.compress(page), "Content-Encoding: gzip")), (3, None), (4, b"cut off"), (5, b"WARC/1.1\r\nWARC-Type: request\r\n\r\n")]
    found = web_archive.derived_records(spark.createDataFrame([(*r, 0) for r in rows], "page int, record binary, content int")).collect()
    assert sorted((r.page, r.record_type) for r in found) == [(1, "conversion"), (1, "metadata"), (2, "conversion"), (2, "metadata")]
    for row in found:
        version, fields, block = web_archive.headers(bytes(row.record))
        fields = dict(fields)
        assert (version, fields["Warc-Refers-To"], fields["Warc-Target-Uri"]) == ("WARC/1.1", "<urn:uuid:a>", "http://a.example/")
        assert block[:int(fields["Content-Length"])].decode() == row.content
        assert row.payload_digest == "sha1:KEEP"
        if row.record_type == "conversion":
            assert row.content == "One two\n3 < 4link"
        else:
            assert "title: T & t\r\n" in row.content
            assert "outlink: /x\r\n" in row.content
            assert "source-payload-digest: sha1:KEEP\r\n" in row.content


def test_repeated_headers_and_damaged_bodies():
    page = "".join(f"<p>{i * 7919}</p>" for i in range(20_000)).encode()
    packed = gzip.compress(page)
    # Records damaged for the test: cut off, and with wrong bytes in the middle.
    for data in (packed[:-9000], packed[:-9000] + b"x" * 9000):
        metadata, text = web_archive.derive(response(data, "Content-Encoding: gzip", "Set-Cookie: a=1", "Set-Cookie: b=2"))
        lines = text["content"].split("\n")
        assert len(lines) > 10_000 and lines[:10_000] == [str(i * 7919) for i in range(10_000)]
        assert "http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in metadata["content"]
    assert web_archive.derive(response(zlib.compress(page)[2:], "Content-Encoding: deflate"))[1]["content"].startswith("0\n7919\n")


def test_broken_pages_take_little_time():
    started = time.process_time()
    for part in ("<script ", "<!--", "<a ", "<a href", "<title>", "<p ", "<"):
        metadata, text = web_archive.derive(response(b"seen " + part.encode() * 100_000 + b"</p>"))
        assert text["content"].startswith("seen")
    assert time.process_time() - started < 20


def test_no_archive_records(spark):
    assert web_archive.derived_records(spark.createDataFrame([], "page int, record binary")).count() == 0
