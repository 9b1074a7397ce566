"""Token operators against the libraries whose results they must equal."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from pagepulse.llm import piece_counts, pieces, token_files
from pagepulse.llm.common import WordCache, tokenizer_file
from pagepulse.session import work_dir


def odd_texts() -> list[str]:
    """Texts made up for the tests: spaces, control strings, rare scripts and broken-looking parts."""
    random.seed(4)
    parts = [*"aab ceé한😀İΣ.,'▁\n\t", "the ", "ing", "  ", "</s>", "<0x0A>", "<|endoftext|>", "\x00", "\x1c", "it's"]
    texts = ["".join(random.choices(parts, k=random.randrange(30))) for _ in range(1500)]
    return [*texts, "", " ", "\n\n", " " * 33, "a" * 50, "word. " * 20_000]


SCHEMA = "doc_id long, text string, ids string, start string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(odd_texts())] + [(-5, None, None, None)]
    return spark.createDataFrame(random.sample(rows, len(rows)), SCHEMA).repartition(3)


def test_encoding_and_decoding_share_one_vocabulary(monkeypatch):
    loaded = []
    monkeypatch.setattr(pieces, "Vocabulary", lambda path, load=pieces.Vocabulary: loaded.append(path) or load(path))
    for kept in (pieces.vocabulary, pieces.encoder, pieces.decoder):
        kept.cache_clear()
    path = tokenizer_file(pieces.MODEL)
    ids = pa.array(pieces.encoder(path).texts(["One text."]), pa.binary())
    assert pieces.decoder(path).texts(ids) == ["One text."]
    assert loaded == [path]


def test_pieces_equal_the_library(docs):
    model = SentencePieceProcessor(model_file=tokenizer_file(pieces.MODEL))
    rows = pieces.decode(pieces.encode(docs)).collect()
    assert len(rows) == len(odd_texts()) + 1
    for row in rows:
        ids = model.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == model.decode(ids)


def test_decoding_any_ids_equals_the_library():
    model, own = SentencePieceProcessor(model_file=tokenizer_file(pieces.MODEL)), pieces.decoder(tokenizer_file(pieces.MODEL))
    random.seed(2)
    for _ in range(2000):
        ids = [random.randrange(32_000) if random.random() < 0.3 else random.randrange(259) for _ in range(10)]
        assert own.texts(pa.array([np.array(ids, "<u4").tobytes()])) == [model.decode(ids)]


def test_long_words_and_long_spaces():
    path = tokenizer_file(pieces.MODEL)
    model, own = SentencePieceProcessor(model_file=path), pieces.encoder(path)
    texts = [" " * n + rest for n in range(70) for rest in ("", "hello", "é", "한", "\n", "zq zq")]
    texts += ["abcdé" * 40_000, "한" * 50_000, " " * 300_000, "x" * 100_001]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.texts(texts)] == [model.encode(t, add_bos=True, add_eos=True) for t in texts]


def test_piece_counts_equal_a_unigram_tokenizer(spark):
    path = tokenizer_file(pieces.MODEL)
    model = SentencePieceProcessor(model_file=path)
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    exact = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    # A control string in a text is text here, but a piece to that tokenizer.
    texts = [t for t in odd_texts() if "<" not in t and len(t) < 1000]
    found = piece_counts.PieceCounter(path).texts(texts)
    assert found == [len(exact.encode(("▁" + t.replace(" ", "▁")) if t else "").ids) for t in texts]
    table = piece_counts.count_pieces(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"))
    assert [r.n_tokens for r in table.collect()] == [0, 0]


def test_token_files_hold_every_document_in_order(spark, docs):
    exact = Tokenizer.from_file(tokenizer_file(token_files.MODEL))
    folder = work_dir(spark, "token-files")
    files = token_files.write_token_files(docs, folder, tokens_per_file=5000)
    assert files.count() > 3
    start = 0
    for row in sorted(token_files.read_token_files(spark, folder).collect()):
        text = odd_texts()[row.doc_id] if row.doc_id >= 0 else ""
        ids = [*exact.encode(text, add_special_tokens=False).ids, 1]
        assert row.start == start
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_made_up_words_equal_the_libraries():
    """Every piece of both vocabularies as a word, and words made up of several."""
    random.seed(6)
    model, own = SentencePieceProcessor(model_file=tokenizer_file(pieces.MODEL)), pieces.encoder(tokenizer_file(pieces.MODEL))
    parts = [p.replace("▁", " ") for p in own.vocabulary.ids]
    words = parts + ["".join(random.choices(parts, k=random.randrange(2, 6))) for _ in range(20_000)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.texts(words)] == model.encode(words, add_bos=True, add_eos=True)
    exact, own = Tokenizer.from_file(tokenizer_file(token_files.MODEL)), token_files.encoder(tokenizer_file(token_files.MODEL))
    words += [word + mark for word in ("Straße", "ΣΑΣ", "σας", "Привет", "漢字", "한글", "\u1112\u1161", "がガ", "か\u3099", "İ", "DON'T") for mark in ("", ",", "..", "\0")]
    found = [np.frombuffer(ids, own.kind).tolist() for ids in own.texts(words)]
    assert found == [e.ids for e in exact.encode_batch_fast(words, add_special_tokens=False)]


def test_empty_token_files(spark, docs):
    folder = work_dir(spark, "token-files")
    assert token_files.write_token_files(docs.limit(0), folder).count() == 0
    assert token_files.read_token_files(spark, folder).columns == ["doc_id", "start", "ids"]
    assert token_files.read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1001, token_files.PART, 2 * token_files.PART + 3])
def test_packing_ranks(count):
    ranks = (np.random.default_rng(count).integers(0, 2**32, count) >> np.arange(count) % 32).astype("<u4")
    assert token_files.unpack(np.frombuffer(token_files.pack(ranks), np.uint8), count).tolist() == ranks.tolist()


def test_word_cache_never_changes_results():
    cache = WordCache(lambda words: [w.upper() for w in words], limit=5)
    for words in (["a", "b.", "c,"], ["d", "a", "e.", "f"], ["b.", "...", "x"]):
        cache.learn(words)
        assert [cache[w] for w in words] == [w.upper() for w in words]
