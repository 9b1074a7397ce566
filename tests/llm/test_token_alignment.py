"""Token alignment against a comparison of every token of one tokenizer with every one of the other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pagepulse.llm import token_alignment as alignment

TEXTS = ["The quick brown fox, and the quick brown dog.", "héé naïve ünderstanding 日本語 😀😀", "<|endoftext|> </s> <s> is text", "  two  spaces \n\n\tlines ",
         "a▁b", "", None, " ", "x", "\x00\x7f", "antidisestablishmentarianism " * 30, "The quick brown fox"] * 2


def one_by_one(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment.byte_letters()

    def spans(ids, token_bytes):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(token_bytes(i))))
            at = out[-1][2]
        return out, b"".join(map(token_bytes, ids))

    of_a = lambda i: bytes(letters[c] for c in a_model.id_to_token(i))
    of_b = lambda i: bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    docs = []
    for text in texts:
        a, a_text = spans(a_model.encode(" " + (text or ""), add_special_tokens=False).ids, of_a)
        b, b_text = spans(b_model.encode(text or ""), of_b)
        if not text or not a_text == b_text == (" " + text).encode():
            docs.append(([], [], [], []))
            continue
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([i for i, s, e in a if low <= s and e <= high], [i for i, s, e in b if low <= s and e <= high]) for low, high in zip([0, *cuts], cuts, strict=False)]
        docs.append((a, b, groups, [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]))
    counts = Counter(link for *_, links in docs for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    join = lambda ids: ",".join(map(str, ids))
    spelled = [";".join(f"{join(x)}|{join(y)}" for x, y in groups) for _, _, groups, _ in docs]
    return [(len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
             hashlib.sha256(s.encode()).hexdigest() if s else "") for (a, b, groups, links), s in zip(docs, spelled, strict=True)]


@pytest.mark.parametrize("common_pairs", [0, 10, 500_000])
def test_links_of_all_tokens(spark, common_pairs):
    docs = spark.createDataFrame([(i % 20, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, row long").repartition(3)
    tokens = alignment.encode_both(docs)
    found = alignment.document_links(tokens, alignment.linked_pairs(tokens), common_pairs=common_pairs).collect()
    assert sorted(map(tuple, found)) == sorted((i % 20, *x) for i, x in enumerate(one_by_one(TEXTS)))


def test_no_documents_and_long_white_space(spark):
    docs = spark.createDataFrame([(1, " " * 1_500_000)], "doc_id long, text string")
    for own, sizes in ((docs.limit(0), []), (docs, [1_500_001])):
        tokens = alignment.encode_both(own)
        found = alignment.document_links(tokens, alignment.linked_pairs(tokens)).collect()
        assert [r.n_a + r.n_b >= r.n_groups > 0 for r in found] == [True] * len(sizes)
