"""Counting the tokens of texts without building the tokens."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.common import WordCache, text_groups, tokenizer_file
from pagepulse.llm.pieces import MODEL, Vocabulary, marked_words

# What a character without a piece scores below the lowest-scored piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Number of pieces on the best-scored path through a unigram vocabulary."""

    def __init__(self, path: str, cache_words: int = 300_000):
        self.vocabulary = Vocabulary(path)
        self.unknown = min(self.vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.words = WordCache(lambda words: [self.word(w) for w in words], cache_words)

    def word(self, text: str) -> int:
        """Carry the best score and its piece count to every position.

        Matches come by their end, the longest first, and only a higher score replaces one:
        of equal paths the one with the longest last piece stays, as in the tokenizer. A
        character without a piece counts as its UTF-8 bytes.
        """
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.vocabulary.finder.iter(text):
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for end, character in enumerate(text):
            best, count = float("-inf"), 0
            for length, score in ending[end]:
                total = scores[end + 1 - length] + score
                if total > best:
                    best, count = total, counts[end + 1 - length] + 1
            if character not in self.vocabulary.ids and scores[end] + self.unknown > best:
                best, count = scores[end] + self.unknown, counts[end] + len(character.encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def texts(self, texts: list[str]) -> list[int]:
        found, starts = self.words.look_up([marked_words(t) for t in texts], pa.int64())
        return np.diff(np.append(0, np.cumsum(found.to_numpy()))[starts]).tolist()


@lru_cache(2)
def counter(path: str) -> PieceCounter:
    """One for each worker process, so its words stay known from task to task."""
    return PieceCounter(path)


def count_pieces(docs: DataFrame, text: str = "text", name: str = "n_tokens", folder: str | None = None, model: str = MODEL) -> DataFrame:
    """Add the number of unigram pieces of the whole ``text``, begin and end ids not counted.

    Scores are added in double precision. A null or empty text counts 0. A column already
    named ``name`` is replaced, others are kept.
    """
    path = tokenizer_file(model, folder)

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([n for group in text_groups(texts, 4_000_000) for n in counter(path).texts(group)], pa.int64())

    return docs.withColumn(name, counts(F.col(text)))
