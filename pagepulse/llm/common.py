"""Helpers shared by the corpus operators: written intermediates, runs of equal keys in
sorted Arrow batches, and a bounded cache of what a tokenizer makes of each word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagepulse.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: results that are used several times are not computed again, and
    a lost executor costs only a re-read.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def joined(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no run of equal ``keys`` is cut.

    Yields a table and the row at which each of its runs starts. Memory holds one batch
    and one run.
    """
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            column = table[key].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held and all(held[-1][k][held[-1].num_rows - 1] == batch[k][batch.num_rows - 1] for k in keys):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        at = starts(table)
        if len(at) > 1:
            yield table.slice(0, at[-1]), at[:-1]
        held = table.slice(at[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, starts(table)


#: Marks that are tokens of their own after a letter.
MARKS = (",", ".")


class WordCache(dict):
    """What ``encode`` returns for each word, kept for the words seen lately.

    ``encode`` takes a list of words and returns a list of results. Most running words
    repeat, so a tokenizer only has to see the new ones. A word of letters that ends in a
    comma or full stop gets the results of both, added. That holds for tokenizers without a
    token that reaches from a letter over such a mark. Half of ``limit`` words are kept as they
    come in; when there are more, the half before is forgotten, but for what was used again.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 300_000):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.before: dict = {}

    def __missing__(self, word: str):
        return self[word[:-1]] + self[word[-1]]

    def learn(self, words: Iterable[str]) -> None:
        """Make every one of ``words`` available as a key."""
        if len(self) > self.limit // 2:
            self.before = dict(self)
            self.clear()
        new = set(words).difference(self)
        marked = {w for w in new if w[-1:] in MARKS and w[-2:-1].isascii() and w[-2:-1].isalpha()}
        new = (new - marked | {w[:-1] for w in marked} | set(MARKS)).difference(self)
        self.update((w, self.before[w]) for w in new.intersection(self.before))
        new = list(new.difference(self))
        self.update(zip(new, self.encode(new), strict=True))

    def look_up(self, texts: list[str], kind: pa.DataType) -> tuple[pa.Array, np.ndarray]:
        """What is known of all words of texts cut at their spaces, and the word at which each text starts."""
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        words = cut.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        self.learn(different)
        return pa.array([self[w] for w in different], kind).take(words.indices), cut.offsets.to_numpy()

    def packed(self, texts: list[str]) -> list[bytes]:
        """The bytes known of each text's words, joined."""
        found, starts = self.look_up(texts, pa.binary())
        return slices(found, starts)


def encoded_words(texts: list[str], encode: Callable[[pa.Array], pa.Array]) -> list[bytes]:
    """The bytes of each text's words, joined. ``encode`` gets every different word once and returns its bytes."""
    cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
    words = cut.flatten().dictionary_encode()
    return slices(encode(words.dictionary).take(words.indices), cut.offsets.to_numpy())


def ended_words(words: pa.Array) -> str:
    """All words in one text, a null character behind each."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\0")[0].as_py() + "\0" if len(words) else ""


def packed_ids(ids: np.ndarray, stops: np.ndarray, others: np.ndarray, values: list[bytes]) -> pa.Array:
    """The bytes of ``ids`` cut at ``stops``, a row for each, but ``values`` in the rows ``others``."""
    offsets = np.append(0, stops * ids.itemsize).astype("<i4")
    found = pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    rows = np.arange(len(stops))
    rows[others] = len(stops) + np.arange(len(others))
    return pa.concat_arrays([found, pa.array(values, pa.binary())]).take(pa.array(rows))


def slices(values: pa.Array, starts: np.ndarray) -> list[bytes]:
    """A binary column's values joined from each start to the next. They lie side by side already."""
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, "<i4")[values.offset + starts].tolist()
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def text_groups(texts: pa.Array, characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of a batch in order, null as empty, in lists of about so many characters."""
    group: list[str] = []
    held = 0
    for value in texts:
        text = value.as_py() or ""
        group.append(text)
        held += len(text)
        if held >= characters:
            yield group
            group, held = [], 0
    if group:
        yield group
