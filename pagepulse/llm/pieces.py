"""Encoding texts into sentence pieces and back, exactly as the merge-type tokenizer does.

No piece of the vocabulary holds a space mark after another character, so a text is cut
before its spaces and each different word of a group of texts is encoded once.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.common import encoded_words, ended_words, packed_ids, slices, text_groups, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "▁"

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def marked_words(text: str) -> str:
    """The text as the tokenizer sees it, with a space mark in front and for each space, and
    with a plain space before every run of marks and every line break, where it may be cut."""
    if not text:
        return ""
    marked = SPACE + text.replace(" ", " " + SPACE)
    while (joined := marked.replace(f"{SPACE} {SPACE}", SPACE + SPACE)) != marked:
        marked = joined
    return marked.replace("\n", " \n")


class Vocabulary:
    """The pieces of a model file with their scores, and an automaton that finds them in a text."""

    def __init__(self, path: str):
        model = self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in size
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p[1:] or re.search("[A-Za-z][,.]", p) for p in self.ids):
            raise ValueError("a piece of this vocabulary reaches over the end of a word")
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, (len(piece), self.scores[piece]))
        self.finder.make_automaton()


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    """One for each worker process, shared by encoding and decoding."""
    return Vocabulary(path)


class CharacterMerges:
    """Merges the characters of many words in one call, the best-scored pair first.

    The library that does it merges bytes. So the bytes of each character come first, then
    the pieces by their score. Pieces of several spaces, whose scores are equal, are left out.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids = {piece.encode(): i for piece, i in vocabulary.ids.items()}
        wide = {c.encode() for c in set("".join(vocabulary.ids)) if not c.isascii()}
        pieces = [p for p in vocabulary.ids if len(p) > 1 and p[:2] != SPACE * 2]
        if len({vocabulary.scores[p] for p in pieces}) < len(pieces):
            raise ValueError("pieces of this vocabulary have equal scores")
        order = [*(bytes([b]) for b in range(256)), *sorted({c[:n] for c in wide for n in range(2, len(c) + 1)}, key=len),
                 *(p.encode() for p in sorted(pieces, key=vocabulary.scores.get, reverse=True))]
        #: The id of each rank, -1 for bytes that are no piece.
        self.ids = np.array([ids.get(piece, -1) for piece in order])
        self.merges = tiktoken.Encoding("pieces", pat_str=r"[^\x00]*\x00", mergeable_ranks={p: i for i, p in enumerate(order)}, special_tokens={})

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words without a null character, and where those of each word stop."""
        ranks = self.merges.encode_to_numpy(ended_words(words), disallowed_special=())
        inside = ranks != 0  # a null character follows each word
        return self.ids[ranks[inside]], np.cumsum(inside)[~inside]


class MergeEncoder:
    """Merge encoding by backtracking over longest matches.

    An encoding is right exactly when every two adjacent pieces are what merging their
    joined text gives. So the longest piece at each position is tried first, then shorter
    ones; a position from which no piece leads on is marked in a bitfield and never tried
    again. Most words are short and are merged together instead.
    """

    def __init__(self, path: str, cache_words: int = 50_000):
        self.vocabulary = vocabulary(path)
        ids = self.vocabulary.ids
        self.widest_space = max(len(p) for p in ids if not p.strip(SPACE))
        #: For each piece the longest piece, or else the single character, that it starts with.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in ids), p[0]) for p in ids if len(p) > 1}
        self.fits = lru_cache(1 << 17)(lambda left, right: self.merged(left + right) == [left, right])
        self.merges = CharacterMerges(self.vocabulary)
        self.other = lru_cache(cache_words)(lambda word: np.array(self.word(word), "<u4").tobytes())
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.vocabulary.model.bos_id(), self.vocabulary.model.eos_id()))

    def encode(self, words: pa.Array, longest: int = 90) -> pa.Array:
        """The packed ids of cut words."""
        short = pc.less_equal(pc.utf8_length(words), longest)
        plain = pc.and_not(short, pc.match_substring_regex(words, f"{SPACE}{SPACE}|\\x00"))
        ids, stops = self.merges.encode(pc.if_else(plain, words, ""))
        # Words with a character that has no piece are spelled in bytes.
        unknown = np.diff(np.append(0, np.cumsum(ids < 0))[np.append(0, stops)]) > 0
        others = np.flatnonzero(unknown | ~plain.to_numpy(zero_copy_only=False))
        return packed_ids(ids.astype("<u4"), stops, others, [self.other(w) for w in words.take(pa.array(others)).to_pylist()])

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text: the best-scored pair first, of equals the leftmost."""
        parts, score, none = list(text), self.vocabulary.scores.get, -np.inf
        joined = [score(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (best := max(joined)) > none:
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def word(self, text: str) -> list[int]:
        """The ids of one cut word; characters without a piece become their UTF-8 bytes."""
        spaces = len(text) - len(text.lstrip(SPACE))
        if spaces < 2:
            return self.ids(self.cut(text))
        # Runs of spaces merge last and from the left. The mark before the word belongs to them
        # unless it has merged with the word.
        rest = self.cut(text[spaces - 1:])
        alone = rest[0] == SPACE
        spaces, rest = spaces - 1 + alone, rest[alone:]
        whole = max(0, spaces // self.widest_space - 1)
        return self.ids([SPACE * self.widest_space] * whole + self.merged(SPACE * (spaces - whole * self.widest_space)) + rest)

    def cut(self, text: str) -> list[str]:
        """The pieces of a word with one space mark at most."""
        size, fits, shorter = len(text), self.fits, self.shorter
        longest, failed = [1] * size, bytearray(size + 1)
        for end, (length, _) in self.vocabulary.finder.iter(text):
            start = end + 1 - length
            if length > longest[start]:
                longest[start] = length
        pieces: list[str] = []
        at, piece = 0, text[:longest[0]] if text else None
        while at < size:
            while piece and (failed[at + len(piece)] or pieces and not fits(pieces[-1], piece)):
                piece = shorter.get(piece)
            if piece:
                pieces.append(piece)
                at += len(piece)
                piece = text[at:at + longest[at]] if at < size else None
            else:
                failed[at] = 1
                last = pieces.pop()
                at -= len(last)
                piece = shorter.get(last)
        return pieces

    def ids(self, pieces: list[str]) -> list[int]:
        ids, spelled = self.vocabulary.ids, self.vocabulary.bytes
        return [i for p in pieces for i in ([ids[p]] if p in ids else [spelled[b] for b in p.encode()])]

    def texts(self, texts: list[str]) -> list[bytes]:
        """The packed ids of whole texts, begin and end ids included."""
        return [self.begin + ids + self.end for ids in encoded_words([marked_words(t) for t in texts], self.encode)]


class Decoder:
    """Looks up each id's bytes in a table and joins them."""

    def __init__(self, path: str):
        known = vocabulary(path)
        self.table = [b""] * known.model.get_piece_size()
        for piece, i in known.ids.items():
            self.table[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(known.bytes):
            self.table[i] = bytes([byte])
        #: Ids whose text starts with a space that encoding did not put there.
        self.spaced = (known.bytes[ord(" ")], known.model.unk_id())
        self.table[known.model.unk_id()] = " ⁇ ".encode()
        self.column = pa.array(self.table, pa.binary())

    def texts(self, packed: pa.Array) -> list[str | None]:
        """The texts of packed ids, null for null. The space that encoding puts in front is dropped."""
        found = packed.fill_null(b"")
        ids = np.frombuffer(b"".join(found.to_pylist()), "<u4")
        starts = np.cumsum(np.append(0, pc.binary_length(found).to_numpy() // 4))
        texts = slices(self.column.take(pa.array(ids)), starts)
        return [self.text(text, ids[a:b]) if valid else None
                for text, a, b, valid in zip(texts, starts[:-1], starts[1:], packed.is_valid().to_pylist(), strict=True)]

    def text(self, text: bytes, ids: np.ndarray) -> str:
        if text[:1] == b" " and next(i for i in ids if self.table[i]) not in self.spaced:
            text = text[1:]
        return text.decode("utf-8", "each_byte")


@lru_cache(2)
def encoder(path: str) -> MergeEncoder:
    """One for each worker process, as loading a vocabulary takes a while."""
    return MergeEncoder(path)


@lru_cache(2)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", folder: str | None = None, model: str = MODEL) -> DataFrame:
    """Add the ids of the whole ``text`` as a binary column of little-endian 32-bit numbers.

    ``numpy.frombuffer(ids, "<u4")`` reads them. Begin and end ids are included; a null or
    empty text has only these. A column already named ``ids`` is replaced, others are kept.
    """
    path = tokenizer_file(model, folder)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([x for group in text_groups(texts, 2_000_000) for x in encoder(path).texts(group)], pa.binary())

    return docs.withColumn(ids, packed(F.col(text)))


def decode(encoded: DataFrame, ids: str = "ids", text: str = "decoded", folder: str | None = None, model: str = MODEL) -> DataFrame:
    """Add the text of packed ids. Null ids give a null text; bytes that are not UTF-8 give U+FFFD."""
    path = tokenizer_file(model, folder)

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        # So many rows at a time that their ids take some million bytes.
        part = np.cumsum(pc.binary_length(packed).fill_null(0).to_numpy(), dtype=np.int64) // 4_000_000
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        return pa.array([text for a, b in zip(starts, [*starts[1:], len(packed)], strict=True) for text in decoder(path).texts(packed[a:b])], pa.string())

    return encoded.withColumn(text, texts(F.col(ids)))
