"""64-bit hashes of all words of a batch of texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Any odd multiplier has an inverse modulo 2**64; this one is the golden ratio's fraction.
BASE = 0x9E3779B97F4A7C15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Every ASCII character that is not a letter or digit ends a word.
IN_WORD = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
#: Upper and lower case of A to Z count alike.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)[LOWER]


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(BASE, -1, 2**64))
    ones = np.ones(size, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = np.uint64(BASE), inverse
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """The words of some texts: hash, position of first byte, text number, and hash of the start."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, stem: int = 0):
        # One size for all usual blocks, so that the powers are rarely worked out again.
        size = 1 << max(19, len(data).bit_length())
        up, down = powers(size)
        inside = np.frombuffer(data.tobytes().translate(IN_WORD), bool)
        before = np.empty(len(data), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        firsts = offsets[:-1][offsets[:-1] < len(data)]
        before[firsts] = False  # a word never runs on into the next text
        self.starts = np.flatnonzero(inside & ~before)
        after = np.ones(len(data), bool)
        after[:-1] = ~inside[1:]
        after[firsts[firsts > 0] - 1] = True
        ends = np.flatnonzero(inside & after) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        values = BYTE_VALUES[data]
        values *= up[:len(data)]
        np.cumsum(values, out=sums[1:])
        shift = down[self.starts]
        self.hashes = (sums[ends] - sums[self.starts]) * shift
        if stem:
            self.stems = (sums[np.minimum(ends, self.starts + stem)] - sums[self.starts]) * shift
        self.texts = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(self.starts, offsets)))


def text_blocks(texts: pa.Array, size: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and offsets of whole texts, in blocks of about ``size`` bytes; null is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        end = min(end, len(texts))
        yield data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end
