"""Word positions and word hashes of many texts at once, as numpy arrays.

A text block joins the UTF-8 bytes of a batch of texts, each closed by a
newline, so that one pass over one byte array serves every text. Hashes are
polynomials over the bytes, taken from running sums; equal words have equal
hashes wherever they stand, in any task on any machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 17  # working arrays then stay in the processor's cache

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection for each seed)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def space_separated() -> np.ndarray:
    """Which bytes belong to words when words are runs of anything but ASCII white space."""
    table = np.ones(256, bool)
    table[list(SPACE_BYTES)] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Which bytes belong to words of ASCII letters, digits and any non-ASCII characters."""
    table = np.zeros(256, bool)
    for lo, hi in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        table[lo:hi] = True
    return table


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool, seed: int) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[0x41:0x5B] += np.uint64(32)
    return mix(codes, seed + 17)


@lru_cache(maxsize=1)
def _workspace(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, and two arrays to work in; for one thread."""
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down), np.zeros(size, np.uint64), np.zeros(size + 1, np.uint64)


class TextBlock:
    """The bytes of some texts with the places of their words.

    ``starts`` and ``ends`` are byte positions of the words of all texts in
    order; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``, its
    bytes ``bounds[i]`` to ``bounds[i + 1]``, closing newline included.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = False):
        wide = pa.large_string()
        texts = pc.fill_null(texts.cast(wide), "")
        closed = pc.binary_join_element_wise(texts, pa.scalar("\n", wide), pa.scalar("", wide))
        if isinstance(closed, pa.ChunkedArray):
            closed = closed.combine_chunks()
        _, offsets, data = closed.buffers()
        self.bounds = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
        lo, hi = int(self.bounds[0]), int(self.bounds[-1])
        self.data = np.frombuffer(data, np.uint8)[lo:hi] if data is not None and hi > lo else np.zeros(0, np.uint8)
        self.bounds = self.bounds - lo
        self.fold_case = fold_case
        self.inside = word_bytes[self.data]
        edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """64-bit hash of the bytes of each span."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        size = len(self.data)
        up, down, values, sums = _workspace(max(BLOCK_BYTES * 2, 1 << size.bit_length()))
        values, sums = values[:size], sums[: size + 1]
        np.take(_byte_values(self.fold_case, seed), self.data, out=values, mode="clip")
        np.multiply(values, up[:size], out=values)
        np.cumsum(values, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64), seed)

    def word_hashes(self, seed: int = 0) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends, seed)

    def owners(self, first: np.ndarray | None = None) -> np.ndarray:
        """For each word (or each item counted by ``first``) the text that holds it."""
        first = self.first if first is None else first
        return np.repeat(np.arange(len(self)), np.diff(first))


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each sequence of word hashes; sequences follow one another and none is empty."""
    if not len(starts):
        return words[:0]
    words = words[: ends[-1]]
    up, down, _, _ = _workspace(max(BLOCK_BYTES * 2, 1 << len(words).bit_length()))
    sums = np.add.reduceat(words * up[: len(words)], np.stack([starts, ends], axis=1).ravel()[:-1])[::2]
    return mix(sums * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` word hashes, whatever text they belong to."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + count]
    return mix(out, seed)


def slices(batch: pa.RecordBatch, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end
