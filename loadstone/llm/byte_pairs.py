"""Byte-pair encoding of texts to token ids, and decoding back to text.

A segment tree over the ranks of neighbouring symbols finds each merge: its
root is the leftmost pair of the lowest rank, and a merge changes three leaves
and the nodes above them. Long unbroken strings thus take n log n steps. New
pieces are merged together, a row of numpy arrays for each.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm import tokenizer_file

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 600_000  # pieces whose ids a process keeps at a time, about 100 MB
TOGETHER = 1 << 16  # symbols merged at a time
NO_PAIR = np.iinfo(np.int64).max


class PairTable:
    """Ranks of symbol pairs and the symbols that they become, for whole arrays of pairs."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = sorted((a << 32 | b, rank) for (a, b), (rank, _) in merges.items())
        self.pairs, self.ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.merged = np.array([merged for _, merged in sorted(merges.values())], np.int64)

    def keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        """Sort keys of pairs: by rank, then by place; ``NO_PAIR`` where no merge exists."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        known = (left >= 0) & (right >= 0) & (self.pairs[at] == wanted)
        return np.where(known, self.ranks[at] * leaves + place, NO_PAIR)


def merge_rows(symbols: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge each row of symbols until no neighbours can be merged; -1 fills rows and marks merged places."""
    count, size = symbols.shape
    leaves = 1 << max(1, (size - 1).bit_length())
    # One more column: a place before the first and after the last symbol, which holds none.
    symbols = np.concatenate([symbols, np.full((count, leaves - size + 1), -1)], axis=1)
    tree = np.full((count, 2 * leaves), NO_PAIR)
    tree[:, leaves:] = table.keys(symbols[:, :-1], symbols[:, 1:], np.arange(leaves), leaves)
    width = leaves
    while width > 1:
        tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
        width //= 2
    after = np.tile(np.minimum(np.arange(1, leaves + 2), leaves), (count, 1))
    before = np.tile(np.append(leaves, np.arange(leaves)), (count, 1))
    row = np.flatnonzero(tree[:, 1] < NO_PAIR)
    while len(row):
        rank, i = np.divmod(tree[row, 1], leaves)
        j = after[row, i]
        h, k = before[row, i], after[row, j]
        symbols[row, i], symbols[row, j] = table.merged[rank], -1
        after[row, i] = k
        before[row, k] = i
        tree[row, leaves + j] = NO_PAIR
        tree[row, leaves + i] = table.keys(symbols[row, i], symbols[row, k], i, leaves)
        ahead = h < leaves
        tree[row[ahead], leaves + h[ahead]] = table.keys(symbols[row, h], symbols[row, i], h, leaves)[ahead]
        changed, node = np.concatenate([row, row, row[ahead]]), leaves + np.concatenate([i, j, h[ahead]])
        while node[0] > 1:
            node = node >> 1
            tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
        row = row[tree[row, 1] < NO_PAIR]
    return symbols


class Encoder:
    """Turns texts into ids; remembers the ids of pieces it has seen."""

    def __init__(self, content: str):
        self.vocabulary = tokenizer_file.parse(content)
        self.table = PairTable(self.vocabulary.merges)
        self.inner = np.array(self.vocabulary.inner)
        self.pieces = tokenizer_file.pattern(PIECES)
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of different pieces, as 32-bit numbers."""
        found, coded = {}, sorted((p.encode() for p in pieces), key=len)
        while coded:
            # Pieces of like length fill a table with few empty places.
            some = coded[-max(1, TOGETHER // len(coded[-1])) :]
            del coded[-len(some) :]
            sizes = np.array([len(p) for p in some])
            symbols = np.full((len(some), sizes[-1]), -1)
            symbols[np.arange(sizes[-1]) < sizes[:, None]] = self.inner[np.frombuffer(b"".join(some), np.uint8)]
            merged = merge_rows(symbols, self.table)
            left = merged >= 0
            ids, ends = merged[left].astype(np.int32).tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
            found.update((p.decode(), ids[a:b]) for p, a, b in zip(some, [0, *ends], ends))
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [[self.pieces.findall(p) if i % 2 == 0 else p for i, p in enumerate(self.vocabulary.parts(t or ""))] for t in texts]
        pieces = set().union(*(p for parts in split for p in parts[0::2]))
        if len(self.known) + len(pieces) > REMEMBERED:
            self.known.clear()
        self.known.update(self.encode_pieces(list(pieces.difference(self.known))))
        special = {name: np.int32(i).tobytes() for name, i in self.vocabulary.specials.items()}
        ids = (b"".join(special[p] if i % 2 else b"".join(map(self.known.__getitem__, p)) for i, p in enumerate(parts)) for parts in split)
        return [np.frombuffer(i, np.int32) for i in ids]


_encoders: dict[str, Encoder] = {}


def _encoder(content: str) -> Encoder:
    """One encoder for a vocabulary in each process."""
    if content not in _encoders:
        _encoders.clear()
        _encoders[content] = Encoder(content)
    return _encoders[content]


def encode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Token ids of each text under the vocabulary file; an empty array for null and empty texts.

    A special string within a text becomes its own id; none are added.
    """
    content = spark.sparkContext.broadcast(tokenizer_file.read(vocabulary))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder, parts = _encoder(content.value), [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), 250):
            ids = encoder.encode(texts.slice(start, 250).to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
        return pa.concat_arrays(parts)

    return encoded(text)


def decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """Text of each array of ids, special strings included; null for null.

    Bytes that are no valid UTF-8 become replacement characters, and unknown
    ids stand for nothing.
    """
    content = spark.sparkContext.broadcast(tokenizer_file.read(vocabulary))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        spelled = tokenizer_file.parse(content.value).spelled
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        known = range(len(table))
        out = []
        for one in ids:
            values = one.values.to_numpy(zero_copy_only=False).tolist() if one.is_valid else None
            if values and not (min(values) >= 0 and max(values) < len(table)):
                values = [v for v in values if v in known]
            out.append(None if values is None else b"".join(map(table.__getitem__, values)).decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return decoded(ids)


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of its ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = docs.select("doc_id", encode(spark, F.col("text"), vocabulary).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
