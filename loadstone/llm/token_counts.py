"""Token counts of texts under a byte-pair vocabulary that marks word ends.

Counts need no token ids, only the number of symbols that are left when no
pair can be merged. The pieces of many texts are therefore merged together:
their symbols lie one after another in a single numpy array, and each step
applies the lowest-ranked pair of every piece at once.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm import tokenizer_file

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTEXT = 2048
REMEMBERED = 400_000  # words whose counts a process keeps at a time, about 50 MB
NO_RANK = np.iinfo(np.int64).max


class SymbolCounter:
    """Counts the symbols that words are left with; remembers words it has seen."""

    def __init__(self, content: str):
        self.vocabulary = tokenizer_file.parse(content)
        pairs = sorted((a << 32 | b, rank, merged) for (a, b), (rank, merged) in self.vocabulary.merges.items())
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.inner, self.final = np.array(self.vocabulary.inner), np.array(self.vocabulary.final)
        self.pieces = tokenizer_file.pattern(PIECES)
        self.words = re.compile(f"[^{tokenizer_file.SPACE}]+")
        self.known: dict[str, int] = {}

    def split(self, word: str) -> tuple[list[bytes], int]:
        """Pieces of a word, and how many special strings it holds."""
        parts = self.vocabulary.parts(word) if "<" in word else [word]
        found = []
        for part in parts[0::2]:
            # A capital sigma becomes the plain small one wherever it stands.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += [p.encode() for p in self.pieces.findall(part)]
        return found, len(parts) // 2

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols of each piece once no pair of it can be merged."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        left = sizes.copy()
        codes = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[codes]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[codes[last]]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        while len(symbols) > 1:
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            within = (self.pairs[at] == keys) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(within, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            length = np.diff(first, append=len(piece))
            lowest = np.repeat(np.minimum.reduceat(rank, first), length)
            here = (rank == lowest) & (rank < NO_RANK)
            # In a run such as "aaa" pairs overlap: every second one counts, from the left.
            run = np.flatnonzero(here)
            opens = np.diff(run, prepend=-2) != 1
            since = run - np.repeat(run[opens], np.diff(np.flatnonzero(opens), append=len(run)))
            run = run[since % 2 == 0]
            if not len(run):
                break
            symbols[run] = self.merged[at[run]]
            left -= np.bincount(piece[run], minlength=len(left))
            keep = lowest < NO_RANK  # finished pieces leave the arrays
            keep[run + 1] = False
            symbols, piece = symbols[keep], piece[keep]
        return left

    def learn(self, words: list[str]) -> None:
        """Count the symbols of new words together."""
        for start in range(0, len(words), 50_000):
            some = words[start : start + 50_000]
            pieces, owner, counts = [], [], np.zeros(len(some), np.int64)
            for i, word in enumerate(some):
                found, counts[i] = self.split(word)
                pieces += found
                owner += [i] * len(found)
            if pieces:
                counts += np.bincount(owner, self.merge(pieces), len(some)).astype(np.int64)
            self.known.update(zip(some, counts.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        found = [self.words.findall(t) if t else [] for t in texts]
        new = set().union(*found).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*found)
        self.learn(list(new))
        return [sum(map(self.known.__getitem__, words)) for words in found]


_counters: dict[str, SymbolCounter] = {}


def _counter(content: str) -> SymbolCounter:
    """One counter for a vocabulary in each process."""
    if content not in _counters:
        _counters.clear()
        _counters[content] = SymbolCounter(content)
    return _counters[content]


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of each text under the vocabulary file ``vocabulary``; 0 for null and empty texts.

    Special strings within a text count as one token each; none are added.
    """
    content = spark.sparkContext.broadcast(tokenizer_file.read(vocabulary))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter, out = _counter(content.value), []
        for start in range(0, len(texts), 500):
            out += counter.count(texts.slice(start, 500).to_pylist())
        return pa.array(out, pa.int64())

    return counted(text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document its bytes, its tokens, and whether it exceeds a context of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
