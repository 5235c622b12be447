"""Phrases that languages use as a unit, mined level by level from all texts.

Every block of text is stored once as a relation of its word occurrences, in
order of their places. A level joins occurrences at adjacent places of a piece,
counts the groups of equal phrases, and lets only frequent groups into the next
level: a phrase is frequent only if both its beginning and its end are.

Blocks count their own phrases first, so between tasks go distinct phrases and
not occurrences, and a phrase that stands everywhere is one row for each block.
Words and phrases are compared as such, not by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.llm.components import stored
from loadstone.llm.textblock import TextBlock, slices

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LEAST = 10  # occurrences of a phrase
SHARE = 50  # percent of a phrase's occurrences within one longer phrase that make it a mere part of that
TOP = 2000  # phrases of each language
SLICE_BYTES = 1 << 21
BLOCK_WORDS = 1 << 23
#: A group within a block is numbered ``block << GROUP_BITS | group``.
GROUP_BITS, BLOCK_BITS = 28, 15
BLOCKS = "block long, lang string, n_words long, places binary, words array<string>, counts array<long>"


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts in order, A to Z in lower case, and which of them end a piece."""
    word_bytes = np.ones(256, bool)
    word_bytes[list(b" \t" + PIECE_ENDS)] = False
    block = TextBlock(texts, word_bytes)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    offsets = np.concatenate([[0], np.cumsum(block.ends - block.starts)])
    letters = lower[block.data[block.inside]]
    words = pa.LargeStringArray.from_buffers(len(block.starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    piece = np.searchsorted(np.flatnonzero(np.isin(block.data, list(PIECE_ENDS))), block.starts)
    return words.dictionary_encode(), np.diff(piece, append=-1) != 0


def _pack(places: np.ndarray) -> bytes:
    """Numbers by byte planes; the upper ones are nearly empty and compress to little."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``lang`` and ``text`` rows: words by number, common ones first, 0 behind each piece."""
    held: dict[str, list[tuple[pa.DictionaryArray, np.ndarray]]] = {}
    size, block = 0, TaskContext.get().partitionId() << BLOCK_BITS

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal block
        for lang, parts in held.items():
            coded = pa.chunked_array([words for words, _ in parts]).unify_dictionaries()
            number = np.concatenate([c.indices.to_numpy() for c in coded.chunks])
            count = np.bincount(number, minlength=len(coded.chunk(0).dictionary))
            order = np.argsort(-count, kind="stable")
            rank = np.zeros(len(order), np.int64)
            rank[order] = np.arange(1, len(order) + 1)
            last = np.concatenate([ends for _, ends in parts])
            places = np.zeros(len(number) + last.sum(), np.int64)
            places[np.arange(len(number)) + np.cumsum(last) - last] = rank[number]
            words = coded.chunk(0).dictionary.take(pa.array(order)).to_pylist()
            row = {"block": block, "lang": lang, "n_words": len(number), "places": _pack(places), "words": words, "counts": count[order].tolist()}
            block += 1
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("places", pa.binary()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pa.array(langs.indices.to_numpy() == number))
            for part in slices(rows, "text", SLICE_BYTES):
                words, last = _words(part.column("text"))
                if len(words):
                    held.setdefault(lang, []).append((words, last))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield from flush()
                    held, size = {}, 0
    yield from flush()


def _adjacent(places: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join the groups at each place with those at the next: places, and each one's pair; all pairs, and how often.

    ``alive`` tells which groups may be extended; group 0 is none. A pair is
    two group numbers in one.
    """
    ok = alive[places]
    at = np.flatnonzero(ok[:-1] & ok[1:])
    pairs, which, count = np.unique(places[at] * len(alive) + places[at + 1], return_inverse=True, return_counts=True)
    return at, which, pairs, count


def _extended(blocks: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """Phrases of ``length`` words in every block whose beginning and end are ``frequent``.

    ``frequent`` holds ``at`` (block and group), ``id`` and ``length`` of the
    frequent groups in each block. Returns ``first`` and ``second`` (the ids of
    beginning and end), ``at`` and ``n``.
    """

    def extend(block: pa.Table, groups: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 4
        if block.num_rows and groups.num_rows:
            places, number = _unpack(block.column("places")[0].as_py()), block.column("block")[0].as_py()
            at, ids, lengths = (groups.column(c).to_numpy() for c in ("at", "id", "length"))
            for level in range(1, length):
                own = lengths == level
                group = at[own] & ((1 << GROUP_BITS) - 1)
                known = np.full(max(places.max(), group.max(initial=0)) + 1, -1, np.int64)
                known[group] = ids[own]
                where, which, pairs, count = _adjacent(places, known >= 0)
                # The next relation holds, at the place where a phrase begins, its group; the first group is 1.
                places = np.zeros(len(places), np.int64)
                places[where] = which + 1
            numbers = (number << GROUP_BITS) + np.arange(1, len(pairs) + 1)
            columns = [known[pairs // len(known)], known[pairs % len(known)], numbers, count]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["first", "second", "at", "n"])

    lists = frequent.select(F.shiftright("at", GROUP_BITS).alias("block"), "at", "id", "length")
    pair = blocks.select("block", "places").groupBy("block").cogroup(lists.groupBy("block"))
    return pair.applyInArrow(extend, "first long, second long, at long, n long")


def _frequent(groups: DataFrame, keys: list[str], length: int) -> DataFrame:
    """Groups whose ``n`` adds up to ``LEAST`` over all blocks: ``at``, ``id``, ``length``, ``total``, and keys.

    The id of a phrase is the smallest number it has in any block. Only that
    row carries the keys. One phrase has at most one row for each block.
    """
    same = Window.partitionBy(*keys)
    counted = groups.select(*keys, "at", F.sum("n").over(same).alias("total"), F.min("at").over(same).alias("id"))
    own = [F.when(F.col("at") == F.col("id"), F.col(k)).alias(k) for k in keys]
    return counted.where(F.col("total") >= LEAST).select("at", "id", F.lit(length).alias("length"), "total", *own)


def _score(left: str, right: str) -> Column:
    """A million times the squared count of the phrase by the product of its parts' counts, rounded down."""
    wide = lambda c: f"cast({c} as decimal(15, 0))"
    return F.expr(f"({wide('a')} * {wide('a')} * 1000000bd) div ({wide(left)} * {wide(right)})")


def mine(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of two and three words in each language, with their counts and score.

    Pieces end at ``.,;:!?`` and line ends, words at spaces and tabs; A to Z
    count in lower case. A null language is ``und``; null texts hold nothing.
    Returns ``lang``, ``phrase``, ``a`` (occurrences, ``LEAST`` or more), ``l``
    and ``r`` (those of the two parts at the weakest cut, the first one of
    equals), ``n`` (words of the language) and ``score``. Phrases that mostly
    occur within one longer phrase are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    blocks = stored(texts.mapInArrow(_occurrences, BLOCKS), "phrase-blocks")
    counted = blocks.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")))
    number = (F.shiftleft("block", GROUP_BITS) + F.col("pos") + 1).alias("at")
    words = stored(_frequent(counted.select("lang", F.col("col.words").alias("word"), number, F.col("col.counts").alias("n")), ["lang", "word"], 1), "phrase-words")
    pairs = stored(_frequent(_extended(blocks, words, 2), ["first", "second"], 2), "phrase-pairs")
    both = words.select("at", "id", "length").unionByName(pairs.select("at", "id", "length"))
    triples = _extended(blocks, both, 3).groupBy("first", "second").agg(F.sum("n").alias("a")).where(F.col("a") >= LEAST)
    triples = stored(triples, "phrase-triples")

    word = lambda name: words.where("at = id").select(F.col("id").alias(name), F.struct("lang", "word", "total").alias(f"{name}_word"))
    known = pairs.where("at = id").select("id", F.col("total").alias("a"), "first", "second").join(word("first"), "first").join(word("second"), "second")
    known = stored(known.select("id", "a", "first_word", "second_word"), "phrase-known")
    longest = triples.select(F.explode(F.array("first", "second")).alias("id"), F.col("a").alias("longer")).groupBy("id").agg(F.max("longer").alias("longer"))
    short = known.join(longest, "id", "left").where(F.coalesce(100 * F.col("longer") < SHARE * F.col("a"), F.lit(True)))
    short = short.select("first_word.lang", F.concat_ws(" ", "first_word.word", "second_word.word").alias("phrase"), "a", F.col("first_word.total").alias("l"), F.col("second_word.total").alias("r"))
    begin, end = (known.select(F.col("id").alias(side), F.struct(F.col("a").alias("total"), "first_word", "second_word").alias(f"{side}_pair")) for side in ("first", "second"))
    long = triples.join(begin, "first").join(end, "second").select(
        F.col("first_pair.first_word.lang").alias("lang"),
        F.concat_ws(" ", "first_pair.first_word.word", "second_pair.first_word.word", "second_pair.second_word.word").alias("phrase"), "a",
        F.col("first_pair.first_word.total").alias("l1"), F.col("second_pair.total").alias("r1"),
        F.col("first_pair.total").alias("l2"), F.col("second_pair.second_word.total").alias("r2"),
    ).withColumns({"s1": _score("l1", "r1"), "s2": _score("l2", "r2")})
    cut = lambda name: F.when(F.col("s1") <= F.col("s2"), F.col(f"{name}1")).otherwise(F.col(f"{name}2")).alias(name)
    scored = long.select("lang", "phrase", "a", cut("l"), cut("r")).unionByName(short).withColumn("score", _score("l", "r"))
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return scored.join(sizes, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in all documents, ranked from 1."""
    found = mine(spark.read.parquet(f"{root}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
