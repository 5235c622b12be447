"""Remove passages that a corpus already holds earlier, word by word.

Windows are compared level by level. Only windows whose half-length windows
repeat are extended to twice that length; the search ends at the wanted length,
as longer repeats consist of repeats of that length, or when none is left.

A window stands for the longer ones around it: of the short windows within a
full one, that with the smallest hash represents it. Equal full windows choose
equal representatives, so none is lost, and few windows need to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm import key_filter
from loadstone.llm.textblock import TextBlock, mix, slices, space_separated, window_hashes

WINDOW = 20
SHORTEST = 10  # levels begin with a length of at least this many words
PACKED = 1 << 18  # windows that a task sorts and sends at a time
LAST = np.iinfo(np.int64).max  # documents without an id come after all others


def sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = least(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return least(values[: len(values) - rest], values[rest:]) if rest else values


def candidates(block: TextBlock, words: np.ndarray, window: int, filters: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Which words begin a full window of one text that has passed all levels so far."""
    owner, count = block.owners(), len(words) - window + 1
    if count <= 0:
        return np.zeros(0, bool)
    alive = owner[window - 1 :] == owner[:count]
    for length, bits in filters:
        alive &= key_filter.contains(bits, mix(sliding(window_hashes(words, length), window - length + 1, np.minimum)))
    return alive


def representatives(words: np.ndarray, alive: np.ndarray, window: int, length: int) -> np.ndarray:
    """Hashes of the short windows that represent full ones, once for each place in the text."""
    if not alive.any():
        return np.zeros(0, np.uint64)
    short, width = window_hashes(words, length), window - length + 1
    lowest = np.where(alive, sliding(short, width, np.minimum), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    chosen = sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == short
    return mix(short[chosen])


def repeated_filter(docs: DataFrame, window: int, length: int, filters: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Bit map of the representatives of ``length`` words that occur twice or more in the corpus.

    Where others share a bit, windows stay candidates for nothing, and the next level drops them.
    """
    spark = docs.sparkSession
    parts = key_filter.partitions(spark)
    shared = spark.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for some in slices(batch, "text"):
                block = TextBlock(some.column("text"), space_separated())
                words = block.word_hashes()
                found.append(representatives(words, candidates(block, words, window, shared.value), window, length))
                size += len(found[-1])
                if size > PACKED:
                    yield key_filter.packed(np.concatenate(found), parts)
                    found, size = [], 0
        if size:
            yield key_filter.packed(np.concatenate(found), parts)

    return key_filter.build(docs.select("text").mapInArrow(count, key_filter.ROWS), 2)


def not_first(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one in an earlier document, or earlier in the same one."""
    order = np.lexsort((starts, docs, keys))
    opens = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] + np.uint64(1)))
    first = np.repeat(order[opens], np.diff(opens, append=len(order)))
    later = np.zeros(len(keys), bool)
    later[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return later


def _place(doc: np.ndarray, places: int) -> np.ndarray:
    return doc % 2147483647 * 48271 % 2147483647 % places


_FIELDS = (("keys", np.uint64), ("docs", np.int64), ("tags", np.uint16), ("starts", np.int32))
_PACKED = "part int, keys binary, docs binary, tags binary, starts binary"


def _pack(part: np.ndarray, columns: list[np.ndarray]) -> dict[str, list]:
    """A row for each part, holding its share of the last columns of ``_FIELDS`` as bytes."""
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[order], prepend=-1))
    shares = [[x.tobytes() for x in np.split(c[order], first[1:])] if len(first) else [] for c in columns]
    names = [name for name, _ in _FIELDS[-len(columns) :]]
    return {"part": part[order][first].astype(np.int32)} | dict(zip(names, shares))


def _unpack(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in _FIELDS]


def later_windows(docs: DataFrame, window: int, filters: list[tuple[int, np.ndarray]]) -> DataFrame:
    """Full windows that occur earlier too, packed by the place of their document.

    A task settles repeats among its own documents and asks only for the first
    of each, so that a passage found everywhere reaches no task as often as it occurs.
    """
    spark = docs.sparkSession
    parts = key_filter.partitions(spark)
    shared = spark.sparkContext.broadcast(filters)

    def send(found: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*found)]
        keys, ids, _, starts = columns
        settled = not_first(keys, ids, starts)
        part = (keys >> np.uint64(33)).astype(np.int64) % parts
        schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name, _ in _FIELDS)])
        yield pa.RecordBatch.from_pydict(_pack(part[~settled], [c[~settled] for c in columns]), schema)
        done = _pack(part[settled], [c[settled] for c in columns[1:]])
        yield pa.RecordBatch.from_pydict(done | {"keys": [None] * len(done["part"])}, schema)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for some in slices(batch, "text"):
                block = TextBlock(some.column("text"), space_separated())
                words = block.word_hashes()
                at = np.flatnonzero(candidates(block, words, window, shared.value))
                if not len(at):
                    continue
                owner = block.owners()[at]
                ids = some.column("id").to_numpy()[owner]
                tags = some.column("tag").to_numpy()[owner].astype(np.uint16)
                found.append([window_hashes(words, window)[at], ids, tags, (at - block.first[owner]).astype(np.int32)])
                size += len(at)
                if size > PACKED:
                    yield from send(found)
                    found, size = [], 0
        if size:
            yield from send(found)

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        asked = group["keys"].notna()
        columns = _unpack(group[asked])
        later = not_first(columns[0], columns[1], columns[3])
        done = _unpack(group[~asked].assign(keys=b""))
        ids, tags, starts = (np.concatenate([a[later], b]) for a, b in zip(columns[1:], done[1:]))
        return pd.DataFrame(_pack(_place(ids, 4 * parts), [ids, tags, starts]))

    answers = _PACKED.replace("keys binary, ", "")
    return docs.mapInArrow(ask, _PACKED).groupBy("part").applyInPandas(settle, answers)


def without_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the words of any ``window``-word passage that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the
    same one. All windows are judged on the texts as given. Returns the id,
    ``kept`` (the remaining words, joined by single spaces), ``n_words`` and
    ``n_removed`` for every row. Null texts have no words; repeated rows keep
    or lose the same words, and none on each other's account. Equal 64-bit
    hashes count as equal windows.
    """
    spark = docs.sparkSession
    known = docs.select(
        F.col(key).alias("own"),
        F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("tag", (F.crc32("text") % 65536).cast("int"))
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    filters: list[tuple[int, np.ndarray]] = []
    for length in lengths[:-1]:
        filters.append((length, repeated_filter(known, window, length, filters)))
        if not filters[-1][1].any():
            break
    places = 4 * key_filter.partitions(spark)
    later = later_windows(known, window, filters)
    home = F.pmod(F.pmod("id", F.lit(2147483647)) * 48271 % 2147483647, F.lit(places)).cast("int")
    both = known.withColumn("part", home).unionByName(later, allowMissingColumns=True)
    arranged = both.repartition(places // 4, "part").sortWithinPartitions(F.col("docs").isNull())

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, ready = [], None
        for batch in batches:
            packed = batch.filter(batch.column("docs").is_valid())
            found += [packed.select(["docs", "tags", "starts"])] if len(packed) else []
            rows = batch.filter(batch.column("docs").is_null())
            if len(rows) and ready is None:
                ready = [np.frombuffer(b"".join(x for f in found for x in f.column(n).to_pylist()), k) for n, k in _FIELDS[1:]]
                order = np.argsort(ready[0], kind="stable")
                ready, found = [r[order] for r in ready], []
            for some in slices(rows, "text"):
                yield cut(some, *ready)

    def cut(rows: pa.RecordBatch, ids: np.ndarray, tags: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        own, kept, sizes, removed = rows.column("id").to_numpy(), [], [], []
        lows, highs = np.searchsorted(ids, own, "left"), np.searchsorted(ids, own, "right")
        for text, tag, low, high in zip(rows.column("text"), rows.column("tag").to_pylist(), lows, highs):
            words = text.as_buffer().to_pybytes().split()
            sizes.append(len(words))
            opens = starts[low:high][tags[low:high] == tag]
            if len(opens):
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, opens, 1)
                np.add.at(change, opens + window, -1)
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            kept.append(b" ".join(words).decode())
            removed.append(sizes[-1] - len(words))
        return pa.RecordBatch.from_arrays(
            [rows.column("own"), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            ["own", "kept", "n_words", "n_removed"],
        )

    kind = known.schema["own"].dataType.simpleString()
    return arranged.mapInArrow(remove, f"own {kind}, kept string, n_words long, n_removed long").withColumnRenamed("own", key)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many words lie in passages of 20 words seen earlier, and a digest of the others."""
    cleaned = without_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
