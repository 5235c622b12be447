"""A bit map of 64-bit keys, counted over a whole corpus, of a size that never grows.

Tasks pack their keys into one row for each part of the key range. A part's
keys are counted together and yield a segment of the map. Keys that share a
bit are taken for each other, and of each key only leading bits are sent, so a
filter may let too much through, but drops nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.textblock import mix

BITS = 27  # 16 MB
ROWS = "part int, keys binary"


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _segment(parts: int) -> int:
    return -(-(1 << BITS) // parts // 8) * 8


def _place(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITS)).astype(np.int64)


def _short(keys: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Keys as 32 bits: their place within the part, then as many further bits as fit."""
    more = 32 - (_segment(parts) - 1).bit_length()
    return ((keys >> np.uint64(64 - BITS - more)) - (part * _segment(parts) << more).astype(np.uint64)).astype(np.uint32)


def packed(keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of ``ROWS`` for a task's keys; each key is sent twice at most."""
    keys = np.sort(keys)
    keys = keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]
    part = _place(keys) // _segment(parts)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    shares = [k.tobytes() for k in np.split(_short(keys, part, parts), first[1:])] if len(first) else []
    return pa.RecordBatch.from_pydict({"part": pa.array(part[first], pa.int32()), "keys": pa.array(shares, pa.binary())})


def build(rows: DataFrame, least: int) -> np.ndarray:
    """The map of all keys that were sent at least ``least`` times, which is 1 or 2."""
    parts = partitions(rows.sparkSession)
    segment = _segment(parts)

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        keys, part = np.sort(np.frombuffer(b"".join(group["keys"]), np.uint32)), int(group["part"].iloc[0])
        if least > 1:
            keys = keys[1:][keys[1:] == keys[:-1]]
        place, bits = (keys >> np.uint32(32 - (segment - 1).bit_length())).astype(np.int64), np.zeros(segment // 8, np.uint8)
        np.bitwise_or.at(bits, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
        return pd.DataFrame({"part": [part], "bits": [bits.tobytes() if len(keys) else b""]})

    bits = bytearray(parts * segment // 8)
    marked = rows.groupBy("part").applyInPandas(mark, "part int, bits binary").where(F.length("bits") > 0)
    for row in marked.toLocalIterator():
        bits[row.part * segment // 8 : (row.part + 1) * segment // 8] = row.bits
    return np.frombuffer(bytes(bits), np.uint8)


def of_column(df: DataFrame, column: str) -> np.ndarray:
    """The map of all values of a whole-number column."""
    parts = partitions(df.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield packed(mix(np.unique(batch.column(0).to_numpy()).view(np.uint64)), parts)

    return build(df.select(column).mapInArrow(send, ROWS), 1)


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the map holds."""
    place = _place(keys)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
