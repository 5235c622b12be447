"""Dense, repeatable surrogate keys without a single-partition sort.

A global ``row_number()`` over the whole input runs in one task. Instead the
rows are range-partitioned and sorted on the ordering columns, checkpointed so
that the partition contents are fixed, and numbered within each partition.
Each partition's offset is the number of rows in the partitions before it; the
offsets table has one row per partition, so its size is bounded by the number
of partitions and it is safe to broadcast.

The keys depend only on the data and the ordering: for rows that are distinct
on the ordering columns, the key of a row is ``base + its rank``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def dense_rank_keys(df: DataFrame, order_by: list[str | Column], base: int, key: str) -> DataFrame:
    """Add column ``key`` = ``base`` + 1-based rank of each row by ``order_by``.

    Ties on ``order_by`` get consecutive keys in an unspecified order, so pass
    columns that are unique when repeatable keys are needed.
    """
    return dense_rank_keys_counted(df, order_by, base, key)[0]


def dense_rank_keys_counted(df: DataFrame, order_by: list[str | Column], base: int,
                            key: str) -> tuple[DataFrame, int]:
    """As :func:`dense_rank_keys`, also returning how many keys were assigned."""
    return number_ranged(range_sorted(df, order_by), base, key)


def range_sorted(df: DataFrame, order_by: list[str | Column]) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order_by``, checkpointed so the partitions stay fixed."""
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)


def number_ranged(fixed: DataFrame, base: int, key: str) -> tuple[DataFrame, int]:
    """Number the rows of a :func:`range_sorted` frame (or a filter of one) from ``base + 1`` in order.

    A filter keeps the partitions and their order, so it may be applied to
    the checkpointed frame before numbering.
    """
    spark = fixed.sparkSession
    mid = F.monotonically_increasing_id()
    tagged = fixed.withColumn("_ls_mid", mid).select(
        "*",
        F.shiftright(F.col("_ls_mid"), _ROW_BITS).alias("_ls_part"),
        F.col("_ls_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_ls_row"),
    )
    counts = sorted((r["_ls_part"], r["n"]) for r in tagged.groupBy("_ls_part").agg(F.count(F.lit(1)).alias("n")).collect())
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "_ls_part long, _ls_offset long"
    )
    keyed = (
        tagged.join(F.broadcast(offsets), "_ls_part")
        .withColumn(key, F.lit(base) + F.col("_ls_offset") + F.col("_ls_row") + F.lit(1))
        .drop("_ls_mid", "_ls_part", "_ls_row", "_ls_offset")
    )
    return keyed, sum(n for _, n in counts)
