"""Relational helpers that the warehouse SQL expresses implicitly.

``INSERT INTO t SELECT ...`` binds columns by position, not by name; ``conform``
makes that binding explicit and fails on a different column count. Whole-row
set difference (``EXCEPT``) is ``DataFrame.subtract``, which removes
duplicates and treats nulls as equal; ``exceptAll`` would keep repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns by position to ``schema``: rename and cast each one.

    Raises ``ValueError`` when the column counts differ, as an INSERT would.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} source columns for {len(schema.fields)} target columns")
    return df.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def set_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` equal to no row of ``right``; null equals null."""
    return left.subtract(right)


def one_sided_rows(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str, side: str = "side") -> DataFrame:
    """Distinct rows found on one side only, in both directions, tagged by side."""
    return (
        left.subtract(right).select(F.lit(left_tag).alias(side), "*")
        .unionByName(right.subtract(left).select(F.lit(right_tag).alias(side), "*"))
    )


def not_in(df: DataFrame, col: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is NOT IN the single column of ``values``, with SQL's null rules.

    A null ``col`` is never kept, and one null among ``values`` keeps nothing.
    Spark would plan ``NOT IN`` as a null-aware anti join that broadcasts all
    of ``values``; here one cheap check looks for a null, and the rest is an
    ordinary shuffled anti join, so ``values`` may be as large as the data.
    """
    other = values.columns[0]
    if values.where(F.col(other).isNull()).take(1):
        return df.where(F.lit(False))
    return df.where(F.col(col).isNotNull()).join(
        values.select(F.col(other).alias(col)).where(F.col(col).isNotNull()), col, "left_anti"
    )

