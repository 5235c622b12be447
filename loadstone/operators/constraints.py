"""Key and reference checks that a database would enforce with constraints.

Plain Parquet tables have no primary or foreign keys, so the jobs check them
explicitly before writing. All checks are joins or aggregations on the key,
with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_parent(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-null reference ``child_col`` has no parent row.

    The parent keys are deduplicated before a left join, so child rows are
    never multiplied; a null reference is not an orphan.
    """
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    joined = child.join(keys.withColumn("_parent_hit", F.lit(True)), child[child_col] == keys["_parent_key"], "left")
    return joined.withColumn(flag, F.col(child_col).isNotNull() & F.col("_parent_hit").isNull()).drop(
        "_parent_key", "_parent_hit"
    )


def orphan_rows(child: DataFrame, refs: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """One row per child row and missing parent, with ``reason``.

    ``refs`` lists ``(child_col, parent, parent_col, reason)``. A child row that
    misses two parents appears twice; repeated child rows stay repeated.
    """
    parts = []
    for child_col, parent, parent_col, reason in refs:
        keys = parent.select(F.col(parent_col).alias(child_col))
        parts.append(
            child.where(F.col(child_col).isNotNull())
            .join(keys, child_col, "left_anti")
            .withColumn("reason", F.lit(reason))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(rows: DataFrame, keys: list[str], null_col: str, group_extra: list[str] | None = None) -> DataFrame:
    """Keys held by two or more rows, and rows with a null key part.

    Returns ``keys + [reason, n_records]``: ``null_<null_col>`` rows count the
    records with a null ``null_col`` per remaining key parts, ``repeated`` a
    key held by two or more records.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
    reason = F.when(F.col(null_col).isNull(), F.lit(f"null_{null_col}")).when(
        F.col("n_records") >= 2, F.lit("repeated")
    )
    return counted.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*keys, "reason", "n_records")
