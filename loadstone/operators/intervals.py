"""Queue moves by time interval: filters, deletes, interval assignment and the
catch-up replay of every scheduled run.

A queue holds precomputed, time-stamped rows. A scheduled run for the interval
``[s, e]`` (both ends included) copies the rows whose time lies in it to the
target table and then removes them from the queue. A run sees only rows that
were queued by the time it runs, and it fails as a whole, moving nothing, if
one of its rows references a missing parent row.

Replaying every run of a span in order is computed in one pass instead of one
job per run. Runs only interact through a row on the edge between two
intervals: it belongs to both, the earlier run takes it, and the later run
gets it only if the earlier one failed or the row was queued too late for it.
Let ``X_k`` be "an orphan that run k can take and no earlier run could" and
``C_k`` "an orphan edge row that run k-1 could already take". In general
``fail(k) = X_k or (fail(k-1) and C_k)``; but an orphan edge row that run k-1
could take makes run k-1 fail, so ``C_k`` implies ``fail(k-1)`` and
``fail(k) = X_k or C_k``: every run's outcome follows from one aggregation
over the orphan rows. The run table has one row per interval of the span, so
its size is bounded by the span, not by the data, and it is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.time import IntervalGrid, ts_lit
from loadstone.operators.constraints import missing_parent
from loadstone.session import checkpoint_root


def in_interval(ts: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """``start <= ts <= end``; false for a null time or when a bound is missing."""
    if start is None or end is None:
        return F.lit(False)
    return F.coalesce(ts.between(ts_lit(start), ts_lit(end)), F.lit(False))


def select_interval(df: DataFrame, ts: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows whose time lies in the closed range (none if a bound is missing).

    The condition is two plain comparisons, so it reaches the Parquet scan.
    """
    if start is None or end is None:
        return df.where(F.lit(False))
    return df.where((F.col(ts) >= ts_lit(start)) & (F.col(ts) <= ts_lit(end)))


def without_interval(df: DataFrame, ts: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows outside the closed range; rows with a null time stay, and a missing bound removes nothing."""
    if start is None or end is None:
        return df
    col = F.col(ts)
    return df.where(col.isNull() | (col < ts_lit(start)) | (col > ts_lit(end)))


def assign_interval(df: DataFrame, ts: str, grid: IntervalGrid, start_col: str = "interval_start",
                    end_col: str = "interval_end") -> DataFrame:
    """Tag each row with its right-closed run interval (null outside the span)."""
    idx = grid.index(F.col(ts))
    return df.withColumn(start_col, grid.start_of(idx)).withColumn(end_col, grid.end_of(idx))


def late_rows(df: DataFrame, ts: str, queued: str, grid: IntervalGrid) -> DataFrame:
    """Rows queued after the end of their interval, which its on-time run left behind."""
    idx = grid.index(F.col(ts))
    end_us = grid.end_us_of(idx)
    late_by = F.unix_micros(F.col(queued)) - end_us
    return (
        df.withColumn("interval_end", grid.end_of(idx))
        .withColumn("late_by_us", late_by)
        .where(idx.isNotNull() & (late_by > 0))
    )


def interval_spine(spark: SparkSession, grid: IntervalGrid) -> DataFrame:
    """Every interval of the span, empty ones included: ``run``, start and end."""
    runs = spark.range(grid.count).withColumnRenamed("id", "run")
    return runs.select("run", grid.start_of(F.col("run")).alias("interval_start"), grid.end_of(F.col("run")).alias("interval_end"))


def flag_orphans(queue: DataFrame, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add ``_orphan``: some non-null reference of the row has no parent row."""
    flags = []
    out = queue
    for i, (col, parent, parent_col) in enumerate(parents):
        out = missing_parent(out, col, parent, parent_col, f"_missing_{i}")
        flags.append(F.col(f"_missing_{i}"))
    orphan = flags[0]
    for f in flags[1:]:
        orphan = orphan | f
    return out.withColumn("_orphan", orphan).drop(*[f"_missing_{i}" for i in range(len(parents))])


def replay_runs(queue: DataFrame, ts: str, queued: str, grid: IntervalGrid,
                parents: list[tuple[str, DataFrame, str]]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay every run of ``grid`` in order, each at the end of its interval.

    Returns ``(rows, runs, orphans)``. ``rows`` is the queue with ``_run`` (the
    run that moved the row, or null) and ``_first`` (its right-closed
    interval); ``runs`` has one row per interval: ``run``, bounds, ``failed``;
    ``orphans`` are the queue rows with a missing parent, with ``_first``.
    Only the orphan search joins the queue to its parent tables; the run
    outcomes follow from the orphans alone, so the pass that tags every row is
    a scan joined to the broadcast run table.
    """
    spark = queue.sparkSession
    checkpoint_root(spark)
    idx = grid.index(F.col(ts))
    q_us = F.unix_micros(F.col(queued))
    end_k = grid.end_us_of(F.col("_first"))
    end_next = grid.end_us_of(F.col("_first") + F.lit(1))
    has_next = F.col("_first") + F.lit(1) < F.lit(grid.count)
    first_chance = F.col("_first").isNotNull() & (q_us <= end_k)

    orphans = (
        flag_orphans(queue, parents)
        .where(F.col("_orphan"))
        .drop("_orphan")
        .select("*", idx.alias("_first"), grid.on_end_edge(F.col(ts)).alias("_edge"))
        .checkpoint(eager=True)
    )
    second_x = F.col("_edge") & has_next & (q_us > end_k) & (q_us <= end_next)
    second_c = F.col("_edge") & has_next & (q_us <= end_k)
    # Per run: X (an orphan only it can take) and C (an orphan edge row that the run before could take).
    contrib = orphans.where(F.col("_first").isNotNull()).select(
        F.explode(
            F.array_compact(
                F.array(
                    F.when(first_chance, F.struct(F.col("_first").alias("run"), F.lit(True).alias("x"), F.lit(False).alias("c"))),
                    F.when(second_x, F.struct((F.col("_first") + 1).alias("run"), F.lit(True).alias("x"), F.lit(False).alias("c"))),
                    F.when(second_c, F.struct((F.col("_first") + 1).alias("run"), F.lit(False).alias("x"), F.lit(True).alias("c"))),
                )
            )
        ).alias("f")
    ).groupBy(F.col("f.run").alias("run")).agg(F.max("f.x").alias("x"), F.max("f.c").alias("c"))

    runs = interval_spine(spark, grid).join(contrib, "run", "left").select(
        "run", "interval_start", "interval_end",
        (F.coalesce(F.col("x"), F.lit(False)) | F.coalesce(F.col("c"), F.lit(False))).alias("failed"),
    ).checkpoint(eager=True)

    failed = F.broadcast(runs.select(F.col("run").alias("_r"), F.col("failed").alias("_failed")))
    first_ok = failed.select(F.col("_r").alias("_first"), F.col("_failed").alias("_first_failed"))
    next_ok = failed.select((F.col("_r") - 1).alias("_first"), F.col("_failed").alias("_next_failed"))
    tagged = queue.select("*", idx.alias("_first"), grid.on_end_edge(F.col(ts)).alias("_edge"))
    joined = tagged.join(first_ok, "_first", "left").join(next_ok, "_first", "left")
    moved_first = first_chance & ~F.col("_first_failed")
    moved_next = F.col("_edge") & has_next & (q_us <= end_next) & ~F.coalesce(F.col("_next_failed"), F.lit(True))
    run = F.when(moved_first, F.col("_first")).when(moved_next, F.col("_first") + 1)
    rows = joined.withColumn("_run", run).drop("_edge", "_first_failed", "_next_failed")
    return rows, runs, orphans.drop("_edge")
