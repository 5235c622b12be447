"""Run the scheduled queue moves on the live stream of queued taps.

Each interval moves as a whole, all or nothing, once the stream has passed its
end, that is, once a row queued later than that has arrived. How the stream is
cut into micro-batches makes no difference: whether a row is a candidate of a
run follows from its own times.

Between micro-batches only the rows that a coming run may still move are kept.
All tables are written under the micro-batch id, the progress last, so a
repeated micro-batch starts from where the one before it ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadstone.functions.time import IntervalGrid
from loadstone.operators.intervals import flag_orphans
from loadstone.sources import store
from loadstone.sources.tables import PASSENGER_QUEUE

MOVED, NO_INTERVAL, WAITING, FAILED, LATE = "moved", "no_interval", "waiting", "failed", "late"
WAITING_ROWS = T.StructType(PASSENGER_QUEUE.fields + [T.StructField("orphan", T.BooleanType()), T.StructField("had_failed", T.BooleanType())])
OUTCOMES = T.StructType(PASSENGER_QUEUE.fields + [
    T.StructField("outcome", T.StringType()), T.StructField("interval_start", T.TimestampType()), T.StructField("interval_end", T.TimestampType()),
])
PROGRESS = T.StructType([T.StructField("closed", T.LongType())])
FAILED_ROWS = T.StructType([T.StructField("run", T.LongType())] + PASSENGER_QUEUE.fields)


def run_intervals(pool: DataFrame, grid: IntervalGrid, begin: int, end: int) -> tuple[DataFrame, DataFrame]:
    """Run intervals ``begin`` to ``end`` (excluded) in order over the rows still queued.

    ``pool`` holds the queue's columns, ``orphan`` (a parent is missing) and
    ``had_failed`` (an earlier run that should have moved the row failed).
    Returns the pool with ``outcome``, ``run`` (null unless moved) and the new
    ``had_failed``; and the orphans that made runs fail, with ``run``.

    A row belongs to the interval that holds its time, and a row on an edge to
    the next one too. An orphan never moves, so every run that finds one fails,
    and failures follow from the orphans alone.
    """
    own = grid.index(F.col("tap_dt"))
    has_next = F.coalesce(grid.on_end_edge(F.col("tap_dt")) & (own + 1 < grid.count), F.lit(False))
    chance = lambda run: F.coalesce((run >= begin) & (run < end) & (F.unix_micros("queued_at") <= grid.end_us_of(run)), F.lit(False))
    rows = pool.withColumns({"_own": own, "_has_next": has_next})
    rows = rows.withColumns({"_first": chance(F.col("_own")), "_second": F.col("_has_next") & chance(F.col("_own") + 1)})
    found = F.array_compact(F.array(F.when(F.col("_first"), F.col("_own")), F.when(F.col("_second"), F.col("_own") + 1)))
    culprits = rows.where("orphan").select(F.explode(found).alias("run"), *PASSENGER_QUEUE.fieldNames())
    # At most one row for each run, so its size is bounded by the time span.
    broken = F.broadcast(culprits.select("run").distinct())
    rows = rows.join(broken.select(F.col("run").alias("_own"), F.lit(True).alias("_own_failed")), "_own", "left")
    rows = rows.join(broken.select((F.col("run") - 1).alias("_own"), F.lit(True).alias("_next_failed")), "_own", "left")
    failed: Column = F.col("had_failed") | (F.col("_first") & F.col("_own_failed").isNotNull()) | (F.col("_second") & F.col("_next_failed").isNotNull())
    run = F.when(F.col("_first") & F.col("_own_failed").isNull(), F.col("_own")).when(F.col("_second") & F.col("_next_failed").isNull(), F.col("_own") + 1)
    outcome = (
        F.when(F.col("run").isNotNull(), F.lit(MOVED))
        .when(F.col("_own").isNull(), F.lit(NO_INTERVAL))
        .when(F.col("_own") + F.col("_has_next").cast("int") >= end, F.lit(WAITING))
        .when(F.col("had_failed"), F.lit(FAILED))
        .otherwise(F.lit(LATE))
    )
    done = rows.withColumns({"run": run, "had_failed": failed}).withColumn("outcome", outcome)
    return done.select(*PASSENGER_QUEUE.fieldNames(), "orphan", "had_failed", "outcome", "run"), culprits


def start_interval_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str, grid: IntervalGrid,
                          parents: list[tuple[str, DataFrame, str]], max_files: int = 1) -> StreamingQuery:
    """Start running the intervals that the queue files available now have passed.

    Under ``out_root``: ``taps`` (moved rows with their interval), ``settled``
    (every row whose fate is decided), ``waiting``, ``failed_runs`` with the
    orphans responsible, and ``progress``.
    """

    def move(batch: DataFrame, batch_id: int) -> None:
        name, previous = f"{batch_id:012d}", {f"{batch_id - 1:012d}"}
        newest = batch.agg(F.max(F.unix_micros("queued_at"))).first()[0]
        begin = store.read_batches(spark, f"{out_root}/progress", PROGRESS, only=previous).agg(F.max("closed")).first()[0] or 0
        passed = 0 if newest is None else (newest - grid.start_us - 1) // grid.step_us
        end = max(begin, min(passed, grid.count))
        arrived = flag_orphans(batch, parents).withColumnRenamed("_orphan", "orphan").withColumn("had_failed", F.lit(False))
        waiting = store.read_batches(spark, f"{out_root}/waiting", WAITING_ROWS, only=previous)
        rows, culprits = run_intervals(waiting.unionByName(arrived).checkpoint(eager=True), grid, begin, end)
        rows = rows.withColumns({"interval_start": grid.start_of(F.col("run")), "interval_end": grid.end_of(F.col("run"))})
        moved = rows.where(F.col("outcome") == MOVED)
        taps = moved.select(F.col("passenger_id").alias("pid"), "station_id", "tap_dt", "interval_start", "interval_end")
        store.append_batch(taps, f"{out_root}/taps", name)
        store.append_batch(rows.where(F.col("outcome") != WAITING).select(*OUTCOMES.fieldNames()), f"{out_root}/settled", name)
        store.append_batch(culprits.select(*FAILED_ROWS.fieldNames()), f"{out_root}/failed_runs", name)
        store.append_batch(rows.where(F.col("outcome") == WAITING).select(*WAITING_ROWS.fieldNames()), f"{out_root}/waiting", name)
        store.append_batch(spark.createDataFrame([(end,)], PROGRESS), f"{out_root}/progress", name)

    rows = spark.readStream.schema(PASSENGER_QUEUE).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    return rows.writeStream.foreachBatch(move).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def interval_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """Every row that has arrived, with what became of it and the interval whose run moved it."""
    settled = store.read_batches(spark, f"{out_root}/settled", OUTCOMES)
    last = max((n.removeprefix("batch=") for n in store.subfolders(spark, f"{out_root}/progress")), default="")
    waiting = store.read_batches(spark, f"{out_root}/waiting", WAITING_ROWS, only={last}).withColumn("outcome", F.lit(WAITING))
    nothing = F.lit(None).cast("timestamp")
    return settled.unionByName(waiting.withColumns({"interval_start": nothing, "interval_end": nothing}).select(*OUTCOMES.fieldNames()))
