"""Move queued taps continuously as rows arrive.

Each micro-batch of queue rows is tagged with its right-closed 15-minute run
interval and checked against the passenger and station registries (static
tables joined to the stream). A row with an interval lands once: in ``taps``
when its references exist, otherwise in ``quarantine``; late rows land too.
Rows without a time, or outside the span, stay in ``queue``. Every output is
written under the micro-batch id and skipped if that batch already committed,
so a replayed batch lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadstone.functions.time import IntervalGrid
from loadstone.operators.intervals import assign_interval, flag_orphans
from loadstone.sources import store
from loadstone.sources.tables import PASSENGER_QUEUE

DESTINATIONS = ("taps", "quarantine", "queue")


def route_taps(batch: DataFrame, grid: IntervalGrid, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Tag rows with their interval and ``destination``: taps, quarantine or queue."""
    tagged = assign_interval(flag_orphans(batch, parents), "tap_dt", grid)
    destination = (
        F.when(F.col("interval_start").isNull(), F.lit("queue"))
        .when(F.col("_orphan"), F.lit("quarantine"))
        .otherwise(F.lit("taps"))
    )
    return tagged.withColumn("destination", destination).drop("_orphan")


def start_queue_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str, grid: IntervalGrid,
                       parents: list[tuple[str, DataFrame, str]], max_files: int = 1) -> StreamingQuery:
    """Start moving the queue files that are available now, ``max_files`` per micro-batch."""

    def land(batch: DataFrame, batch_id: int) -> None:
        routed = route_taps(batch, grid, parents).checkpoint(eager=True)
        for dest in DESTINATIONS:
            store.append_batch(routed.where(F.col("destination") == dest), f"{out_root}/{dest}", f"{batch_id:012d}")

    rows = spark.readStream.schema(PASSENGER_QUEUE).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    return (
        rows.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed(spark: SparkSession, out_root: str) -> DataFrame:
    """Every row landed so far, with its destination and interval."""
    schema = T.StructType(
        PASSENGER_QUEUE.fields
        + [
            T.StructField("interval_start", T.TimestampType()),
            T.StructField("interval_end", T.TimestampType()),
            T.StructField("destination", T.StringType()),
        ]
    )
    parts = [store.read_batches(spark, f"{out_root}/{d}", schema) for d in DESTINATIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
