"""Load people snapshots into the Type-2 dimension as they arrive.

The stream carries one small arrival notice per delivered snapshot
(``snapshot_name``, ``as_of``, ``path``), written once the snapshot's data is
complete at ``path``; the data itself is read in full when its notice is
processed, so a snapshot is never loaded half-arrived. Each micro-batch loads
its snapshots in ``as_of`` order (ties by name) into a
:class:`~loadstone.plans.dimension_store.DimensionStore`. Progress lives in
the stream's checkpoint; in addition a snapshot that was already loaded or
rejected is skipped, so a replayed micro-batch or a restart never loads one
twice.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadstone.operators.dimensions import PEOPLE, DimensionSpec, SnapshotRejected
from loadstone.plans.dimension_store import DimensionStore
from loadstone.sources.tables import DIM_PEOPLE

ARRIVALS = T.StructType([
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("path", T.StringType()),
])
SNAPSHOT_ROWS = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])


def start_dimension_stream(spark: SparkSession, arrivals_dir: str, dim_root: str, initial_dim: str,
                           checkpoint: str, spec: DimensionSpec = PEOPLE) -> StreamingQuery:
    """Start loading every snapshot announced in ``arrivals_dir`` (all that are available now)."""
    stored = DimensionStore(spark, dim_root, spark.read.schema(DIM_PEOPLE).parquet(initial_dim), spec)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Arrival notices: one small row per delivered snapshot in this micro-batch.
        notices = batch.select("snapshot_name", F.unix_micros("as_of").alias("us"), "path").distinct().collect()
        for notice in sorted(notices, key=lambda r: (r["us"], r["snapshot_name"])):
            as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=notice["us"])
            rows = spark.read.schema(SNAPSHOT_ROWS).parquet(notice["path"]).select(*spec.business)
            if notice["snapshot_name"] not in stored.handled():
                with suppress(SnapshotRejected):  # the store keeps the report
                    stored.load(notice["snapshot_name"], as_of, rows)

    arrivals = spark.readStream.schema(ARRIVALS).json(arrivals_dir)
    return (
        arrivals.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def dimension_state(spark: SparkSession, dim_root: str, initial_dim: str) -> DataFrame:
    return DimensionStore(spark, dim_root, spark.read.schema(DIM_PEOPLE).parquet(initial_dim)).current()
