"""Ingest aircraft-state payloads continuously as they land.

Each micro-batch runs the same ingest as the batch job, with payloads taken
in landing order: routing, cleaning, the key check against everything already
stored, the append, the archive of the touched snapshot times, and the
quarantine of bad payloads. The append and the quarantine are written under
the micro-batch id, and a payload whose rows are all stored already counts as
done, so a replayed micro-batch adds nothing. A missed poll is not made up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadstone.plans.flights import LANDING_ORDER, ingest
from loadstone.sources.tables import FLIGHT_PAYLOADS


def start_flight_stream(spark: SparkSession, source_dir: str, table: str, archive: str, quarantine: str,
                        checkpoint: str, max_files: int = 1) -> StreamingQuery:
    """Start ingesting the payload files that are available now, ``max_files`` per micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest(spark, batch, table, archive, quarantine, batch_id=f"{batch_id:012d}", order=LANDING_ORDER)

    payloads = spark.readStream.schema(FLIGHT_PAYLOADS).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    return (
        payloads.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
