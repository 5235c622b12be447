"""Keep a stored copy of the people population equal to each new snapshot.

The copy is cut into parts by business key, and an index holds a digest of each
part's rows. A sync computes the digests of the new snapshot, and only parts
whose digests differ are read, compared and written again; all others stay as
they are. The index of a sync is written last and makes it count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstone.operators.dimensions import PEOPLE, DimensionSpec
from loadstone.plans.people import snapshot_rows, snapshot_schedule
from loadstone.session import work_dir
from loadstone.sources import store
from loadstone.sources.tables import read_table

PART_ROWS = 50_000  # rows of a part when the copy is made
INDEX = T.StructType([
    T.StructField("part", T.LongType()), T.StructField("digest", T.StringType()), T.StructField("folder", T.StringType()),
])


class PeopleCopy:
    """The copy under ``root``; one writer at a time.

    ``root/index/batch=<sync>`` lists each part with its digest and the folder
    that holds its rows; ``root/changes/batch=<sync>`` what the sync changed.
    """

    def __init__(self, spark: SparkSession, root: str, spec: DimensionSpec = PEOPLE):
        self.spark, self.root, self.columns, self.key = spark, root.rstrip("/"), spec.business, spec.key

    def _index(self) -> tuple[int, list]:
        """Number of the last sync, and its index: a row for each part."""
        done = [n.removeprefix("batch=") for n in store.subfolders(self.spark, f"{self.root}/index") if store.committed_attempts(self.spark, f"{self.root}/index/{n}")]
        if not done:
            return 0, []
        return int(max(done)), store.read_batches(self.spark, f"{self.root}/index", INDEX, only={max(done)}).collect()

    def _read(self, entries: list, schema: T.StructType) -> DataFrame:
        folders = [f"{e['folder']}/part={e['part']}" for e in entries if e["folder"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def rows(self, schema: T.StructType) -> DataFrame:
        """The copy as the last sync left it."""
        return self._read(self._index()[1], schema)

    def sync(self, snapshot: DataFrame) -> DataFrame:
        """Make the copy equal to ``snapshot`` as a bag; the rows that changed, with ``n_before`` and ``n_after``.

        Values compare exactly, and null equals null. Syncing with the same
        snapshot again reads and writes no part.
        """
        number, index = self._index()
        rows = snapshot.select(*self.columns)
        parts = len(index) or max(1, -(-rows.count() // PART_ROWS))
        placed = rows.withColumn("part", F.pmod(F.xxhash64(self.key), F.lit(parts)))
        # Sums do not depend on the order of rows and count repeats; two independent hashes leave no room for chance.
        packed = F.to_json(F.struct(*self.columns), {"ignoreNullFields": "false"})
        wide = lambda seed: F.sum(F.xxhash64(F.lit(seed), packed).cast("decimal(20,0)")).cast("string")
        found = {r["part"]: r["digest"] for r in placed.groupBy("part").agg(F.concat_ws(":", F.count(F.lit(1)), wide(1), wide(2)).alias("digest")).collect()}
        old = {e["part"]: e for e in index}
        changed = [p for p in range(parts) if p not in old or found.get(p, "") != old[p]["digest"]]
        folder = f"{self.root}/parts/{uuid.uuid4().hex[:12]}"
        fresh = placed.where(F.col("part").isin(changed))
        before = self._read([old[p] for p in changed if p in old], rows.schema)
        if changed:
            fresh.repartition(len(changed), "part").write.partitionBy("part").parquet(folder)
            written = [(p, found.get(p, ""), folder if p in found else None) for p in changed]
            after = self._read([{"part": p, "folder": f} for p, _, f in written], rows.schema)
        else:
            written, after = [], self.spark.createDataFrame([], rows.schema)
        sides = before.withColumns({"n_before": F.lit(1), "n_after": F.lit(0)}).unionByName(after.withColumns({"n_before": F.lit(0), "n_after": F.lit(1)}))
        changes = sides.groupBy(*self.columns).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")).where("n_before <> n_after")
        if changed:
            name = f"{number + 1:06d}"
            store.append_batch(changes, f"{self.root}/changes", name)
            changes = store.read_batches(self.spark, f"{self.root}/changes", changes.schema, only={name})
            kept = [(e["part"], e["digest"], e["folder"]) for e in index if e["part"] not in set(changed)]
            store.append_batch(self.spark.createDataFrame(kept + written, INDEX), f"{self.root}/index", name)
        return changes


def snapshot_copy_sync(spark: SparkSession, root: str) -> DataFrame:
    """Copy the first people snapshot, bring the copy up to date with each later one, and report every change."""
    snapshots = read_table(spark, root, "people_snapshots")
    copy, report = PeopleCopy(spark, work_dir(spark, "snapshot_copy_sync")), None
    for position, (name, _) in enumerate(snapshot_schedule(snapshots)):
        changes = copy.sync(snapshot_rows(snapshots, name)).select(F.lit(name).alias("snapshot_name"), "*")
        report = changes.where("false") if position == 0 else report.unionByName(changes)
    if report is None:
        return spark.createDataFrame([], "snapshot_name string, pid long, name string, address string, n_before long, n_after long")
    return report
