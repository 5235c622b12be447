"""A Type-2 dimension that is kept in a folder and takes one load after another.

Expired versions never change, so the dimension is kept as history plus
current rows. A load appends the versions it closes and then writes the
current rows as a new state; both carry the same load id. The state's success
marker commits the load: history of a load without a committed state does not
exist for readers, so a stop between the two writes leaves no trace.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators import dimensions as dims
from loadstone.operators.dimensions import PEOPLE, DimensionSpec, SnapshotRejected
from loadstone.sources import store
from loadstone.sources.tables import DIM_PEOPLE


class DimensionStore:
    """The dimension under ``root``, which began as the rows of ``initial``.

    ``root/current/state=<number>-<snapshot>.<largest key>.<load id>`` holds
    the current rows after each load and ``root/history/batch=<load id>`` the
    versions that it closed. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, spec: DimensionSpec = PEOPLE):
        self.spark, self.root, self.initial, self.spec = spark, root.rstrip("/"), initial, spec

    def _loads(self) -> list[tuple[int, str, int, str, str]]:
        """Committed loads: number, snapshot, largest key, load id, folder of the current rows."""
        out, base = [], f"{self.root}/current"
        for name in store.subfolders(self.spark, base):
            if name.startswith("state=") and store.committed(self.spark, f"{base}/{name}"):
                label, top, load_id = name.removeprefix("state=").rsplit(".", 2)
                number, snapshot = label.split("-", 1)
                out.append((int(number), snapshot, int(top), load_id, f"{base}/{name}"))
        return sorted(out)

    def handled(self) -> set[str]:
        """Names of the snapshots that were loaded or rejected."""
        rejected = [n.removeprefix("rejected=") for n in store.subfolders(self.spark, self.root) if n.startswith("rejected=")]
        return {snapshot for _, snapshot, _, _, _ in self._loads()} | {n.rsplit(".", 1)[0] for n in rejected}

    def _current_rows(self, loads: list[tuple[int, str, int, str, str]]) -> DataFrame:
        if not loads:
            return dims.current_rows(self.initial, self.spec).select(*self.spec.columns)
        return self.spark.read.schema(DIM_PEOPLE).parquet(loads[-1][4])

    def current(self) -> DataFrame:
        """The whole dimension as the last committed load left it."""
        loads, is_current = self._loads(), F.col(self.spec.current) == F.lit(True)
        settled = self.initial.where(~F.coalesce(is_current, F.lit(False))).select(*self.spec.columns)
        closed = store.read_batches(self.spark, f"{self.root}/history", DIM_PEOPLE, only={load[3] for load in loads})
        return settled.unionByName(closed).unionByName(self._current_rows(loads))

    def reject(self, name: str, rows: DataFrame) -> SnapshotRejected:
        """Write every offending key of a snapshot to a report table; the error that tells where."""
        path = f"{self.root}/rejected={name}.{uuid.uuid4().hex[:12]}"
        dims.key_violations(rows, self.spec).write.mode("errorifexists").parquet(path)
        return SnapshotRejected(name, self.spark.read.parquet(path).count(), path)

    def load(self, name: str, as_of: dt.datetime, rows: DataFrame, counts: dict[str, int] | None = None,
             checked: bool = False) -> None:
        """Load one snapshot onto the last committed load.

        A snapshot with a null or conflicting key raises :class:`SnapshotRejected`
        before the dimension is touched, unless it was ``checked`` before.
        Loading the latest snapshot again changes no row. ``counts`` receives
        the number of members inserted, updated and removed.
        """
        if not checked and not dims.snapshot_is_clean(rows, self.spec):
            raise self.reject(name, rows)
        loads, load_id = self._loads(), uuid.uuid4().hex[:12]
        number, top = (loads[-1][0], loads[-1][2]) if loads else (0, dims.max_key(self.initial, self.spec))
        closed, after, added = dims.scd2_current(self._current_rows(loads), rows, as_of, top, self.spec, counts=counts)
        store.append_batch(closed.select(*self.spec.columns), f"{self.root}/history", load_id)
        path = f"{self.root}/current/state={number + 1:06d}-{name}.{top + added:020d}.{load_id}"
        after.select(*self.spec.columns).write.mode("errorifexists").parquet(path)
