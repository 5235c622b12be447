"""A queue table that others keep filling, and a log of the rows that runs took from it.

The queue's own files are never rewritten. A run claims rows by appending them
to ``root/claims``, once its choice is made; the write's success marker takes
them out of the queue. What waits is the queue's rows less the claimed ones,
each as often as it was queued, so rows that arrive later wait for a later run
even if they equal claimed ones. A run writes no more than its own rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadstone.operators.intervals import select_interval
from loadstone.sources import store

_STAMP = "%Y%m%dT%H%M%S%fZ"


def stamp(value: dt.datetime) -> str:
    """An instant as text that sorts by time."""
    return value.astimezone(dt.timezone.utc).strftime(_STAMP)


class ClaimedQueue:
    """The rows of ``read()``, a table that may grow between calls, and the claims under ``root``.

    One run at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, ts: str, read: Callable[[], DataFrame]):
        self.spark, self.log, self.schema, self.ts, self.read = spark, f"{root.rstrip('/')}/claims", schema, ts, read

    def claims(self, start: dt.datetime, end: dt.datetime) -> list[str]:
        """Ids of claims whose range touches the closed range; stopped writes included."""
        names = [n.removeprefix("batch=") for n in store.subfolders(self.spark, self.log) if n.startswith("batch=")]
        return [n for n in names if n.split("_")[0] <= stamp(end) and n.split("_")[1] >= stamp(start)]

    def claimed(self, claims: list[str]) -> DataFrame:
        """The rows of these claims; a claim whose write did not finish has none."""
        return store.read_batches(self.spark, self.log, self.schema, only=set(claims))

    def waiting(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Rows with a time in the closed range that no run has claimed."""
        rows = select_interval(self.read().select(*self.schema.fieldNames()), self.ts, start, end)
        return rows.exceptAll(select_interval(self.claimed(self.claims(start, end)), self.ts, start, end))

    def current(self) -> DataFrame:
        """Every row that no run has claimed."""
        return self.read().select(*self.schema.fieldNames()).exceptAll(store.read_batches(self.spark, self.log, self.schema))

    def claim(self, rows: DataFrame, start: dt.datetime, end: dt.datetime) -> str:
        """Take ``rows``, which wait in the closed range, out of the queue; the claim's id."""
        claim = f"{stamp(start)}_{stamp(end)}_{uuid.uuid4().hex[:12]}"
        store.append_batch(rows, self.log, claim)
        return claim
