"""Queue jobs: move precomputed station taps from the passenger queue into the
taps fact table, one 15-minute interval at a time, and report on the moves.

A move is all or nothing: if one candidate row references a passenger or a
station that does not exist, the run moves nothing and reports its orphans.
The two writes of a move share no transaction. The first claims the run's rows
from the queue, the second appends exactly the claimed rows to taps, in a batch
named after the claim. A rerun after a stop between them appends what is
missing, and rows queued in the meantime wait or move like any others. Rows
are never deduplicated by value: the queue and the taps table are bags.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.functions import time as T
from loadstone.functions.time import IntervalGrid, instant
from loadstone.operators import intervals as iv
from loadstone.operators.constraints import orphan_rows
from loadstone.operators.relational import conform
from loadstone.session import work_dir
from loadstone.sources import store
from loadstone.sources.claims import ClaimedQueue, stamp
from loadstone.sources.tables import PASSENGER_QUEUE, TAPS, read_table

ZONE = "America/Los_Angeles"
SPAN = IntervalGrid.local("2025-10-26T00:00", "2025-11-09T00:00", ZONE, minutes=15)
RUN_START = instant("2025-11-03T14:00:00Z")
RUN_END = instant("2025-11-03T14:15:00Z")
RANGE_START = instant("2025-11-03T14:00:00Z")
RANGE_END = instant("2025-11-03T21:00:00Z")
QUEUE_COLUMNS = PASSENGER_QUEUE.fieldNames()
TAPS_PER_TASK = 250_000  # on average; so many take about 100 MB to sort and group


def registries(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, str]]:
    """The parent tables a queue row references: ``(column, parent table, parent key)``."""
    return [
        ("passenger_id", read_table(spark, root, "passengers"), "pid"),
        ("station_id", read_table(spark, root, "stations"), "station_id"),
    ]


@dataclass
class MoveOutcome:
    """What one interval move did: whether it failed, whether it wrote taps, and its orphan report."""

    failed: bool
    taps_written: bool
    orphans_path: str | None


def move_candidates(queue: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    return iv.select_interval(queue, "tap_dt", start, end)


def candidate_orphans(candidates: DataFrame, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Candidate rows with a missing parent; ``reason`` names the reference (``passenger``, ``station``)."""
    return orphan_rows(candidates, [(c, p, pc, c.removesuffix("_id")) for c, p, pc in parents])


def append_claimed(queue: ClaimedQueue, claims: list[str], taps: str) -> bool:
    """Second write of a move: append claimed rows to taps, each claim once; True if any was missing."""
    written = False
    for claim in claims:
        rows = queue.claimed([claim]).select("passenger_id", "station_id", "tap_dt")
        written |= store.append_batch(conform(rows, TAPS), taps, claim)
    return written


def move_interval(queue: ClaimedQueue, parents: list[tuple[str, DataFrame, str]], start: dt.datetime | None,
                  end: dt.datetime | None, taps: str, reports: str) -> MoveOutcome:
    """One scheduled run: move the waiting rows with ``start <= tap_dt <= end`` from the queue to taps.

    Claims of the range that an earlier run left without taps are completed
    first. Foreign keys are checked before anything is claimed: on an orphan
    the run fails, writes its orphans to ``reports`` and moves nothing. A
    missing bound moves nothing.
    """
    spark = queue.spark
    store.ensure_table(spark, taps, TAPS)
    if start is None or end is None:
        return MoveOutcome(False, False, None)
    written = append_claimed(queue, queue.claims(start, end), taps)
    rows = queue.waiting(start, end)
    orphans = candidate_orphans(rows, parents)
    if orphans.take(1):
        path = f"{reports}/orphans_{stamp(start)}_{stamp(end)}_{uuid.uuid4().hex[:12]}"
        orphans.write.parquet(path)
        return MoveOutcome(True, written, path)
    if rows.take(1):
        written |= append_claimed(queue, [queue.claim(rows, start, end)], taps)
    return MoveOutcome(False, written, None)


def _move_dirs(spark: SparkSession, job: str) -> tuple[str, str, str]:
    base = work_dir(spark, job)
    return f"{base}/taps", f"{base}/queue", f"{base}/reports"


def _queue_store(spark: SparkSession, root: str, queue_root: str) -> ClaimedQueue:
    return ClaimedQueue(spark, queue_root, PASSENGER_QUEUE, "tap_dt", lambda: read_table(spark, root, "passenger_queue"))


# --------------------------------------------------------------------------- queries

def queue_move_interval(spark: SparkSession, root: str, start: dt.datetime = RUN_START,
                        end: dt.datetime = RUN_END) -> DataFrame:
    """One scheduled run over the closed interval; every queue row with ``moved``."""
    taps, queue_root, reports = _move_dirs(spark, "queue_move_interval")
    outcome = move_interval(_queue_store(spark, root, queue_root), registries(spark, root), start, end, taps, reports)
    queue = read_table(spark, root, "passenger_queue")
    moved = iv.in_interval(F.col("tap_dt"), start, end) & F.lit(not outcome.failed)
    return queue.select(*QUEUE_COLUMNS, moved.alias("moved"))


def queue_move_restart(spark: SparkSession, root: str, start: dt.datetime = RUN_START,
                       end: dt.datetime = RUN_END) -> DataFrame:
    """Rerun a move that stopped between its two writes.

    The first attempt claims its rows and stops. The rerun appends them to
    taps. The result is checked: the taps hold each candidate once and the
    queue keeps every other row.
    """
    taps, queue_root, reports = _move_dirs(spark, "queue_move_restart")
    queue = _queue_store(spark, root, queue_root)
    parents = registries(spark, root)
    original = read_table(spark, root, "passenger_queue")
    if not candidate_orphans(move_candidates(original, start, end), parents).take(1):
        queue.claim(queue.waiting(start, end), start, end)
    outcome = move_interval(queue, parents, start, end, taps, reports)
    moved = iv.in_interval(F.col("tap_dt"), start, end) & F.lit(not outcome.failed)
    rows = original.select(*QUEUE_COLUMNS, moved.alias("moved"))
    stored = store.read_batches(spark, taps, TAPS).count()
    n_moved = rows.where("moved").count()
    remaining = queue.current().count()
    if stored != n_moved or remaining + n_moved != original.count():
        raise RuntimeError(f"restart lost or doubled taps: {stored} stored, {n_moved} moved, {remaining} left")
    return rows


def catchup_backfill(spark: SparkSession, queue: DataFrame, parents: list[tuple[str, DataFrame, str]],
                     grid: IntervalGrid, out: str) -> tuple[DataFrame, DataFrame]:
    """Replay every run of ``grid`` as the scheduler would have run them on time.

    Writes, under ``out``: ``rows`` (every queue row with the interval that
    moved it), ``taps`` (each run's rows tagged with its interval, in one
    folder per UTC date of the interval, so a day holds 96 runs rather than
    one folder per run), ``queue`` (the
    rows left behind), ``runs`` (one row per run with ``failed``) and
    ``failed_orphans`` (the orphan rows of failed runs). Returns rows and runs.
    """
    rows, runs, orphans = iv.replay_runs(queue, "tap_dt", "queued_at", grid, parents)
    runs.write.parquet(f"{out}/runs")
    runs = spark.read.parquet(f"{out}/runs")
    tagged = rows.select(
        *QUEUE_COLUMNS,
        "_first",
        F.col("_run").alias("run"),
        grid.start_of(F.col("_run")).alias("interval_start"),
        grid.end_of(F.col("_run")).alias("interval_end"),
    )
    tagged.write.parquet(f"{out}/rows")
    tagged = spark.read.parquet(f"{out}/rows")
    moved = tagged.where(F.col("run").isNotNull()).select(
        F.col("passenger_id").alias("pid"),
        "station_id",
        "tap_dt",
        "interval_start",
        "interval_end",
        T.utc_day(F.col("interval_start")).alias("interval_date"),
    )
    order = ["interval_date", "interval_start", "pid"]
    # Each date's rows lie in few tasks, so that a date's folder gets few files.
    arranged = moved.repartitionByRange(*order).sortWithinPartitions(*order)
    store.append_batch(arranged, f"{out}/taps", "catchup", partition_by=["interval_date"])
    tagged.where(F.col("run").isNull()).select(*QUEUE_COLUMNS).write.parquet(f"{out}/queue/state=000001")
    failed_runs = runs.where("failed").select(
        F.col("run").alias("_first"), F.col("interval_start").alias("run_start"), F.col("interval_end").alias("run_end")
    )
    orphans.join(F.broadcast(failed_runs), "_first").select("run_start", "run_end", *QUEUE_COLUMNS).write.parquet(
        f"{out}/failed_orphans"
    )
    return tagged, runs


def queue_catchup_backfill(spark: SparkSession, root: str, grid: IntervalGrid = SPAN) -> DataFrame:
    """Every queue row tagged with the on-time run that moved it (null if never moved)."""
    out = work_dir(spark, "queue_catchup_backfill")
    rows, _ = catchup_backfill(spark, read_table(spark, root, "passenger_queue"), registries(spark, root), grid, out)
    return rows.select(*QUEUE_COLUMNS, "interval_start", "interval_end")


def rerun_all(spark: SparkSession, rows: DataFrame, parents: list[tuple[str, DataFrame, str]], grid: IntervalGrid, out: str) -> DataFrame:
    """Run every interval again after a catch-up, with all rows arrived and all missing parents registered.

    ``rows`` and ``out`` are those of :func:`catchup_backfill`. Nothing can
    fail this time, so each row left behind moves with its own interval. The
    parents that had been missing are listed in ``out/missing_parents``. The
    moved taps are one batch, appended once however often this is repeated.
    Returns every queue row with ``pass`` (1 for the catch-up, 2 for the rerun,
    null if it never moves) and its interval.
    """
    parent = F.coalesce(*[F.when(F.col("reason") == column.removesuffix("_id"), F.col(column)) for column, _, _ in parents])
    missing = candidate_orphans(rows, parents).select("reason", parent.alias("parent")).distinct()
    store.append_batch(missing, f"{out}/missing_parents", "rerun")
    run = F.coalesce("run", "_first")
    pass_ = F.when(F.col("run").isNotNull(), F.lit(1)).when(F.col("_first").isNotNull(), F.lit(2))
    passed = rows.select(*QUEUE_COLUMNS, pass_.alias("pass"), grid.start_of(run).alias("interval_start"), grid.end_of(run).alias("interval_end"))
    moved = passed.where("pass = 2").select(
        F.col("passenger_id").alias("pid"), "station_id", "tap_dt", "interval_start", "interval_end", T.utc_day(F.col("interval_start")).alias("interval_date")
    )
    store.append_batch(moved.repartitionByRange("interval_date", "interval_start", "pid"), f"{out}/taps", "rerun", partition_by=["interval_date"])
    store.append_batch(passed.where("pass is null").select(*QUEUE_COLUMNS), f"{out}/queue-after-rerun", "rerun")
    return passed


def queue_catchup_rerun(spark: SparkSession, root: str, grid: IntervalGrid = SPAN) -> DataFrame:
    """Every queue row with the pass and interval that moved it: on time, or in a rerun of all intervals."""
    out, parents = work_dir(spark, "queue_catchup_rerun"), registries(spark, root)
    rows, _ = catchup_backfill(spark, read_table(spark, root, "passenger_queue"), parents, grid, out)
    return rerun_all(spark, rows, parents, grid, out)


def queue_backlog_by_interval(spark: SparkSession, root: str, grid: IntervalGrid = SPAN) -> DataFrame:
    """Per interval of the catch-up replay: rows moved, whether the run failed, rows that came late."""
    rows, runs, _ = iv.replay_runs(read_table(spark, root, "passenger_queue"), "tap_dt", "queued_at", grid, registries(spark, root))
    moved = rows.where(F.col("_run").isNotNull()).groupBy(F.col("_run").alias("run")).agg(F.count(F.lit(1)).alias("n_moved"))
    late_flag = F.unix_micros(F.col("queued_at")) > grid.end_us_of(F.col("_first"))
    late = rows.where(F.col("_first").isNotNull() & late_flag).groupBy(F.col("_first").alias("run")).agg(
        F.count(F.lit(1)).alias("n_late")
    )
    return runs.join(moved, "run", "left").join(late, "run", "left").select(
        "interval_start",
        "interval_end",
        F.coalesce("n_moved", F.lit(0)).cast("long").alias("n_moved"),
        "failed",
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
    )


def taps_by_station_interval(spark: SparkSession, root: str, grid: IntervalGrid = SPAN) -> DataFrame:
    """Taps moved by the on-time catch-up, per station and 15-minute run: the load on each station."""
    rows, _, _ = iv.replay_runs(read_table(spark, root, "passenger_queue"), "tap_dt", "queued_at", grid, registries(spark, root))
    moved = rows.where(F.col("_run").isNotNull()).groupBy("station_id", "_run").agg(F.count(F.lit(1)).alias("n_taps"))
    return moved.select(
        "station_id", grid.start_of(F.col("_run")).alias("interval_start"), grid.end_of(F.col("_run")).alias("interval_end"), "n_taps"
    )


def valid_taps(queue: DataFrame, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct ``passenger_id``, ``station_id`` and ``tap_dt`` of queue rows that have a time and known parents.

    All taps of a passenger lie in one partition, so that reports on passengers
    need not shuffle them again. Longer queues get more partitions, not larger ones.
    """
    taps = queue.select("passenger_id", "station_id", "tap_dt").where("tap_dt is not null")
    taps = taps.repartition(max(1, -(-queue.count() // TAPS_PER_TASK)), "passenger_id")
    for column, registry, key in parents:
        taps = taps.join(registry.select(F.col(key).alias(column)), column, "left_semi")
    return taps.distinct()


def flows(taps: DataFrame, zone: str = ZONE) -> DataFrame:
    """Movements between stations per local day: every tap linked to the passenger's next one of that day.

    Taps at the same instant count in order of their stations. Movements are
    first counted for each passenger, so one pass gives both counts.
    """
    dated = taps.withColumn("local_date", T.local_date(F.col("tap_dt"), zone))
    following = Window.partitionBy("passenger_id", "local_date").orderBy("tap_dt", "station_id")
    moved = dated.withColumn("to_station_id", F.lead("station_id").over(following)).where("to_station_id is not null")
    stations = ["local_date", F.col("station_id").alias("from_station_id"), "to_station_id"]
    each = moved.groupBy(*stations, "passenger_id").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("local_date", "from_station_id", "to_station_id").agg(
        F.sum("n").alias("n_movements"), F.count(F.lit(1)).alias("n_passengers")
    )


def station_flows(spark: SparkSession, root: str) -> DataFrame:
    """How passengers move between stations each day."""
    return flows(valid_taps(read_table(spark, root, "passenger_queue"), registries(spark, root)))


def ridership(taps: DataFrame, passengers: DataFrame, stations: DataFrame, zone: str = ZONE) -> DataFrame:
    """Taps and distinct passengers by every subset of local date, line and fare class.

    ``grouped_by`` names the subset, so that a group of null values is told
    from a subtotal. Taps are first counted for each passenger, then for each
    passenger and subset, which takes no shuffle if ``taps`` are those of
    :func:`valid_taps`.
    """
    levels = ["local_date", "line", "fare_class"]
    known = taps.join(passengers.select(F.col("pid").alias("passenger_id"), "fare_class"), "passenger_id").join(stations.select("station_id", "line"), "station_id")
    each = known.groupBy(T.local_date(F.col("tap_dt"), zone).alias("local_date"), "line", "fare_class", "passenger_id").agg(F.count(F.lit(1)).alias("n"))
    subsets = [subset for size in range(len(levels) + 1) for subset in combinations(levels, size)]
    groups = F.array(*[
        F.struct(F.lit(",".join(subset)).alias("grouped_by"), *[F.when(F.lit(c in subset), F.col(c)).alias(c) for c in levels]) for subset in subsets
    ])
    counted = each.select("passenger_id", "n", F.inline(groups)).groupBy("grouped_by", *levels, "passenger_id").agg(F.sum("n").alias("n"))
    return counted.groupBy("grouped_by", *levels).agg(F.sum("n").alias("n_taps"), F.count(F.lit(1)).alias("n_passengers"))


def ridership_report(spark: SparkSession, root: str) -> DataFrame:
    """Ridership by local day, line and fare class, with every subtotal."""
    taps = valid_taps(read_table(spark, root, "passenger_queue"), registries(spark, root))
    return ridership(taps, read_table(spark, root, "passengers"), read_table(spark, root, "stations"))


def queue_interval_filter(spark: SparkSession, root: str, start: dt.datetime | None = RANGE_START,
                          end: dt.datetime | None = RANGE_END) -> DataFrame:
    """Queued taps with ``start <= tap_dt <= end``."""
    return iv.select_interval(read_table(spark, root, "passenger_queue"), "tap_dt", start, end)


def queue_interval_delete(spark: SparkSession, root: str, start: dt.datetime | None = RANGE_START,
                          end: dt.datetime | None = RANGE_END) -> DataFrame:
    """The queue after removing the taps in the closed range."""
    return iv.without_interval(read_table(spark, root, "passenger_queue"), "tap_dt", start, end)


def queue_interval_assign(spark: SparkSession, root: str, grid: IntervalGrid = SPAN) -> DataFrame:
    """Every queued tap with the right-closed 15-minute run interval that would move it."""
    return iv.assign_interval(read_table(spark, root, "passenger_queue"), "tap_dt", grid)


def queue_late_rows(spark: SparkSession, root: str, grid: IntervalGrid = SPAN) -> DataFrame:
    """Taps queued after their run interval ended, with how late they were."""
    return iv.late_rows(read_table(spark, root, "passenger_queue"), "tap_dt", "queued_at", grid).select(
        *QUEUE_COLUMNS, "interval_end", "late_by_us"
    )


def queue_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Queued taps that reference a missing passenger or station, one row per missing parent."""
    queue = read_table(spark, root, "passenger_queue")
    return orphan_rows(
        queue,
        [
            ("passenger_id", read_table(spark, root, "passengers"), "pid", "passenger"),
            ("station_id", read_table(spark, root, "stations"), "station_id", "station"),
        ],
    ).select(*QUEUE_COLUMNS, "reason")


def queue_preview(spark: SparkSession, root: str, start: dt.datetime = RUN_START, end: dt.datetime = RUN_END,
                  n: int = 20) -> DataFrame:
    """The first ``n`` taps of an interval in a fixed order, so the preview repeats."""
    rows = iv.select_interval(read_table(spark, root, "passenger_queue"), "tap_dt", start, end)
    order = [F.col(c).asc_nulls_last() for c in ("tap_dt", "passenger_id", "station_id", "queued_at")]
    return rows.orderBy(*order).limit(n)


def taps_conform(spark: SparkSession, root: str) -> DataFrame:
    """Queue rows bound by position to the taps schema (pid, station_id, tap_dt)."""
    queue = read_table(spark, root, "passenger_queue").select("passenger_id", "station_id", "tap_dt")
    return conform(queue, TAPS)


def taps_append(spark: SparkSession, root: str) -> DataFrame:
    """Create taps if absent and append two hourly loads, as repeated scheduled runs do.

    Both bounds are included, so a tap at the shared hour lands twice.
    """
    taps = f"{work_dir(spark, 'taps_append')}/taps"
    queue = read_table(spark, root, "passenger_queue")
    hours = [instant("2025-11-03T14:00:00Z"), instant("2025-11-03T15:00:00Z"), instant("2025-11-03T16:00:00Z")]
    for start, end in zip(hours, hours[1:]):
        store.ensure_table(spark, taps, TAPS)
        rows = conform(iv.select_interval(queue, "tap_dt", start, end).select("passenger_id", "station_id", "tap_dt"), TAPS)
        store.append_batch(rows, taps, f"{stamp(start)}_{stamp(end)}")
    return store.read_batches(spark, taps, TAPS)


def tap_time_zoned(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    """Tap instants as local ISO-8601 wall time with offset, and as local dates."""
    queue = read_table(spark, root, "passenger_queue")
    return queue.select(
        "passenger_id",
        "station_id",
        "tap_dt",
        T.iso_local(F.col("tap_dt"), zone).alias("tap_local"),
        T.local_date(F.col("tap_dt"), zone).alias("local_date"),
    )


# --------------------------------------------------------------------------- check SQL
# Each statement states what the query of the same name returns, over tables
# registered under their own names, with the query's default parameters.

def _ts(value: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{value.astimezone(dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S')}+00'"


# The run intervals as rows, joined to the taps by range instead of computed by arithmetic.
_GRID = f"""grid AS (
  SELECT i, make_timestamp({SPAN.start_us} + i * {SPAN.step_us}) AS s,
            make_timestamp({SPAN.start_us} + (i + 1) * {SPAN.step_us}) AS e
  FROM range({SPAN.count}) t(i))"""
_IN_GRID = "(epoch_us(q.tap_dt) > epoch_us(g.s) AND epoch_us(q.tap_dt) <= epoch_us(g.e)) OR (g.i = 0 AND epoch_us(q.tap_dt) = epoch_us(g.s))"

INTERVAL_FILTER_SQL = f"SELECT * FROM passenger_queue WHERE tap_dt BETWEEN {_ts(RANGE_START)} AND {_ts(RANGE_END)}"

INTERVAL_DELETE_SQL = f"""SELECT * FROM passenger_queue
WHERE tap_dt IS NULL OR NOT (tap_dt BETWEEN {_ts(RANGE_START)} AND {_ts(RANGE_END)})"""

INTERVAL_ASSIGN_SQL = f"""WITH {_GRID}
SELECT q.*, g.s AS interval_start, g.e AS interval_end
FROM passenger_queue q LEFT JOIN grid g ON {_IN_GRID}"""

LATE_ROWS_SQL = f"""WITH {_GRID}
SELECT q.*, g.e AS interval_end, epoch_us(q.queued_at) - epoch_us(g.e) AS late_by_us
FROM passenger_queue q JOIN grid g ON {_IN_GRID}
WHERE epoch_us(q.queued_at) > epoch_us(g.e)"""

ORPHANS_SQL = """
SELECT *, 'passenger' AS reason FROM passenger_queue q
WHERE passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.pid = q.passenger_id)
UNION ALL
SELECT *, 'station' FROM passenger_queue q
WHERE station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = q.station_id)
"""

PREVIEW_SQL = f"""SELECT * FROM passenger_queue WHERE tap_dt BETWEEN {_ts(RUN_START)} AND {_ts(RUN_END)}
ORDER BY tap_dt NULLS LAST, passenger_id NULLS LAST, station_id NULLS LAST, queued_at NULLS LAST LIMIT 20"""

CONFORM_SQL = "SELECT passenger_id AS pid, station_id, tap_dt FROM passenger_queue"

TAPS_APPEND_SQL = """
SELECT passenger_id, station_id, tap_dt FROM passenger_queue
WHERE tap_dt BETWEEN TIMESTAMPTZ '2025-11-03 14:00:00+00' AND TIMESTAMPTZ '2025-11-03 15:00:00+00'
UNION ALL
SELECT passenger_id, station_id, tap_dt FROM passenger_queue
WHERE tap_dt BETWEEN TIMESTAMPTZ '2025-11-03 15:00:00+00' AND TIMESTAMPTZ '2025-11-03 16:00:00+00'
"""

TIME_ZONED_SQL = """
WITH z AS (SELECT *, timezone('America/Los_Angeles', tap_dt) AS wall,
                  CAST((epoch(timezone('America/Los_Angeles', tap_dt)) - epoch(timezone('UTC', tap_dt))) / 60 AS INT) AS m
           FROM passenger_queue)
SELECT passenger_id, station_id, tap_dt,
       CASE WHEN tap_dt IS NOT NULL THEN strftime(wall, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN m < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(m) // 60 AS VARCHAR), 2, '0') || ':'
            || lpad(CAST(abs(m) % 60 AS VARCHAR), 2, '0') END AS tap_local,
       CAST(wall AS DATE) AS local_date
FROM z
"""

MOVE_INTERVAL_SQL = f"""
WITH c AS (SELECT * FROM passenger_queue WHERE tap_dt BETWEEN {_ts(RUN_START)} AND {_ts(RUN_END)}),
bad AS (SELECT EXISTS (SELECT 1 FROM c WHERE (passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT pid FROM passengers))
                         OR (station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations))) AS b)
SELECT *, coalesce(tap_dt BETWEEN {_ts(RUN_START)} AND {_ts(RUN_END)}, FALSE) AND NOT (SELECT b FROM bad) AS moved
FROM passenger_queue
"""
