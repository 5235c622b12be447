"""Flight-state ingest: route landed aircraft-state payloads, flatten and clean
their records, check the (unix_time, icao) key, append to the keyed flights
table, archive the stored rows per snapshot time, and set bad payloads aside.

The flights table is append-only: each ingest run adds one batch folder,
partitioned by UTC day of snapshot time, so a rerun of a run that already
committed adds nothing, and a run reads back only the days it touches. The archive is
append-only too: every archive write lands under its snapshot time and run,
and the newest run of a time replaces the older ones when the archive is
read, so nothing is ever deleted.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstone.functions import json as J
from loadstone.functions.text import strip_whitespace
from loadstone.functions.time import instant
from loadstone.operators import payloads as pl
from loadstone.operators.constraints import primary_key_violations
from loadstone.operators.spatial import close_pairs, in_boxes
from loadstone.session import work_dir
from loadstone.sources import http, store
from loadstone.sources.tables import read_table

KEY = J.FLIGHT_KEY
COLUMNS = J.FLIGHT_COLUMNS
FLIGHTS = J.FLIGHTS_SCHEMA
ARCHIVE = T.StructType(FLIGHTS.fields + [T.StructField("run", T.StringType())])
#: Rows as stored: with the payload that brought them, null for rows appended otherwise.
STORED = T.StructType(FLIGHTS.fields + [T.StructField("fetch_id", T.LongType())])
DAY_PARTITION = T.StructType([T.StructField("unix_day", T.LongType())])
QUARANTINE = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def new_run_id() -> str:
    """A run id that sorts after every earlier one from the same writer."""
    return f"{time.time_ns():020d}"


FETCH_ORDER = ("fetched_at", "fetch_id")
LANDING_ORDER = ("landed_at", "fetch_id")
SEPARATION = (9_260.0, 304.8)  # metres apart and in height: five nautical miles, a thousand feet
VISIT_GAP = 2_400  # seconds; one missed poll of a quarter-hourly series does not end a visit


# --------------------------------------------------------------------------- tables

def ensure_flights_table(spark: SparkSession, table: str) -> None:
    """Create the flights table (an empty first batch) if it has no batch yet."""
    if not any(n.startswith("batch=") for n in store.subfolders(spark, table)):
        append_flights(spark.createDataFrame([], FLIGHTS), table, "00000000000000000000")


def _day(col: str = "unix_time") -> F.Column:
    return F.floor(F.col(col) / F.lit(86_400)).cast("long")


def read_flights(spark: SparkSession, table: str, days: list[int] | None = None,
                 schema: T.StructType = FLIGHTS) -> DataFrame:
    """The flights table; with ``days``, only those UTC days of snapshot time (partition pruning)."""
    where = F.col("unix_day").isin(days) if days is not None else None
    return store.read_batches(spark, table, schema, where=where, partitions=DAY_PARTITION)


def append_flights(rows: DataFrame, table: str, batch_id: str) -> bool:
    """Append rows to the flights table, partitioned by UTC day of snapshot time; a ``fetch_id`` is kept."""
    kept = [c for c in STORED.fieldNames() if c in rows.columns]
    return store.append_batch(rows.select(*kept).withColumn("unix_day", _day()), table, batch_id,
                              partition_by=["unix_day"])


def write_archive(rows: DataFrame, archive: str, run_id: str) -> None:
    """Archive ``rows`` under ``unix_time=<t>/run=<run_id>``; appends, never deletes.

    The run counts once it is listed in the table beside the archive, which
    happens last; what a stopped run left behind is ignored.

    Rows are range-partitioned on (unix_time, icao) first, so each task writes
    a few time folders instead of every task writing to every folder, and a
    snapshot time with very many rows is still split over several tasks.
    """
    ranged = rows.select(*COLUMNS).repartitionByRange("unix_time", "icao").sortWithinPartitions("unix_time")
    ranged.withColumn("run", F.lit(run_id)).write.mode("append").partitionBy("unix_time", "run").parquet(archive)
    finished = rows.sparkSession.createDataFrame([(run_id,)], "run string")
    finished.coalesce(1).write.mode("append").parquet(_finished_runs(archive))


def _finished_runs(archive: str) -> str:
    return f"{archive.rstrip('/')}-runs"


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive as it stands: for each snapshot time, the rows of its newest finished run."""
    if not store.exists(spark, _finished_runs(archive)) or not store.exists(spark, archive):
        return spark.createDataFrame([], FLIGHTS)
    finished = spark.read.schema("run string").parquet(_finished_runs(archive))
    rows = spark.read.schema(ARCHIVE).parquet(archive).join(finished, "run", "left_semi")
    newest = rows.groupBy("unix_time").agg(F.max("run").alias("run"))
    return rows.join(newest, ["unix_time", "run"], "left_semi").select(*COLUMNS)


# --------------------------------------------------------------------------- ingest

@dataclass
class IngestOutcome:
    """Per payload: ``fetch_id``, ``status``, ``reason`` (why nothing was stored), ``stored``,
    ``done`` (a rerun that adds nothing), ``fetched_at`` and ``n_records``."""

    decisions: DataFrame
    table: str
    archive: str
    batch_id: str


def decide(routed: DataFrame, rows: DataFrame, existing: DataFrame | None,
           order: tuple[str, ...] = FETCH_ORDER) -> DataFrame:
    """Which payloads store their rows, and why the others store nothing.

    ``rows`` are the cleaned records with ``fetch_id``, ``existing`` the stored
    ones with the ``fetch_id`` that brought them. A payload that stored its
    rows before is ``done`` (a rerun of it adds nothing). An ok payload stores
    nothing on a null icao, a key repeated inside it, or a key stored by
    another payload, whether in an earlier batch or earlier in this one.
    """
    labels = routed.select(
        "fetch_id", "status", "http_status", "fetched_at", "n_records", F.struct(*order).alias("_order")
    )
    ok = labels.where(F.col("status") == pl.OK)
    faults = pl.payload_faults(rows)
    done = routed.sparkSession.createDataFrame([], "fetch_id long")
    hit_existing = done
    if existing is not None and existing.take(1):
        done = ok.select("fetch_id").join(existing.select("fetch_id"), "fetch_id", "left_semi")
        hit_existing = rows.join(existing.select(*KEY).distinct(), KEY, "left_semi").select("fetch_id").distinct()
    candidates = ok.join(faults, "fetch_id", "left_anti").join(done, "fetch_id", "left_anti").join(
        hit_existing, "fetch_id", "left_anti"
    )
    claims = rows.join(candidates.select("fetch_id", "_order"), "fetch_id").select(
        "fetch_id", "_order", *KEY
    ).distinct()
    fitted = pl.first_fit(claims, "fetch_id", "_order", KEY)
    reason = (
        F.when(F.col("status") == pl.ERROR, F.lit(pl.HTTP_ERROR))
        .when(F.col("status") == pl.MALFORMED, F.lit(pl.MALFORMED))
        .when(F.col("_fault").isNotNull(), F.col("_fault"))
        .when(F.col("_done").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("status") == pl.OK, F.when(~F.coalesce(F.col("stored"), F.lit(False)), F.lit(pl.STORED_KEY)))
    )
    return (
        labels.join(faults.withColumnRenamed("reason", "_fault"), "fetch_id", "left")
        .join(done.withColumn("_done", F.lit(True)), "fetch_id", "left")
        .join(fitted, "fetch_id", "left")
        .select(
            "fetch_id",
            "status",
            reason.alias("reason"),
            F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
            F.coalesce(F.col("_done"), F.lit(False)).alias("done"),
            "fetched_at",
            "n_records",
        )
    )


def ingest(spark: SparkSession, payloads: DataFrame, table: str, archive: str, quarantine: str,
           batch_id: str | None = None, archive_after: bool = True,
           order: tuple[str, ...] = FETCH_ORDER) -> IngestOutcome:
    """Ingest landed payloads: route, flatten, clean, key-check, append, archive, quarantine.

    Payloads count as processed one at a time in ``order``. Keys are checked
    against the stored table before anything is written. The run appends one
    batch to ``table`` (nothing if ``batch_id`` already committed), then
    archives the table's rows of every snapshot time it touched, then records
    the payloads that stored nothing in ``quarantine``.
    """
    batch_id = batch_id or new_run_id()
    ensure_flights_table(spark, table)
    routed = pl.route(payloads).drop("body").checkpoint(eager=True)
    rows = pl.flight_rows(routed, keep=["fetch_id"]).checkpoint(eager=True)
    # One value per UTC day the batch's snapshot times touch: bounded by its time span.
    days = sorted(r[0] for r in rows.select(_day()).distinct().collect())
    existing = read_flights(spark, table, days, STORED)
    decisions = decide(routed, rows, existing, order).checkpoint(eager=True)
    new_rows = rows.join(decisions.where("stored"), "fetch_id", "left_semi")
    append_flights(new_rows, table, f"run-{batch_id}")
    outcome = IngestOutcome(decisions, table, archive, batch_id)
    if archive_after:
        archive_touched(spark, outcome, routed, days)
    bad = decisions.where(F.col("reason").isNotNull()).select("fetch_id", "reason")
    store.append_batch(bad, quarantine, f"run-{batch_id}")
    return outcome


def archive_touched(spark: SparkSession, outcome: IngestOutcome, routed: DataFrame, days: list[int]) -> None:
    """Archive the table's rows for every snapshot time of a stored or done payload.

    Only the table's partitions for ``days`` (the days the batch touched) are read.
    """
    touched = outcome.decisions.where(F.col("stored") | F.col("done")).join(
        routed.select("fetch_id", "unix_time"), "fetch_id"
    ).select("unix_time").distinct()
    rows = read_flights(spark, outcome.table, days).join(touched, "unix_time", "left_semi")
    write_archive(rows, outcome.archive, new_run_id())


def _dirs(spark: SparkSession, job: str) -> tuple[str, str, str]:
    base = work_dir(spark, job)
    return f"{base}/flights", f"{base}/archive", f"{base}/quarantine"


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_payloads")


# --------------------------------------------------------------------------- queries

def payload_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payload labelled ok, empty, malformed or error."""
    return pl.route(_payloads(spark, root)).select("fetch_id", "status", "unix_time", "n_records")


def envelope_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each status-200 body parsed into its envelope: time, states present, record count."""
    return pl.envelope_view(pl.route(_payloads(spark, root)))


def states_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every ok payload, with the envelope time and record position."""
    recs = pl.state_records(pl.route(_payloads(spark, root)))
    return recs.select(
        "fetch_id", "unix_time", F.col("pos").cast("int").alias("pos"),
        F.get(F.col("record"), 0).alias("icao"), F.size("record").alias("n_positions"),
    )


def state_record_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every record of ok payloads spread into the 18 typed columns, callsign as sent."""
    recs = pl.state_records(pl.route(_payloads(spark, root)), keep=["fetch_id", "unix_time"])
    typed = pl.typed_states(recs.withColumn("pos", F.col("pos").cast("int")), keep=["fetch_id", "pos"],
                            strip_callsign=False)
    return typed.select("fetch_id", "pos", *COLUMNS)


def callsign_strip(spark: SparkSession, root: str) -> DataFrame:
    """Each record's callsign as sent and with surrounding whitespace removed."""
    recs = pl.state_records(pl.route(_payloads(spark, root)))
    raw = F.get(F.col("record"), 1)
    return recs.select("fetch_id", F.col("pos").cast("int").alias("pos"), raw.alias("callsign_raw"),
                       strip_whitespace(raw).alias("callsign"))


def flights_in_area(spark: SparkSession, root: str) -> DataFrame:
    """Records whose position lies in the polled area's box, edges included."""
    recs = pl.state_records(pl.route(_payloads(spark, root)), keep=["fetch_id", "area_id", "unix_time"])
    pts = recs.select(
        "fetch_id", "area_id", F.col("pos").cast("int").alias("pos"), "unix_time",
        F.get(F.col("record"), 0).alias("icao"),
        F.get(F.col("record"), 6).try_cast("double").alias("latitude"),
        F.get(F.col("record"), 5).try_cast("double").alias("longitude"),
    )
    areas = read_table(spark, root, "poll_areas").select("area_id", "lamin", "lamax", "lomin", "lomax")
    inside = F.col("latitude").between(F.col("lamin"), F.col("lamax")) & F.col("longitude").between(
        F.col("lomin"), F.col("lomax")
    )
    return pts.join(areas, "area_id").where(inside).select("fetch_id", "pos", "unix_time", "icao", "latitude", "longitude")


def payload_snapshot_times(spark: SparkSession, root: str) -> DataFrame:
    """Distinct snapshot times of ok payloads with their payload and area counts."""
    routed = pl.route(_payloads(spark, root)).where((F.col("status") == pl.OK) & (F.col("n_records") > 0))
    return routed.groupBy("unix_time").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.countDistinct("area_id").alias("n_areas")
    )


def flight_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key violations of (unix_time, icao) across all records of ok payloads."""
    recs = pl.state_records(pl.route(_payloads(spark, root)))
    keys = recs.select("unix_time", F.get(F.col("record"), 0).alias("icao"))
    return primary_key_violations(keys, KEY, "icao")


def frame_sql(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned rows of ok payloads, queried by name with SQL."""
    pl.flight_rows(pl.route(_payloads(spark, root))).createOrReplaceTempView("flight_states")
    return spark.sql("SELECT * FROM flight_states")


def flight_payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed payload in fetch order; the flights table at the end."""
    table, archive, quarantine = _dirs(spark, "flight_payload_ingest")
    ingest(spark, _payloads(spark, root), table, archive, quarantine)
    return read_flights(spark, table)


def poll_outcomes(landed: DataFrame, decisions: DataFrame) -> DataFrame:
    """How each poll went: ``fetch_id``, ``area_id``, ``body``, ``outcome`` and ``n_stored``.

    ``failed`` without an answer, ``malformed``, ``empty``, ``rejected`` for a
    record without an icao or with a repeated or stored key, else ``stored``.
    """
    outcome = (
        F.when(F.col("status") == pl.ERROR, F.lit("failed"))
        .when(F.col("status").isin(pl.MALFORMED, pl.EMPTY), F.col("status"))
        .when(F.col("stored"), F.lit("stored"))
        .otherwise(F.lit("rejected"))
    )
    n_stored = F.when(F.col("stored"), F.col("n_records")).otherwise(F.lit(0)).cast("long")
    known = decisions.select("fetch_id", outcome.alias("outcome"), n_stored.alias("n_stored"))
    return landed.select("fetch_id", "area_id", "body").join(known, "fetch_id")


def poll_and_ingest(spark: SparkSession, polls: DataFrame, base: str, poll: str) -> DataFrame:
    """Fetch the polls' URLs, land the bodies, ingest them in order of their times, and report on each poll.

    ``polls`` are those of :func:`loadstone.sources.http.land_polls`; tables
    lie under ``base``. No failure of a single poll ends the run.
    """
    landed = http.land_polls(polls, f"{base}/landed", poll)
    outcome = ingest(spark, landed, f"{base}/flights", f"{base}/archive", f"{base}/quarantine", batch_id=poll)
    return poll_outcomes(landed, outcome.decisions)


def visits(flights: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Stays of aircraft in the sky snapshots, which end after more than ``gap`` seconds unseen.

    One row for each visit: ``icao``, ``first_seen``, ``last_seen``,
    ``n_snapshots``, the latest ``callsign`` that isn't blank, and
    ``max_geo_altitude``.
    """
    seen = F.timestamp_seconds("unix_time")
    # A row that comes exactly when the session would end still joins it.
    session = F.session_window(seen, f"{gap} seconds").alias("visit")
    named = F.coalesce(F.col("callsign") != "", F.lit(False))
    grouped = flights.groupBy("icao", session).agg(
        F.min("unix_time").alias("first_seen"),
        F.max("unix_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max(F.when(named, F.struct("unix_time", "callsign")))["callsign"].alias("callsign"),
        F.max("geo_altitude").alias("max_geo_altitude"),
    )
    return grouped.drop("visit")


def aircraft_visits(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed payload; when each aircraft came, how long it stayed and how high it flew."""
    return visits(flight_payload_ingest(spark, root))


def traffic(flights: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and hour: positions inside the area, and the aircraft they belong to."""
    hour = (F.col("unix_time") - F.pmod(F.col("unix_time"), F.lit(3_600))).alias("hour_start")
    positions = flights.select(hour, "icao", "latitude", "longitude")
    inside = in_boxes(positions, areas.select("area_id", "lamin", "lamax", "lomin", "lomax"))
    each = inside.groupBy("area_id", "hour_start", "icao").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("area_id", "hour_start").agg(F.sum("n").alias("n_positions"), F.count(F.lit(1)).alias("n_aircraft"))


def area_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed payload; the hourly traffic over each watched area, whichever poll saw it."""
    return traffic(flight_payload_ingest(spark, root), read_table(spark, root, "poll_areas"))


def separation_losses(flights: DataFrame, distance_m: float = SEPARATION[0], altitude_m: float = SEPARATION[1]) -> DataFrame:
    """Pairs of airborne aircraft of one sky snapshot that were closer than both distances."""
    flying = flights.where("not on_ground and latitude is not null and longitude is not null and geo_altitude is not null")
    pairs = close_pairs(flying.select("unix_time", "icao", "latitude", "longitude", "geo_altitude"), "unix_time", "icao", distance_m)
    gap = F.abs(F.col("a.geo_altitude") - F.col("b.geo_altitude")).alias("altitude_gap_m")
    found = pairs.select("unix_time", F.col("a.icao").alias("icao_a"), F.col("b.icao").alias("icao_b"), "distance_m", gap)
    return found.where(F.col("altitude_gap_m") < altitude_m)


def aircraft_close_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed payload; aircraft that flew closer together than the usual safe separation."""
    return separation_losses(flight_payload_ingest(spark, root))


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that stored nothing for a fault, with the first reason that applies."""
    table, archive, quarantine = _dirs(spark, "payload_quarantine")
    ingest(spark, _payloads(spark, root), table, archive, quarantine)
    return store.read_batches(spark, quarantine, QUARANTINE)


def flight_archive_write(spark: SparkSession, root: str) -> DataFrame:
    """The archive after ingest, read back: one folder per snapshot time, the table's schema."""
    table, archive, quarantine = _dirs(spark, "flight_archive_write")
    ingest(spark, _payloads(spark, root), table, archive, quarantine)
    return read_archive(spark, archive)


def ingest_report(decisions: DataFrame) -> DataFrame:
    """Per UTC day of fetch, status, reason and whether stored: payloads, records carried, rows stored.

    A stored payload appends one row per record, so the rows stored follow
    from the decisions alone, without reading the table back.
    """
    us_per_day = 86_400_000_000
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("fetched_at")) / F.lit(us_per_day)).cast("int"))
    records = F.coalesce(F.col("n_records"), F.lit(0)).cast("long")
    return decisions.groupBy(day.alias("fetch_date"), "status", "reason", "stored").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.sum(records).alias("n_records"),
        F.sum(F.when(F.col("stored"), records).otherwise(F.lit(0).cast("long"))).alias("n_rows_stored"),
    )


def flight_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed payload; per day of fetch, what came in, what was stored and what was set aside."""
    table, archive, quarantine = _dirs(spark, "flight_ingest_report")
    outcome = ingest(spark, _payloads(spark, root), table, archive, quarantine)
    return ingest_report(outcome.decisions)


def table_archive_comparison(table: DataFrame, archive: DataFrame) -> DataFrame:
    """Per snapshot time: rows in the table, rows in the archive, and whether they hold the same rows."""
    n_table = table.groupBy("unix_time").agg(F.count(F.lit(1)).alias("n_table"))
    n_archive = archive.groupBy("unix_time").agg(F.count(F.lit(1)).alias("n_archive"))
    differ = table.select(*COLUMNS).exceptAll(archive.select(*COLUMNS)).unionByName(
        archive.select(*COLUMNS).exceptAll(table.select(*COLUMNS))
    ).select("unix_time").distinct().withColumn("_differs", F.lit(True))
    return (
        n_table.join(n_archive, "unix_time", "full_outer")
        .join(differ, "unix_time", "left")
        .select(
            "unix_time",
            F.coalesce("n_table", F.lit(0)).cast("long").alias("n_table"),
            F.coalesce("n_archive", F.lit(0)).cast("long").alias("n_archive"),
            F.col("_differs").isNull().alias("equal"),
        )
    )


def archive_table_consistency(spark: SparkSession, root: str) -> DataFrame:
    """After ingest, check per snapshot time that archive and table hold the same rows."""
    table, archive, quarantine = _dirs(spark, "archive_table_consistency")
    ingest(spark, _payloads(spark, root), table, archive, quarantine)
    return table_archive_comparison(read_flights(spark, table), read_archive(spark, archive))


def flight_ingest_retry(spark: SparkSession, root: str) -> DataFrame:
    """Rerun the ingest after a stop between the table append and the archive write.

    The first attempt ingests the earlier half of the payloads (by fetch
    order), appends, and stops before archiving. The rerun goes over all
    payloads: those already stored are done, the rest follow the normal rules,
    and the archive is brought in line with the table.
    """
    table, archive, quarantine = _dirs(spark, "flight_ingest_retry")
    payloads = _payloads(spark, root)
    cut = payloads.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5).alias("m")).first()["m"]
    if cut is not None:
        first = payloads.where(F.unix_micros("fetched_at") <= F.lit(cut))
        ingest(spark, first, table, archive, quarantine, archive_after=False)
    ingest(spark, payloads, table, archive, quarantine)
    return read_flights(spark, table)


def _batch_rows(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    payloads = _payloads(spark, root).where(F.col("fetched_at").between(instant(start), instant(end)))
    return pl.flight_rows(pl.route(payloads))


def append_if_absent(spark: SparkSession, batch: DataFrame, table: str, report: str, batch_id: str) -> None:
    """Append a batch of rows, adding only keys that are not yet stored.

    Repeated rows count once; rows whose key is stored are skipped; keys with
    a null icao or held by two different rows are skipped and reported.
    """
    ensure_flights_table(spark, table)
    rows = batch.select(*COLUMNS).distinct()
    per_key = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.where(F.col("icao").isNull() | (F.col("_n") > 1))
    store.append_batch(bad.select(*KEY, F.col("_n").alias("n_rows")), report, batch_id)
    fresh = rows.join(bad.select(*KEY), [rows[k].eqNullSafe(bad[k]) for k in KEY], "left_anti")
    # One value per UTC day the batch touches: bounded by its time span.
    days = sorted(r[0] for r in rows.select(_day()).distinct().collect())
    fresh = fresh.join(read_flights(spark, table, days).select(*KEY), KEY, "left_anti")
    append_flights(fresh, table, batch_id)


def flight_append_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Append two overlapping batches of states, adding only keys not yet stored."""
    base = work_dir(spark, "flight_append_if_absent")
    table, report = f"{base}/flights", f"{base}/skipped_keys"
    append_if_absent(spark, _batch_rows(spark, root, "2025-11-03T00:00:00Z", "2025-11-03T12:00:00Z"), table, report, "a")
    append_if_absent(spark, _batch_rows(spark, root, "2025-11-03T06:00:00Z", "2025-11-03T18:00:00Z"), table, report, "b")
    return read_flights(spark, table)

