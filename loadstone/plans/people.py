"""People dimension jobs: compare delivered snapshots with the Type-2 people
dimension, load them, and answer questions about the dimension's history.

Every job reads the warehouse tables from a folder ``root`` (one Parquet file
per table). Jobs that change the dimension write each new state to its own
folder under the session's shared work folder and read it back, which also
cuts the lineage between successive loads.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators import dimensions as dims
from loadstone.operators.dimensions import PEOPLE, DimensionSpec, SnapshotRejected
from loadstone.operators.keys import dense_rank_keys
from loadstone.operators.late_snapshots import splice_snapshot
from loadstone.operators.relational import not_in, one_sided_rows, set_difference
from loadstone.plans.dimension_store import DimensionStore
from loadstone.session import work_dir
from loadstone.sources import store
from loadstone.sources.tables import DIM_PEOPLE, read_table, table_path

DEFAULT_SNAPSHOT = "people_v1"
LATE_SNAPSHOT = "people_v3"
CYCLE = ("people_v1", "people_v2", "people_v3")
DEFAULT_INSTANT = dt.datetime(2025, 11, 3, 12, 0, tzinfo=dt.timezone.utc)
_DIM_COLUMNS = DIM_PEOPLE.fieldNames()


# --------------------------------------------------------------------------- inputs

def snapshot_rows(snapshots: DataFrame, name: str, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """The business rows of one named snapshot, as delivered (repeats kept)."""
    return snapshots.where(F.col("snapshot_name") == F.lit(name)).select(*spec.business)


def _from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def snapshot_as_of(snapshots: DataFrame, name: str) -> dt.datetime:
    """The load time of one snapshot (one value per snapshot), as a UTC instant."""
    value = snapshots.where(F.col("snapshot_name") == F.lit(name)).agg(F.max(F.unix_micros("as_of"))).first()[0]
    if value is None:
        raise ValueError(f"no snapshot named {name!r}")
    return _from_micros(value)


def snapshot_schedule(snapshots: DataFrame) -> list[tuple[str, dt.datetime]]:
    """Snapshot names with their load time, oldest first, ties by name (one row per snapshot)."""
    rows = snapshots.groupBy("snapshot_name").agg(F.max(F.unix_micros("as_of")).alias("us")).collect()
    out = [(r["snapshot_name"], _from_micros(r["us"])) for r in rows]
    return sorted(out, key=lambda r: (r[1], r[0]))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "dim_people"), read_table(spark, root, "people_snapshots")


# --------------------------------------------------------------------------- loads

def stage_snapshots(spark: SparkSession, snapshots: DataFrame, path: str, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Write the delivered snapshots once, partitioned by name, and read them back.

    Every later read of one snapshot (the key check, each load) then prunes to
    that snapshot's folder instead of scanning all of them again.
    """
    cols = ["snapshot_name", "as_of", *spec.business]
    snapshots.select(*cols).write.mode("errorifexists").partitionBy("snapshot_name").parquet(path)
    return spark.read.schema(snapshots.select(*cols).schema).parquet(path).select(*cols)


def replay_snapshots(spark: SparkSession, dim: DataFrame, snapshots: DataFrame, store_root: str,
                     spec: DimensionSpec = PEOPLE, log: list[tuple] | None = None) -> DataFrame:
    """Load every snapshot in ``snapshots``, oldest first, and return the final dimension.

    Snapshots with a null or conflicting key are skipped and reported in
    ``store_root/rejected``. When ``log`` is given it receives one entry per
    snapshot: name, load time, rejected, and the number of inserted, updated
    and removed members.
    """
    snapshots = stage_snapshots(spark, snapshots, f"{store_root}/snapshots", spec)
    violations = dims.key_violations(snapshots, spec, group=["snapshot_name"])
    violations.write.mode("errorifexists").parquet(f"{store_root}/rejected")
    rejected = {
        r["snapshot_name"]
        for r in spark.read.parquet(f"{store_root}/rejected").select("snapshot_name").distinct().collect()
    }
    stored = DimensionStore(spark, store_root, dim, spec)
    for name, as_of in snapshot_schedule(snapshots):
        counts: dict[str, int] = {}
        if name not in rejected:
            stored.load(name, as_of, snapshot_rows(snapshots, name, spec), counts=counts, checked=True)
        if log is not None:
            log.append((name, as_of, name in rejected, *(counts.get(kind, 0) for kind in ("insert", "update", "delete"))))
    return stored.current()


def final_dimension(spark: SparkSession, root: str, job: str) -> DataFrame:
    dim, snapshots = _inputs(spark, root)
    return replay_snapshots(spark, dim, snapshots, work_dir(spark, job))


# --------------------------------------------------------------------------- queries

def dim_load_snapshot(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Load one named snapshot into the people dimension; returns the new dimension.

    The dimension table is created if absent. A rejected snapshot leaves the
    dimension unchanged.
    """
    dim_path = table_path(root, "dim_people")
    store.ensure_table(spark, dim_path, DIM_PEOPLE)
    dim = spark.read.schema(DIM_PEOPLE).parquet(dim_path)
    snapshots = read_table(spark, root, "people_snapshots")
    stored = DimensionStore(spark, work_dir(spark, "dim_load_snapshot"), dim)
    with suppress(SnapshotRejected):  # the store keeps the report
        stored.load(name, snapshot_as_of(snapshots, name), snapshot_rows(snapshots, name))
    return stored.current()


def dim_load_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Load three snapshots and then the first one again into one stored dimension; its final rows.

    Each run builds on what the last one stored. The first snapshot comes back
    two days after the third. A rejected snapshot changes nothing.
    """
    dim, snapshots = _inputs(spark, root)
    stored = DimensionStore(spark, work_dir(spark, "dim_load_cycle"), dim)
    times = {name: snapshot_as_of(snapshots, name) for name in CYCLE}
    for name, as_of in [*times.items(), (CYCLE[0], times[CYCLE[-1]] + dt.timedelta(hours=48))]:
        with suppress(SnapshotRejected):
            stored.load(name, as_of, snapshot_rows(snapshots, name))
    return stored.current()


def dim_load_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Replay every delivered snapshot, oldest first; the final dimension."""
    return final_dimension(spark, root, "dim_load_all_snapshots")


def correct_history(spark: SparkSession, dim: DataFrame, snapshots: DataFrame, name: str, rejected: set[str], path: str) -> DataFrame:
    """Load snapshot ``name`` into a dimension that already took all others, and store the result at ``path``.

    ``rejected`` names the snapshots that were skipped. A late snapshot with a
    null or conflicting key changes nothing.
    """
    rows = snapshot_rows(snapshots, name)
    if dims.snapshot_is_clean(rows):
        times = {other: at for other, at in snapshot_schedule(snapshots) if other not in rejected}
        later = [at for at in times.values() if at > times[name]]
        dim = splice_snapshot(dim, rows, times[name], min(later, default=None))
    dim.select(*_DIM_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.schema(DIM_PEOPLE).parquet(path)


def late_load(spark: SparkSession, root: str, name: str, job: str) -> tuple[DataFrame, DataFrame, set[str], str]:
    """Load all snapshots but ``name``; the dimension, all snapshots, the rejected ones, and the job's folder."""
    dim, snapshots = _inputs(spark, root)
    out = work_dir(spark, job)
    before = replay_snapshots(spark, dim, snapshots.where(F.col("snapshot_name") != name), f"{out}/before")
    rejected = {r[0] for r in spark.read.parquet(f"{out}/before/rejected").select("snapshot_name").distinct().collect()}
    return before, snapshots, rejected, out


def dim_late_snapshot(spark: SparkSession, root: str, name: str = LATE_SNAPSHOT) -> DataFrame:
    """Load every other snapshot, then ``name``, which arrives last, into its own place in the history."""
    before, snapshots, rejected, out = late_load(spark, root, name, "dim_late_snapshot")
    return correct_history(spark, before, snapshots, name, rejected, f"{out}/corrected")


def _changes(spark: SparkSession, root: str, name: str) -> DataFrame:
    dim, snapshots = _inputs(spark, root)
    rows = snapshot_rows(snapshots, name)
    if not dims.snapshot_is_clean(rows):
        return spark.createDataFrame([], "change string, pid bigint, name string, address string")
    return dims.classify(rows, dim)


def dim_load_dry_run(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """What loading a snapshot would change, without writing anything."""
    return _changes(spark, root, name)


def _change_rows(spark: SparkSession, root: str, name: str, kind: str) -> DataFrame:
    return _changes(spark, root, name).where(F.col("change") == kind).select(*PEOPLE.business).distinct()


def dim_changes_inserted(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Snapshot rows of members with no current version."""
    return _change_rows(spark, root, name, dims.INSERT)


def dim_changes_updated_new(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Snapshot rows of members whose current values differ: the new values."""
    return _change_rows(spark, root, name, dims.UPDATE_NEW)


def dim_changes_updated_old(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Current rows of members whose values changed: the old values."""
    return _change_rows(spark, root, name, dims.UPDATE_OLD)


def dim_changes_removed(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Current rows of members absent from the snapshot."""
    return _change_rows(spark, root, name, dims.DELETE)


def scd1_people_load(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Load one snapshot as a Type-1 dimension (overwrite in place, keep keys)."""
    dim, snapshots = _inputs(spark, root)
    rows = snapshot_rows(snapshots, name)
    if not dims.snapshot_is_clean(rows):
        return dim
    out = f"{work_dir(spark, 'scd1_people_load')}/state=000001"
    dims.scd1(dim, rows, snapshot_as_of(snapshots, name)).select(*_DIM_COLUMNS).write.parquet(out)
    return spark.read.schema(DIM_PEOPLE).parquet(out)


def dim_load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered snapshot, in load order: whether it was rejected, and the
    members it inserted, updated and removed when replayed into the dimension."""
    dim, snapshots = _inputs(spark, root)
    log: list[tuple] = []
    out = work_dir(spark, "dim_load_report")
    replay_snapshots(spark, dim, snapshots, out, log=log)
    rows = [(i, *entry) for i, entry in enumerate(log, start=1)]
    return spark.createDataFrame(
        rows,
        "load_order int, snapshot_name string, as_of timestamp, rejected boolean, "
        "n_inserted long, n_updated long, n_removed long",
    )


def dim_point_in_time(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_INSTANT) -> DataFrame:
    """Each person's version valid at instant ``at``, after every snapshot is loaded."""
    final = final_dimension(spark, root, "dim_point_in_time")
    return dims.valid_at(final, at).select("people_key", "pid", "name", "address")


def dim_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The open (current) version rows of the people dimension."""
    return dims.current_rows(read_table(spark, root, "dim_people"))


def dim_expire_rows(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Soft-delete members missing from a snapshot by closing their open versions."""
    dim, snapshots = _inputs(spark, root)
    return dims.expire_missing(dim, snapshot_rows(snapshots, name), snapshot_as_of(snapshots, name))


def dim_surrogate_keys(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Dense keys for a snapshot's distinct rows, continuing after the largest key."""
    dim, snapshots = _inputs(spark, root)
    rows = snapshot_rows(snapshots, name).where(F.col("pid").isNotNull()).distinct()
    order = [F.col("pid").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("address").asc_nulls_first()]
    return dense_rank_keys(rows, order, dims.max_key(dim), "people_key").select("people_key", *PEOPLE.business)


def dim_insert_defaults(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """A snapshot's distinct rows as new dimension rows with the insert defaults."""
    snapshots = read_table(spark, root, "people_snapshots")
    rows = snapshot_rows(snapshots, name).distinct()
    return dims.with_insert_defaults(rows, snapshot_as_of(snapshots, name))


def snapshot_except_current(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Distinct snapshot rows equal to no current row (null equals null)."""
    dim, snapshots = _inputs(spark, root)
    return set_difference(snapshot_rows(snapshots, name), dims.business_rows(dims.current_rows(dim)))


def snapshot_symmetric_diff(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Rows on one side only, snapshot versus current rows, tagged by side."""
    dim, snapshots = _inputs(spark, root)
    cur = dims.business_rows(dims.current_rows(dim))
    return one_sided_rows(snapshot_rows(snapshots, name), cur, "snapshot", "dimension")


def snapshot_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null and conflicting business keys of every delivered snapshot."""
    snapshots = read_table(spark, root, "people_snapshots")
    return dims.key_violations(snapshots, PEOPLE, group=["snapshot_name"])


def known_pid_rows(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Snapshot rows whose key already has a current version (semi join)."""
    dim, snapshots = _inputs(spark, root)
    return snapshot_rows(snapshots, name).join(dims.current_rows(dim).select("pid"), "pid", "left_semi")


def new_pid_rows_not_in(spark: SparkSession, root: str, name: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Snapshot rows whose key is NOT IN the current keys, with SQL's null rules."""
    dim, snapshots = _inputs(spark, root)
    return not_in(snapshot_rows(snapshots, name), "pid", dims.current_rows(dim).select("pid"))


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The dimension's business columns, every row kept."""
    return dims.business_rows(read_table(spark, root, "dim_people"))


def dim_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Broken-history findings of the stored dimension, one row per row and issue."""
    return dims.history_issues(read_table(spark, root, "dim_people"))


def dim_history_repair(spark: SparkSession, root: str) -> DataFrame:
    """The stored dimension with overlapping versions closed at the next start and
    current flags that match open versions; ``repaired`` marks the changed rows."""
    return dims.repair_history(read_table(spark, root, "dim_people"))


def tap_people_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each queued tap with the key of its passenger's current dimension version."""
    queue = read_table(spark, root, "passenger_queue").select("passenger_id", "station_id", "tap_dt")
    looked = dims.current_key_lookup(queue, "passenger_id", read_table(spark, root, "dim_people"))
    return looked.select("people_key", "passenger_id", "station_id", "tap_dt")


def repointed_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored tap facts with the version of a corrected dimension that was valid at each tap.

    Adds ``effective_dt``, ``name`` and ``address`` of that version, and
    ``corrected``: whether name, address or the version's existence differ
    from what the fact's old key stands for. Keys keep their meaning when a
    dimension is corrected, so the old attributes are read from it as well.
    """
    shown = F.struct("name", "address")
    old = dim.select(F.col("people_key").alias("old_key"), shown.alias("old"))
    new = dim.select("people_key", "effective_dt", "name", "address", shown.alias("new"))
    taps = ["passenger_id", "station_id", "tap_dt"]
    keyed = dims.versioned_key_lookup(facts.select(F.col("people_key").alias("old_key"), *taps), "passenger_id", "tap_dt", dim)
    both = keyed.join(dims.hashed(old), "old_key", "left").join(dims.hashed(new), "people_key", "left")
    return both.select("people_key", *taps, "effective_dt", "name", "address", (~F.col("old").eqNullSafe(F.col("new"))).alias("corrected"))


def fact_taps_correct(spark: SparkSession, root: str, name: str = LATE_SNAPSHOT) -> DataFrame:
    """Store tap facts, load the late snapshot ``name``, and repoint the facts to the versions that really were valid."""
    before, snapshots, rejected, out = late_load(spark, root, name, "fact_taps_correct")
    facts = keyed_taps(read_table(spark, root, "passenger_queue"), before)
    store.append_batch(facts, f"{out}/fact_taps", "before")
    dim = correct_history(spark, before, snapshots, name, rejected, f"{out}/corrected")
    fixed = repointed_facts(store.read_batches(spark, f"{out}/fact_taps", facts.schema), dim)
    store.append_batch(fixed, f"{out}/fact_taps_corrected", "after")
    return store.read_batches(spark, f"{out}/fact_taps_corrected", fixed.schema)


def keyed_taps(queue: DataFrame, dim: DataFrame) -> DataFrame:
    """Every queued tap that has a time, with the key of the person version valid then."""
    facts = queue.where(F.col("tap_dt").isNotNull()).select("passenger_id", "station_id", "tap_dt")
    return dims.versioned_key_lookup(facts, "passenger_id", "tap_dt", dim).select("people_key", "passenger_id", "station_id", "tap_dt")


def fact_taps_load(spark: SparkSession, root: str) -> DataFrame:
    """Tap facts keyed to the person version valid at each tap, appended to a fact table."""
    final = final_dimension(spark, root, "fact_taps_load")
    keyed = keyed_taps(read_table(spark, root, "passenger_queue"), final)
    table = f"{work_dir(spark, 'fact_taps')}/fact_taps"
    store.append_batch(keyed, table, "load-all-snapshots")
    return store.read_batches(spark, table, keyed.schema)



# --------------------------------------------------------------------------- check SQL
# Each statement states what the query of the same name returns, over tables
# registered under their own names (``dim_people``, ``people_snapshots``, ...),
# with the query's default parameters. They serve as independent checks.

_SNAP = "SELECT pid, name, address FROM people_snapshots WHERE snapshot_name = 'people_v1'"
_CUR = "SELECT pid, name, address FROM dim_people WHERE currently_active"

CURRENT_ROWS_SQL = "SELECT * FROM dim_people WHERE currently_active"

BUSINESS_COLUMNS_SQL = "SELECT pid, name, address FROM dim_people"

SNAPSHOT_EXCEPT_CURRENT_SQL = f"{_SNAP} EXCEPT {_CUR}"

SNAPSHOT_SYMMETRIC_DIFF_SQL = f"""
SELECT 'snapshot' AS side, * FROM ({_SNAP} EXCEPT {_CUR})
UNION ALL
SELECT 'dimension' AS side, * FROM ({_CUR} EXCEPT {_SNAP})
"""

KNOWN_PID_ROWS_SQL = f"SELECT * FROM ({_SNAP}) s WHERE pid IN (SELECT pid FROM dim_people WHERE currently_active)"

NEW_PID_ROWS_NOT_IN_SQL = f"SELECT * FROM ({_SNAP}) s WHERE pid NOT IN (SELECT pid FROM dim_people WHERE currently_active)"

SNAPSHOT_KEY_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT snapshot_name, pid, name, address FROM people_snapshots),
g AS (SELECT snapshot_name, pid, count(*) AS n_rows FROM d GROUP BY snapshot_name, pid)
SELECT snapshot_name, pid, CASE WHEN pid IS NULL THEN 'null_pid' ELSE 'conflict' END AS reason, n_rows
FROM g WHERE pid IS NULL OR n_rows >= 2
"""

INSERT_DEFAULTS_SQL = """
SELECT DISTINCT pid, name, address, as_of AS effective_dt, CAST(NULL AS TIMESTAMPTZ) AS expired_dt,
       TRUE AS currently_active
FROM people_snapshots WHERE snapshot_name = 'people_v1'
"""

SURROGATE_KEYS_SQL = f"""
WITH d AS (SELECT DISTINCT pid, name, address FROM ({_SNAP}) WHERE pid IS NOT NULL)
SELECT (SELECT max(people_key) FROM dim_people)
       + row_number() OVER (ORDER BY pid ASC NULLS FIRST, name ASC NULLS FIRST, address ASC NULLS FIRST) AS people_key,
       pid, name, address
FROM d
"""

EXPIRE_MISSING_SQL = """
WITH n AS (SELECT DISTINCT pid FROM people_snapshots WHERE snapshot_name = 'people_v1' AND pid IS NOT NULL),
t AS (SELECT max(as_of) AS t FROM people_snapshots WHERE snapshot_name = 'people_v1'),
d AS (SELECT *, currently_active AND pid NOT IN (SELECT pid FROM n) AS closing FROM dim_people)
SELECT people_key, pid, name, address, effective_dt,
       CASE WHEN closing THEN (SELECT t FROM t) ELSE expired_dt END AS expired_dt,
       CASE WHEN closing THEN FALSE ELSE currently_active END AS currently_active
FROM d
"""

# Change sets, stated with EXISTS tests rather than a join: a snapshot key is
# new without a current row; it changed when it has several current rows or
# none equal to its snapshot row; a current key missing from the snapshot is
# removed. A snapshot with a null or conflicting key gives nothing.
_CHANGE_BASE = f"""
WITH s AS (SELECT DISTINCT * FROM ({_SNAP})),
clean AS (SELECT NOT EXISTS (SELECT pid FROM s GROUP BY pid HAVING pid IS NULL OR count(*) > 1) AS ok),
c AS ({_CUR}),
ins AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.pid = s.pid)),
upd AS (SELECT * FROM s WHERE EXISTS (SELECT 1 FROM c WHERE c.pid = s.pid)
          AND ((SELECT count(*) FROM c WHERE c.pid = s.pid) > 1
               OR NOT EXISTS (SELECT 1 FROM c WHERE c.pid = s.pid AND c.name IS NOT DISTINCT FROM s.name
                                AND c.address IS NOT DISTINCT FROM s.address))),
old AS (SELECT * FROM c WHERE pid IN (SELECT pid FROM upd)),
gone AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.pid = c.pid))
"""

CHANGES_INSERTED_SQL = _CHANGE_BASE + "SELECT DISTINCT * FROM ins WHERE (SELECT ok FROM clean)"
CHANGES_UPDATED_NEW_SQL = _CHANGE_BASE + "SELECT DISTINCT * FROM upd WHERE (SELECT ok FROM clean)"
CHANGES_UPDATED_OLD_SQL = _CHANGE_BASE + "SELECT DISTINCT * FROM old WHERE (SELECT ok FROM clean)"
CHANGES_REMOVED_SQL = _CHANGE_BASE + "SELECT DISTINCT * FROM gone WHERE (SELECT ok FROM clean)"
DRY_RUN_SQL = _CHANGE_BASE + """
SELECT * FROM (
  SELECT 'insert' AS change, * FROM ins UNION ALL
  SELECT 'update_new', * FROM upd UNION ALL
  SELECT 'update_old', * FROM old UNION ALL
  SELECT 'delete', * FROM gone
) WHERE (SELECT ok FROM clean)
"""

LOAD_SNAPSHOT_SQL = _CHANGE_BASE + """,
t AS (SELECT max(as_of) AS t FROM people_snapshots WHERE snapshot_name = 'people_v1'),
closing AS (SELECT pid FROM (SELECT pid FROM upd UNION SELECT pid FROM gone) WHERE (SELECT ok FROM clean)),
fresh AS (SELECT * FROM (SELECT * FROM ins UNION ALL SELECT * FROM upd) WHERE (SELECT ok FROM clean))
SELECT people_key, pid, name, address, effective_dt,
       CASE WHEN currently_active AND pid IN (SELECT pid FROM closing) THEN (SELECT t FROM t) ELSE expired_dt END,
       CASE WHEN currently_active AND pid IN (SELECT pid FROM closing) THEN FALSE ELSE currently_active END
FROM dim_people
UNION ALL
SELECT (SELECT max(people_key) FROM dim_people) + row_number() OVER (ORDER BY pid),
       pid, name, address, (SELECT t FROM t), CAST(NULL AS TIMESTAMPTZ), TRUE
FROM fresh
"""

SCD1_LOAD_SQL = f"""
WITH s0 AS (SELECT DISTINCT * FROM ({_SNAP})),
clean AS (SELECT NOT EXISTS (SELECT pid FROM s0 GROUP BY pid HAVING pid IS NULL OR count(*) > 1) AS ok),
s AS (SELECT * FROM s0 WHERE (SELECT ok FROM clean)),
t AS (SELECT max(as_of) AS t FROM people_snapshots WHERE snapshot_name = 'people_v1')
SELECT d.people_key, d.pid,
       CASE WHEN d.currently_active AND s.pid IS NOT NULL THEN s.name ELSE d.name END,
       CASE WHEN d.currently_active AND s.pid IS NOT NULL THEN s.address ELSE d.address END,
       d.effective_dt,
       CASE WHEN d.currently_active AND s.pid IS NULL AND (SELECT ok FROM clean) THEN (SELECT t FROM t)
            ELSE d.expired_dt END,
       CASE WHEN d.currently_active AND s.pid IS NULL AND (SELECT ok FROM clean) THEN FALSE
            ELSE d.currently_active END
FROM dim_people d LEFT JOIN s ON s.pid = d.pid
UNION ALL
SELECT (SELECT max(people_key) FROM dim_people) + row_number() OVER (ORDER BY pid),
       pid, name, address, (SELECT t FROM t), CAST(NULL AS TIMESTAMPTZ), TRUE
FROM s WHERE pid NOT IN (SELECT pid FROM dim_people WHERE currently_active)
"""

# Pairwise statement of the audit: two versions overlap when both spans are
# non-empty and each starts before the other ends.
HISTORY_AUDIT_SQL = """
WITH v AS (SELECT people_key, pid, effective_dt AS s,
                  coalesce(expired_dt, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS e,
                  currently_active, expired_dt, effective_dt FROM dim_people)
SELECT a.people_key, a.pid, 'overlap' AS issue FROM v a
WHERE a.s < a.e AND EXISTS (SELECT 1 FROM v b WHERE b.pid = a.pid AND b.people_key <> a.people_key
                            AND b.s < b.e AND a.s < b.e AND b.s < a.e)
UNION ALL
SELECT people_key, pid, 'multiple_current' FROM v a
WHERE currently_active AND (SELECT count(*) FROM v b WHERE b.pid = a.pid AND b.currently_active) >= 2
UNION ALL
SELECT people_key, pid, 'open_not_current' FROM v WHERE expired_dt IS NULL AND currently_active IS NOT TRUE
UNION ALL
SELECT people_key, pid, 'expired_but_current' FROM v WHERE currently_active AND expired_dt IS NOT NULL
UNION ALL
SELECT people_key, pid, 'empty_span' FROM v WHERE expired_dt <= effective_dt
"""

# The repair stated with a per-member window: each non-empty span ends no later
# than the start of the member's next span; open versions are the current ones.
HISTORY_REPAIR_SQL = """
WITH v AS (SELECT *, coalesce(expired_dt, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS e FROM dim_people),
placed AS (
  SELECT *, lead(effective_dt) OVER (PARTITION BY pid ORDER BY effective_dt, people_key) AS nxt
  FROM v WHERE pid IS NOT NULL AND effective_dt < e),
fixed AS (
  SELECT people_key, pid, name, address, effective_dt,
         CASE WHEN nxt IS NOT NULL AND nxt < e THEN nxt ELSE expired_dt END AS new_exp,
         expired_dt AS old_exp, currently_active AS old_current
  FROM placed
  UNION ALL
  SELECT people_key, pid, name, address, effective_dt, expired_dt, expired_dt, currently_active
  FROM v WHERE pid IS NOT NULL AND effective_dt IS NOT NULL AND NOT (effective_dt < e))
SELECT people_key, pid, name, address, effective_dt, new_exp AS expired_dt, new_exp IS NULL AS currently_active,
       (new_exp IS DISTINCT FROM old_exp) OR ((new_exp IS NULL) IS DISTINCT FROM old_current) AS repaired
FROM fixed
UNION ALL
SELECT people_key, pid, name, address, effective_dt, expired_dt, currently_active, FALSE
FROM v WHERE pid IS NULL OR effective_dt IS NULL
"""

CURRENT_KEY_LOOKUP_SQL = """
SELECT (SELECT max(people_key) FROM dim_people d WHERE d.currently_active AND d.pid = q.passenger_id) AS people_key,
       passenger_id, station_id, tap_dt
FROM passenger_queue q
"""
