"""Hand-written cases on small invented rows, covering the edge rules."""

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadstone.functions.time import IntervalGrid
from loadstone.operators import dimensions as D
from loadstone.operators import intervals as iv
from loadstone.operators import payloads as pl
from loadstone.plans import flights as FL
from loadstone.plans import queue as Q
from loadstone.plans.dimension_store import DimensionStore
from loadstone.sources import store
from loadstone.sources.claims import ClaimedQueue
from loadstone.sources.tables import DIM_PEOPLE, PASSENGER_QUEUE, TAPS

UTC = dt.timezone.utc
T1, T2, T3, T4, T5 = (dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 11, 21, 25, 28))
COLS = DIM_PEOPLE.fieldNames()


def _naive(t):
    return None if t is None else t.replace(tzinfo=None)


def _snap(spark, rows):
    return spark.createDataFrame(rows, "pid long, name string, address string")


def _load(spark, dim, rows, at):
    stored = DimensionStore(spark, tempfile.mkdtemp(), dim)
    stored.load("case", at, _snap(spark, rows))
    return stored.current()


# Invented people: Ana, Bo, Cy and Di moving between streets.
S1 = [(1, "Ana", "Oak"), (2, "Bo", "Elm"), (3, "Cy", None)]
S2 = [(1, "Ana", "Pine"), (3, "Cy", None), (4, "Di", "Ash"), (4, "Di", "Ash")]
S3 = [(1, "Ana", "Oak"), (2, "Bo", "Elm"), (3, "Cy", "Fir"), (4, "Di", "Ash")]


@pytest.fixture(scope="module")
def people_store(spark, tmp_path_factory):
    stored = DimensionStore(spark, str(tmp_path_factory.mktemp("people")), spark.createDataFrame([], DIM_PEOPLE))
    for rows, at in ((S1, T1), (S2, T2), (S3, T3), (S1, T4)):
        stored.load("case", at, _snap(spark, rows))
    return stored


@pytest.fixture(scope="module")
def history(people_store):
    return people_store.current()


def test_four_load_history(history):
    expected = {
        (1, 1, "Ana", "Oak", T1, T2, False),
        (2, 2, "Bo", "Elm", T1, T2, False),
        (3, 3, "Cy", None, T1, T3, False),
        (4, 1, "Ana", "Pine", T2, T3, False),
        (5, 4, "Di", "Ash", T2, T4, False),
        (6, 1, "Ana", "Oak", T3, None, True),
        (7, 2, "Bo", "Elm", T3, None, True),
        (8, 3, "Cy", "Fir", T3, T4, False),
        (9, 3, "Cy", None, T4, None, True),
    }
    got = {tuple(r) for r in history.collect()}
    assert got == {(k, p, n, a, _naive(e), _naive(x), c) for k, p, n, a, e, x, c in expected}


def test_reload_changes_nothing(spark, history):
    again = _load(spark, history, S1, T5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, history.collect()))


def test_only_current_rows_expire(spark, history):
    after = {r["people_key"]: r for r in _load(spark, history, S2, T5).collect()}
    assert after[6]["expired_dt"] == _naive(T5) and after[7]["expired_dt"] == _naive(T5)
    assert after[1]["expired_dt"] == _naive(T2) and after[2]["expired_dt"] == _naive(T2)


def test_empty_snapshot_expires_every_member(spark, history):
    after = _load(spark, history, [], T5)
    assert {r["people_key"] for r in after.collect() if r["expired_dt"] == _naive(T5)} == {6, 7, 9}
    assert not [r for r in after.collect() if r["currently_active"]]


@pytest.mark.parametrize("rows", [[(None, "X", "Y")], [(5, "Ed", "Oak"), (5, "Ed", "Elm")]])
def test_bad_keys_reject_the_snapshot(spark, history, rows, tmp_path):
    stored = DimensionStore(spark, str(tmp_path), history)
    with pytest.raises(D.SnapshotRejected):
        stored.load("bad", T5, _snap(spark, rows))
    assert sorted(map(tuple, stored.current().collect())) == sorted(map(tuple, history.collect()))


def test_every_bad_key_is_reported(spark, history, tmp_path):
    rows = spark.range(1500).selectExpr("id AS pid", "explode(array('a', 'b')) AS name", "'x' AS address")
    with pytest.raises(D.SnapshotRejected) as error:
        DimensionStore(spark, str(tmp_path), history).load("bad", T5, rows)
    assert error.value.keys == 1500 == spark.read.parquet(error.value.report).select("pid").distinct().count()


def test_a_stop_between_the_two_writes_leaves_no_trace(spark, people_store, tmp_path):
    stored = DimensionStore(spark, str(tmp_path), people_store.current())
    before = sorted(map(tuple, stored.current().collect()))
    closed = stored.current().where("currently_active").selectExpr(
        "people_key", "pid", "name", "address", "effective_dt", "current_timestamp() AS expired_dt", "false AS currently_active")
    store.append_batch(closed, f"{stored.root}/history", "stopped")
    assert sorted(map(tuple, stored.current().collect())) == before
    stored.load("next", T5, _snap(spark, S2))
    rows = stored.current().collect()
    assert len(rows) == len({r["people_key"] for r in rows}) == len(before) + 2


def test_several_current_rows_count_as_a_change(spark):
    dim = spark.createDataFrame(
        [(10, 1, "Ana", "Oak", dt.datetime(2023, 1, 1), None, True),
         (11, 1, "Ana", "Oak", dt.datetime(2023, 2, 1), None, True),
         (12, 2, "Bo", "Elm", dt.datetime(2023, 1, 1), None, None)],
        DIM_PEOPLE,
    )
    changes = sorted(tuple(r) for r in D.classify(_snap(spark, [(1, "Ana", "Oak"), (2, "Bo", "Elm")]), dim).collect())
    assert changes == [("insert", 2, "Bo", "Elm"), ("update_new", 1, "Ana", "Oak"),
                       ("update_old", 1, "Ana", "Oak"), ("update_old", 1, "Ana", "Oak")]


def _at(minute, micro=0):
    return dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minute, microseconds=micro)


QUEUE = [
    (1, 1, _at(0), _at(-60)),           # on the first start: first run
    (2, 1, _at(7), _at(-60)),           # two identical rows: both move
    (2, 1, _at(7), _at(-60)),
    (3, 1, _at(15), _at(-60)),          # on the shared edge: the earlier run takes it
    (4, 1, _at(15, 1), _at(-60)),       # just after the edge: second run
    (5, 1, _at(45), _at(-60)),          # future row: stays
    (6, 1, _at(5), _at(20)),            # queued after its run: late, stays
    (7, 1, None, _at(-60)),             # no time: stays
]


def test_queue_runs_in_order(spark):
    queue = spark.createDataFrame(QUEUE, "passenger_id long, station_id long, tap_dt timestamp, queued_at timestamp")
    passengers = spark.createDataFrame([(i,) for i in range(1, 8)], "pid long")
    stations = spark.createDataFrame([(1,)], "station_id long")
    grid = IntervalGrid(_at(0), _at(45), dt.timedelta(minutes=15))
    rows, runs, _ = iv.replay_runs(queue, "tap_dt", "queued_at", grid,
                                   [("passenger_id", passengers, "pid"), ("station_id", stations, "station_id")])
    moved = sorted((r["passenger_id"], r["_run"]) for r in rows.collect())
    assert moved == [(1, 0), (2, 0), (2, 0), (3, 0), (4, 1), (5, 2), (6, None), (7, None)]
    assert not any(r["failed"] for r in runs.collect())


def test_orphan_edge_row_fails_both_runs(spark):
    # The edge row (passenger 9) is an orphan: run 0 fails, it stays, and run 1 fails on it too.
    rows = QUEUE + [(9, 1, _at(15), _at(-60))]
    queue = spark.createDataFrame(rows, "passenger_id long, station_id long, tap_dt timestamp, queued_at timestamp")
    passengers = spark.createDataFrame([(i,) for i in range(1, 8)], "pid long")
    stations = spark.createDataFrame([(1,)], "station_id long")
    grid = IntervalGrid(_at(0), _at(45), dt.timedelta(minutes=15))
    out, runs, _ = iv.replay_runs(queue, "tap_dt", "queued_at", grid,
                                  [("passenger_id", passengers, "pid"), ("station_id", stations, "station_id")])
    assert [r["failed"] for r in sorted(runs.collect(), key=lambda r: r["run"])] == [True, True, False]
    assert {r["passenger_id"]: r["_run"] for r in out.collect()}[5] == 2


def test_move_with_missing_bound_moves_nothing(spark):
    queue = spark.createDataFrame(QUEUE, "passenger_id long, station_id long, tap_dt timestamp, queued_at timestamp")
    assert iv.select_interval(queue, "tap_dt", None, _at(15)).count() == 0
    assert iv.without_interval(queue, "tap_dt", _at(0), None).count() == len(QUEUE)


# Invented aircraft-state payloads, including deliberately broken ones.
GOOD = json.dumps({"time": 1704067200, "states": [
    ["a00001", "FL1     ", "Freedonia", 1704067195, 1704067199, -123.01, 44.9, 1200.5, False, 80.2, 181.0, -2.5,
     None, 1180.0, "0123", False, 0],
    ["a00002", "\tFL 2 ", "Sylvania", None, 1704067190, None, None, None, True, 0, None, None, [1, 2], None, None,
     False, 2],
]})
SHORT = json.dumps({"time": 1704067300, "states": [["b1"] + [None] * 16, ["b2"] + [None] * 15]})
WIDE = json.dumps({"time": 1704067400, "states": [["c1"] + [None] * 17]})


def _payloads(spark, bodies):
    rows = [(i, 1, dt.datetime(2024, 1, 1, 0, i), dt.datetime(2024, 1, 1, 0, i), status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, area_id long, fetched_at timestamp, landed_at timestamp, "
                                       "http_status int, body string")


def test_payload_labels(spark):
    bodies = [(200, GOOD), (200, '{"time": 1, "states": null}'), (200, '{"time": 1, "states": []}'),
              (200, '{"time": 1}'), (200, GOOD[:40]), (503, "Service Unavailable"), (200, SHORT), (200, WIDE),
              (200, '{"time": 1.5, "states": []}')]
    got = [r["status"] for r in sorted(pl.route(_payloads(spark, bodies)).collect(), key=lambda r: r["fetch_id"])]
    assert got == ["ok", "empty", "empty", "malformed", "malformed", "error", "ok", "malformed", "malformed"]


def test_flattened_rows_are_cleaned(spark):
    rows = sorted(pl.flight_rows(pl.route(_payloads(spark, [(200, GOOD), (200, SHORT)]))).collect(),
                  key=lambda r: r["icao"])
    assert [r["callsign"] for r in rows[:2]] == ["FL1", "FL 2"]
    assert rows[0]["squawk"] == "0123" and rows[1]["sensors"] == "[1,2]"
    assert rows[3]["icao"] == "b2" and rows[3]["position_source"] is None


def test_same_payload_twice_stores_once(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    table, archive, quarantine = (os.path.join(base, n) for n in ("flights", "archive", "quarantine"))
    payloads = _payloads(spark, [(200, GOOD), (200, GOOD)])
    outcome = FL.ingest(spark, payloads, table, archive, quarantine)
    assert {r["fetch_id"]: r["reason"] for r in outcome.decisions.collect()} == {0: None, 1: "stored_key"}
    FL.ingest(spark, payloads, table, archive, quarantine)
    assert FL.read_flights(spark, table).count() == 2
    assert FL.read_archive(spark, archive).count() == 2


def test_ingest_report_first_run_and_rerun(spark, tmp_path):
    table, archive, quarantine = (str(tmp_path / n) for n in ("flights", "archive", "quarantine"))
    payloads = _payloads(spark, [(200, GOOD), (200, GOOD), (503, "Service Unavailable")])
    day = dt.date(2024, 1, 1)
    first = FL.ingest_report(FL.ingest(spark, payloads, table, archive, quarantine).decisions)
    assert Counter(tuple(r) for r in first.collect()) == Counter([
        (day, "error", "http_error", False, 1, 0, 0),
        (day, "ok", None, True, 1, 2, 2),
        (day, "ok", "stored_key", False, 1, 2, 0),
    ])
    again = FL.ingest_report(FL.ingest(spark, payloads, table, archive, quarantine).decisions)
    assert Counter(tuple(r) for r in again.collect()) == Counter([
        (day, "error", "http_error", False, 1, 0, 0),
        (day, "ok", None, False, 1, 2, 0),
        (day, "ok", "stored_key", False, 1, 2, 0),
    ])


def test_batches_do_not_change_what_is_set_aside(spark, tmp_path):
    payloads = _payloads(spark, [(200, GOOD), (200, GOOD), (503, ""), (200, "[]"), (200, GOOD), (200, SHORT)])
    results = []
    for size in (6, 3, 2, 1):
        table, archive, quarantine = (str(tmp_path / f"{size}-{n}") for n in ("flights", "archive", "quarantine"))
        for start in range(0, 6, size):
            FL.ingest(spark, payloads.where(F.col("fetch_id").between(start, start + size - 1)), table, archive, quarantine)
        rejected = store.read_batches(spark, quarantine, FL.QUARANTINE).collect()
        results.append((sorted(map(tuple, rejected)), Counter(FL.read_flights(spark, table).collect()), Counter(FL.read_archive(spark, archive).collect())))
    assert all(r == results[0] for r in results[1:])
    assert [r for r in results[0][0] if r[0] in (1, 4)] == [(1, "stored_key"), (4, "stored_key")]


def test_an_unfinished_archive_run_is_ignored(spark, tmp_path):
    rows = pl.flight_rows(pl.route(_payloads(spark, [(200, GOOD)])))
    archive = str(tmp_path / "archive")
    FL.write_archive(rows, archive, "1")
    # What a run leaves that stopped after some of its files: newer rows, but no entry as finished.
    rows.limit(1).withColumn("run", F.lit("2")).write.mode("append").partitionBy("unix_time", "run").parquet(archive)
    assert FL.read_archive(spark, archive).count() == 2
    FL.write_archive(rows.limit(1), archive, "3")
    assert FL.read_archive(spark, archive).count() == 1


def test_queue_move_rerun_adds_nothing(spark, tmp_path):
    queue = spark.createDataFrame(QUEUE, "passenger_id long, station_id long, tap_dt timestamp, queued_at timestamp")
    parents = [("passenger_id", spark.createDataFrame([(i,) for i in range(1, 8)], "pid long"), "pid"),
               ("station_id", spark.createDataFrame([(1,)], "station_id long"), "station_id")]
    taps, qroot, reports = (str(tmp_path / n) for n in ("taps", "queue", "reports"))
    files = str(tmp_path / "rows")
    queue.write.parquet(files)
    waiting_queue = ClaimedQueue(spark, qroot, PASSENGER_QUEUE, "tap_dt", lambda: spark.read.parquet(files))
    waiting_queue.claim(waiting_queue.waiting(_at(0), _at(15)), _at(0), _at(15))  # a first run stops here
    Q.move_interval(waiting_queue, parents, _at(0), _at(15), taps, reports)
    # 00:00, two at 00:07, the 00:15 edge row and the late 00:05 row (a single move ignores queued_at).
    assert store.read_batches(spark, taps, TAPS).count() == 5
    assert waiting_queue.current().count() == len(QUEUE) - 5
    Q.move_interval(waiting_queue, parents, _at(0), _at(15), taps, reports)
    assert store.read_batches(spark, taps, TAPS).count() == 5
    Q.move_interval(waiting_queue, parents, _at(15), _at(30), taps, reports)
    assert store.read_batches(spark, taps, TAPS).count() == 6
    assert sorted(r["passenger_id"] for r in waiting_queue.current().collect()) == [5, 7]
    # Rows that arrive after the runs, one of them equal to a moved row, move with the next run of their interval.
    late = queue.where("passenger_id = 1").limit(1)
    late.write.mode("append").parquet(files)
    assert waiting_queue.current().count() == 3
    Q.move_interval(waiting_queue, parents, _at(0), _at(15), taps, reports)
    assert store.read_batches(spark, taps, TAPS).count() == 7 and waiting_queue.current().count() == 2


def test_fact_lookup_with_overlapping_versions(spark):
    # Invented history: versions 1 and 2 of member 7 overlap from day 5 to day 10.
    dim = spark.createDataFrame(
        [(1, 7, "A", "x", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 10), False),
         (2, 7, "A", "y", dt.datetime(2024, 1, 5), None, True),
         (3, 7, "A", "z", dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), False),
         (4, 8, "B", "w", dt.datetime(2024, 1, 1), None, True)],
        DIM_PEOPLE,
    )
    assert D.has_overlapping_versions(dim)
    facts = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 2)), (7, dt.datetime(2024, 1, 6)), (7, dt.datetime(2024, 1, 6)),
         (8, dt.datetime(2023, 12, 1)), (None, dt.datetime(2024, 1, 6))],
        "pid long, at timestamp",
    )
    got = sorted((r["pid"] or 0, r["at"], r["people_key"] or 0)
                 for r in D.versioned_key_lookup(facts, "pid", "at", dim).collect())
    assert got == [(0, dt.datetime(2024, 1, 6), 0), (7, dt.datetime(2024, 1, 2), 1), (7, dt.datetime(2024, 1, 6), 2),
                   (7, dt.datetime(2024, 1, 6), 2), (8, dt.datetime(2023, 12, 1), 0)]
    clean = dim.where("people_key <> 1")
    assert not D.has_overlapping_versions(clean)
    got = sorted((r["pid"] or 0, r["at"], r["people_key"] or 0)
                 for r in D.versioned_key_lookup(facts, "pid", "at", clean).collect())
    assert got == [(0, dt.datetime(2024, 1, 6), 0), (7, dt.datetime(2024, 1, 2), 0), (7, dt.datetime(2024, 1, 6), 2),
                   (7, dt.datetime(2024, 1, 6), 2), (8, dt.datetime(2023, 12, 1), 0)]


def test_fact_lookup_equals_a_search_of_all_versions(spark):
    draw = random.Random(5)  # invented histories, many of them overlapping
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    versions = []
    for key in range(300):
        start = draw.randrange(20)
        versions.append((key, key % 40, "n", None, day(start), draw.choice([None, day(start + draw.randrange(8))]), None))
    facts = [(draw.choice([None, *range(42)]), draw.choice([None, *map(day, range(30))])) for _ in range(2000)]
    expected = Counter()
    for member, at in facts:
        valid = [(v[4], v[0]) for v in versions if v[1] == member and at and v[4] <= at and (v[5] is None or at < v[5])]
        expected[max(valid)[1] if valid else None, member, at] += 1
    found = D.versioned_key_lookup(spark.createDataFrame(facts, "pid long, at timestamp"), "pid", "at", spark.createDataFrame(versions, DIM_PEOPLE))
    assert Counter(map(tuple, found.collect())) == expected


def test_overlap_sweep_across_partitions(spark):
    # Invented history of one member with many versions, so its spans cover several partitions.
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = []
        for i in range(60):
            start = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
            end = start + dt.timedelta(days=2 if i in (17, 41) else 1)
            rows.append((i + 1, 5, "A", "x", start, end, False))
        rows.append((100, 6, "B", "y", dt.datetime(2024, 1, 1), None, True))
        dim = spark.createDataFrame(rows, DIM_PEOPLE)
        got = sorted(r["people_key"] for r in D.overlapping_versions(dim).collect())
        assert got == [18, 19, 42, 43]
        spans = dim.where("pid = 5").repartitionByRange("pid", "effective_dt", "people_key")
        assert spans.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_history_repair_leaves_no_broken_history(spark, data_dir):
    from loadstone.plans import people as P

    for name in ["sf0.01", "odd"]:
        repaired = P.dim_history_repair(spark, os.path.join(data_dir, name)).drop("repaired")
        issues = {r["issue"] for r in D.history_issues(repaired).collect()}
        assert issues <= {"empty_span"}, issues


def _repair_model(rows):
    """Brute force: close each non-empty span at the member's next start; open means current."""
    far = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
    out = {}
    placed = sorted((r for r in rows if r[1] is not None and r[4] is not None and r[4] < (r[5] or far)),
                    key=lambda r: (r[1], r[4], r[0]))
    for i, r in enumerate(placed):
        nxt = placed[i + 1][4] if i + 1 < len(placed) and placed[i + 1][1] == r[1] else None
        exp = nxt if nxt is not None and nxt < (r[5] or far) else r[5]
        out[r[0]] = (exp, exp is None)
    for r in rows:
        if r[0] not in out:
            out[r[0]] = (r[5], r[6]) if r[1] is None or r[4] is None else (r[5], r[5] is None)
    return {k: (v[0], v[1], (v[0], v[1]) != (r[5], r[6])) for r in rows for k, v in out.items() if k == r[0]}


def test_history_repair_on_a_hot_member(spark):
    # One member holds most versions, all open and overlapping, so its sweep spans several partitions.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k, 1, f"n{k}", "a", t0 + dt.timedelta(hours=k // 2), None, True) for k in range(1, 3001)]
    rows += [
        (5001, 2, "b", "x", t0, t0 + dt.timedelta(days=10), False),
        (5002, 2, "b", "y", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=3), True),
        (5003, 2, "b", "z", t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=5), True),
        (5004, None, "c", "q", t0, None, None),
        (5005, 3, "d", "r", t0, None, None),
    ]
    schema = ("people_key long, pid long, name string, address string, effective_dt timestamp, "
              "expired_dt timestamp, currently_active boolean")
    dim = spark.createDataFrame(rows, schema)
    got = {r["people_key"]: (r["expired_dt"], r["currently_active"], r["repaired"])
           for r in D.repair_history(dim).collect()}
    want = _repair_model(rows)
    norm = {k: (v[0].replace(tzinfo=None) if v[0] else None, v[1], v[2]) for k, v in want.items()}
    got = {k: (v[0].astimezone(dt.timezone.utc).replace(tzinfo=None) if v[0] else None, v[1], v[2])
           for k, v in got.items()}
    assert len(got) == len(rows)
    assert got == norm
    assert got[5001][0] == dt.datetime(2024, 1, 3)
    assert got[5003] == (dt.datetime(2024, 1, 6), False, True)
    assert got[5004] == (None, None, False)


@pytest.mark.parametrize("body, status, parsed, length", [
    # Invented bodies around the edge of what counts as a complete object with an array of states.
    ('{"time": 1, "states": "[]"}', "malformed", True, None),
    ('{"time": 1, "states": "[[1]]"}', "malformed", True, None),
    ('{"time": 1, "states": []} x', "malformed", False, None),
    ('{"time": 1, "states": []}, {}', "malformed", False, None),
    ("{'time': 1, 'states': []}", "malformed", False, None),
    ('{"time": 1, "states": []', "malformed", False, None),
    ('{"time": 1}', "malformed", True, None),
    ('{"time": 1, "states": {}}', "malformed", True, None),
    ('[]', "malformed", False, None),
    ('', "malformed", False, None),
    (' {"time": 1, "states": []} ', "empty", True, 0),
    ('{"time": 1, "states": null}', "empty", True, None),
    ('{"time": 1, "states": [[%s]]}' % ",".join(["null"] * 17), "ok", True, 1),
])
def test_routing_takes_only_complete_objects(spark, body, status, parsed, length):
    landed = spark.createDataFrame([(1, 200, body)], "fetch_id long, http_status int, body string")
    routed = pl.route(landed)
    assert [r["status"] for r in routed.collect()] == [status]
    assert [(r["parsed"], r["n_records"]) for r in pl.envelope_view(routed).collect()] == [(parsed, length)]
