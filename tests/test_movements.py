"""Visits of aircraft and movements of passengers against plain-Python models."""

from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from flight_model import FIELDS, ingest
from loadstone.functions.json import FLIGHTS_SCHEMA
from loadstone.plans import flights as FL
from loadstone.plans import queue as Q
from support import assert_same_bag, bag, duck, spark_bag


def expected_visits(rows):
    series = defaultdict(list)
    for row in rows:
        series[row["icao"]].append(row)
    out = []
    for icao, seen in series.items():
        seen.sort(key=lambda r: r["unix_time"])
        groups = [[seen[0]]]
        for row in seen[1:]:
            if row["unix_time"] - groups[-1][-1]["unix_time"] > 2400:
                groups.append([])
            groups[-1].append(row)
        for group in groups:
            names = [r["callsign"] for r in group if r["callsign"]]
            heights = [r["geo_altitude"] for r in group if r["geo_altitude"] is not None]
            out.append((icao, group[0]["unix_time"], group[-1]["unix_time"], len(group), names[-1] if names else None, max(heights, default=None)))
    return bag(out)


VISIT = ("icao", "first_seen", "last_seen", "n_snapshots", "callsign", "max_geo_altitude")


def test_a_visit_ends_after_the_gap(spark):
    # Made-up sightings; gaps of exactly 2,400 and 2,401 seconds, names that come and go, an icao in other case.
    seen = [("a1", 0, "X1", None), ("a1", 2400, None, 5.0), ("a1", 4800, "", 3.0), ("a1", 7201, None, None), ("A1", 7201, "Y", 1.0), ("a1", 99_999, "Z", 2.0), ("a1", 100_000, "Z2", -2.0)]
    rows = [dict(zip(("icao", "unix_time", "callsign", "geo_altitude"), s)) for s in seen]
    flights = spark.createDataFrame([tuple(r.get(f.name) for f in FLIGHTS_SCHEMA) for r in rows], FLIGHTS_SCHEMA)
    assert_same_bag(spark_bag(FL.visits(flights).select(*VISIT)), expected_visits(rows))
    assert FL.visits(flights).count() == 4


def test_visits_of_ingested_flights(spark, odd):
    payloads = duck(odd).execute("SELECT fetch_id, fetched_at, http_status, body FROM flight_payloads").fetchall()
    names = ["unix_time", *[name for name, _ in FIELDS]]
    rows = [dict(zip(names, row)) for row in ingest(payloads)[0]]
    assert_same_bag(spark_bag(FL.aircraft_visits(spark, odd).select(*VISIT)), expected_visits(rows))


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_station_flows(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    known = {r[0] for r in con.execute("SELECT pid FROM passengers").fetchall()}
    stations = {r[0] for r in con.execute("SELECT station_id FROM stations").fetchall()}
    days = defaultdict(set)
    for passenger, station, tap in con.execute("SELECT passenger_id, station_id, tap_dt FROM passenger_queue").fetchall():
        if tap is not None and passenger in known and station in stations:
            days[passenger, tap.astimezone(ZoneInfo("America/Los_Angeles")).date()].add((tap, station))
    moves, who = Counter(), defaultdict(set)
    for (passenger, day), taps in days.items():
        taps = sorted(taps)
        for (_, a), (_, b) in zip(taps, taps[1:]):
            moves[day, a, b] += 1
            who[day, a, b].add(passenger)
    found = Q.station_flows(spark, root).select("local_date", "from_station_id", "to_station_id", "n_movements", "n_passengers")
    assert_same_bag(spark_bag(found), bag((*key, n, len(who[key])) for key, n in moves.items()))
    assert sum(moves.values()) == sum(map(len, days.values())) - len(days)


@pytest.fixture
def tap_tables(spark):
    """Made-up taps of ten passengers at two stations, with both registries."""
    taps = spark.sql("SELECT id % 10 AS passenger_id, id % 2 AS station_id, timestamp_seconds(1762000000 + 600 * id) AS tap_dt FROM range(100)")
    passengers = spark.sql("SELECT id AS pid, if(id < 5, 'adult', null) AS fare_class FROM range(10)")
    stations = spark.sql("SELECT id AS station_id, 'A' AS line FROM range(2)")
    return taps, passengers, stations


def test_more_taps_get_more_partitions(spark, tap_tables, monkeypatch):
    taps, passengers, stations = tap_tables
    monkeypatch.setattr(Q, "TAPS_PER_TASK", 9)
    valid = Q.valid_taps(taps, [("passenger_id", passengers, "pid"), ("station_id", stations, "station_id")])
    assert valid.count() == 100
    assert valid.rdd.getNumPartitions() == 12


def test_subtotals_do_not_shuffle_each_passenger_again(spark, tap_tables, monkeypatch):
    taps, passengers, stations = tap_tables
    monkeypatch.setattr(Q, "TAPS_PER_TASK", 9)
    valid = Q.valid_taps(taps, [("passenger_id", passengers, "pid"), ("station_id", stations, "station_id")])
    plan = Q.ridership(valid, passengers, stations)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # taps by passenger, and the finished groups


def test_traffic_over_all_areas(spark, odd):
    con = duck(odd)
    payloads = con.execute("SELECT fetch_id, fetched_at, http_status, body FROM flight_payloads").fetchall()
    areas = con.execute("SELECT area_id, lamin, lamax, lomin, lomax FROM poll_areas").fetchall()
    names = ["unix_time", *[name for name, _ in FIELDS]]
    count, who = Counter(), defaultdict(set)
    for row in (dict(zip(names, r)) for r in ingest(payloads)[0]):
        for area, south, north, west, east in areas:
            if None not in (row["latitude"], row["longitude"]) and south <= row["latitude"] <= north and west <= row["longitude"] <= east:
                key = area, row["unix_time"] // 3600 * 3600
                count[key] += 1
                who[key].add(row["icao"])
    assert_same_bag(spark_bag(FL.area_traffic(spark, odd)), bag((*key, n, len(who[key])) for key, n in count.items()))


RIDERSHIP_SQL = """
WITH t AS (
  SELECT DISTINCT passenger_id, tap_dt, s.station_id, s.line, p.fare_class, CAST(tap_dt AT TIME ZONE 'America/Los_Angeles' AS DATE) AS local_date
  FROM passenger_queue q JOIN (SELECT DISTINCT pid, fare_class FROM passengers) p ON p.pid = q.passenger_id JOIN stations s ON s.station_id = q.station_id
  WHERE tap_dt IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(local_date) = 0 THEN 'local_date' END, CASE WHEN grouping(line) = 0 THEN 'line' END,
                 CASE WHEN grouping(fare_class) = 0 THEN 'fare_class' END),
       local_date, line, fare_class, count(*), count(DISTINCT passenger_id)
FROM t GROUP BY CUBE (local_date, line, fare_class) HAVING count(*) > 0
"""


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_ridership_with_subtotals(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_bag(spark_bag(Q.ridership_report(spark, root)), bag(duck(root).execute(RIDERSHIP_SQL).fetchall()))
