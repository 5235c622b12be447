"""More payload queries against the plain-Python model."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from flight_model import route, typed_record
from loadstone.plans import flights as FL
from support import assert_same_bag, duck, spark_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duck(root)
    payloads = con.execute("SELECT fetch_id, fetched_at, http_status, body, area_id FROM flight_payloads").fetchall()
    areas = {r[0]: r[1:] for r in con.execute("SELECT area_id, lamin, lamax, lomin, lomax FROM poll_areas").fetchall()}
    return root, payloads, areas


def _ok(payloads):
    for fid, fetched, status, body, area in payloads:
        label, t, recs = route(status, body)
        if label == "ok":
            yield fid, fetched, area, t, recs


def test_envelope_parse(spark, case):
    root, payloads, _ = case
    expected = Counter()
    for fid, _, status, body, _ in payloads:
        if status != 200:
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected[(fid, False, None, None, None)] += 1
            continue
        t = obj.get("time")
        t = t if isinstance(t, int) and not isinstance(t, bool) else None
        states = obj.get("states")
        expected[(fid, True, t, "states" in obj, len(states) if isinstance(states, list) else None)] += 1
    assert_same_bag(spark_bag(FL.envelope_parse(spark, root)), expected)


def test_states_explode(spark, case):
    root, payloads, _ = case
    expected = Counter()
    for fid, _, _, t, recs in _ok(payloads):
        for pos, rec in enumerate(recs):
            expected[(fid, t, pos, typed_record(t, rec)[1], len(rec))] += 1
    assert_same_bag(spark_bag(FL.states_explode(spark, root)), expected)


def test_flights_in_area(spark, case):
    root, payloads, areas = case
    expected = Counter()
    for fid, _, area, t, recs in _ok(payloads):
        lamin, lamax, lomin, lomax = areas[area]
        for pos, rec in enumerate(recs):
            row = typed_record(t, rec)
            lon, lat = row[6], row[7]
            if lat is not None and lon is not None and lamin <= lat <= lamax and lomin <= lon <= lomax:
                expected[(fid, pos, t, row[1], lat, lon)] += 1
    assert_same_bag(spark_bag(FL.flights_in_area(spark, root)), expected)


def test_snapshot_times_and_key_violations(spark, case):
    root, payloads, _ = case
    per_time, keys = {}, Counter()
    for fid, _, area, t, recs in _ok(payloads):
        n, a = per_time.get(t, (0, set()))
        per_time[t] = (n + 1, a | {area})
        for rec in recs:
            keys[(t, typed_record(t, rec)[1])] += 1
    assert_same_bag(spark_bag(FL.payload_snapshot_times(spark, root)),
                    Counter((t, n, len(a)) for t, (n, a) in per_time.items()))
    violations = Counter()
    for (t, icao), n in keys.items():
        if icao is None:
            violations[(t, None, "null_icao", n)] += 1
        elif n > 1:
            violations[(t, icao, "repeated", n)] += 1
    assert_same_bag(spark_bag(FL.flight_key_violations(spark, root)), violations)


def test_append_if_absent(spark, case):
    root, payloads, _ = case

    def batch(lo, hi):
        rows = set()
        for fid, fetched, _, t, recs in _ok(payloads):
            f = fetched.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if lo <= f <= hi:
                rows |= {typed_record(t, r) for r in recs}
        return rows

    stored = {}
    for lo, hi in ((dt.datetime(2025, 11, 3, 0), dt.datetime(2025, 11, 3, 12)),
                   (dt.datetime(2025, 11, 3, 6), dt.datetime(2025, 11, 3, 18))):
        rows = batch(lo, hi)
        per_key = Counter((r[0], r[1]) for r in rows)
        for r in rows:
            k = (r[0], r[1])
            if r[1] is None or per_key[k] > 1 or k in stored:
                continue
            stored[k] = r
    assert_same_bag(spark_bag(FL.flight_append_if_absent(spark, root)), Counter(stored.values()))
