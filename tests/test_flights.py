"""Flight payload queries against a plain-Python model of the rules."""

import datetime as dt
import os
from collections import Counter

import pytest

from flight_model import FIELDS, ingest, route, typed_record
from loadstone.plans import flights as FL
from support import assert_same_bag, bag, duck, spark_bag

ROOTS = ["sf0.01", "odd"]


def _payloads(root):
    con = duck(root)
    return con.execute("SELECT fetch_id, fetched_at, http_status, body, area_id FROM flight_payloads").fetchall()


@pytest.fixture(scope="module", params=ROOTS)
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, _payloads(root)


def test_routing(spark, case):
    root, payloads = case
    expected = Counter()
    for fid, _, status, body, _ in payloads:
        label, t, recs = route(status, body)
        expected[(fid, label, t if label in ("ok", "empty") else None, len(recs) if label == "ok" else None)] += 1
    assert_same_bag(spark_bag(FL.payload_routing(spark, root)), expected)


def test_record_columns_and_callsigns(spark, case):
    root, payloads = case
    cols, strips = Counter(), Counter()
    for fid, _, status, body, _ in payloads:
        label, t, recs = route(status, body)
        if label != "ok":
            continue
        for pos, rec in enumerate(recs):
            cols[(fid, pos) + typed_record(t, rec, strip=False)] += 1
            raw = rec[1] if len(rec) > 1 else None
            strips[(fid, pos, raw, raw.strip() if raw is not None else None)] += 1
    assert_same_bag(spark_bag(FL.state_record_columns(spark, root)), cols)
    assert_same_bag(spark_bag(FL.callsign_strip(spark, root)), strips)


def test_frame_sql_rows(spark, case):
    root, payloads = case
    expected = Counter()
    for fid, _, status, body, _ in payloads:
        label, t, recs = route(status, body)
        if label == "ok":
            for rec in recs:
                expected[typed_record(t, rec)] += 1
    assert_same_bag(spark_bag(FL.frame_sql(spark, root)), expected)


def test_ingest_and_quarantine(spark, case):
    root, payloads = case
    rows, reasons = ingest([(p[0], p[1], p[2], p[3]) for p in payloads])
    assert_same_bag(spark_bag(FL.flight_payload_ingest(spark, root)), bag(rows))
    assert_same_bag(spark_bag(FL.payload_quarantine(spark, root)), bag(reasons.items()))


def test_retry_equals_one_run(spark, case):
    root, payloads = case
    rows, _ = ingest([(p[0], p[1], p[2], p[3]) for p in payloads])
    assert_same_bag(spark_bag(FL.flight_ingest_retry(spark, root)), bag(rows))


def test_archive_matches_table(spark, case):
    root, payloads = case
    rows, _ = ingest([(p[0], p[1], p[2], p[3]) for p in payloads])
    assert_same_bag(spark_bag(FL.flight_archive_write(spark, root)), bag(rows))
    check = FL.archive_table_consistency(spark, root).collect()
    per_time = Counter(r[0] for r in rows)
    assert {r["unix_time"]: (r["n_table"], r["n_archive"], r["equal"]) for r in check} == {
        t: (n, n, True) for t, n in per_time.items()
    }


def test_ingest_report_counts_every_payload(spark, case):
    root, payloads = case
    rows, reasons = ingest([(p[0], p[1], p[2], p[3]) for p in payloads])
    expected = Counter()
    totals = Counter()
    for fid, fetched, status, body, _ in payloads:
        label, _, recs = route(status, body)
        n = len(recs) if label == "ok" else 0
        stored = label == "ok" and fid not in reasons
        day = fetched.astimezone(dt.timezone.utc).date() if fetched is not None else None
        key = (day, label, reasons.get(fid), stored)
        totals[key + ("payloads",)] += 1
        totals[key + ("records",)] += n
        totals[key + ("stored",)] += n if stored else 0
    for key in {k[:4] for k in totals}:
        expected[key + (totals[key + ("payloads",)], totals[key + ("records",)], totals[key + ("stored",)])] += 1
    report = FL.flight_ingest_report(spark, root)
    assert_same_bag(spark_bag(report), expected)
    assert sum(r["n_rows_stored"] for r in report.collect()) == len(rows)
