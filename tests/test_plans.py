"""Physical plans: filters reach the scan, no cartesian products, no Python
row UDFs, and no window without a partition key over table-sized data."""

import io
import os
from contextlib import redirect_stdout

import pytest

from loadstone.operators import dimensions as D
from loadstone.plans import flights as FL
from loadstone.plans import people as P
from loadstone.plans import queue as Q


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


LAZY_QUERIES = [
    P.dim_current_rows, P.dim_load_dry_run, P.dim_changes_inserted, P.snapshot_symmetric_diff, P.known_pid_rows,
    P.new_pid_rows_not_in, P.dim_history_audit, P.tap_people_key_lookup, P.dim_expire_rows, P.snapshot_key_violations,
    Q.queue_interval_filter, Q.queue_interval_delete, Q.queue_interval_assign, Q.queue_late_rows, Q.queue_orphans,
    Q.queue_preview, Q.tap_time_zoned, FL.payload_routing, FL.state_record_columns, FL.flights_in_area,
    FL.flight_key_violations, FL.payload_snapshot_times,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_cartesian_udf_or_global_window(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if line.endswith(") Window"):
            args = next(x for x in lines[i + 1:] if x.startswith("Arguments:"))
            assert "], [], [" not in args, "a window without a partition key"


@pytest.mark.parametrize("query,pushed", [
    (Q.queue_interval_filter, "GreaterThanOrEqual(tap_dt"),
    (Q.queue_preview, "LessThanOrEqual(tap_dt"),
    (P.dim_current_rows, "EqualTo(currently_active,true)"),
    (P.known_pid_rows, "EqualTo(snapshot_name,people_v1)"),
])
def test_filters_reach_the_scan(spark, sf001, query, pushed):
    assert pushed in plan(query(spark, sf001))


def test_projection_is_pruned(spark, sf001):
    text = plan(Q.taps_conform(spark, sf001))
    assert "ReadSchema: struct<passenger_id:bigint,station_id:bigint,tap_dt:timestamp>" in text


@pytest.mark.parametrize("few, join", [(0, "ShuffledHashJoin"), (100, "BroadcastHashJoin")])
def test_facts_are_not_sorted_to_find_their_versions(spark, monkeypatch, few, join):
    monkeypatch.setattr(D, "FEW_VERSIONS", few)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        dim = spark.sql("SELECT id AS people_key, id AS pid, 'n' AS name, 'a' AS address, timestamp_seconds(0) AS effective_dt, "
                        "CAST(null AS timestamp) AS expired_dt, true AS currently_active FROM range(5)")
        taps = spark.sql("SELECT id AS people_key, id AS passenger_id, id AS station_id, timestamp_seconds(id) AS tap_dt FROM range(9)")
        found = P.repointed_facts(taps, dim)
        text = plan(found)
        assert join in text and "SortMergeJoin" not in text
        assert {(r.passenger_id, r.people_key, r.corrected) for r in found.collect()} == {(i, i if i < 5 else None, False) for i in range(9)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
