"""The one-pass catch-up replay against a run-by-run simulation of the scheduler."""

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from loadstone.functions.time import micros
from loadstone.plans import queue as Q
from support import assert_same_bag, duck, spark_bag


def _us(v):
    return None if v is None else micros(v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc))


def simulate(root):
    """Run every interval in order, each at its end, exactly as the rules say."""
    con = duck(root)
    rows = con.execute("SELECT passenger_id, station_id, tap_dt, queued_at FROM passenger_queue").fetchall()
    pids = {r[0] for r in con.execute("SELECT pid FROM passengers").fetchall()}
    stations = {r[0] for r in con.execute("SELECT station_id FROM stations").fetchall()}
    grid = Q.SPAN
    orphan = [(p is not None and p not in pids) or (s is not None and s not in stations) for p, s, _, _ in rows]
    order = sorted((_us(r[2]), i) for i, r in enumerate(rows) if r[2] is not None)
    taps = [t for t, _ in order]
    moved_in = [None] * len(rows)
    runs = []
    for k in range(grid.count):
        s = grid.start_us + k * grid.step_us
        e = s + grid.step_us
        cands = [
            i for _, i in order[bisect_left(taps, s):bisect_right(taps, e)]
            if moved_in[i] is None and _us(rows[i][3]) <= e
        ]
        failed = any(orphan[i] for i in cands)
        if not failed:
            for i in cands:
                moved_in[i] = k
        runs.append((k, failed))
    return rows, moved_in, runs, orphan


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_catchup_matches_run_by_run_simulation(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    rows, moved_in, _, _ = simulate(root)
    grid = Q.SPAN

    def bound(k, plus):
        if k is None:
            return None
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=grid.start_us + (k + plus) * grid.step_us)

    expected = Counter()
    for r, k in zip(rows, moved_in):
        expected[(r[0], r[1], None if r[2] is None else r[2].astimezone(dt.timezone.utc).replace(tzinfo=None),
                  r[3].astimezone(dt.timezone.utc).replace(tzinfo=None), bound(k, 0), bound(k, 1))] += 1
    assert_same_bag(spark_bag(Q.queue_catchup_backfill(spark, root)), expected)


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_backlog_matches_simulation(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    rows, moved_in, runs, _ = simulate(root)
    grid = Q.SPAN
    moved = Counter(k for k in moved_in if k is not None)
    late = Counter()
    for r in rows:
        if r[2] is None:
            continue
        t = _us(r[2])
        if t < grid.start_us or t > grid.end_us:
            continue
        k = 0 if t == grid.start_us else (t - grid.start_us - 1) // grid.step_us
        if _us(r[3]) > grid.start_us + (k + 1) * grid.step_us:
            late[k] += 1
    got = {r["interval_start"]: r for r in Q.queue_backlog_by_interval(spark, root).collect()}
    assert len(got) == grid.count
    for k, failed in runs:
        start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=grid.start_us + k * grid.step_us)
        row = got[start]
        assert (row["n_moved"], row["failed"], row["n_late"]) == (moved[k], failed, late[k]), k


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_taps_by_station_interval(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    rows, moved_in, _, _ = simulate(root)
    grid = Q.SPAN
    expected = Counter()
    for r, k in zip(rows, moved_in):
        if k is not None:
            s = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=grid.start_us + k * grid.step_us)
            expected[(r[1], s, s + grid.every)] += 1
    got = Counter({(r["station_id"], r["interval_start"], r["interval_end"]): r["n_taps"]
                   for r in Q.taps_by_station_interval(spark, root).collect()})
    assert got == expected


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_a_rerun_moves_what_was_left(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    rows, moved_in, _, _ = simulate(root)
    starts = [Q.SPAN.start_us + k * Q.SPAN.step_us for k in range(Q.SPAN.count)]
    expected = Counter()
    for row, run in zip(rows, moved_in):
        tap, step = _us(row[2]), 1 if run is not None else 2
        if run is None:
            run = next((k for k, s in enumerate(starts) if tap is not None and s <= tap <= s + Q.SPAN.step_us), None)
        expected[(row[0], row[1], tap, _us(row[3]), None if run is None else step, None if run is None else starts[run])] += 1
    found = Q.queue_catchup_rerun(spark, root)
    actual = Counter((r[0], r[1], _us(r[2]), _us(r[3]), r[4], _us(r[5])) for r in found.collect())
    assert_same_bag(actual, expected)
    assert found.where("interval_end is not null and interval_end <> interval_start + interval 15 minutes").count() == 0
