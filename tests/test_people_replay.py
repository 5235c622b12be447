"""Order-dependent dimension jobs against a plain-Python replay of the loads."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from loadstone.plans import people as P
from replay_model import replay, version_at
from support import assert_same_bag, bag, duck, spark_bag

COLS = ["people_key", "pid", "name", "address", "effective_dt", "expired_dt", "currently_active"]


def _utc(v):
    if v is None:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def _expected_final(root):
    con = duck(root)
    dim = [dict(zip(COLS, r)) for r in con.execute(f"SELECT {', '.join(COLS)} FROM dim_people").fetchall()]
    for d in dim:
        d["effective_dt"], d["expired_dt"] = _utc(d["effective_dt"]), _utc(d["expired_dt"])
    snaps = [
        dict(snapshot_name=r[0], as_of=_utc(r[1]), pid=r[2], name=r[3], address=r[4])
        for r in con.execute("SELECT snapshot_name, as_of, pid, name, address FROM people_snapshots").fetchall()
    ]
    return replay(dim, snaps), con


@pytest.mark.parametrize("root_name", ["sf0.001", "sf0.01", "odd"])
def test_replay_of_all_snapshots(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    final, _ = _expected_final(root)
    assert_same_bag(spark_bag(P.dim_load_all_snapshots(spark, root)), bag(tuple(d[c] for c in COLS) for d in final))


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_point_in_time(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    final, _ = _expected_final(root)
    at = dt.datetime(2025, 11, 3, 12, 0)
    expected = bag(
        (d["people_key"], d["pid"], d["name"], d["address"])
        for d in final
        if d["effective_dt"] <= at and (d["expired_dt"] is None or at < d["expired_dt"])
    )
    assert_same_bag(spark_bag(P.dim_point_in_time(spark, root)), expected)


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_fact_keys_follow_the_valid_version(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    final, con = _expected_final(root)
    by_pid = defaultdict(list)
    for d in final:
        by_pid[d["pid"]].append(d)
    expected = Counter()
    for pid, station, tap in con.execute("SELECT passenger_id, station_id, tap_dt FROM passenger_queue").fetchall():
        if tap is None:
            continue
        tap = _utc(tap)
        expected[(version_at(by_pid.get(pid, []), pid, tap) if pid is not None else None, pid, station, tap)] += 1
    assert_same_bag(spark_bag(P.fact_taps_load(spark, root)), expected)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_load_report(spark, data_dir, root_name):
    from replay_model import load

    root = os.path.join(data_dir, root_name)
    con = duck(root)
    dim = [dict(zip(COLS, r)) for r in con.execute(f"SELECT {', '.join(COLS)} FROM dim_people").fetchall()]
    for d in dim:
        d["effective_dt"], d["expired_dt"] = _utc(d["effective_dt"]), _utc(d["expired_dt"])
    groups, times = defaultdict(set), {}
    for name, as_of, pid, nm, addr in con.execute(
            "SELECT snapshot_name, as_of, pid, name, address FROM people_snapshots").fetchall():
        groups[name].add((pid, nm, addr))
        times[name] = _utc(as_of)
    expected = []
    for i, name in enumerate(sorted(groups, key=lambda n: (times[n], n)), start=1):
        nxt = load(dim, groups[name], times[name])
        if nxt is None:
            expected.append((i, name, times[name], True, 0, 0, 0))
            continue
        before = {d["people_key"] for d in dim}
        new_pids = {d["pid"] for d in nxt if d["people_key"] not in before}
        cur_before = {d["pid"] for d in dim if d["currently_active"] is True}
        closed = {d["pid"] for d in nxt if d["people_key"] in before and d["currently_active"] is False
                  and d["expired_dt"] == times[name] and d["pid"] in cur_before}
        expected.append((i, name, times[name], False, len(new_pids - cur_before), len(new_pids & cur_before),
                         len(closed - new_pids)))
        dim = nxt
    assert sorted(tuple(r) for r in P.dim_load_report(spark, root).collect()) == expected


def test_loads_one_by_one_build_on_each_other(spark, sf0001):
    rows = P.dim_load_cycle(spark, sf0001).collect()
    keys = [r["people_key"] for r in rows]
    assert len(keys) == len(set(keys))
    # The first snapshot came last, so its members and values are the current ones.
    snapshot = P.snapshot_rows(P.read_table(spark, sf0001, "people_snapshots"), "people_v1").distinct()
    current = [(r["pid"], r["name"], r["address"]) for r in rows if r["currently_active"]]
    assert Counter(current) == Counter(map(tuple, snapshot.collect()))


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_facts_follow_a_corrected_history(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    final, con = _expected_final(root)
    dim = [dict(zip(COLS, r)) for r in con.execute(f"SELECT {', '.join(COLS)} FROM dim_people").fetchall()]
    for d in dim:
        d["effective_dt"], d["expired_dt"] = _utc(d["effective_dt"]), _utc(d["expired_dt"])
    delivered = con.execute("SELECT snapshot_name, as_of, pid, name, address FROM people_snapshots WHERE snapshot_name <> 'people_v3'").fetchall()
    before = replay(dim, [dict(snapshot_name=r[0], as_of=_utc(r[1]), pid=r[2], name=r[3], address=r[4]) for r in delivered])

    def lookup(versions):
        by_pid, rows = defaultdict(list), {d["people_key"]: d for d in versions}
        for d in versions:
            by_pid[d["pid"]].append(d)
        return lambda pid, tap: rows.get(version_at(by_pid.get(pid, []), pid, tap) if pid is not None else None)

    old, new, expected = lookup(before), lookup(final), Counter()
    shown = lambda d: d and (d["name"], d["address"])
    for pid, station, tap in con.execute("SELECT passenger_id, station_id, tap_dt FROM passenger_queue").fetchall():
        if tap is not None:
            was, now = old(pid, _utc(tap)), new(pid, _utc(tap))
            values = (now["effective_dt"], now["name"], now["address"]) if now else (None, None, None)
            expected[(pid, station, _utc(tap), *values, shown(was) != shown(now))] += 1
    found = P.fact_taps_correct(spark, root)
    assert found.where("(people_key is null) <> (effective_dt is null)").count() == 0
    assert_same_bag(spark_bag(found.drop("people_key")), expected)
    assert root_name == "odd" or sum(n for row, n in expected.items() if row[-1]) > 0
