"""Snapshots that arrive after newer ones, against loading all in order."""

import datetime as dt
import itertools
import os
import random

import pytest

from loadstone.operators.dimensions import snapshot_is_clean
from loadstone.plans import people as P
from loadstone.sources.tables import DIM_PEOPLE, read_table
from replay_model import replay
from support import assert_same_bag, bag, spark_bag

COLS = DIM_PEOPLE.fieldNames()
DAY = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def check(before, after, initial, expected):
    """The corrected rows are the expected ones, and no key that was handed out changed its meaning."""
    assert_same_bag(bag(r[1:] for r in after), bag(r[1:] for r in expected))
    keys = {r[0]: r for r in after}
    assert None not in keys and len(keys) == len(after)
    assert all(keys[r[0]][1:4] == r[1:4] for r in before)
    assert all(keys[r[0]][1:5] == r[1:5] for r in initial)


@pytest.mark.parametrize("root_name, numbers", [("sf0.001", (1, 3, 6)), ("odd", (2, 5))])
def test_each_snapshot_late(spark, data_dir, root_name, numbers):
    root = os.path.join(data_dir, root_name)
    initial = [tuple(r) for r in read_table(spark, root, "dim_people").collect()]
    expected = [tuple(r) for r in P.dim_load_all_snapshots(spark, root).collect()]
    for number in numbers:
        name = f"people_v{number}"
        before, snapshots, rejected, out = P.late_load(spark, root, name, "late")
        after = P.correct_history(spark, before, snapshots, name, rejected, f"{out}/corrected")
        check([tuple(r) for r in before.collect()], [tuple(r) for r in after.collect()], initial, expected)
        again = P.correct_history(spark, after, snapshots, name, rejected, f"{out}/again")
        assert_same_bag(spark_bag(again), spark_bag(after))


def test_every_short_history(spark):
    """Made-up members: each combination of presence and value in four snapshots, any of which is late."""
    values = [None, "a", "b"]
    histories = list(itertools.product(values, repeat=4))
    random.Random(1).shuffle(histories)
    initial, snapshots = [], []
    for pid, history in enumerate(histories):
        for version in range(pid % 4):  # none, one, or several open versions, one of them not flagged
            initial.append((len(initial) * 3 + 1, pid, "ab"[version % 2], None, DAY(1), None, None if version == 2 else True))
        snapshots += [(f"s{i}", DAY(10 + i), pid, value, None) for i, value in enumerate(history) if value]
    dim = spark.createDataFrame(initial, DIM_PEOPLE)
    delivered = spark.createDataFrame(snapshots, "snapshot_name string, as_of timestamp, pid long, name string, address string").coalesce(1)
    naive = lambda t: t and t.replace(tzinfo=None)
    model = replay([dict(zip(COLS, (*r[:4], naive(r[4]), naive(r[5]), r[6]))) for r in initial],
                   [dict(snapshot_name=s[0], as_of=naive(s[1]), pid=s[2], name=s[3], address=s[4]) for s in snapshots])
    expected = [tuple(d[c] for c in COLS) for d in model]
    first = [tuple(r) for r in dim.collect()]
    for late in ("s0", "s1", "s3"):
        out = P.work_dir(spark, "late-cases")
        before = P.replay_snapshots(spark, dim, delivered.where(f"snapshot_name <> '{late}'"), f"{out}/before")
        after = P.correct_history(spark, before, delivered, late, set(), f"{out}/after")
        check([tuple(r) for r in before.collect()], [tuple(r) for r in after.collect()], first, expected)


def test_a_rejected_late_snapshot_changes_nothing(spark, sf0001):
    rows = P.snapshot_rows(read_table(spark, sf0001, "people_snapshots"), "people_v4")
    assert not snapshot_is_clean(rows)
    before, snapshots, rejected, out = P.late_load(spark, sf0001, "people_v4", "late-rejected")
    assert_same_bag(spark_bag(P.correct_history(spark, before, snapshots, "people_v4", rejected, f"{out}/after")), spark_bag(before))
