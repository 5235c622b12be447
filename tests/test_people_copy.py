"""The synced copy of the people population against comparing whole snapshots."""

from collections import Counter

import pytest

from loadstone.plans import people_copy
from loadstone.plans.people import snapshot_schedule
from loadstone.sources.tables import read_table
from support import assert_same_bag, spark_bag


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_changes_of_every_snapshot(spark, request, monkeypatch, root_name):
    monkeypatch.setattr(people_copy, "PART_ROWS", 20)
    root = request.getfixturevalue(root_name)
    snapshots = read_table(spark, root, "people_snapshots")
    held = {}
    for name, pid, person, address in snapshots.select("snapshot_name", "pid", "name", "address").collect():
        held.setdefault(name, Counter())[pid, person, address] += 1
    names = [name for name, _ in snapshot_schedule(snapshots)]
    expected = Counter()
    for before, after in zip(names, names[1:]):
        a, b = held[before], held[after]
        expected.update((after, *row, a[row], b[row]) for row in a.keys() | b.keys() if a[row] != b[row])
    assert_same_bag(spark_bag(people_copy.snapshot_copy_sync(spark, root)), expected)


def test_equal_parts_are_neither_read_nor_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(people_copy, "PART_ROWS", 10)
    # Invented people; the second snapshot changes one of them and drops another.
    people = [(i, f"n{i}", None if i % 7 else "a") for i in range(200)] + [(None, None, None)] * 2
    schema = "pid long, name string, address string"
    copy = people_copy.PeopleCopy(spark, str(tmp_path))
    copy.sync(spark.createDataFrame(people, schema))
    first = {e["part"]: e["folder"] for e in copy._index()[1]}
    changed = [p if p[0] != 5 else (5, "N5", p[2]) for p in people if p[0] != 9]
    read = []
    monkeypatch.setattr(copy, "_read", lambda entries, schema, whole=copy._read: read.append(len(entries)) or whole(entries, schema))
    changes = copy.sync(spark.createDataFrame(changed, schema))
    assert Counter(map(tuple, changes.collect())) == Counter([(5, "n5", None, 1, 0), (5, "N5", None, 0, 1), (9, "n9", None, 1, 0)])
    second = {e["part"]: e["folder"] for e in copy._index()[1]}
    assert len(first) == 21 and sum(first[p] != second[p] for p in first) == max(read) <= 2
    assert_same_bag(spark_bag(copy.rows(changes.select("pid", "name", "address").schema)), Counter(changed))
    assert copy.sync(spark.createDataFrame(changed, schema)).count() == 0 and copy._index()[0] == 2
