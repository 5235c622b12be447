"""Folder conventions: batches land once, crashed attempts are ignored."""

import os

from loadstone.sources import store

SCHEMA = "id long, label string"


def test_batch_lands_once_and_crashed_attempts_are_ignored(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA)
    assert store.append_batch(rows, table, "b1")
    assert not store.append_batch(rows, table, "b1")
    # An attempt that crashed: a folder with data but no _SUCCESS marker.
    crashed = os.path.join(table, "batch=b2", "attempt=crashed")
    spark.createDataFrame([(9, "z")], SCHEMA).write.parquet(crashed)
    os.remove(os.path.join(crashed, "_SUCCESS"))
    got = store.read_batches(spark, table, spark.createDataFrame([], SCHEMA).schema)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (1, "a")]
    assert store.append_batch(spark.createDataFrame([(2, "b")], SCHEMA), table, "b2")
    got = store.read_batches(spark, table, spark.createDataFrame([], SCHEMA).schema)
    assert sorted(r["id"] for r in got.collect()) == [1, 1, 2]
