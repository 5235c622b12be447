"""Scheduled moves on a stream against a simulation that takes one row at a time."""

import datetime as dt
import random

import pytest

from loadstone.functions.time import IntervalGrid
from loadstone.sources.tables import PASSENGER_QUEUE
from loadstone.streaming.intervals import interval_outcomes, start_interval_stream
from support import assert_same_bag, bag, spark_bag

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
GRID = IntervalGrid(START, START + dt.timedelta(minutes=150))
at = lambda minutes: START + dt.timedelta(minutes=minutes)


def invented_queue():
    """Taps in queueing order, many on edges, some late, without time, outside the span, or with unknown parents."""
    draw = random.Random(8)
    rows = []
    for _ in range(400):
        tap = draw.choice([None, -5, 155, 150, 0, *range(0, 150, 15), *[draw.randrange(150) for _ in range(25)]])
        queued = draw.choice([-60, -1, 0, (tap or 0) - 3, tap or 7, (tap or 0) + draw.randrange(40)])
        rows.append((draw.choice([None, 1, 2, 3]) if draw.random() > 0.02 else 99, draw.choice([10, 11, None]), None if tap is None else at(tap), at(queued)))
    return sorted(rows, key=lambda r: r[3])


def simulate(rows):
    step, runs = dt.timedelta(minutes=15), [(at(15 * i), at(15 * i + 15)) for i in range(10)]
    moved, failed, done = {}, set(), 0
    for newest in [r[3] for r in rows]:
        while done < len(runs) and newest > runs[done][1]:
            start, end = runs[done]
            group = [i for i, r in enumerate(rows) if i not in moved and r[2] and r[3] <= end and start <= r[2] <= end]
            if any(rows[i][0] == 99 for i in group):
                failed.update(group)
            else:
                moved.update((i, (start, end)) for i in group)
            done += 1
    out = []
    for i, r in enumerate(rows):
        held = r[2] and [k for k, (start, end) in enumerate(runs) if start <= r[2] <= end]
        outcome = "moved" if i in moved else "no_interval" if not held else "waiting" if held[-1] >= done else "failed" if i in failed else "late"
        out.append((*r, outcome, *moved.get(i, (None, None))))
    return out


@pytest.mark.parametrize("files, kept", [(1, 400), (7, 400), (5, 300)])
def test_batches_make_no_difference(spark, tmp_path, files, kept):
    rows = invented_queue()[:kept]
    parents = [("passenger_id", spark.createDataFrame([(1,), (2,), (3,)], "pid long"), "pid"),
               ("station_id", spark.createDataFrame([(10,), (11,)], "station_id long"), "station_id")]
    size = -(-len(rows) // files)
    run = lambda: start_interval_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), GRID, parents)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start : start + size], PASSENGER_QUEUE).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        if start // size in (0, files // 2, files - 1):
            run().awaitTermination()
    expected = simulate(rows)
    assert_same_bag(spark_bag(interval_outcomes(spark, str(tmp_path / "out"))), bag(expected))
    assert {r[4] for r in expected} >= ({"moved", "no_interval", "failed", "late"} if kept == 400 else {"waiting"})
