"""Queue queries against independent SQL over the same tables."""

import os

import pytest

from loadstone.plans import queue as Q
from support import assert_same_bag, duck, duck_bag, spark_bag

CASES = [
    (Q.queue_interval_filter, Q.INTERVAL_FILTER_SQL),
    (Q.queue_interval_delete, Q.INTERVAL_DELETE_SQL),
    (Q.queue_interval_assign, Q.INTERVAL_ASSIGN_SQL),
    (Q.queue_late_rows, Q.LATE_ROWS_SQL),
    (Q.queue_orphans, Q.ORPHANS_SQL),
    (Q.queue_preview, Q.PREVIEW_SQL),
    (Q.taps_conform, Q.CONFORM_SQL),
    (Q.taps_append, Q.TAPS_APPEND_SQL),
    (Q.tap_time_zoned, Q.TIME_ZONED_SQL),
    (Q.queue_move_interval, Q.MOVE_INTERVAL_SQL),
    (Q.queue_move_restart, Q.MOVE_INTERVAL_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_queue_query_matches_sql(spark, data_dir, root_name, query, sql):
    root = os.path.join(data_dir, root_name)
    assert_same_bag(spark_bag(query(spark, root)), duck_bag(duck(root), sql))
