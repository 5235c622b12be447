"""People queries against independent SQL over the same tables."""

import pytest

from loadstone.plans import people as P
from support import assert_same_bag, duck, duck_bag, spark_bag

CASES = [
    (P.dim_current_rows, P.CURRENT_ROWS_SQL),
    (P.project_columns, P.BUSINESS_COLUMNS_SQL),
    (P.snapshot_except_current, P.SNAPSHOT_EXCEPT_CURRENT_SQL),
    (P.snapshot_symmetric_diff, P.SNAPSHOT_SYMMETRIC_DIFF_SQL),
    (P.known_pid_rows, P.KNOWN_PID_ROWS_SQL),
    (P.new_pid_rows_not_in, P.NEW_PID_ROWS_NOT_IN_SQL),
    (P.snapshot_key_violations, P.SNAPSHOT_KEY_VIOLATIONS_SQL),
    (P.dim_insert_defaults, P.INSERT_DEFAULTS_SQL),
    (P.dim_surrogate_keys, P.SURROGATE_KEYS_SQL),
    (P.dim_expire_rows, P.EXPIRE_MISSING_SQL),
    (P.dim_changes_inserted, P.CHANGES_INSERTED_SQL),
    (P.dim_changes_updated_new, P.CHANGES_UPDATED_NEW_SQL),
    (P.dim_changes_updated_old, P.CHANGES_UPDATED_OLD_SQL),
    (P.dim_changes_removed, P.CHANGES_REMOVED_SQL),
    (P.dim_load_dry_run, P.DRY_RUN_SQL),
    (P.dim_load_snapshot, P.LOAD_SNAPSHOT_SQL),
    (P.scd1_people_load, P.SCD1_LOAD_SQL),
    (P.dim_history_audit, P.HISTORY_AUDIT_SQL),
    (P.dim_history_repair, P.HISTORY_REPAIR_SQL),
    (P.tap_people_key_lookup, P.CURRENT_KEY_LOOKUP_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_people_query_matches_sql(spark, data_dir, root_name, query, sql):
    import os

    root = os.path.join(data_dir, root_name)
    assert_same_bag(spark_bag(query(spark, root)), duck_bag(duck(root), sql))
