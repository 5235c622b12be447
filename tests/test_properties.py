"""Properties of Type-2 loads over random snapshot sequences."""

import datetime as dt
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadstone.operators import dimensions as D
from loadstone.plans.dimension_store import DimensionStore
from loadstone.sources.tables import DIM_PEOPLE

NAMES = st.sampled_from(["Ana", "ana", "Ana ", "Bo", None])
PLACES = st.sampled_from(["Oak", "Elm", None])
SNAPSHOT = st.dictionaries(st.integers(1, 6), st.tuples(NAMES, PLACES), max_size=6)


def _rows(spark, snap):
    rows = [(pid, n, a) for pid, (n, a) in snap.items()]
    return spark.createDataFrame(rows, "pid long, name string, address string")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SNAPSHOT, min_size=1, max_size=3))
def test_load_properties(spark, snapshots):
    stored = DimensionStore(spark, tempfile.mkdtemp(), spark.createDataFrame([], DIM_PEOPLE))
    for i, snap in enumerate(snapshots):
        at = dt.datetime(2024, 1, 1 + i, tzinfo=dt.timezone.utc)
        before = {tuple(r) for r in stored.current().collect() if r["currently_active"] is not True}
        stored.load("random", at, _rows(spark, snap))
        dim = stored.current()
        rows = dim.collect()
        current = sorted((r["pid"], r["name"], r["address"]) for r in rows if r["currently_active"])
        assert current == sorted((p, n, a) for p, (n, a) in snap.items())
        assert before <= {tuple(r) for r in rows}
        keys = [r["people_key"] for r in rows]
        assert sorted(keys) == list(range(1, len(keys) + 1))
        assert not D.has_overlapping_versions(dim)
    before = Counter(map(tuple, dim.collect()))
    stored.load("random", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), _rows(spark, snapshots[-1]))
    assert Counter(map(tuple, stored.current().collect())) == before
