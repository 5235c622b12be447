"""Load a full snapshot that arrives after newer ones into a Type-2 dimension.

The dimension afterwards reads as if the snapshot had come in its own place.
Only the time between the late snapshot and the next loaded one is in question:
a later load compares its snapshot with the one just before it, so what it and
its successors opened or closed does not depend on anything earlier. A late
snapshot can therefore

* close a version at its own time, and take it up again as a new version at the
  next load if that load found the same values;
* let a version that the next load opened begin earlier;
* add a version that lasts until the next load.

Rows keep their surrogate key, member and values, so facts that already refer
to a key still refer to the same person and attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.time import ts_lit
from loadstone.operators.dimensions import PEOPLE, DimensionSpec, max_key, snapshot_members
from loadstone.operators.keys import number_ranged, range_sorted


def _true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def splice_snapshot(dim: DataFrame, snapshot: DataFrame, at: dt.datetime, following: dt.datetime | None,
                    spec: DimensionSpec = PEOPLE) -> DataFrame:
    """The dimension with a validated snapshot of time ``at`` loaded in its place.

    ``following`` is the time of the next snapshot that was loaded after
    ``at``; with None the snapshot is the newest and this is an ordinary load.
    Members missing from the snapshot were absent at its time. Loading the
    same snapshot again changes nothing. New versions are keyed after the
    largest key, by member and start.
    """
    start, end, current = F.col(spec.effective), F.col(spec.expired), _true(F.col(spec.current))
    late, after = ts_lit(at), ts_lit(following)
    if following is None:
        held, opened, survives = current, F.lit(False), F.lit(False)
    else:
        held = _true(start < after) & (current | _true(end >= after))
        opened = _true(start == after)
        survives = held & (current | _true(end > after))
    values = F.struct(*[F.col(c) for c in spec.tracked])
    marked = dim.select(*spec.columns, held.alias("_held"), opened.alias("_opened"))
    in_play = marked.where("_held or _opened")

    before = in_play.groupBy(spec.key).agg(
        F.count_if("_held").alias("_n_held"),
        F.max(F.when(F.col("_held"), values)).alias("_was"),
        F.max(F.when(F.col("_opened"), values)).alias("_next"),
        F.max(F.when(survives, F.struct(current.alias("open"), F.when(~current, end).alias("end")))).alias("_survivor"),
    )
    members = snapshot_members(snapshot, spec).select(spec.key, values.alias("_late"))
    both = members.join(before, spec.key, "full_outer")
    n_held = F.coalesce("_n_held", F.lit(0))
    unchanged = _true((n_held == 1) & F.col("_late").isNotNull() & F.col("_late").eqNullSafe(F.col("_was")))
    differs = both.where(~unchanged & (F.col("_late").isNotNull() | (n_held > 0)))
    earlier = F.col("_late").isNotNull() & F.col("_next").isNotNull() & F.col("_late").eqNullSafe(F.col("_next"))

    version = lambda of, begin, close, is_open: F.struct(
        *[of[c].alias(c) for c in spec.tracked], begin.alias(spec.effective), close.alias(spec.expired), is_open.alias(spec.current)
    )
    added = version(F.col("_late"), late, after, F.lit(following is None))
    resumed = version(F.col("_was"), after, F.col("_survivor.end"), F.col("_survivor.open"))
    new = F.array_compact(F.array(
        F.when(F.col("_late").isNotNull() & ~earlier, added), F.when(F.col("_survivor").isNotNull(), resumed),
    ))
    # One row for each member whose history changes; both the old and the new versions follow from it.
    verdict = range_sorted(differs.select(spec.key, earlier.alias("_earlier"), new.alias("_new")), [spec.key])

    fresh = verdict.select(spec.key, F.inline(F.array_sort("_new", lambda a, b: F.when(a[spec.effective] < b[spec.effective], -1).otherwise(1))))
    keyed, _ = number_ranged(fresh, max_key(dim, spec), spec.surrogate)
    joined = in_play.join(verdict.select(spec.key, "_earlier"), spec.key, "left")
    closes = F.col("_held") & F.col("_earlier").isNotNull()
    corrected = joined.select(
        spec.surrogate, *spec.business,
        F.when(F.col("_opened") & _true(F.col("_earlier")), late).otherwise(start).alias(spec.effective),
        F.when(closes, late).otherwise(end).alias(spec.expired),
        F.when(closes, F.lit(False)).otherwise(F.col(spec.current)).alias(spec.current),
    )
    settled = marked.where("not (_held or _opened)").select(*spec.columns)
    return settled.unionByName(corrected).unionByName(keyed.select(*spec.columns))
