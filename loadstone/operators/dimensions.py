"""Type-2 and Type-1 slowly changing dimensions as DataFrame transforms.

A dimension keeps one row per version of a member: a surrogate key, the
business key, the tracked attributes, a validity span ``[effective, expired)``
(open while ``expired`` is null) and a current flag. A full snapshot of the
members is compared with the current rows:

* a key in the snapshot with no current row is **inserted** as a new version;
* a key whose current row differs, or that has several current rows, is
  **updated**: its current rows expire and the snapshot row becomes a new
  version;
* a current key missing from the snapshot is **deleted**: its current rows
  expire. Nothing is ever physically removed.

Repeated snapshot rows count once. Values compare exactly, and null equals
null. A snapshot with a null key, or with two different rows for one key, is
rejected as a whole before anything is written.

The comparison is one full outer join of the distinct snapshot rows with the
current rows aggregated per key, so each side is shuffled once on the key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.operators.keys import dense_rank_keys_counted, number_ranged, range_sorted
from loadstone.session import checkpoint_root

INSERT, UPDATE_NEW, UPDATE_OLD, DELETE = "insert", "update_new", "update_old", "delete"
FEW_VERSIONS = 200_000  # are sent to every task whole, about 25 MB with names and addresses
_FAR_FUTURE = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class DimensionSpec:
    """Column roles of a dimension table."""

    key: str = "pid"
    tracked: tuple[str, ...] = ("name", "address")
    surrogate: str = "people_key"
    effective: str = "effective_dt"
    expired: str = "expired_dt"
    current: str = "currently_active"
    null_key_reason: str = "null_pid"

    @property
    def business(self) -> list[str]:
        return [self.key, *self.tracked]

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, *self.business, self.effective, self.expired, self.current]


PEOPLE = DimensionSpec()


class SnapshotRejected(ValueError):
    """A snapshot has a null business key or conflicting rows for one key."""

    def __init__(self, name: str, keys: int, report: str):
        self.name, self.keys, self.report = name, keys, report
        super().__init__(f"snapshot {name!r} rejected: {keys} offending keys, listed in {report}")


def _all_equal_null_safe(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)], F.lit(True))


def current_rows(dim: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Rows whose current flag is true; a false or null flag is not current."""
    return dim.where(F.col(spec.current) == F.lit(True))


def business_rows(df: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """The business columns only, as a bag."""
    return df.select(*spec.business)


def key_violations(rows: DataFrame, spec: DimensionSpec = PEOPLE, group: list[str] | None = None) -> DataFrame:
    """Keys that break uniqueness among the distinct rows, per ``group``.

    Returns ``group + [key, reason, n_rows]``: reason ``spec.null_key_reason``
    for a null key and ``conflict`` for a key with two or more distinct rows;
    ``n_rows`` counts the distinct rows of that key. Exact repeats are fine.
    """
    group = group or []
    distinct = rows.select(*group, *spec.business).distinct()
    per_key = distinct.groupBy(*group, spec.key).agg(F.count(F.lit(1)).alias("n_rows"))
    reason = F.when(F.col(spec.key).isNull(), F.lit(spec.null_key_reason)).when(
        F.col("n_rows") >= 2, F.lit("conflict")
    )
    return (
        per_key.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*group, spec.key, "reason", "n_rows")
    )


def snapshot_members(snapshot: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """One row per business key of a snapshot, with ``_clean``.

    A key is clean when it is not null and all its rows are equal (null equals
    null): the smallest and largest of its tracked values then coincide. This
    is one aggregation on the key, with partial aggregation before the
    shuffle, and its output is already partitioned on the key for the join
    that compares the snapshot with the dimension.
    """
    values = F.struct(*[F.col(c) for c in spec.tracked])
    members = snapshot.groupBy(spec.key).agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    clean = F.col(spec.key).isNotNull() & F.col("_lo").eqNullSafe(F.col("_hi"))
    return members.select(spec.key, *[F.col(f"_lo.{c}").alias(c) for c in spec.tracked], clean.alias("_clean"))


def snapshot_is_clean(snapshot: DataFrame, spec: DimensionSpec = PEOPLE) -> bool:
    return not snapshot_members(snapshot, spec).where(~F.col("_clean")).take(1)


def _member_changes(snapshot: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per business key: ``_kind`` in insert/update/delete (null = unchanged), plus the snapshot values.

    The snapshot must be clean (see :func:`snapshot_is_clean`).
    """
    snap = snapshot_members(snapshot, spec).drop("_clean").withColumn("_in_snapshot", F.lit(True))
    stats = current_rows(dim, spec).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_n_current"),
        *[F.max(c).alias(f"_cur_{c}") for c in spec.tracked],
    )
    joined = snap.join(stats, spec.key, "full_outer")
    same = (F.col("_n_current") == 1) & _all_equal_null_safe(
        [F.col(c) for c in spec.tracked], [F.col(f"_cur_{c}") for c in spec.tracked]
    )
    kind = (
        F.when(F.col("_in_snapshot").isNull(), F.lit("delete"))
        .when(F.col("_n_current").isNull(), F.lit("insert"))
        .when(same, F.lit(None).cast("string"))
        .otherwise(F.lit("update"))
    )
    return joined.select(*spec.business, kind.alias("_kind")).where(F.col("_kind").isNotNull())


def classify(snapshot: DataFrame, dim: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """The change set of a (validated) snapshot against a dimension.

    One row per change: ``change`` is ``insert`` or ``update_new`` for snapshot
    rows, and ``update_old`` or ``delete`` for each current row that a load
    would expire. Unchanged keys give no rows.
    """
    kinds = _member_changes(snapshot, dim, spec)
    new_side = kinds.where(F.col("_kind").isin("insert", "update")).select(
        F.when(F.col("_kind") == "insert", F.lit(INSERT)).otherwise(F.lit(UPDATE_NEW)).alias("change"),
        *spec.business,
    )
    old_keys = kinds.where(F.col("_kind").isin("update", "delete")).select(spec.key, "_kind")
    old_side = current_rows(dim, spec).join(old_keys, spec.key, "inner").select(
        F.when(F.col("_kind") == "update", F.lit(UPDATE_OLD)).otherwise(F.lit(DELETE)).alias("change"),
        *spec.business,
    )
    return new_side.unionByName(old_side)


def expire(dim: DataFrame, keys: DataFrame, as_of: dt.datetime, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Close the current versions of the members in ``keys`` at ``as_of``.

    Only current rows change (``expired = as_of``, flag false); every other
    row, including earlier versions, stays exactly as stored.
    """
    hits = keys.select(spec.key).distinct().withColumn("_hit", F.lit(True))
    joined = dim.join(hits, spec.key, "left")
    closing = F.col("_hit").isNotNull() & (F.col(spec.current) == F.lit(True))
    return joined.select(
        spec.surrogate,
        *spec.business,
        spec.effective,
        F.when(closing, F.lit(as_of)).otherwise(F.col(spec.expired)).alias(spec.expired),
        F.when(closing, F.lit(False)).otherwise(F.col(spec.current)).alias(spec.current),
    )


def expire_missing(dim: DataFrame, snapshot: DataFrame, as_of: dt.datetime, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Soft-delete: expire the current versions of members absent from ``snapshot``."""
    present = snapshot.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
    missing = current_rows(dim, spec).select(spec.key).join(present, spec.key, "left_anti")
    return expire(dim, missing, as_of, spec)


def with_insert_defaults(rows: DataFrame, as_of: dt.datetime, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Fill the columns an insert omits: effective = load time, open expiry, current.

    A surrogate key column, when ``rows`` already has one, is kept first.
    """
    return rows.select(
        *[c for c in [spec.surrogate] if c in rows.columns],
        *spec.business,
        F.lit(as_of).cast("timestamp").alias(spec.effective),
        F.lit(None).cast("timestamp").alias(spec.expired),
        F.lit(True).alias(spec.current),
    )


def max_key(dim: DataFrame, spec: DimensionSpec = PEOPLE) -> int:
    value = dim.agg(F.max(spec.surrogate)).first()[0]
    return int(value) if value is not None else 0


def new_versions(rows: DataFrame, dim: DataFrame, as_of: dt.datetime, spec: DimensionSpec = PEOPLE,
                 order_by: list[str] | None = None, base_key: int | None = None) -> tuple[DataFrame, int]:
    """New dimension rows with keys continuing after the dimension's largest key.

    ``base_key`` is that largest key when the caller already knows it. Returns
    the rows and how many there are.
    """
    base = max_key(dim, spec) if base_key is None else base_key
    keyed, n = dense_rank_keys_counted(rows.select(*spec.business), order_by or [spec.key], base, spec.surrogate)
    return with_insert_defaults(keyed, as_of, spec), n


def scd2_current(current: DataFrame, snapshot: DataFrame, as_of: dt.datetime, base_key: int,
                 spec: DimensionSpec = PEOPLE,
                 counts: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame, int]:
    """A Type-2 load that reads and returns only current rows.

    Expired versions never change again, so a load needs only the current
    rows: it returns ``(closed, current_after, n_new)`` where ``closed`` holds
    the current rows this load expires (to append to the history) and
    ``current_after`` the current rows after the load (the unchanged ones and
    the new versions, keyed from ``base_key + 1``). Its cost follows the
    number of members, not the length of the history.

    When ``counts`` is given it receives the number of members per change kind
    (``insert``, ``update``, ``delete``). The changes are range-partitioned on
    the key and checkpointed once, for the expiry and for numbering the new
    versions.
    """
    current = current_rows(current, spec)
    kinds = range_sorted(_member_changes(snapshot, current, spec), [spec.key])
    if counts is not None:
        counts.update({r["_kind"]: r["n"] for r in kinds.groupBy("_kind").agg(F.count(F.lit(1)).alias("n")).collect()})
    closing = kinds.where(F.col("_kind").isin("update", "delete")).select(spec.key)
    opening = kinds.where(F.col("_kind").isin("insert", "update")).select(*spec.business)
    expired = expire(current, closing, as_of, spec)
    closed = expired.where(~F.col(spec.current))
    still = expired.where(F.col(spec.current))
    keyed, n = number_ranged(opening, base_key, spec.surrogate)
    return closed, still.unionByName(with_insert_defaults(keyed, as_of, spec)), n


def scd1(dim: DataFrame, snapshot: DataFrame, as_of: dt.datetime, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """The dimension after loading a validated snapshot as a Type-1 dimension.

    Current rows of a snapshot key take the snapshot's values and keep their
    key and validity; a new key gets a new row; a current key missing from the
    snapshot is expired. Non-current rows never change. A change to null is a
    change, so values are replaced, not coalesced.
    """
    snap = snapshot.select(*spec.business).distinct()
    incoming = snap.select(spec.key, *[F.col(c).alias(f"_new_{c}") for c in spec.tracked]).withColumn(
        "_in_snapshot", F.lit(True)
    )
    joined = dim.join(incoming, spec.key, "left")
    is_current = F.col(spec.current) == F.lit(True)
    matched = F.col("_in_snapshot").isNotNull()
    updated = joined.select(
        spec.surrogate,
        spec.key,
        *[F.when(is_current & matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in spec.tracked],
        spec.effective,
        F.when(is_current & ~matched, F.lit(as_of)).otherwise(F.col(spec.expired)).alias(spec.expired),
        F.when(is_current & ~matched, F.lit(False)).otherwise(F.col(spec.current)).alias(spec.current),
    )
    fresh = snap.join(current_rows(dim, spec).select(spec.key), spec.key, "left_anti")
    return updated.unionByName(new_versions(fresh, dim, as_of, spec)[0])


def valid_at(dim: DataFrame, at: dt.datetime, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Versions valid at instant ``at``: ``effective <= at < expired`` (open if null)."""
    moment = F.lit(at).cast("timestamp")
    return dim.where(
        (F.col(spec.effective) <= moment) & (F.col(spec.expired).isNull() | (moment < F.col(spec.expired)))
    )


def _sweep(dim: DataFrame, spec: DimensionSpec, keep: list[str]) -> DataFrame:
    """``keep`` columns of each member's non-empty spans, with ``_start``, ``_end``
    (far future when open), ``_before`` (largest end of the member's earlier
    spans) and ``_after`` (start of its next span), in (start, key) order.

    No pairs of versions are formed. So that a member with very many versions
    does not land in one task, the spans are range-partitioned on (key, start)
    and checkpointed; the sweep runs within each (member, partition) piece, and
    the running end and the next start are carried between a member's pieces
    through a summary with at most one row per partition for each member.
    """
    checkpoint_root(dim.sparkSession)
    end = F.coalesce(F.col(spec.expired), F.lit(_FAR_FUTURE).cast("timestamp"))
    spans = dim.select(*keep, F.col(spec.effective).alias("_start"), end.alias("_end")).where(
        F.col(spec.key).isNotNull() & (F.col("_start") < F.col("_end"))
    )
    order = [spec.key, "_start", spec.surrogate]
    pieces = (
        spans.repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy(spec.key, "_part").orderBy("_start", spec.surrogate)
    swept = pieces.select(
        "*",
        F.max("_end").over(local.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_end"),
        F.lead("_start").over(local).alias("_next_start"),
    )
    summary = pieces.groupBy(spec.key, "_part").agg(F.max("_end").alias("_piece_end"), F.min("_start").alias("_piece_start"))
    across = Window.partitionBy(spec.key).orderBy("_part")
    carries = summary.select(
        spec.key,
        "_part",
        F.max("_piece_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_end"),
        F.lead("_piece_start").over(across).alias("_carry_start"),
    )
    return swept.join(carries, [spec.key, "_part"]).select(
        *keep,
        "_start",
        "_end",
        F.greatest(F.col("_prev_end"), F.col("_carry_end")).alias("_before"),
        F.coalesce(F.col("_next_start"), F.col("_carry_start")).alias("_after"),
    )


def overlapping_versions(dim: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Versions whose validity shares an instant with another version of the same member.

    Found with a sweep over each member's non-empty spans sorted by start: a
    span overlaps an earlier one when the largest earlier end is after its
    start, and a later one when the next start is before its end.
    """
    swept = _sweep(dim, spec, [spec.surrogate, spec.key])
    hit = F.coalesce(F.col("_before") > F.col("_start"), F.lit(False)) | F.coalesce(
        F.col("_after") < F.col("_end"), F.lit(False)
    )
    return swept.where(hit).select(spec.surrogate, spec.key)


def repair_history(dim: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """The dimension with each member's history made consistent, plus ``repaired``.

    Among a member's non-empty spans in (start, key) order, a version that is
    still valid when the next one starts is closed at that start, so no two
    versions overlap; a version is current exactly when it is left open, so a
    member has at most one current version and open or expired rows carry the
    right flag. Spans that were already empty keep their expiry and are not
    current; rows without a member key or start are returned as they are. No
    row is added or dropped; ``repaired`` marks the rows whose expiry or flag
    changed.
    """
    swept = _sweep(dim, spec, spec.columns)
    trim = F.col("_after").isNotNull() & (F.col("_after") < F.col("_end"))
    placed = swept.select(
        *[c for c in spec.columns if c not in (spec.expired, spec.current)],
        F.when(trim, F.col("_after")).otherwise(F.col(spec.expired)).alias(spec.expired),
        F.col(spec.current).alias("_was_current"),
        F.col(spec.expired).alias("_was_expired"),
    )
    end = F.coalesce(F.col(spec.expired), F.lit(_FAR_FUTURE).cast("timestamp"))
    empty = dim.where(
        F.col(spec.key).isNotNull() & F.col(spec.effective).isNotNull() & ~(F.col(spec.effective) < end)
    ).select(*[c for c in spec.columns if c != spec.current],
             F.col(spec.current).alias("_was_current"), F.col(spec.expired).alias("_was_expired"))
    unplaced = dim.where(F.col(spec.key).isNull() | F.col(spec.effective).isNull()).select(
        *spec.columns, F.lit(False).alias("repaired")
    )
    fixed = placed.unionByName(empty).select(
        *[c for c in spec.columns if c != spec.current],
        F.col(spec.expired).isNull().alias(spec.current),
        "_was_current",
        "_was_expired",
    )
    changed = ~F.col(spec.expired).eqNullSafe(F.col("_was_expired")) | ~F.col(spec.current).eqNullSafe(
        F.col("_was_current")
    )
    return fixed.select(*spec.columns, changed.alias("repaired")).unionByName(unplaced)


def history_issues(dim: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Rows of a stored Type-2 dimension whose history is broken, one per issue.

    ``overlap``: the row's validity shares an instant with another version of
    the same key (see :func:`overlapping_versions`); ``multiple_current``:
    flagged current while another row of the key is too; ``open_not_current``:
    open but not flagged current; ``expired_but_current``: flagged current
    with an expiry; ``empty_span``: expiry not after the start.
    """
    overlap = overlapping_versions(dim, spec).withColumn("issue", F.lit("overlap"))
    is_current = F.col(spec.current) == F.lit(True)
    current_count = current_rows(dim, spec).groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
    multiple = (
        current_rows(dim, spec)
        .join(current_count.where(F.col("_n") >= 2), spec.key, "left_semi")
        .select(spec.surrogate, spec.key, F.lit("multiple_current").alias("issue"))
    )
    row_issues = dim.select(
        spec.surrogate,
        spec.key,
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col(spec.expired).isNull() & ~F.coalesce(is_current, F.lit(False)), F.lit("open_not_current")),
                    F.when(F.coalesce(is_current, F.lit(False)) & F.col(spec.expired).isNotNull(), F.lit("expired_but_current")),
                    F.when(F.col(spec.expired) <= F.col(spec.effective), F.lit("empty_span")),
                )
            )
        ).alias("issue"),
    )
    return overlap.unionByName(multiple).unionByName(row_issues)


def current_key_lookup(facts: DataFrame, fact_key: str, dim: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Add the surrogate key of each fact's current member version (the largest, if several).

    The dimension is reduced to one row per business key before the join, so a
    fact row matches at most once and no deduplication of facts is needed.
    """
    best = current_rows(dim, spec).groupBy(spec.key).agg(F.max(spec.surrogate).alias(spec.surrogate))
    return facts.join(best, facts[fact_key] == best[spec.key], "left").drop(best[spec.key])


def has_overlapping_versions(dim: DataFrame, spec: DimensionSpec = PEOPLE) -> bool:
    """True when two versions of one member are valid at a common instant."""
    return bool(overlapping_versions(dim, spec).take(1))


def disjoint_spans(dim: DataFrame, spec: DimensionSpec = PEOPLE) -> DataFrame:
    """The version that counts at each time: ``key``, surrogate, ``_from`` and ``_to`` (null if open), no two overlapping.

    Where several versions of a member are valid, the latest start wins, then
    the largest key. Only members with overlapping versions are cut at every
    start and end of theirs; all others keep their spans.
    """
    versions = dim.select(F.col(spec.key), F.col(spec.surrogate), F.col(spec.effective).alias("_from"), F.col(spec.expired).alias("_to"))
    versions = versions.where(F.col(spec.key).isNotNull() & (F.col("_to").isNull() | (F.col("_from") < F.col("_to"))))
    unclear = overlapping_versions(dim, spec).select(spec.key).distinct().checkpoint(eager=True)
    if not unclear.take(1):
        return versions
    cut = versions.join(unclear, spec.key, "left_semi")
    edges = cut.select(spec.key, F.explode(F.array("_from", "_to")).alias("_edge")).where("_edge is not null").distinct()
    pieces = edges.select(spec.key, "_edge", F.lead("_edge").over(Window.partitionBy(spec.key).orderBy("_edge")).alias("_next"))
    inside = (pieces["_edge"] >= cut["_from"]) & (cut["_to"].isNull() | (pieces["_edge"] < cut["_to"]))
    won = pieces.join(cut, (pieces[spec.key] == cut[spec.key]) & inside).groupBy(pieces[spec.key], "_edge").agg(
        F.max(F.struct("_from", spec.surrogate))[spec.surrogate].alias(spec.surrogate), F.first("_next").alias("_to")
    )
    clear = versions.join(unclear, spec.key, "left_anti")
    return clear.unionByName(won.withColumnRenamed("_edge", "_from"))


def hashed(versions: DataFrame) -> DataFrame:
    """Versions to join facts to: the join hashes them and needs no sorted facts, which would fill a task's memory."""
    return versions.hint("broadcast" if versions.count() <= FEW_VERSIONS else "shuffle_hash")


def versioned_key_lookup(facts: DataFrame, fact_key: str, fact_time: str, dim: DataFrame,
                         spec: DimensionSpec = PEOPLE) -> DataFrame:
    """Add the surrogate key of the member version valid at each fact's time.

    A version matches when ``effective <= time < expired`` (open if null);
    among several, the latest start wins, then the largest key. That is
    settled on the dimension first (see :func:`disjoint_spans`), so a fact
    meets one version at most and a single left join is the whole lookup,
    which adaptive execution can split where one member has most facts (see
    :func:`hashed`). Facts without a match keep a null key.
    """
    spans = disjoint_spans(dim, spec).select(
        F.col(spec.key).alias("_v_key"), F.col(spec.surrogate), F.col("_from").alias("_v_start"), F.col("_to").alias("_v_end")
    )
    valid = (
        (facts[fact_key] == spans["_v_key"])
        & (spans["_v_start"] <= facts[fact_time])
        & (spans["_v_end"].isNull() | (facts[fact_time] < spans["_v_end"]))
    )
    return facts.join(hashed(spans), valid, "left").select(spec.surrogate, *facts.columns)
