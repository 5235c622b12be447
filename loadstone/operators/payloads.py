"""Aircraft-state payloads: routing, flattening, key checks and the order in
which payloads claim keys.

A landed payload is ``ok`` when its HTTP status is 200 and its body is a JSON
object with an integer ``time`` and a ``states`` array of arrays whose longest
record has 17 positions; ``empty`` when ``states`` is null or ``[]``;
``malformed`` for any other body and ``error`` for any other status.

The flights table is keyed on ``(unix_time, icao)``. Payloads are stored one at
a time in fetch order, and a payload fails as a whole if a record has a null
icao, repeats a key, or hits a key that is already stored. Whether a payload
is stored therefore depends on the payloads stored before it. Only payloads
that share a key interact, so the order is resolved in rounds over the
contested keys: in each round a payload is stored when it is the earliest
undecided claimant of every one of its keys and none of them is stored yet,
and rejected as soon as one of its keys is stored. Each round is two
aggregations on the key, with no pairs of payloads formed, and the rounds
stop when every contested payload is decided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions import json as J
from loadstone.functions.text import strip_whitespace
from loadstone.session import checkpoint_root

OK, EMPTY, MALFORMED, ERROR = "ok", "empty", "malformed", "error"
HTTP_ERROR, NULL_ICAO, REPEATED_KEY, STORED_KEY = "http_error", "null_icao", "repeated_key", "stored_key"


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def route(payloads: DataFrame, body: str = "body", status: str = "http_status") -> DataFrame:
    """Parse every landed payload and label it ``ok``, ``empty``, ``malformed`` or ``error``.

    Adds ``parsed``, ``has_states``, ``status``, ``unix_time`` (for ok and
    empty payloads), ``n_records`` (for ok payloads), ``n_states`` (length of
    ``states`` when it is any array) and ``_records`` (the parsed records).
    """
    parsed = payloads.select("*", J.fields(F.col(body)).alias("_fields"), J.envelope(F.col(body)).alias("_env"))
    states = F.element_at("_fields", F.lit("states"))
    parsed = parsed.select("*", F.when(J.is_array(states), F.col("_env.states")).alias("_states"))
    parsed = parsed.select("*", J.records(F.col("_states")).alias("_records"))
    is_object = F.col("_fields").isNotNull()
    has_time = F.col("_env.time").isNotNull()
    has_states = _flag(F.map_contains_key("_fields", "states"))
    states_null = _flag(F.is_variant_null(states))
    arrays = F.col("_records").isNotNull() & ~_flag(F.exists(F.col("_records"), lambda r: r.isNull()))
    width_ok = (F.size(F.col("_records")) == 0) | (
        F.array_max(F.transform(F.col("_records"), lambda r: F.size(r))) == F.lit(J.RECORD_WIDTH)
    )
    malformed = ~is_object | ~has_time | ~has_states | (~states_null & ~_flag(arrays & width_ok))
    empty = states_null | (F.size(F.col("_records")) == 0)
    label = (
        F.when(~_flag(F.col(status) == 200), F.lit(ERROR))
        .when(malformed, F.lit(MALFORMED))
        .when(empty, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    labelled = parsed.select(
        *payloads.columns,
        is_object.alias("parsed"),
        F.when(is_object, has_states).alias("has_states"),
        label.alias("status"),
        F.col("_env.time").alias("_time"),
        F.json_array_length(F.col("_states")).alias("n_states"),
        "_records",
    )
    derived = [
        "parsed", "has_states", "status", "_time", "n_states", "_records",
        F.when(F.col("status").isin(OK, EMPTY), F.col("_time")).alias("unix_time"),
        F.when(F.col("status") == OK, F.size("_records")).alias("n_records"),
    ]
    # The parsed columns leave through a one-row generator. A later filter on
    # them (status = 'ok') then stays above it instead of being pushed into the
    # scan with every parse written out again, so each body is parsed once.
    return labelled.select(*payloads.columns, F.inline(F.array(F.struct(*derived))))


def envelope_view(routed: DataFrame) -> DataFrame:
    """Per payload with status 200: parsed, integer time, states present, length of states."""
    return routed.where(F.col("http_status") == 200).select(
        "fetch_id",
        "parsed",
        F.when(F.col("parsed"), F.col("_time")).alias("unix_time"),
        "has_states",
        F.col("n_states").alias("n_records"),
    )


def state_records(routed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every ok payload: ``pos`` (0-based) and ``record``."""
    keep = keep or ["fetch_id", "unix_time"]
    return routed.where(F.col("status") == OK).select(*keep, F.posexplode("_records").alias("pos", "record"))


def typed_states(records: DataFrame, keep: list[str], strip_callsign: bool = True) -> DataFrame:
    """Spread each positional record into the typed flights-table columns."""
    cols = J.spread(F.col("record"))
    if strip_callsign:
        cols[1] = strip_whitespace(F.get(F.col("record"), 1)).alias("callsign")
    return records.select(*keep, "unix_time", *cols)


def flight_rows(routed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned flights-table rows of every ok payload (callsign stripped), plus ``keep`` columns."""
    keep = keep or []
    return typed_states(state_records(routed, keep=[*keep, "unix_time"]), keep=keep).select(*keep, *J.FLIGHT_COLUMNS)


def payload_faults(rows: DataFrame) -> DataFrame:
    """Per ok payload with a bad record: ``null_icao`` or ``repeated_key`` (in that order)."""
    per_key = rows.groupBy("fetch_id", "icao").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.groupBy("fetch_id")
        .agg(
            F.max(F.col("icao").isNull()).alias("_null"),
            F.max(F.col("icao").isNotNull() & (F.col("_n") > 1)).alias("_repeat"),
        )
        .select(
            "fetch_id",
            F.when(F.col("_null"), F.lit(NULL_ICAO)).when(F.col("_repeat"), F.lit(REPEATED_KEY)).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def first_fit(claims: DataFrame, item: str, order: str, keys: list[str]) -> DataFrame:
    """Decide which items are stored when items claim keys one at a time in ``order``.

    ``claims`` holds distinct ``(item, order, *keys)`` rows of items that are
    otherwise valid. An item is stored when none of its keys was stored by an
    earlier stored item. Returns ``(item, stored)`` for every item. Items that
    share no key with another item are stored at once. The contested claims
    carry a state (pending, stored, rejected). In each round the pending items
    that lead all their keys and hit no stored key are stored, and every
    pending item sharing a key with one of them, or hitting a stored key, is
    rejected; the earliest pending item is always decided, so the rounds end,
    and each round is one checkpointed job.
    """
    spark = claims.sparkSession
    checkpoint_root(spark)
    claims = claims.select(item, order, *keys)
    holders = claims.groupBy(*keys).agg(F.count(F.lit(1)).alias("_holders"))
    shared = holders.where(F.col("_holders") > 1).select(*keys).checkpoint(eager=True)
    if not shared.take(1):
        return claims.select(item).distinct().withColumn("stored", F.lit(True))
    contested = claims.join(shared, keys, "left_semi").select(item).distinct()
    free = claims.select(item).distinct().join(contested, item, "left_anti").withColumn("stored", F.lit(True))
    state = (
        claims.join(contested, item, "left_semi")
        .withColumn("_state", F.lit(None).cast("boolean"))
        .checkpoint(eager=True)
    )
    while state.where(F.col("_state").isNull()).take(1):
        pending = state.where(F.col("_state").isNull())
        per_key = state.groupBy(*keys).agg(
            F.min(F.when(F.col("_state").isNull(), F.col(order))).alias("_first"),
            F.max(F.coalesce(F.col("_state"), F.lit(False))).alias("_taken"),
        )
        per_item = (
            pending.join(per_key, keys)
            .groupBy(item)
            .agg(F.max("_taken").alias("_hit"), F.min(F.col(order) == F.col("_first")).alias("_leads"))
        )
        leaders = per_item.where(~F.col("_hit") & F.col("_leads")).select(item)
        # Every other pending claimant of a leader's key comes after the leader, so it is rejected now.
        blocked = pending.join(pending.join(leaders, item, "left_semi").select(*keys).distinct(), keys, "left_semi")
        blocked = blocked.select(item).distinct().join(leaders, item, "left_anti")
        verdict = (
            leaders.withColumn("_now", F.lit(True))
            .unionByName(per_item.where(F.col("_hit")).select(item, F.lit(False).alias("_now")))
            .unionByName(blocked.withColumn("_now", F.lit(False)))
            .groupBy(item)
            .agg(F.min("_now").alias("_now"))
        )
        state = (
            state.join(verdict, item, "left")
            .select(item, order, *keys, F.coalesce(F.col("_state"), F.col("_now")).alias("_state"))
            .checkpoint(eager=True)
        )
    decided = state.groupBy(item).agg(F.max("_state").alias("stored"))
    return free.unionByName(decided)
