"""Parsing the aircraft-state JSON envelope and its positional records.

A payload body is ``{"time": <epoch seconds>, "states": [[...], ...]}`` where
each state is a positional array of mixed JSON values. Spark's JSON reader
parses it without any Python: the envelope once as ``time bigint, states
string`` (``states`` keeps its raw JSON text), then ``states`` as an array of
arrays of strings. Non-string values arrive as their JSON text, so a nested
array such as ``sensors`` reads as compact text like ``[1,2]``, and each
position is then cast to its column type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = "time bigint, states string"
RECORDS_SCHEMA = "array<array<string>>"

# The positional fields of one aircraft state, in record order, with the type
# of the flights-table column each one fills.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("geo_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.StringType()),
    ("baro_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.ShortType()),
]
RECORD_WIDTH = len(STATE_FIELDS)

FLIGHTS_SCHEMA = T.StructType(
    [T.StructField("unix_time", T.LongType())] + [T.StructField(n, t) for n, t in STATE_FIELDS]
)
FLIGHT_COLUMNS = FLIGHTS_SCHEMA.fieldNames()
FLIGHT_KEY = ["unix_time", "icao"]


def fields(body: Column) -> Column:
    """Top-level fields of a body that is one complete JSON object, as a map; null for anything else.

    Cut-off text, text after the closing brace and single-quoted JSON are not
    complete objects. In brackets, a body with more text is no longer one value.
    """
    values = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(
        F.try_variant_get(values, "$[1]", "variant").isNull(),
        F.try_variant_get(values, "$[0]", "map<string,variant>"),
    )


def is_array(value: Column) -> Column:
    """Whether a parsed JSON value is an array; a string that holds one is not."""
    return F.try_variant_get(value, "$", "array<variant>").isNotNull()


def envelope(body: Column) -> Column:
    """``struct<time: bigint, states: string>``; ``time`` is null unless an integer."""
    return F.from_json(body, ENVELOPE_SCHEMA)


def records(states_text: Column) -> Column:
    """The states as ``array<array<string>>``; null unless an array of arrays."""
    return F.from_json(states_text, RECORDS_SCHEMA)


def spread(record: Column) -> list[Column]:
    """The typed columns of one positional record; missing trailing positions are null."""
    return [F.get(record, i).try_cast(t).alias(name) for i, (name, t) in enumerate(STATE_FIELDS)]
