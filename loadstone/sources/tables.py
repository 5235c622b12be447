"""Declared schemas of the warehouse tables and a reader that applies them.

Reading with a declared schema (rather than the file footer alone) fixes the
types the operators rely on: instants are ``timestamp``, keys ``bigint``.
Only the columns a query selects are read, since Parquet scans prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("zone", T.StringType()),
])

POLL_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("lamin", T.DoubleType()),
    T.StructField("lomin", T.DoubleType()),
    T.StructField("lamax", T.DoubleType()),
    T.StructField("lomax", T.DoubleType()),
    T.StructField("url", T.StringType()),
])

PASSENGERS = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("fare_class", T.StringType()),
    T.StructField("home_station_id", T.LongType()),
    T.StructField("registered_at", T.TimestampType()),
])

PEOPLE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])

DIM_PEOPLE = T.StructType([
    T.StructField("people_key", T.LongType()),
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("effective_dt", T.TimestampType()),
    T.StructField("expired_dt", T.TimestampType()),
    T.StructField("currently_active", T.BooleanType()),
])

PASSENGER_QUEUE = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("tap_dt", T.TimestampType()),
    T.StructField("queued_at", T.TimestampType()),
])

FLIGHT_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TAPS = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("tap_dt", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "stations": STATIONS,
    "poll_areas": POLL_AREAS,
    "passengers": PASSENGERS,
    "people_snapshots": PEOPLE_SNAPSHOTS,
    "dim_people": DIM_PEOPLE,
    "passenger_queue": PASSENGER_QUEUE,
    "flight_payloads": FLIGHT_PAYLOADS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-file-per-table Parquet data."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
