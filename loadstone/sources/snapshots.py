"""People snapshots delivered as Parquet objects in storage, picked by name at run time.

A snapshot object holds ``pid, name, address`` and is named after the
snapshot. Object-store access (endpoint, region, keys, path-style addressing,
TLS) is Hadoop configuration, see :func:`object_store_settings`; the reader
itself is a plain Parquet scan, so filters and column pruning reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_OBJECT = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])


def snapshot_location(root: str, name: str) -> str:
    """Where snapshot ``name`` lives under ``root`` (``<root>/<name>.parquet``)."""
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"not a snapshot name: {name!r}")
    return f"{root.rstrip('/')}/{name}.parquet"


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of one snapshot object, repeats and nulls kept."""
    return spark.read.schema(SNAPSHOT_OBJECT).parquet(snapshot_location(root, name))


def read_snapshots(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Several same-schema snapshot objects as one relation (a bag union of their rows)."""
    return spark.read.schema(SNAPSHOT_OBJECT).parquet(*[snapshot_location(root, n) for n in names])


def object_store_settings(endpoint: str, access_key: str, secret_key: str, region: str = "us-east-1",
                          path_style: bool = True, ssl: bool = True) -> dict[str, str]:
    """Spark settings for an S3-compatible store, to pass to ``SparkSession.builder.config``.

    Keys are taken as arguments and never logged; TLS stays on unless turned off.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.endpoint.region": region,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }
