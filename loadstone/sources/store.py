"""Folder conventions for tables that change: create if absent, append batches,
keep each new state in its own folder.

Plain Parquet has no UPDATE, DELETE or transactions, and Spark refuses to
overwrite a table it is reading. So a table that changes is kept as a series of
states, each in its own folder, and a state counts once Spark's ``_SUCCESS``
marker is present. Appends go into a batch folder named by a batch id; a batch
that already committed is not written again, so retrying a job adds nothing.
This assumes a single writer per table. Nothing is ever deleted: a write
that crashed leaves an uncommitted folder that readers ignore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs_path(spark, f"{path.rstrip('/')}/{SUCCESS}")
    return bool(fs.exists(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty Parquet table at ``path`` unless one exists; True if created.

    An existing table (a committed folder or a single Parquet file) is left alone.
    """
    if exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def _attempt() -> str:
    return uuid.uuid4().hex[:12]


def committed_attempts(spark: SparkSession, batch_path: str) -> list[str]:
    """Committed attempt folders of one batch, oldest name first."""
    return [
        f"{batch_path}/{n}"
        for n in subfolders(spark, batch_path)
        if n.startswith("attempt=") and committed(spark, f"{batch_path}/{n}")
    ]


def append_batch(df: DataFrame, table: str, batch_id: str, partition_by: list[str] | None = None) -> bool:
    """Append ``df`` to ``table`` as batch ``batch_id``, once.

    The batch lands in ``table/batch=<batch_id>/attempt=<unique>``. If an
    attempt of that batch already committed (a retry after a failure later in
    the job), nothing is written and False is returned. An attempt that
    crashed is left in place and ignored by readers. Rows are never
    deduplicated by value: the table keeps repeats, as an INSERT does.
    """
    spark = df.sparkSession
    batch_path = f"{table.rstrip('/')}/batch={batch_id}"
    if committed_attempts(spark, batch_path):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{batch_path}/attempt={_attempt()}")
    return True


def read_batches(spark: SparkSession, table: str, schema: T.StructType, where=None,
                 partitions: T.StructType | None = None, only: set[str] | None = None) -> DataFrame:
    """Read every committed batch of an append-only table, one committed attempt per batch.

    ``only`` limits it to batches of these ids.
    ``partitions`` declares the batches' partition columns; ``where`` is
    applied before the columns are narrowed to ``schema``, so it may use them
    and prune folders.
    """
    root = table.rstrip("/")
    paths = []
    for name in subfolders(spark, root):
        if name.startswith("batch=") and (only is None or name.removeprefix("batch=") in only):
            attempts = committed_attempts(spark, f"{root}/{name}")
            if attempts:
                paths.append(attempts[0])
    if not paths:
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + (partitions.fields if partitions else []))
    df = spark.read.schema(full).option("basePath", root).parquet(*paths)
    if where is not None:
        df = df.where(where)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
