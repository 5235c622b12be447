"""Tables in an external relational database, read and written through JDBC.

Reads split a numeric column into ranges so that ``num_partitions`` tasks read
in parallel, with the declared schema applied. A JDBC append commits per task,
so a retried copy could add rows twice; :func:`copy_once` therefore first
writes the rows to a staging table named after the batch, then moves them into
the target in one transaction that also records the batch id, and a batch that
is already recorded is not moved again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str], schema: T.StructType | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of numeric ``column``."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, column=column, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                             numPartitions=num_partitions, properties=properties)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def copy_once(df: DataFrame, url: str, table: str, batch_id: str, properties: dict[str, str]) -> bool:
    """Append ``df`` to ``table`` exactly once per ``batch_id``; False if the batch was already copied.

    ``table`` and ``<table>_batches``, which records finished batches, are
    created if they do not exist.
    """
    spark = df.sparkSession
    df.limit(0).write.jdbc(url, table, mode="append", properties=properties)
    spark.createDataFrame([], "batch_id string").write.jdbc(url, f"{table}_batches", mode="append", properties=properties)
    staging = f"{table}_staging_{hashlib.sha256(batch_id.encode()).hexdigest()[:16]}"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        check = conn.prepareStatement(f"SELECT COUNT(*) FROM {table}_batches WHERE batch_id = ?")
        check.setString(1, batch_id)
        result = check.executeQuery()
        result.next()
        if result.getLong(1) > 0:
            conn.rollback()
            return False
        cols = ", ".join(df.columns)
        conn.createStatement().executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        mark = conn.prepareStatement(f"INSERT INTO {table}_batches (batch_id) VALUES (?)")
        mark.setString(1, batch_id)
        mark.executeUpdate()
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
