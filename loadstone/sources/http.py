"""Fetch documents from URLs on the executors and land the raw bodies.

Requests are rows of a DataFrame and are spread over tasks, so polls of many
map areas run in parallel. A request that fails, for whatever reason, is a row
with its error, and stops no other. Parsing happens later in Spark from the
landed text. Landing the raw bodies first matters because a re-fetch would
return different data.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstone.sources import store
from loadstone.sources.tables import FLIGHT_PAYLOADS

ANSWER = T.StructType([
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("answered_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _get(url: str | None, timeout: float) -> tuple[int, str | None, str | None]:
    """HTTP status (0 without an answer), body and error of one request."""
    if url is None:
        return 0, None, "no URL"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), f"HTTP {err.code}"
    except (OSError, ValueError, HTTPException) as err:  # unreachable, timed out, a bad URL, or not UTF-8
        return 0, None, f"{type(err).__name__}: {err}"


def request(polls: DataFrame, url: str = "url", timeout: float = 30.0, partitions: int | None = None) -> DataFrame:
    """Send each row's request once; the rows with ``answer`` (see ``ANSWER``) in place of an own column of that name.

    Every task opens its URLs one after another. Store the result before using
    it: each evaluation sends the requests again.
    """

    @F.pandas_udf(ANSWER)
    def answers(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            out = []
            for target in batch:
                started = dt.datetime.now(dt.timezone.utc)
                status, body, error = _get(target, timeout)
                out.append((started, dt.datetime.now(dt.timezone.utc), status, body, error))
            yield pd.DataFrame(out, columns=ANSWER.fieldNames())

    spread = polls.repartition(partitions) if partitions else polls
    # Declared so that Spark neither repeats a request for each use of its answer nor moves it past a filter.
    return spread.withColumn("answer", answers.asNondeterministic()(F.col(url)))


def fetch(urls: DataFrame, timeout: float = 30.0, fail_on_error: bool = True, partitions: int | None = None,
          id_col: str = "area_id", url_col: str = "url") -> DataFrame:
    """Fetch every URL; one row per URL with status and body.

    With ``fail_on_error`` a failed request fails the job; otherwise its
    status (0 without an answer) is landed so that the ingest can set the
    payload aside.
    """
    asked = request(urls.select(F.col(id_col).cast("long").alias("area_id"), F.col(url_col).alias("url")), "url", timeout, partitions)
    status = F.col("answer.http_status")
    if fail_on_error:
        problem = F.concat(F.lit("area "), F.coalesce(F.col("area_id").cast("string"), F.lit("?")), F.lit(": "), "answer.error")
        status = F.when(F.col("answer.error").isNull(), status).otherwise(F.raise_error(problem).cast("int"))
    return asked.select(
        "area_id", "url", F.col("answer.requested_at").alias("fetched_at"), F.col("answer.answered_at").alias("landed_at"),
        status.alias("http_status"), F.coalesce("answer.body", F.lit("")).alias("body"),
    )


def land_polls(polls: DataFrame, table: str, poll: str, **options) -> DataFrame:
    """Send the requests of scheduled polls once and store the bodies; the stored payloads.

    ``polls`` holds ``fetch_id``, ``area_id``, ``fetched_at`` (the scheduled
    time) and ``url``. A failed request is stored with its status and a null
    body. A second call for the same ``poll`` sends nothing.
    """
    spark = polls.sparkSession
    if not store.committed_attempts(spark, f"{table.rstrip('/')}/batch={poll}"):
        asked = request(polls.select("fetch_id", "area_id", "fetched_at", "url"), **options)
        body = F.when(F.col("answer.error").isNull(), F.col("answer.body"))
        landed = asked.select(
            "fetch_id", "area_id", "fetched_at", F.col("answer.answered_at").alias("landed_at"),
            F.col("answer.http_status").alias("http_status"), body.alias("body"),
        )
        store.append_batch(landed, table, poll)
    return store.read_batches(spark, table, FLIGHT_PAYLOADS, only={poll})


def land(urls: DataFrame, table: str, poll: str, **options) -> DataFrame:
    """Fetch every URL once for ``poll`` and store the bodies; the stored payloads.

    ``poll`` names the run, such as its scheduled time. A second call for the
    same poll reads what is stored and fetches nothing. ``fetch_id`` follows
    from the poll and the area, so it is the same in every attempt. ``options``
    are those of :func:`fetch`.
    """
    spark = urls.sparkSession
    if not store.committed_attempts(spark, f"{table.rstrip('/')}/batch={poll}"):
        fetched = fetch(urls, **options).withColumn("fetch_id", F.xxhash64(F.lit(poll), "area_id"))
        store.append_batch(fetched.select(FLIGHT_PAYLOADS.fieldNames()), table, poll)
    return store.read_batches(spark, table, FLIGHT_PAYLOADS, only={poll})
