"""Web archives in WARC format: written from page tables, and read back.

Archives are text files that Spark writes, compressed with gzip. A page whose
payload another page already has is stored as a revisit, without the payload.
When reading, every place that looks like the start of a record claims where
its successor begins. Only places that such claims reach from the start of
the file are records; a page that quotes an archive cannot pass for one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.session import work_dir

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
SMALLEST_SHARED = 100  # bytes; smaller payloads are stored each time
RECORDS_PER_FILE = 5_000
FILE_BYTES = 250_000_000  # of payloads in an archive file, which one task reads whole; a larger payload has a file of its own
BATCH_BYTES = 1 << 24  # of records that are handed on together
RECORD = "page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def first_holders(pages: DataFrame) -> DataFrame:
    """Digests of payloads that several pages share, with the smallest page id (``first``)."""
    shared = pages.where(F.col("payload_bytes") >= SMALLEST_SHARED)
    return shared.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for null; line breaks within the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each page below ``path``.

    Null payloads are empty. Of pages with equal payloads of 100 bytes or more
    the one with the smallest id holds the payload and the others refer to it;
    repeated rows of that one page hold it each. Pages without an id never
    hold a payload for others.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html), F.lit(""))
    told = pages.select(
        F.col(page).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"),
    )
    # The few pages that refer to another are written on their own first: Spark then
    # knows their size, and joins them without moving the payloads while they are small.
    light = told.select("page_id", "payload_bytes", "payload_digest")
    referring = light.join(first_holders(light), "payload_digest").where("page_id > first")
    apart = work_dir(spark, "warc-revisits")
    referring.select("page_id", "payload_digest", "first").distinct().write.parquet(apart)
    joined = told.join(spark.read.parquet(apart), ["page_id", "payload_digest"], "left")
    revisit = F.col("first").isNotNull()
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(BREAK), F.when(revisit, "").otherwise(F.col("payload")),
    )
    record = F.concat(
        F.lit(MAGIC),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(answer).cast("string"), F.lit(BREAK), answer,
    )
    # Pages of like size share files, so that a count of records bounds a file's bytes.
    fits = [n for n in (RECORDS_PER_FILE, 500, 50, 5, 1) if n <= RECORDS_PER_FILE]
    share = F.coalesce(*[F.when(F.col("payload_bytes") * n <= FILE_BYTES, n) for n in fits], F.lit(1))
    found = {row[0] for row in told.select(share).distinct().collect()} or {RECORDS_PER_FILE}
    for n in sorted(found):
        # Each row is followed by the empty line pair that ends a record.
        some = joined.where(share == n) if len(found) > 1 else joined
        lines = some.select(record.alias("value")).write.option("lineSep", BREAK).mode("error" if n == min(found) else "append")
        lines.option("compression", "gzip").option("maxRecordsPerFile", n).text(path)


def successors(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places that look like record starts, and where each says that the next record begins."""
    starts, ends = [], []
    for found in re.finditer(re.escape(MAGIC.encode()), content):
        head = content.find(BREAK.encode(), found.start())
        length = re.search(rb"\r\nContent-Length: *(\d{1,15})(?=\r\n|$)", content[found.start() : max(head, 0)], re.I)
        if length:
            starts.append(found.start())
            ends.append(head + 4 + int(length[1]) + 4)
    return np.array(starts, np.int64), np.array(ends, np.int64)


def reachable(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which places lie on the chain from place 0, by pointer jumping: each round doubles the reach."""
    count = len(starts)
    at = np.searchsorted(starts, ends)
    jump = np.where((at < count) & (np.append(starts, -1)[np.minimum(at, count)] == ends), at, count)
    jump = np.append(jump, count)
    reached = np.zeros(count + 1, bool)
    reached[:1] = count > 0 and starts[0] == 0
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more[:count] == reached[:count]).all() and (jump == jump[jump]).all():
            return reached[:count]
        reached, jump = more, jump[jump]


def parse_record(block: bytes) -> tuple:
    """Fields of one record as ``RECORD`` lists them."""
    head, _, body = block.partition(BREAK.encode())
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    name = lambda key: fields[key][len("<urn:page:") : -1] if key in fields else None
    answer, _, payload = body.partition(BREAK.encode())
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields["WARC-Type"] == "revisit":
        # The payload is elsewhere; the answer's header still tells its length.
        size, digest = int(answer.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
        payload = None
    return name("WARC-Record-ID"), fields["WARC-Type"], name("WARC-Refers-To"), size, digest, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives below ``path``: ids, type, size, digest and payload.

    The payload is null for revisits. Each file is read whole by one task.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD.split(", "))])
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for packed in batch.column(0):
                # A file may hold one gzip member for all records, or one for each.
                content = gzip.GzipFile(fileobj=io.BytesIO(packed.as_buffer())).read()
                starts, ends = successors(content)
                true = reachable(starts, ends)
                rows, size = [], 0
                for a, b in zip(starts[true].tolist(), ends[true].tolist()):
                    rows.append(parse_record(content[a : b - 4]))
                    size += b - a
                    if len(rows) == 1000 or size > BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, RECORD)


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write an archive record for every page, read the archives back, and list what they hold."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    path = work_dir(spark, "warc")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
