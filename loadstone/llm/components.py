"""Connected components of large graphs, and rows that belong together in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loadstone.llm.key_filter import partitions
from loadstone.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder and read it back: lineage ends, and Spark knows its size."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes of a partition's edges straight to the smallest node they reach within it."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    given = set()
    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            given.add((a, b))
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
    stars = [(node, top(node)) for node in list(parent)]
    stars = [star for star in stars if star[0] != star[1]]
    a, b = zip(*stars) if stars else ((), ())
    new = [star not in given for star in stars]
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(new, pa.bool_())], ["a", "b", "new"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each node of the edges ``a``, ``b`` is connected with.

    Nodes are numbers. Nodes that are their own root are left out, as are
    nodes without edges. In every round tasks merge what they hold of each
    node, and links to a node that has a smaller one above it move up there;
    the rounds end when nothing changes.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    parts = partitions(edges.sparkSession)
    while True:
        # A fixed number of partitions: both sides of the join must see the same stars.
        stars = edges.repartition(parts, "a").mapInArrow(_local_stars, "a long, b long, new boolean")
        above = stars.select(F.col("a").alias("b"), F.col("b").alias("top"))
        moved = stars.join(above, "b", "left")
        seen = Observation()
        changes = F.count_if(F.col("new") | F.col("top").isNotNull()).alias("changes")
        edges = stored(moved.observe(seen, changes).select("a", F.coalesce("top", "b").alias("b")), "components")
        if not seen.get["changes"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def tiled(df: DataFrame, group: str, node: str, most: int) -> DataFrame:
    """Add ``block``, so that any two rows of a group share a block of at most about ``2 * most`` rows.

    Groups of up to ``most`` rows are one block. Larger ones are cut into
    chunks, and each pair of chunks is a block.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / most).alias("_chunks")).where("_chunks > 1")
    cut = df.join(sizes, group, "left").withColumn("_own", F.pmod(F.xxhash64(node), F.coalesce("_chunks", F.lit(1))))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce("_chunks", F.lit(1)) - 1)))
    # A chunk paired with itself adds nothing once there are others.
    cut = cut.where("_chunks is null or _own <> _other")
    block: Column = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return cut.withColumn("block", block).drop("_chunks", "_own", "_other")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``block`` in a partition that is sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("block").to_numpy()
        if rest and len(keys) and rest[-1].column("block")[0].as_py() != keys[0]:
            yield pa.concat_batches(rest)
            rest = []
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *cuts], cuts):
            yield pa.concat_batches([*rest, batch.slice(start, end - start)])
            rest = []
        if len(keys):
            rest.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if rest:
        yield pa.concat_batches(rest)
