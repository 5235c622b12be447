"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree for each stratum (such as a language). Every
``FAN_OUT`` neighbouring nodes form a run, whose digests are hashed together
into the node above, until one node is left. The roots of all strata are the
leaves of the last tree, whose root stands for the whole dataset. Whoever knows
the root can check any single row with the digests beside its path.

Levels are built by joining a table of nodes with itself: each node sends its
digest to the computed places of its siblings, and the first node of each run,
which then holds the whole run, emits the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.components import stored
from loadstone.operators.keys import dense_rank_keys

FAN_OUT = 8
#: A step up from a node: the digests of its run before and after it, as bytes.
STEPS = "array<struct<before: binary, after: binary>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, joined."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that fields can't run into each other; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _beside(nodes: DataFrame) -> DataFrame:
    """Add ``steps`` to nodes (``tree``, ``slot``, ``size`` of the level, ``digest``, ``row``): their siblings' digests."""
    start = F.col("slot") - F.col("slot") % FAN_OUT
    shifts = F.sequence(F.lit(1), F.lit(FAN_OUT - 1))
    siblings = F.transform(shifts, lambda shift: start + (F.col("slot") + shift) % FAN_OUT)
    sibling = F.struct((F.col("slot") % FAN_OUT).cast("byte").alias("turn"), "digest").alias("sibling")
    sent = nodes.select("tree", sibling, F.explode(F.filter(siblings, lambda s: s < F.col("size"))).alias("slot"))
    own = [F.first(c).alias(c) for c in ("size", "digest", "row")]
    grouped = nodes.join(sent, ["tree", "slot"], "left").groupBy("tree", "slot").agg(*own, F.sort_array(F.collect_list("sibling")).alias("siblings"))
    joined = lambda keep: F.aggregate(F.filter("siblings", keep), F.lit(b""), lambda all_, s: F.concat(all_, s["digest"]))
    turn = F.col("slot") % FAN_OUT
    step = F.struct(joined(lambda s: s["turn"] < turn).alias("before"), joined(lambda s: s["turn"] > turn).alias("after"))
    return grouped.select("tree", "slot", "size", "digest", "row", F.array(step).cast(STEPS).alias("steps"))


def climb(leaves: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """Build all trees of ``leaves`` (``tree``, ``slot`` from 0, ``size`` of the tree, ``digest``, ``row``).

    Returns ``tree``, ``row``, ``steps`` (from the leaf upwards) for every
    leaf, and ``tree``, ``digest`` for every root. A lone leaf is its tree's
    root. Each level is written once; the driver sees only the largest size.
    """
    size = leaves.agg(F.max("size")).first()[0] or 0
    lone = leaves.where("size = 1")
    levels, roots, nodes = [], [lone.select("tree", "digest")], leaves
    while size > 1:
        levels.append(stored(_beside(nodes.where("size > 1")), f"{job}-level"))
        size = -(-size // FAN_OUT)
        run = F.concat("digest", F.element_at("steps", 1)["after"])
        nodes = levels[-1].where(F.col("slot") % FAN_OUT == 0).select(
            "tree", F.floor(F.col("slot") / FAN_OUT).alias("slot"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
            F.unhex(digest(_text(run))).alias("digest"), F.lit(None).alias("row"),
        )
        roots.append(nodes.where("size = 1").select("tree", "digest"))
    found = lone.select("tree", "row", F.array().cast(STEPS).alias("steps"))
    if levels:
        below = levels.pop()
        while levels:
            above = below.select("tree", F.col("slot").alias("parent"), F.col("steps").alias("further"))
            below = levels.pop().withColumn("parent", F.floor(F.col("slot") / FAN_OUT)).join(above, ["tree", "parent"], "left")
            below = below.withColumn("steps", F.concat("steps", F.coalesce("further", F.array().cast(STEPS))))
        found = found.unionByName(below.select("tree", "row", "steps"))
    return found, reduce(DataFrame.unionByName, roots)


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``slot`` (place within the row's ``tree``, from 0) and ``size`` (rows of the tree)."""
    ranked = dense_rank_keys(rows, [F.col("tree"), *order], -1, "place")
    sizes = ranked.groupBy("tree").agg(F.min("place").alias("begin"), F.count("*").alias("size"))
    return ranked.join(sizes, "tree").select(*rows.columns, (F.col("place") - F.col("begin")).alias("slot"), "size")


def prove(leaves: DataFrame, job: str = "manifest") -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to ``leaves`` (``stratum``, ``id``, ``leaf`` and any others).

    Leaves of a stratum stand in order of ``id``, nulls first; equal ids in
    order of their digests. Strata stand in byte order of their names, null
    first. Repeated rows are leaves of their own. Digests are lowercase hex;
    only those in ``steps`` are bytes.
    """
    # Null takes part in no equijoin, so trees are named by a text that can't be null.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("stratum").cast("string")), F.lit(""))
    rows = leaves.select(F.struct("*").alias("row"), tree.alias("tree"))
    placed = stored(_placed(rows, [F.col("row.id").asc_nulls_first(), F.col("row.leaf")]), f"{job}-leaves")
    proved, subroots = climb(placed.withColumn("digest", F.unhex("row.leaf")), job)
    strata = subroots.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("name"), "digest").alias("row"))
    strata = stored(_placed(strata, [F.col("row.name")]), f"{job}-strata")
    last, root = climb(strata.withColumn("digest", F.col("row.digest")), job)
    last = last.join(root, "tree").select(
        F.col("row.name").alias("tree"), _text(F.col("row.digest")).alias("subroot"), _text(F.col("digest")).alias("root"),
        F.col("steps").alias("last_steps"),
    )
    found = proved.join(last, "tree")
    return found.select("row.*", "subroot", "root", F.concat("steps", "last_steps").alias("steps"))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(steps, leaf, lambda below, step: digest(_text(step["before"]), below, _text(step["after"])))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document against the root, with a third of the texts changed to lower case beforehand."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    leaf = lambda text: digest(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(text))
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        F.col("lang").alias("stratum"), F.col("doc_id").alias("id"), leaf(F.col("text")).alias("leaf"),
        F.when(changed, leaf(F.translate("text", upper, lower))).alias("tampered"),
    )
    proved = prove(leaves)
    siblings = F.transform("steps", lambda step: _text(F.concat(step["before"], step["after"])))
    return proved.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"),
        fold(F.coalesce("tampered", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
