"""Link documents whose sets of word shingles overlap, by trees of signatures.

Every set has a signature, a bitmap of its shingles. A tree node holds the
signatures below it, combined by OR, and the range of their set sizes. Two
trees, or one and itself, are walked together from the top; a pair of nodes
is given up when no sets below them could overlap enough.

Linked sets share one of their first shingles in any common order, so trees
are only built over sets that do. Shingles found in many documents come last
in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm import key_filter
from loadstone.llm.components import blocks, components, stored, tiled
from loadstone.llm.textblock import TextBlock, mix, slices, space_separated, window_hashes

WORDS = 5
LEAST, WHOLE = 80, 100  # linked if WHOLE * intersection >= LEAST * union
SIGNATURE = 2048  # bits
LEAF = 16
WIDEST = 16 << 20
BLOCK = 8192  # sets in one tree, about
FREQUENT = 500  # a shingle in more than one of so many documents comes last
COUNTED = 1 << 18  # shingles that a task counts together
FIRST = 3  # shingles that the first trees are built over
COMPARED = 1 << 20  # bytes of signatures that are compared at once

SETS = "doc long, size long, node long, tokens array<long>, signature binary"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    block = TextBlock(texts, space_separated(), fold_case=True)
    words = block.word_hashes()
    windows, found = window_hashes(words, WORDS), []
    for start, end in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
        if end - start >= WORDS:
            found.append(np.unique(windows[start : end - WORDS + 1]))
        else:
            found.append(window_hashes(words[start:end], end - start, seed=end - start) if end > start else words[:0])
    return found


def leading(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """So many of a set's first shingles that linked sets have one in common."""
    count = len(shingles) - -(-LEAST * len(shingles) // WHOLE) + 1 if len(shingles) else 0
    late = key_filter.contains(frequent, shingles)
    first = shingles[~late][:count]
    return first if len(first) == count else np.concatenate([first, shingles[late][: count - len(first)]])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for some in slices(batch, "text"):
            yield some, shingle_sets(some.column("text"))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Map of shingles that some task finds in more than one of ``FREQUENT`` documents, and in four at least."""
    parts = key_filter.partitions(docs.sparkSession)

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        return key_filter.packed(found[counts > max(3, len(sets) / FREQUENT)], parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for _, some in _texts(batches):
            sets += some
            size += sum(map(len, some))
            if size > COUNTED:
                yield often(sets)
                sets, size = [], 0
        if sets:
            yield often(sets)

    return key_filter.build(docs.select("text").mapInArrow(count, key_filter.ROWS), 1)


def shared_shingles(docs: DataFrame, frequent: Broadcast[np.ndarray]) -> np.ndarray:
    """Map of leading shingles that two documents or more have."""
    parts = key_filter.partitions(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for _, sets in _texts(batches):
            found += [leading(s, frequent.value) for s in sets]
            size += sum(map(len, sets))
            if size > 4 * COUNTED:
                yield key_filter.packed(mix(np.concatenate(found)), parts)
                found, size = [], 0
        if found:
            yield key_filter.packed(mix(np.concatenate(found)), parts)

    return key_filter.build(docs.select("text").mapInArrow(count, key_filter.ROWS), 2)


def signature(shingles: np.ndarray, width: int = SIGNATURE) -> bytes:
    bits = np.zeros(width, bool)
    bits[(mix(shingles, 3) % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def wide_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of about 16 bits for each shingle, within ``WIDEST`` bytes for all sets.

    They tell sets just under the limit from linked ones, so that few pairs are compared in full.
    """
    width = 1 << (16 * max(map(len, sets))).bit_length()
    while width > SIGNATURE and width // 8 * len(sets) > WIDEST:
        width //= 2
    width = min(max(width, SIGNATURE), 1 << 16)
    found = np.empty((len(sets), width // 64), np.uint64)
    for i, s in enumerate(sets):
        found[i] = np.frombuffer(signature(s, width), np.uint64)
    return found


def common_bits(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits signatures ``a`` and ``b`` have in common, some pairs at a time: there may be very many."""
    found, step = np.empty(len(a), np.int64), max(1, COMPARED // (8 * bits.shape[1]))
    for at in range(0, len(a), step):
        some = slice(at, at + step)
        found[some] = np.bitwise_count(bits[a[some]] & bits[b[some]]).sum(axis=1, dtype=np.int64)
    return found


def identities(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit number for each set, the same for equal sets."""
    return mix(np.array([s.sum() + np.uint64(len(s)) for s in sets], np.uint64), 5).view(np.int64)


def whole_sets(docs: DataFrame, asked: Broadcast[np.ndarray]) -> DataFrame:
    """``node`` and ``shingles`` of the sets whose nodes the map ``asked`` holds, read from the texts again."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _texts(batches):
            node = identities(sets)
            at = np.flatnonzero(key_filter.contains(asked.value, mix(node.view(np.uint64))))
            at = at[np.unique(node[at], return_index=True)[1]]
            arrays = [pa.array(node[at]), pa.array([sets[i].tobytes() for i in at], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "shingles"])

    return docs.select("text").mapInArrow(spell, "node long, shingles binary").dropDuplicates(["node"])


def document_sets(docs: DataFrame) -> DataFrame:
    """``SETS`` for each document, stored: its set's size and 64-bit identity, and what joining needs.

    The last two columns are null where no leading shingle is shared.
    """
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(frequent_shingles(docs))
    shared = context.broadcast(shared_shingles(docs, frequent))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _texts(batches):
            tokens = [leading(s, frequent.value) for s in sets]
            tokens = [t[key_filter.contains(shared.value, mix(t))].view(np.int64) for t in tokens]
            joined = [len(t) > 0 for t in tokens]
            node = identities(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(node),
                    pa.array([t if j else None for t, j in zip(tokens, joined)], pa.list_(pa.int64())),
                    pa.array([signature(s) if j else None for s, j in zip(sets, joined)], pa.binary()),
                ],
                names=[c.split()[0] for c in SETS.split(", ")],
            )

    sets = stored(docs.mapInArrow(describe, SETS), "overlap-sets")
    # Executors would keep the maps until the driver happens to collect garbage.
    frequent.destroy()
    shared.destroy()
    return sets


class SignatureTree:
    """Levels of nodes over sets in order of size: OR of signatures, size range, most shingles beyond the bits."""

    def __init__(self, sizes: np.ndarray, signatures: np.ndarray):
        extra = sizes - np.bitwise_count(signatures).sum(axis=1)
        self.levels = [(signatures, sizes, sizes, extra)]
        width = LEAF
        while len(self.levels[-1][1]) > 1:
            bits, low, high, extra = self.levels[-1]
            at = np.arange(0, len(low), width)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at),
            ))
            width = 2

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes ``a`` and ``b`` of a level can overlap enough."""
        bits, low, high, extra = self.levels[level]
        fits = (WHOLE * high[a] >= LEAST * low[b]) & (WHOLE * high[b] >= LEAST * low[a])
        a, b = a[fits], b[fits]
        most = common_bits(bits, a, b) + np.minimum(extra[a], extra[b])
        most = np.minimum(most, np.minimum(high[a], high[b]))
        fits[fits] = (WHOLE + LEAST) * most >= LEAST * (low[a] + low[b])
        return fits

    def leaf_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of leaves that remain when the tree is walked against itself."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, 1, -1):
            count = len(self.levels[level - 1][1])
            a, b = (np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1]))
            keep = (a <= b) & (b < count)
            a, b = a[keep], b[keep]
            keep = self.possible(level - 1, a, b)
            a, b = a[keep], b[keep]
        order = np.lexsort((b, a))
        return a[order], b[order]


def links(sizes: np.ndarray, signatures: np.ndarray, roots: np.ndarray, sets: list[np.ndarray] | None) -> list[tuple[int, int]]:
    """Pairs that connect all sets which links connect, and no more pairs than needed.

    The sets come in order of size. Those of one root are connected already. With ``sets`` each pair is checked
    exactly; without, pairs are those that could be linked.
    """
    tree = SignatureTree(sizes, signatures)
    label, found = np.unique(roots, return_inverse=True)[1].astype(np.int64), []
    for a, b in zip(*tree.leaf_pairs()):
        left, right = np.arange(a * LEAF, min((a + 1) * LEAF, len(sizes))), np.arange(b * LEAF, min((b + 1) * LEAF, len(sizes)))
        if (label[left] == label[left[0]]).all() and (label[right] == label[left[0]]).all():
            continue
        i, j = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
        apart = (i < j) & (label[i] != label[j])
        i, j = i[apart], j[apart]
        near = tree.possible(0, i, j)
        for x, y in zip(i[near].tolist(), j[near].tolist()):
            if label[x] == label[y]:
                continue
            if sets is not None:
                one, other = sets[x], sets[y]
                both = np.count_nonzero(one[np.minimum(np.searchsorted(one, other), len(one) - 1)] == other)
                if WHOLE * both < LEAST * (len(one) + len(other) - both):
                    continue
            found.append((x, y))
            label[label == label[y]] = label[x]
    return found


def tree_links(members: DataFrame, exact: bool) -> DataFrame:
    """Edges ``a``, ``b`` between the nodes of each ``block``, found by signature trees.

    ``members`` holds ``block``, ``node``, ``root`` and ``size``, and with them
    ``shingles`` if pairs are to be checked exactly, else ``signature``.
    """

    def within(rows: pa.RecordBatch) -> list[tuple[int, int]]:
        order = np.argsort(rows.column("size").to_numpy(), kind="stable")
        node, root, size = (rows.column(c).to_numpy()[order] for c in ("node", "root", "size"))
        column = rows.column("shingles" if exact else "signature")
        data = [np.frombuffer(column[i].as_buffer(), np.uint64) for i in order.tolist()]
        found = links(size, wide_signatures(data), root, data) if exact else links(size, np.stack(data), root, None)
        return [(node[i], node[j]) for i, j in found]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for rows in blocks(batches):
            for i, j in within(rows) if len(rows) > 1 else []:
                a.append(i)
                b.append(j)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    parts = key_filter.partitions(members.sparkSession)
    return members.repartition(parts, "block").sortWithinPartitions("block").mapInArrow(join, "a long, b long")


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """Groups of nodes (``node``, ``root``) such that linked nodes are in the same group.

    The first trees stand over the first few shingles of each set and gather
    nearly all groups. The others are built only where members of a shingle
    are still apart, and once for shingles that have the same members.
    """
    light = nodes.select("node", F.explode(F.slice("tokens", 1, FIRST)).alias("token"))
    features = nodes.select("node", "size", "signature")

    def trees(light: DataFrame) -> DataFrame:
        return stored(tree_links(tiled(light, "token", "node", BLOCK).join(features, "node"), False), "overlap-candidates")

    several = light.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    edges = trees(light.join(several, "token").withColumn("root", F.col("node")))
    groups = components(edges)
    light = nodes.select("node", F.explode("tokens").alias("token")).join(groups, "node", "left")
    light = light.withColumn("root", F.coalesce("root", "node"))
    apart = (
        light.groupBy("token")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("members"))
        .where("low <> high").groupBy("n", "low", "high", "members").agg(F.min("token").alias("token")).select("token")
    )
    more = trees(light.join(apart, "token"))
    joined = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more)
    return components(joined)


def with_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (``doc_id``, ``n_shingles``, ``component_id``) the smallest id it is linked with.

    Two documents are linked if their sets of five-word shingles, compared in
    lower case, have a Jaccard similarity of 0.8 or more; components follow
    links over any number of documents. A document without words is linked
    with none and has its own id. Documents with equal sets are one node.
    Rows that repeat an id are documents of their own.
    """
    known = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sets = document_sets(known)
    nodes = stored(sets.where("tokens is not null").drop("doc").dropDuplicates(["node"]), "overlap-nodes")
    groups = candidate_groups(nodes)
    roots = groups.select(F.col("root").alias("node")).distinct().withColumn("root", F.col("node"))
    members = stored(groups.unionByName(roots).join(nodes.select("node", "size"), "node"), "overlap-members")
    checked = tiled(members.withColumnRenamed("root", "group"), "group", "node", BLOCK).withColumn("root", F.col("node"))
    asked = docs.sparkSession.sparkContext.broadcast(key_filter.of_column(members, "node"))
    edges = stored(tree_links(checked.join(whole_sets(known, asked), "node"), True), "overlap-links")
    asked.destroy()
    linked = components(edges)
    placed = sets.where("size > 0").select("doc", "node").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    named = linked.join(least, "root").select("node", "least").unionByName(least.select(F.col("root").alias("node"), "least"))
    return sets.where("size = 0").select("doc", "size", F.col("doc").alias("component")).unionByName(
        sets.where("size > 0").join(named, "node", "left").select("doc", "size", F.coalesce("least", "doc").alias("component"))
    ).toDF("doc_id", "n_shingles", "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document's shingle set, and the component of near copies that it belongs to."""
    return with_components(spark.read.parquet(f"{root}/documents.parquet"))
