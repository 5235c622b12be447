"""Passages, lines and near copies against brute force on a few rows."""

import random
import re
import tracemalloc
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from loadstone.llm import components, key_filter, overlap, passages
from pyspark import Broadcast, SparkContext

LAST = 2**63 - 1


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_keep_their_first_place(docs):
    rows, first = [(r.doc_id, _words(r.text)) for r in docs.collect()], {}
    for doc, words in rows:
        for i in range(len(words) - 19):
            window, place = tuple(words[i : i + 20]), (LAST if doc is None else doc, i)
            first[window] = min(first.get(window, place), place)
    wanted = Counter()
    for doc, words in rows:
        gone = set()
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] < (LAST if doc is None else doc, i):
                gone |= set(range(i, i + 20))
        wanted[doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    extra = docs.selectExpr("*", "1 AS tag", "'x' AS id", "2 AS part", "3 AS kept")
    assert Counter(map(tuple, passages.without_repeats(extra).collect())) == wanted
    assert sum(n for _, _, _, n in wanted) > 100


def test_near_copies_share_a_component(docs):
    rows = [(r.doc_id, _words((r.text or "").lower())) for r in docs.collect()]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    wanted = Counter()
    for i, (doc, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
        wanted[doc, len(sets[i]), min(ids, default=None)] += 1
    found = overlap.with_components(docs.selectExpr("*", "1 AS node", "2 AS size", "3 AS root"))
    assert Counter(map(tuple, found.collect())) == wanted
    assert (3, 116, 1) in wanted


def test_many_similar_sets_are_compared_in_little_memory():
    # Made-up sets that share half of their shingles, so that no pair is ruled out early.
    draw = np.random.default_rng(1)
    shared = draw.integers(0, 1 << 62, 300, np.uint64)
    sets = [np.unique(np.concatenate([shared, draw.integers(0, 1 << 62, 300, np.uint64)])) for _ in range(1500)]
    bits = overlap.wide_signatures(sets)
    tree = overlap.SignatureTree(np.array([len(s) for s in sets]), bits)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(200), np.arange(200)))
    tracemalloc.start()
    try:
        tree.possible(0, a, b)
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()
    some = slice(0, None, 997)
    assert overlap.common_bits(bits, a, b)[some].tolist() == [int(np.bitwise_count(bits[i] & bits[j]).sum()) for i, j in zip(a[some], b[some])]


@pytest.fixture
def kept_maps(spark, monkeypatch):
    """What has been sent to the executors and not been released."""
    kept, send, release = [], SparkContext.broadcast, Broadcast.destroy

    def broadcast(context, value):
        kept.append(send(context, value))
        return kept[-1]

    def destroy(sent, blocking=False):
        kept.remove(sent)
        release(sent, blocking)

    monkeypatch.setattr(SparkContext, "broadcast", broadcast)
    monkeypatch.setattr(Broadcast, "destroy", destroy)
    return kept


def test_joining_near_copies_leaves_no_map_on_executors(docs, kept_maps):
    found = overlap.with_components(docs)
    assert not kept_maps
    assert found.count() == docs.count()


def test_copies_leave_no_stub_in_the_corpus(spark):
    text = "Haanth.\n\nOne longer line that both of the documents hold\n---"
    made = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, "...", 0), (4, " ", 0)], "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, made, "").collect()} == {1: text, 3: "..."}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 50)] + [(-5, 2000), (7, 7)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 201)} | {(1000 + i, 1000) for i in range(1, 50)} | {(2000, -5)}


def test_key_filter_holds_every_repeated_key(spark):
    keys = np.random.default_rng(1).integers(0, 1 << 63, 40000).astype(np.uint64) * np.uint64(2)
    sent = [key_filter.packed(some, 8).to_pydict() for some in (keys[:20000], keys[10000:])]
    rows = spark.createDataFrame([row for some in sent for row in zip(some["part"], some["keys"])], key_filter.ROWS)
    assert rows.selectExpr("sum(length(keys))").first()[0] == 4 * 50000
    found = key_filter.contains(key_filter.build(rows, 2), keys)
    assert found[10000:20000].all() and found.mean() < 0.26
