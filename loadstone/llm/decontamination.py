"""Find passages of benchmark items in documents.

The word windows of all items form one Aho-Corasick automaton, which reads
the normalised text once. Places it reports are mapped back to the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
#: Text of items in one automaton; it takes about 40 times as much memory per task.
AUTOMATON_BYTES = 4 << 20
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
FOUND = "n_words long, found array<struct<item_id string, first long, last long, start long, end long>>"


def normalise(text: str) -> str:
    """Lower-case words of letters, digits and non-ASCII characters, each between single spaces.

    The result holds one character for each UTF-8 byte.
    """
    words = text.encode("utf-8", "replace").translate(_FOLD).split(b" ")
    return " " + "".join(w.decode("latin-1") + " " for w in words if w)


def automaton(items: Iterable[tuple[str, str]], window: int = WINDOW) -> ahocorasick.Automaton:
    """Automaton over every window of the items' words; an item with fewer words is one window."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        words = normalise(text)[1:-1].split(" ") if WORD.search(text) else []
        for start in range(max(1, len(words) - window + 1)) if words else ():
            owners.setdefault(" " + " ".join(words[start : start + window]) + " ", set()).add(item)
    found = ahocorasick.Automaton()
    for pattern, names in owners.items():
        found.add_word(pattern, (pattern.count(" ") - 1, sorted(names)))
    found.make_automaton()
    return found


def occurrences(text: str, patterns: ahocorasick.Automaton) -> tuple[int, list[tuple[str, int, int, int, int]]]:
    """Words of a text, and each item's passages as first and last word, start and end in the text."""
    line = normalise(text)
    hits = list(patterns.iter(line)) if len(patterns) else []
    if not hits:
        return line.count(" ") - 1, []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    lasts = np.searchsorted(spaces, [end for end, _ in hits]) - 1
    spans: dict[str, list[list[int]]] = {}
    for last, (_, (size, items)) in sorted(zip(lasts.tolist(), hits), key=lambda hit: (hit[0] - hit[1][1][0], hit[0])):
        first = last - size + 1
        for item in items:
            known = spans.setdefault(item, [])
            if known and first <= known[-1][1] + 1:
                known[-1][1] = max(known[-1][1], last)
            else:
                known.append([first, last])
    places = [m.span() for m in WORD.finditer(text)]
    return len(places), [(i, a, b, places[a][0], places[b][1]) for i, own in spans.items() for a, b in own]


def find_items(spark: SparkSession, text: Column, items: list[tuple[str, str]], window: int = WINDOW) -> Column:
    """Struct of the text's word count and the passages found in it; no words for null."""
    shared = spark.sparkContext.broadcast(items)
    built: list[ahocorasick.Automaton] = []

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(automaton(shared.value, window))
        rows = [occurrences(t or "", built[0]) for t in texts]
        names = ("item_id", "first", "last", "start", "end")
        return pd.DataFrame({"n_words": [n for n, _ in rows], "found": [[dict(zip(names, x)) for x in f] for _, f in rows]})

    return found(text)


def item_groups(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterable[list[tuple[str, str]]]:
    """The items in groups of at most ``AUTOMATON_BYTES`` of text, a longer one alone.

    A benchmark suite fits in one group. Larger sets come in several, one at a
    time, so that neither driver nor tasks hold more than one group's text.
    """
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"), F.col(text).alias("t")).dropna().distinct()
    group, size = [], 0
    for row in rows.toLocalIterator():
        if group and size + len(row.t) > AUTOMATON_BYTES:
            yield group
            group, size = [], 0
        group.append((row.i, row.t))
        size += len(row.t)
    yield group


def covered_words(found: Column) -> Column:
    """Number of words in any of the passages."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["first"].alias("first"), x["last"].alias("last"))))
    return F.aggregate(
        ordered,
        state,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["last"], x["first"] - 1))).alias("n"),
            F.greatest(s["last"], x["last"]).alias("last"),
        ),
        lambda s: s["n"],
    )


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``leaks``: the document's word count and the passages of benchmark items that it holds.

    Passages give the item, the first and last word, and start and end in the
    original text (code points, end exclusive). Null texts and items have no
    words; repeated items count once; items without an id have the id "".
    """
    spark, columns = docs.sparkSession, []
    for number, items in enumerate(item_groups(benchmark)):
        columns.append(f"_leaks{number}")
        docs = docs.withColumn(columns[-1], find_items(spark, F.col(text), items, window))
    found = F.concat(*[F.col(f"{c}.found") for c in columns])
    leaks = F.struct(F.col(f"{columns[0]}.n_words").alias("n_words"), found.alias("found"))
    return docs.withColumn("leaks", leaks).drop(*columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document the words that lie in benchmark passages and the items they come from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id", "leaks")
    items = F.array_sort(F.array_distinct(F.col("leaks.found.item_id")))
    return found.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        covered_words(F.col("leaks.found")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
