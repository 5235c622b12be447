"""Quality rules for documents, with cutoffs whose false rejections are bounded.

Each rule is a ratio that is high in poor text. How far a cutoff may be
tightened is decided on labelled documents: within every stratum, an exact
binomial test must show that all rules together would reject at most a given
share of good documents. Where labels are too few to show that, the rule rejects nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.textblock import BLOCK_BYTES, TextBlock, mix, slices, space_separated, window_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: Counts of one text; all are 0 for null.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
)
#: Rules and their cutoffs, from the laxest to the strictest. Cutoffs are fixed here, not fitted.
RULES = {
    "symbols a word": ("n_symbols / n_words", (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1)),
    "share of capitals": ("n_capitals / word_chars", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "share of other marks": ("n_marks / word_chars", (0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1)),
    "share of repeated words": ("n_repeat_words / n_words", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05)),
    "share of repeated lines": ("n_dup_lines / n_lines", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05)),
}
FALSE_REJECTION = 0.05  # most good documents of a stratum that all rules together may reject
ERROR = 0.05  # probability that this is exceeded in any stratum
MAX_STRATA = 10_000


def _per_text(flags: np.ndarray, block: TextBlock) -> np.ndarray:
    return np.add.reduceat(flags, block.bounds[:-1], dtype=np.int64)


def _repeats(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Places whose key occurred earlier; keys of different owners never meet."""
    keys = mix(keys ^ mix(owners.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    return order[again + 1], order[again]


def count_text(texts: pa.Array) -> list[np.ndarray]:
    """The arrays of ``COUNTS`` for a group of texts."""
    block = TextBlock(texts, space_separated())
    size, owners = len(block), block.owners()
    windows = window_hashes(block.word_hashes(), WINDOW)
    whole = np.flatnonzero(owners[WINDOW - 1 :] == owners[: len(windows)]) if len(windows) else np.zeros(0, np.int64)
    later, earlier = _repeats(windows[whole], owners[whole])
    opened = np.zeros(len(owners) + 1, np.int64)
    repeated = whole[np.union1d(later, earlier)]
    opened[repeated] += 1
    opened[repeated + WINDOW] -= 1
    covered = np.cumsum(opened[:-1]) > 0
    ends = np.flatnonzero(block.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    line = np.diff(np.searchsorted(block.starts, np.append(starts, len(block.data)))) > 0
    line_owner = np.searchsorted(block.bounds, starts[line], "right") - 1
    again, _ = _repeats(block.span_hashes(starts[line], ends[line]), line_owner)
    data = block.data
    capital = (data >= 65) & (data <= 90)
    mark = block.inside & (data < 128) & ~capital & ~((data >= 97) & (data <= 122)) & ~((data >= 48) & (data <= 57))
    return [
        block.n_words,
        _per_text(block.inside & ((data & 0xC0) != 0x80), block),
        _per_text(np.isin(np.arange(256), list(SYMBOLS))[data], block),
        np.bincount(line_owner[again], minlength=size),
        np.bincount(owners[covered], minlength=size),
        np.bincount(line_owner, minlength=size),
        _per_text(capital, block),
        _per_text(mark, block),
    ]


def text_counts(text: Column) -> Column:
    """Struct of ``COUNTS`` for each text.

    Words are runs of anything but ASCII white space. Lines count if they hold
    a word, and as repeated if they equal an earlier line. Repeated words are
    those in runs of five words that the text holds twice or more.
    """

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [count_text(part.column(0)) for part in slices(batch, "text", BLOCK_BYTES)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    # Declared so that Spark counts once, and not again below a join for the sake of a filter.
    return counted.asNondeterministic()(text)


def _ratio(rule: str, counts: str) -> Column:
    above, below = RULES[rule][0].split(" / ")
    return F.coalesce(F.try_divide(F.col(f"{counts}.{above}"), F.col(f"{counts}.{below}")), F.lit(0.0))


def few_rejected(rejected: int, good: int, share: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` shows a true share below ``share``: an exact one-sided binomial test."""
    log = lambda k: (
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
        + k * math.log(share) + (good - k) * math.log1p(-share)
    )
    if rejected >= share * good:
        return False
    tail = 0.0  # summed from its largest term downwards
    for k in range(rejected, -1, -1):
        term = math.exp(log(k))
        tail += term
        if term < tail * 1e-12 or tail > error:
            break
    return tail <= error


def choose_cutoffs(labelled: DataFrame, counts: str, stratum: str, good: str) -> dict[str, dict[str, float]]:
    """For each stratum and rule the cutoff above which documents are rejected.

    ``good`` is a boolean column. All rules tighten together, one cutoff at a
    time; what they reject together is tested at each step until the first
    test fails, which keeps the error of the whole sequence. The error is
    divided among strata. Laxer cutoffs than those that pass reject no more,
    so each rule takes the laxest at which poor documents outnumber good ones
    most among those it rejects; rules without such a cutoff are left out. The
    driver sees one row for each stratum.
    """
    isgood, steps = F.col(good), max(len(cutoffs) for _, cutoffs in RULES.values())
    sums = [F.sum(isgood.cast("long")).alias("good")]
    for c in range(steps):
        above = F.greatest(*[_ratio(rule, counts) > cutoffs[min(c, len(cutoffs) - 1)] for rule, (_, cutoffs) in RULES.items()])
        sums.append(F.sum((above & isgood).cast("long")).alias(f"g{c}"))
    for r, (rule, (_, cutoffs)) in enumerate(RULES.items()):
        gain = F.when(isgood, -1).otherwise(1)
        sums += [F.sum(F.when(_ratio(rule, counts) > cutoff, gain).otherwise(0)).alias(f"r{r}_{c}") for c, cutoff in enumerate(cutoffs)]
    rows = labelled.where(isgood.isNotNull()).groupBy(stratum).agg(*sums).limit(MAX_STRATA + 1).collect()
    if len(rows) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} strata")
    chosen: dict[str, dict[str, float]] = {}
    for row in rows:
        cut, passed = chosen.setdefault(row[0], {}), 0
        while passed < steps and few_rejected(row[f"g{passed}"], row["good"], FALSE_REJECTION, ERROR / len(rows)):
            passed += 1
        for r, (rule, (_, cutoffs)) in enumerate(RULES.items()):
            most = 0
            for c, cutoff in enumerate(cutoffs[:passed]):
                if row[f"r{r}_{c}"] > most:
                    most, cut[rule] = row[f"r{r}_{c}"], cutoff
    return chosen


def passes(counts: str, stratum: str, cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether a document stays under the cutoffs of its stratum; strata without any reject nothing."""
    verdict = F.lit(True)
    for name, cut in cutoffs.items():
        rejected = F.lit(False)
        for rule, cutoff in cut.items():
            rejected = rejected | (_ratio(rule, counts) > cutoff)
        if cut:
            verdict = verdict & ~(F.col(stratum).eqNullSafe(F.lit(name)) & rejected)
    return verdict


def base_failed(counts: str) -> Column:
    """Fewer than 10 words, or more than a fifth of the words in repeated runs."""
    c = lambda name: F.col(f"{counts}.{name}")
    return (c("n_words") < 10) | (100 * c("n_repeat_words") > 20 * c("n_words"))


def judge(docs: DataFrame, labels: DataFrame, text: str = "text", stratum: str = "lang") -> DataFrame:
    """Add ``counts`` (see ``text_counts``), ``base_failed`` and ``kept`` to every document.

    ``labels`` holds ``doc_id`` and ``quality``, 1 for good; documents with
    contradictory labels count as poor. A document is kept if the base rules
    and the learned cutoffs of its stratum let it pass. An own column of one
    of these names is replaced.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("_good"))
    # Texts are counted where they are read; only the counts move to the labels.
    counted = docs.select("doc_id", F.col(stratum).alias("_stratum"), text_counts(F.col(text)).alias("counts"))
    sample = counted.join(known, "doc_id").where(~base_failed("counts"))
    cutoffs = choose_cutoffs(sample, "counts", "_stratum", "_good")
    return (
        docs.withColumn("counts", text_counts(F.col(text)))
        .withColumn("base_failed", base_failed("counts"))
        .withColumn("kept", ~F.col("base_failed") & passes("counts", stratum, cutoffs))
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", *[f"counts.{c}" for c in COUNTS[:5]], "base_failed", "kept")
