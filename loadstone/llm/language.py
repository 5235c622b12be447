"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (2, 3)
BUCKETS = 1 << 15
BLOCK_CHARS = 1 << 17
MAX_LANGUAGES = 256  # keeps the model, which every task receives, within 32 MB
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of groups of texts: first text, buckets, where each text's begin, texts with a letter.

    Letters count in lower case; everything else counts as a space, and each
    text is enclosed in spaces, so that short words have n-grams too.
    """
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size < BLOCK_CHARS):
            size += len(texts[end] or "")
            end += 1
        # An n-gram from the end of a text meets only the spaces in front of the next one.
        padded = [f"{' ' * (max(SIZES) - 1)}{(t or '').lower()}  " for t in texts[start:end]]
        codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32).astype(np.uint32)
        ends = np.cumsum([len(p) for p in padded])
        begins = np.concatenate([[0], ends[:-1]])
        grams = np.zeros((len(codes), len(SIZES)), np.int32)
        for column, n in enumerate(SIZES):
            value = np.full(len(codes), n, np.uint32)
            for k in range(n):
                value = (value ^ np.roll(codes, -k)) * np.uint32(0x9E3779B1)
            grams[:, column] = value >> np.uint32(17)
        yield start, grams.ravel(), begins * len(SIZES), np.logical_or.reduceat(letter, begins)
        start = end


def ngram_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """Occurrences of each n-gram bucket in each language over all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for name, group in frame.groupby("language"):
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, grams, _, _ in ngram_buckets(group["text"].tolist()):
                    total += np.bincount(grams, minlength=BUCKETS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"language": [name] * len(seen), "bucket": seen, "n": total[seen]})

    labelled = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    partial = labelled.mapInArrow(count, "language string, bucket long, n long")
    return partial.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probabilities of n-gram buckets, one column for each language in name order."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most probable language of each text and its posterior; ties go to the first name."""
        names, sure = [], []
        for _, grams, begins, letters in ngram_buckets(texts):
            if not self.languages:
                letters = np.zeros(len(begins), bool)
                logs = np.zeros((len(begins), 1))
            else:
                logs = np.stack([np.add.reduceat(w[grams], begins, dtype=np.float64) for w in self.weights], axis=1)
            best = logs.argmax(axis=1)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names += [self.languages[b] if has else UNKNOWN for b, has in zip(best, letters)]
            sure.append(np.where(letters, 1 / odds, 0.0))
        return names, np.concatenate([np.zeros(0), *sure])


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every text whose language is given; all languages count as equally likely.

    The driver receives one row for each language and bucket, at most
    ``MAX_LANGUAGES`` times ``BUCKETS``; more languages raise an error.
    """
    names = [r[0] for r in docs.select(language).dropna().distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = ngram_counts(docs, text, language).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[[languages.index(x) for x in counts["language"]], counts["bucket"].to_numpy(int)] = counts["n"]
    table += 0.5
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``struct<language, score>`` of each text; ``und`` and 0 for null and for texts without a letter."""
    shared = spark.sparkContext.broadcast((model.languages, model.weights))

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, sure = LanguageModel(*shared.value).score(texts.tolist())
        return pd.DataFrame({"language": names, "score": sure})

    return predicted(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
