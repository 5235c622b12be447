"""Toxicity by compression: toxic text packs better with a dictionary of toxic text.

Two zstandard dictionaries are trained, one on ordinary documents and one on
what toxic documents say that ordinary ones do not. Texts are cut into windows
of words, and each window is compressed once with the ordinary dictionary alone
and once with both. The bytes that the toxic dictionary saves are the evidence;
the threshold that tells toxic from ordinary documents is set on labelled
documents that neither dictionary has seen.

Words are compressed as 8-byte codes of their first letters. A repeat is then a
whole word whatever its ending, and long words weigh no more than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.textblock import TextBlock, letters_and_digits, mix, slices

STEM = 5  # letters of a word that count
WINDOW = 64  # words compressed together
FILLER = 4  # equal codes before each window; without them zstandard stores short windows as they are
SAMPLE = {0: 6000, 1: 3000}  # most documents of each label that are learned from, picked by a hash of their id
SAMPLE_CHARS = 50_000  # longer documents are scored, but not learned from
DICTIONARY_BYTES = {0: 8192, 1: 4096}
TYPICAL = 4  # times as frequent in toxic text as in ordinary text
EVIDENCE = 30.0  # least log-likelihood ratio of such a word
MOST = 60  # saved bytes beyond which a document is as toxic as can be


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of all texts, and where each text's words begin; null has none."""
    block = TextBlock(texts, letters_and_digits(), fold_case=True)
    letters = np.flatnonzero((block.data & 0xC0) != 0x80)
    after = np.append(letters, np.full(STEM, len(block.data)))[np.searchsorted(letters, block.starts) + STEM]
    return block.span_hashes(block.starts, np.minimum(block.ends, after)), block.first


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=15, hash_log=15, search_log=5, min_match=6, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _dictionary(texts: list[np.ndarray], size: int) -> bytes:
    """A trained dictionary; the texts themselves where they are too few to train one."""
    samples = [t.tobytes() for t in texts if len(t)]
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@dataclass
class ToxicityModel:
    """Both dictionaries, and the saved bytes from which on a document counts as toxic."""

    ordinary: bytes = b""
    toxic: bytes = b""
    threshold: float = 1.0

    def __post_init__(self):
        # The ordinary dictionary stands last in both, so that ordinary words cost the same.
        self._pair = (_compressor(self.ordinary), _compressor(self.toxic + self.ordinary)) if self.toxic else None

    def saved(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Bytes that the toxic dictionary saves in all windows of each text."""
        count, total = np.diff(first), np.zeros(len(first) - 1)
        windows = -(-count // WINDOW)
        if self._pair is None or not windows.sum():
            return total
        owner = np.repeat(np.arange(len(count)), count)
        row = (np.cumsum(windows) - windows)[owner] + (np.arange(len(owner)) + first[0] - first[owner]) // WINDOW
        table = np.zeros((windows.sum(), FILLER + WINDOW), np.uint64)
        table[row, FILLER + (np.arange(len(owner)) + first[0] - first[owner]) % WINDOW] = codes
        width = table.shape[1] * 8
        spans = np.stack([np.arange(len(table)) * width, np.full(len(table), width)], axis=1).astype(np.uint64)
        source = zstandard.BufferWithSegments(table.tobytes(), spans.tobytes())
        plain, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(source)), np.int64, len(table)) for c in self._pair)
        return np.bincount(np.repeat(np.arange(len(count)), windows), np.maximum(plain - toxic, 0), len(count))

    def score(self, saved: np.ndarray) -> np.ndarray:
        """0 to 1; at least 0.5 from the threshold on."""
        return 1 / (1 + np.exp((self.threshold - np.minimum(saved, MOST)) / 4))


def _typical_words(toxic: list[np.ndarray], ordinary: list[np.ndarray]) -> np.ndarray:
    """Words that are much more frequent in toxic text.

    A word counts once for each word that it follows, so that copies of a
    document count little more than the document.
    """
    words, counts = [], []
    for texts in (toxic, ordinary):
        codes = np.concatenate([np.zeros(1, np.uint64), *texts])
        _, kept = np.unique(mix(codes[:-1]) ^ codes[1:], return_index=True)
        word, count = np.unique(codes[1:][kept], return_counts=True)
        words.append(word)
        counts.append(count)
    place = np.minimum(np.searchsorted(words[1], words[0]), max(len(words[1]) - 1, 0))
    a = counts[0].astype(float)
    b = np.where(words[1][place] == words[0], counts[1][place], 0) if len(words[1]) else np.zeros(len(a))
    share = a.sum() / max(counts[0].sum() + counts[1].sum(), 1)
    expected = (a + b) * share
    ratio = 2 * (a * np.log(a / expected) + np.where(b > 0, b * np.log(np.maximum(b, 1) / (a + b - expected)), 0))
    return words[0][(a * counts[1].sum() > TYPICAL * b * counts[0].sum()) & (ratio > EVIDENCE)]


def fit(texts: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Learn from the word codes of labelled texts; every fourth sets the threshold.

    Without labels of both kinds, or without words typical of toxic text, the
    model finds nothing toxic.
    """
    learn = np.arange(len(texts)) % 4 > 0
    bad, good = ([texts[i] for i in np.flatnonzero(learn & (toxic == label))] for label in (True, False))
    if not bad or not good:
        return ToxicityModel()
    typical = _typical_words(bad, good)
    said = [t[np.isin(t, typical)] for t in bad]
    model = ToxicityModel(_dictionary(good, DICTIONARY_BYTES[0]), _dictionary(said, DICTIONARY_BYTES[1]))
    rest = [texts[i] for i in np.flatnonzero(~learn)]
    if rest:
        saved = model.saved(np.concatenate(rest), np.cumsum([0, *map(len, rest)]))
        cuts = np.arange(1, MOST)
        wrong = np.array([((saved >= cut) != toxic[~learn]).sum() for cut in cuts])
        # The middle of the best cuts, so that neither side is favoured.
        model.threshold = float(np.median(cuts[wrong == wrong.min()]))
    return model


def train(docs: DataFrame, labels: DataFrame, text: str = "text") -> ToxicityModel:
    """Learn from documents labelled in ``labels`` (``doc_id``, ``toxic``: 1 or 0).

    Of contradictory labels of a document, toxic counts. The driver receives
    the word codes of at most ``SAMPLE`` documents of up to ``SAMPLE_CHARS``.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    pick = lambda label: known.where(F.col("_toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE[label])
    chosen = F.broadcast(pick(0).unionByName(pick(1)))
    found = docs.select("doc_id", F.col(text).alias("_text")).where(F.length("_text") <= SAMPLE_CHARS).join(chosen, "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, first = word_codes(batch.column("_text"))
            packed = [codes[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_toxic"), pa.array(packed, pa.binary())], ["doc_id", "toxic", "codes"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, codes binary"
    rows = found.withColumn("_toxic", F.col("_toxic").cast("int")).mapInArrow(encode, schema).toPandas()
    rows = rows.sort_values(["doc_id", "codes"])
    return fit([np.frombuffer(c, np.uint64) for c in rows["codes"]], rows["toxic"].to_numpy(int) == 1)


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1, 0.5 and more for toxic ones; null is like an empty text."""
    shared = spark.sparkContext.broadcast((model.ordinary, model.toxic, model.threshold))
    kept: list[ToxicityModel] = []

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not kept:
            kept.append(ToxicityModel(*shared.value))
        for series in texts:
            batch = pa.RecordBatch.from_arrays([pa.array(series, pa.string())], ["text"])
            parts = [kept[0].score(kept[0].saved(*word_codes(part.column(0)))) for part in slices(batch, "text")]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return scored(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the four fifths of the labels that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), train(docs, labels.where(~held_out))).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
