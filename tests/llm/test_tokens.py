"""Token counts and byte-pair ids against the public tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadstone.llm import byte_pairs, token_counts

PARTS = [
    "a", "the", "'s", "'S", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "é", "Σ", "İ", "ß", "23", "²",
    "<|endoftext|>", "<|startoftext|>", "<|", "!!", "日本", "😀", "‍", "aaaa", "ing", " th",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(1500)]
    return [*made, "", "a" * 3000, " " * 50, "x" * 70 + " y"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_the_library_and_decode_back(spark, texts):
    path = _path("byte_bpe_50k.json")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "i int, text string")
    ids = df.withColumn("ids", byte_pairs.encode(spark, F.col("text"), path))
    rows = {r.i: r for r in ids.withColumn("back", byte_pairs.decode(spark, F.col("ids"), path)).collect()}
    library = Tokenizer.from_file(path)
    for i, wanted in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert rows[i].ids == wanted.ids
        assert rows[i].back == texts[i]
    assert rows[-1].ids == [] and rows[-1].back == ""


def test_decoding_odd_ids(spark):
    ids = spark.createDataFrame([([256 + 10**6, -3, 64],), ([],), (None,)], "ids array<int>")
    back = ids.select(byte_pairs.decode(spark, F.col("ids"), _path("byte_bpe_50k.json")).alias("t")).collect()
    assert [r.t for r in back] == ["a", "", None]


def test_counts_equal_the_library(spark, texts):
    path = _path("word_bpe_49k.json")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "i int, text string")
    rows = dict(map(tuple, df.select("i", token_counts.token_count(spark, F.col("text"), path)).collect()))
    wanted = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [rows[i] for i in range(len(texts))] == [len(w.ids) for w in wanted]
    assert rows[-1] == 0
