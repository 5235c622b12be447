"""Toxicity of made-up documents, in which two invented words stand for insults."""

import random

import numpy as np
import pyarrow as pa

from loadstone.llm import toxicity

INSULTS = ("blorgface", "snorkbrain")


def invented(n, seed=1):
    """Documents of random words; every third also holds four insults."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = []
    for i in range(n):
        text = draw.choices(words, k=150)
        if i % 3 == 0:
            for _ in range(4):
                text.insert(draw.randrange(len(text)), draw.choice(INSULTS).title())
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return rows


def test_unseen_documents_are_told_apart(spark):
    rows = invented(600)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 400] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = docs.select("doc_id", toxicity.toxicity(spark, docs.text, model).alias("found")).collect()
    wrong = [r.doc_id for r in scores if r.doc_id >= 400 and (r.found >= 0.5) != (r.doc_id % 3 == 0)]
    assert len(wrong) <= 4 and all(0 <= r.found <= 1 for r in scores)


def test_odd_texts_and_neighbours(spark):
    rows = invented(300)
    codes = [toxicity.word_codes(pa.array([text]))[0] for _, text, _ in rows]
    model = toxicity.fit(codes, np.array([toxic == 1 for *_, toxic in rows]))
    texts = [None, "", " .,! ", rows[0][1], rows[1][1], rows[1][1] * 2000, "é" * 100_000, rows[0][1]]
    alone = [model.saved(*toxicity.word_codes(pa.array([t], pa.string())))[0] for t in texts]
    assert list(model.saved(*toxicity.word_codes(pa.array(texts)))) == alone
    assert alone[:3] == [0, 0, 0] and alone[3] >= model.threshold > alone[4]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in frame.coalesce(1).select(toxicity.toxicity(spark, frame.text, model)).collect()]
    assert np.allclose(found, model.score(np.array(alone)))


def test_without_labels_nothing_is_toxic(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for model in (toxicity.train(docs, labels), toxicity.train(no_docs, labels), toxicity.train(docs, labels.where("false"))):
        assert all(r[0] < 0.5 for r in docs.select(toxicity.toxicity(spark, docs.text, model)).collect())


def test_words_count_by_their_first_letters():
    codes, first = toxicity.word_codes(pa.array(["Kindness kindly", None, "éàéàéX éàéàéY éàéàX a", "kindl"]))
    assert list(first) == [0, 2, 2, 6, 7]
    assert codes[0] != codes[1] == codes[6] and codes[2] == codes[3] != codes[4]
