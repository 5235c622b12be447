"""Find credentials in texts: known forms, and strings that look random.

Everything here is DataFrame expressions. Two character Markov models, one of
random strings and one of ordinary identifiers, are compared on each long
token; where random wins clearly, the token is reported.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGNED_NAME = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGNED = ASSIGNED_NAME + "[A-Za-z0-9+/_.=-]+"
ASSIGNED_VALUE = 6  # shorter values are no secrets
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Tokens that the models judge, and those they learn ordinary identifiers from.
TOKEN, IDENTIFIER = "[A-Za-z0-9+/_=-]{16,}", "[A-Za-z0-9+/_=-]{8,}"
MARGIN = 0.5  # least mean log-likelihood ratio of a character pair, in nats
SAMPLE_DOCUMENTS = 10_000  # documents whose tokens the models learn from, at most

#: Token characters lie between "+" and "z".
_LOWEST, _CODES = 43, 80
_SPANS = "array<struct<start:int,end:int,found:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their places: array of ``start``, ``end`` and ``found``.

    Places count code points; the end is exclusive. They are running sums of
    the lengths of the matches and of the gaps between them.
    """
    state = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(span)).alias("spans"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(
        F.zip_with(found, F.split(text, pattern, -1), lambda f, g: F.struct(f.alias("found"), g.alias("gap"))),
        lambda pair: pair["found"].isNotNull(),
    )
    return F.when(text.rlike(pattern), F.aggregate(pairs, state, add, lambda s: s["spans"])).otherwise(F.array().cast(_SPANS))


def known_forms(text: Column) -> list[Column]:
    """Matches of the known forms, one array for each of the first three ``KINDS``."""
    assigned = F.filter(matches(text, ASSIGNED), lambda m: F.length(secret_part(m["found"])) >= ASSIGNED_VALUE)
    return [assigned, matches(text, ACCESS), matches(text, HEX)]


def secret_part(found: Column) -> Column:
    """The value of an assignment; other matches whole."""
    return F.regexp_replace(found, "^" + ASSIGNED_NAME, "")


def labelled_tokens(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Samples to learn from: ``token`` and ``is_random``.

    Tokens in known forms are labelled random, the others ordinary. They come
    from ``SAMPLE_DOCUMENTS`` documents at most, chosen by the hashes of their keys.
    """
    some = docs.select(key).dropna().distinct().orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCUMENTS)
    sample = docs.select(key, F.col(text).alias("text")).join(F.broadcast(some), key, "left_semi")
    forms = F.transform(F.concat(*known_forms(F.col("text"))), lambda m: secret_part(m["found"]))
    found = sample.select(forms.alias("random"), F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)).alias("all"))
    random = found.select(F.explode("random").alias("token"), F.lit(True).alias("is_random"))
    ordinary = found.select(F.explode(F.array_except("all", "random")).alias("token"), F.lit(False).alias("is_random"))
    return random.unionByName(ordinary.where(~F.col("token").rlike(f"{ASSIGNED}|{ACCESS}|{HEX}"))).distinct()


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary identifiers.

    ``samples`` holds ``token`` and ``is_random``. All ratios are 0 unless
    there are samples of both kinds.
    """
    places = F.sequence(F.lit(1), F.length("token") - 1)
    pairs = samples.where(F.length("token") > 1).select(
        "is_random", F.explode(F.transform(places, lambda i: F.substr("token", i, F.lit(2)))).alias("pair")
    )
    counts = np.zeros((2, _CODES, _CODES))
    rows = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("is_random", "pair").count()
    for row in rows.collect():  # one row for each kind and pair of the 67 characters
        a, b = (ord(c) - _LOWEST for c in row.pair)
        counts[int(row.is_random), a, b] = row["count"]
    if not counts.any(axis=(1, 2)).all():
        return [0.0] * _CODES**2
    logs = np.log((counts + 1) / (counts + 1).sum(axis=2, keepdims=True))
    return (logs[1] - logs[0]).ravel().round(3).tolist()


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the character pairs of a token."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    code = lambda i: F.ascii(F.substr(token, i, F.lit(1))) - _LOWEST
    places = F.sequence(F.lit(1), F.length(token) - 1)
    total = F.aggregate(places, F.lit(0.0), lambda s, i: s + F.get(table, code(i) * _CODES + code(i + 1)))
    return total / (F.length(token) - 1)


def with_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``, in order: array of ``start``, ``kind`` (its place in ``KINDS``) and ``end``.

    Known forms are always reported. A token that looks random is added where
    it overlaps none of them. Null and empty texts have no secrets. A column
    of that name is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    known = F.concat(*[spans(found, kind) for kind, found in enumerate(known_forms(content))])
    random = F.filter(matches(content, TOKEN), lambda m: randomness(m["found"], ratios) > MARGIN)
    staged = docs.withColumn("secrets", F.struct(known.alias("known"), spans(random, 3).alias("random")))
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    apart = F.filter("secrets.random", lambda r: ~F.exists("secrets.known", lambda k: overlaps(k, r)))
    return staged.withColumn("secrets", F.array_sort(F.concat("secrets.known", apart)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them are."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, fit(labelled_tokens(docs)))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])],
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
