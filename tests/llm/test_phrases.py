"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

from loadstone.llm import phrases


def expected(rows):
    """All phrases of ``mine``: lang, phrase to a, l, r, n, score."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        for phrase, a in frequent.items():
            longer = [b for p, b in frequent.items() if len(p) == len(phrase) + 1 and phrase in (p[:-1], p[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            out[lang, " ".join(phrase)] = (a, f[phrase[:k]], f[phrase[k:]], sizes[lang], score)
    return out


def invented(n):
    draw = random.Random(3)
    vocabulary = ["the", "of", "New", "york", "É", "été", "x'y", "a-b", "San", "Jose", "city"] + [f"w{i}" for i in range(30)]
    rows = []
    for i in range(n):
        words = draw.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=draw.randrange(60))
        words += ["Hong", "Kong", "Harbour"] * (i % 2)
        text = "".join(w + draw.choices([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"], [20, 2, 2, 1, 1, 1, 1, 1])[0] for w in words)
        rows.append((draw.choice(["en", "de", None, "und"]), text))
    return rows + [("en", None), ("en", ""), ("fr", " .!? \n"), ("xx", "once only")] + [("la", "a a a a a a a a a a a a a a")] * 3


def test_phrases_equal_plain_counting(spark):
    rows = invented(800)
    docs = spark.createDataFrame([(i, text, lang, 0) for i, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string, at int")
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.mine(docs.repartition(5)).collect()}
    assert found == expected(rows) and len(found) > 100


def test_ranks_and_empty_tables(spark, tmp_path, monkeypatch):
    rows = invented(300)
    monkeypatch.setattr(phrases, "TOP", 20)
    spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(rows)], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in phrases.document_phrases(spark, str(tmp_path)).collect()]
    wanted = []
    by_lang = defaultdict(list)
    for (lang, phrase), (a, l, r, n, score) in expected(rows).items():
        by_lang[lang].append((-score, -a, phrase.encode(), (phrase, a, l, r, n, score)))
    for lang, group in by_lang.items():
        wanted += [(lang, rank, *row) for rank, (*_, row) in enumerate(sorted(group)[:20], 1)]
    assert sorted(found) == sorted(wanted)
    assert phrases.mine(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 3_000_000_037, 3_000_000_077
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._score("l", "r")).first()
    assert row[0] == 10**6 * a * a // (l * r)
