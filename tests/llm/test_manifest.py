"""The Merkle manifest against a plain-Python tree."""

import hashlib
import zlib

from loadstone.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(digests):
    """The root over a list of digests, and for each the digests beside its path."""
    paths, owners, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for node in run:
                for leaf in owners[node]:
                    paths[leaf].append((level[run[0] : node], level[node + 1 : run[-1] + 1]))
        owners = [[leaf for node in run for leaf in owners[node]] for run in runs]
        level = [sha("".join(level[i] for i in run)) for run in runs]
    return level[0], paths


def expected(rows):
    """Columns of ``document_manifest`` for rows of doc_id, source, lang, n_chars, text."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row, text: sha("".join(map(field, [*row[:4], text])))
    strata = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        strata.setdefault(row[2], []).append(row)
    trees = {lang: climb([leaf(r, r[4]) for r in members]) for lang, members in strata.items()}
    root, last = climb([subroot for subroot, _ in trees.values()])
    out = {}
    for (lang, members), upper in zip(strata.items(), last):
        for row, path in zip(members, trees[lang][1]):
            seen = row[4]
            if seen is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                seen = "".join(c.lower() if "A" <= c <= "Z" else c for c in seen)
            folded = leaf(row, seen)
            for before, after in path + upper:
                folded = sha("".join([*before, folded, *after]))
            proof = sha("".join(d for before, after in path + upper for d in before + after))
            out[row[0]] = (leaf(row, row[4]), trees[lang][0], root, proof, folded, folded == root)
    return out


def test_manifest_of_documents(spark, tmp_path):
    langs = ["en"] * 75 + ["é"] * 9 + ["zz"] * 8 + [None] * 3 + ["one", ""]
    rows = [(i * 7 - 50, None if i % 9 == 0 else f"src{i % 3}", lang, i or None, None if i % 11 == 5 else f"Text É {i} " * (i % 4)) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r[0]: tuple(r[1:]) for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert found == expected(rows)
    assert {v[-1] for v in found.values()} == {True, False}


def test_repeated_rows_and_clashing_names(spark):
    rows = [(None, None, sha("a"), 1), (None, 1, sha("b"), 2), (None, 1, sha("b"), 2), ("x", 1, sha("c"), 3)]
    leaves = spark.createDataFrame(rows, "stratum string, id long, leaf string, size int")
    proved = manifest.prove(leaves)
    assert proved.columns == ["stratum", "id", "leaf", "size", "subroot", "root", "steps"]
    assert proved.where(manifest.fold(proved.leaf, proved.steps) == proved.root).count() == 4
    assert manifest.prove(leaves.where("false")).count() == 0
