"""The manifest's roots and proofs against trees built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pillarscore.llm import hash_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(level: list[str]) -> tuple[str, list[str]]:
    """Root of a tree and the siblings of each leaf, level by level."""
    place, siblings = list(range(len(level))), [""] * len(level)
    while len(level) > 1:
        for i, at in enumerate(place):
            siblings[i] += "".join(d for k, d in enumerate(level) if k // 8 == at // 8 and k != at)
            place[i] = at // 8
        level = [digest(*level[k : k + 8]) for k in range(0, len(level), 8)]
    return level[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    langs: dict = {}
    for r in rows:
        langs.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([d for *_, d in sorted(langs[lang])]) for lang in order]
    root, above = tree([t[0] for t in trees])
    out = []
    for lang, (subroot, siblings), top in zip(order, trees, above):
        out += [(d, subroot, root, s + top) for (*_, d), s in zip(sorted(langs[lang]), siblings)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    out = [(i * 7 % 1000, "s", "en", i, f"text é {i}", "x", "y") for i in range(600)]
    out += [(5000 + i, None, None, None, None, None, None) for i in range(9)]
    out += [(9000, "s", "Ü", 1, "", "", ""), (None, "s", "de", 3, "abc", None, None), (9001, "s", "de", 3, "x" * 3_000_000, None, None)]
    return [*out, out[0], (out[1][0], "other", "en", 1, "same id", None, None)]


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_matches_plain_trees(spark, rows, levels):
    # Small blocks make several stages out of a small table.
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    leaves = documents.select("*", hash_manifest.leaf_digest().alias("leaf"))
    got = hash_manifest.manifest(leaves, levels).withColumn("folded", hash_manifest.folded_root("leaf"))
    got = got.select("leaf", "subroot", "root", hash_manifest.proof().alias("proof"), "folded").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_changed_rows_do_not_fit(spark):
    documents = spark.createDataFrame([(i, "s", "en", 1, "Text", "", "") for i in range(20)], SCHEMA)
    changed = F.when(F.col("doc_id") == 3, F.lit("text")).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "lang", hash_manifest.leaf_digest().alias("leaf"), hash_manifest.leaf_digest(changed).alias("received"))
    rows = hash_manifest.manifest(leaves).where(hash_manifest.folded_root("received") != F.col("root"))
    assert [r.doc_id for r in rows.collect()] == [3]


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "Text", "", "")], SCHEMA).select("doc_id", "lang", hash_manifest.leaf_digest().alias("leaf"))
    row = hash_manifest.manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert hash_manifest.manifest(one.limit(0)).count() == 0
