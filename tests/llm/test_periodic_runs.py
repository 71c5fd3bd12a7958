"""Periodic runs against a search through all periods and places."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pillarscore.llm.periodic_runs import Extensions, find_runs, run_summary, runs_of


def all_runs(words: list) -> list[tuple]:
    """Every run by brute force: start, length, smallest period."""
    found: dict[tuple, int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts() -> list:
    r = random.Random(11)
    words = ["the", "The", "a", "é", "x y"]
    out = [" ".join(r.choice(words[: r.randint(1, 5)]) for _ in range(r.randint(0, 60))) for _ in range(300)]
    out += [("one two\tthree\n" * n) + "end" for n in range(8)]
    return out + [None, "", " \n ", "go " * 100_000, "a b c a b c a b c a b"]


def test_runs_match_brute_force(spark, texts):
    schema = "doc_id long, text string, runs string, collapsed string"
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (2**60 + 1, texts[1], None, None)]
    got = find_runs(spark.createDataFrame(rows, schema).repartition(3)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in by_id[doc_id].runs] == runs
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert by_id[doc_id].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_extensions_match_word_by_word():
    r = random.Random(5)
    for size in (1, 2, 8, 50, 400):
        words = np.array([r.randrange(2) for _ in range(size)] if size != 50 else [0] * size)
        a, b = np.triu_indices(size, 1)
        common = [next((k for k in range(size - y) if words[x + k] != words[y + k]), size - y) for x, y in zip(a, b)]
        assert Extensions(words)(a, b).tolist() == common


def test_long_periods_are_found():
    phrase = np.random.Generator(np.random.PCG64(1)).integers(0, 9, 700)
    words = np.concatenate([[50, 51], np.tile(phrase, 5), [52]])
    assert [0, 0, 1] not in runs_of(words).tolist()
    assert [2, 3500, 700] in runs_of(words).tolist()


def test_summary_and_empty_table(spark):
    rows = [(1, "a b " * 5 + "c " * 6), (2, "c " * 6 + "d " * 6), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in run_summary(find_runs(documents)).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 10, 2, 5000)
    assert tuple(got[2])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(got[3])[1:6] == (0, None, None, None, None) and got[3].runs_sha256 == got[3].collapsed_sha256
    assert run_summary(find_runs(documents.limit(0))).count() == 0
