"""Matching and listing forms, status and number parsing, file names, rounding."""

from __future__ import annotations

import pytest

from pillarscore.functions import (
    canonical_status,
    clean_text,
    directorate_of_file,
    file_name_of,
    is_number,
    normalize_text,
    python_round_ratio,
    to_number,
)
from pillarscore.functions.text import WHITESPACE_CHARS

NBSP = "\u00a0"


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr("v").alias("r")).first().r


@pytest.mark.parametrize(
    "raw, expected",
    [(None, ""), (f" a{NBSP}{NBSP}b ", "A B"), ("ação", "AÇÃO"), ("straße", "STRASSE"), ("a\tb\n", "A B"),
     ("x\u200by", "X\u200bY"), ("\ufeffa", "\ufeffA")],
)
def test_normalize_text(spark, raw, expected):
    assert one(spark, normalize_text, raw) == expected


@pytest.mark.parametrize("raw, expected", [(f"{NBSP}a  b ", "a  b"), (None, ""), ("\u3000x\u2029", "x")])
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


def test_whitespace_set_matches_python():
    assert sorted(WHITESPACE_CHARS) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_normalize_is_idempotent_and_ignores_listing_form(spark):
    values = [" a  b", "Ç\u00a0d", None, "\tX\u2003y ", "ok"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        normalize_text("v").alias("n"),
        normalize_text(normalize_text("v")).alias("nn"),
        normalize_text(clean_text("v")).alias("nc"),
    ).collect()
    assert all(r.n == r.nn == r.nc for r in rows)


@pytest.mark.parametrize(
    "raw, expected",
    [("PASSED", "PASSED"), (" failed ", "FAILED"), ("Passed\n", "PASSED"), ("Percentual obtido", "PERCENTUAL OBTIDO"),
     ("percentual  obtido", None), (f"Percentual{NBSP}obtido", None), ("SKIPPED", None), (None, None)],
)
def test_canonical_status(spark, raw, expected):
    assert one(spark, canonical_status, raw) == expected


@pytest.mark.parametrize(
    "raw, value, valid",
    [(" 12 ", 12.0, True), ("1e2", 100.0, True), ("-3", -3.0, True), (".5", 0.5, True), ("85,5", 0.0, False),
     ("85%", 0.0, False), ("1d", 0.0, False), ("NaN", 0.0, False), ("inf", 0.0, False), ("1_000", 0.0, False),
     ("", 0.0, False), (None, 0.0, False), ("n/d", 0.0, False), ("0x1p3", 0.0, False)],
)
def test_to_number(spark, raw, value, valid):
    assert one(spark, to_number, raw) == value
    assert one(spark, is_number, raw) is valid


@pytest.mark.parametrize(
    "path, name, directorate",
    [("/x/DIR X.v2.xlsx", "DIR X.v2.xlsx", "DIR X.v2"),
     ("/A_squads_atualizadas_squads_atualizadas.xlsx", "A_squads_atualizadas_squads_atualizadas.xlsx", "A_squads_atualizadas"),
     ("/l/DIR A+B.XLSX", "DIR A+B.XLSX", "DIR A+B"), ("/l/DIR C (1).xlsx", "DIR C (1).xlsx", "DIR C (1)"),
     ("/l/DIR 100% B.csv", "DIR 100% B.csv", "DIR 100% B"), ("/l/.xlsx", ".xlsx", ".xlsx"),
     ("/l/B_SQUADS_ATUALIZADAS.xlsx", "B_SQUADS_ATUALIZADAS.xlsx", "B_SQUADS_ATUALIZADAS")],
)
def test_file_name_and_directorate(spark, path, name, directorate):
    assert one(spark, file_name_of, path) == name
    assert one(spark, lambda c: directorate_of_file(file_name_of(c)), path) == directorate


def test_python_rounding_of_equal_shares(spark):
    divisors = list(range(1, 400)) + [4000, 16000, 20000]
    df = spark.createDataFrame([(d,) for d in divisors], "d long")
    rows = df.select("d", python_round_ratio(100, "d", 2).alias("r2"), python_round_ratio(100, "d", 4).alias("r4")).collect()
    for r in rows:
        assert r.r2 == round(100 / r.d, 2), r.d
        assert r.r4 == round(100 / r.d, 4), r.d


ALPHABET = "abcXYZ09 _-.\t\n\u00a0\u2003\u3000\u200b\u0085\x1cçãéß"


def python_matching_form(v):
    return " ".join((v or "").split()).upper()


def python_listing_form(v):
    return (v or "").strip(WHITESPACE_CHARS)


def test_forms_agree_with_python_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=4, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=50, max_size=200))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        rows = df.select("v", normalize_text("v").alias("n"), clean_text("v").alias("c")).collect()
        for r in rows:
            assert r.n == python_matching_form(r.v), repr(r.v)
            assert r.c == python_listing_form(r.v), repr(r.v)

    check()
