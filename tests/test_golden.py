"""The worked example end to end: repair, then score with default filters."""

from __future__ import annotations

import math

import golden
import pytest
from pyspark.sql import functions as F

from pillarscore.plans.discover import run_discover_job
from pillarscore.plans.repair import run_repair_job


def close_rows(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(y, (int, float)) and not isinstance(y, bool):
                assert math.isclose(float(x), float(y), abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)


@pytest.fixture(scope="module")
def repaired(spark):
    from pillarscore.session import fresh_dir

    return run_repair_job(
        spark, golden.assessments(spark), golden.workbooks(spark), golden.code_map(spark), fresh_dir(spark, "golden")
    )


def test_repair_changes_one_row_and_keeps_count(repaired):
    rows = repaired.rows
    assert rows.count() == 13
    changed = rows.where("repaired").select("sheet_row", "release_train", "squad").collect()
    assert [tuple(r) for r in changed] == [(4, "T1", "S1")]
    counts = {r.source_path: (r.rows, r.unidentified_rows, r.repaired_rows) for r in repaired.counts.collect()}
    assert counts == {golden.FILE_A: (12, 2, 1), golden.FILE_B: (1, 0, 0)}
    assert [tuple(r) for r in repaired.unmapped.collect()] == [(golden.FILE_A, "BAD", 1)]


def test_repaired_files_are_named_after_their_source(spark, repaired):
    out = repaired.rows.sparkSession.read.parquet(repaired.rows.inputFiles()[0].rsplit("/source=", 1)[0])
    names = {r.target_file for r in out.select("target_file").distinct().collect()}
    assert names == {"DIR A_squads_atualizadas", "DIR B_squads_atualizadas_squads_atualizadas"}


def test_repaired_files_stay_apart_and_take_long_paths(spark, scratch):
    long_path = "/" + "deep folder/" * 25 + "DIR A.xlsx"
    paths = ["/landing/DIR A.xlsx", "/landing/DIR A.XLSX", long_path]
    rows = golden.assessments(spark).limit(1).withColumn("source_path", F.explode(F.array(*map(F.lit, paths))))
    out = run_repair_job(spark, rows, golden.workbooks(spark), golden.code_map(spark), scratch)
    assert sorted(r.source_path for r in out.rows.collect()) == sorted(paths)
    assert len({f.rsplit("/", 1)[0] for f in out.rows.inputFiles()}) == 3


def test_discovery(spark):
    from pillarscore.session import fresh_dir

    rep = run_discover_job(spark, golden.assessments(spark), golden.workbooks(spark), fresh_dir(spark, "golden"))
    assert tuple(rep.counts.first()) == (3, 5)
    weights = {
        (r.indicator, r.requirement): r.requirement_weight
        for r in rep.suggestion.where(F.col("indicator").isNotNull()).collect()
    }
    assert weights == {("I1", "R1"): 50.0, ("I1", "R2"): 50.0, ("I2", "R3"): 100.0, ("I3", "R4"): 50.0, ("I3", "R5"): 50.0}
    pillars = sorted({(r.pillar, r.pillar_weight) for r in rep.suggestion.collect()})
    assert pillars == [(f"Pilar {i} - Ajustar nome", 16.67 if i < 6 else 16.65) for i in range(1, 7)]
    nested = {r.pillar: r for r in rep.nested.collect()}
    assert len(nested["Pilar 1 - Ajustar nome"].indicators) == 3
    assert all(len(nested[f"Pilar {i} - Ajustar nome"].indicators) == 0 for i in range(2, 7))


def test_directorate_filter_uses_file_name(spark):
    from pillarscore.operators.scoring import filter_rows
    from pillarscore.sources.tables import tag_source

    tagged = tag_source(golden.assessments(spark))
    assert [r.sheet_row for r in filter_rows(tagged, "dir  b").collect()] == [14]
    assert filter_rows(tagged, "IGNORED").count() == 0
    assert filter_rows(tagged, "", "").count() == 13
    assert filter_rows(tagged, "", " ").count() == 0
