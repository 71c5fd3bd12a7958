"""Restated months, causes of changes, streaks and quarantined rows, by hand and by law."""

from __future__ import annotations

import datetime as dt

import golden
import pytest
from pyspark.sql import functions as F

from pillarscore.operators import history
from pillarscore.operators.analytics import utc_month
from pillarscore.operators.scoring import PILLAR_KEYS, filter_community, flatten_weights, requirement_scores, score, status_summary
from pillarscore.plans import reports
from pillarscore.plans.quarantine import run_quarantine
from pillarscore.sources.tables import read_table

UTC = dt.timezone.utc
COLUMNS = "source_path string, month date, release_train string, squad string, indicator string, requirement string, status string, quantity string"


def day(month: int, number: int = 1) -> dt.date:
    return dt.date(2026, month, number)


@pytest.fixture(scope="module")
def monthly(spark):
    """Made-up rows of one team: January closed early, March got a late file."""

    def row(path: str, month: int, requirement: str, status: str, quantity: int) -> tuple:
        return (path, day(month), "T", "S", "I1", requirement, status, str(quantity))

    rows = [
        row("a", 1, "R1", "PASSED", 10), row("a", 1, "R2", "PASSED", 4), row("a", 1, "R2", "FAILED", 4),
        row("a", 3, "R1", "PASSED", 5), row("late", 3, "R1", "FAILED", 15), row("edge", 3, "R2", "PASSED", 1),
        row("unlisted", 4, "R1", "FAILED", 1),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_restatements(spark, monthly):
    landed = {"a": [day(1, 20)], "late": [day(5), day(4, 2)], "edge": [day(4), day(3, 31)]}
    files = [(p, dt.datetime(d.year, d.month, d.day, tzinfo=UTC)) for p, days in landed.items() for d in days]
    workbooks = spark.createDataFrame(files, "source_path string, loaded_at timestamp")
    weights = flatten_weights(golden.pillar_config(spark))
    got = {r.month.month: r for r in history.score_restatements(monthly, workbooks, weights).collect()}
    # R1 and R2 count half each, the indicator 70 and the pillar 60 percent.
    assert (got[1].closing_score, got[1].pillar_score, got[1].restatement) == (pytest.approx(31.5), pytest.approx(31.5), 0.0)
    assert (got[3].closing_score, got[3].pillar_score) == (pytest.approx(42), pytest.approx(26.25))
    assert got[3].restatement == pytest.approx(-15.75)
    assert (got[4].closing_score, got[4].pillar_score, got[4].restatement) == (None, 0.0, None)


def test_change_drivers(spark, monthly):
    weights = flatten_weights(golden.pillar_config(spark))
    requirements = requirement_scores(status_summary(monthly, ["month"]), weights, ["month"])
    got = {(r.month.month, r.requirement): r for r in history.score_change_drivers(requirements).collect()}
    assert sorted(got) == [(3, "R1"), (3, "R2"), (4, "R1"), (4, "R2")]
    assert tuple(got[3, "R1"])[7:] == (day(1), 100.0, 25.0, 21.0, 5.25, -15.75)
    assert (got[4, "R2"].previous_result, got[4, "R2"].result, got[4, "R2"].change) == (100.0, None, -21.0)


def test_changes_add_up(spark, small_dir):
    drivers = reports.score_change_drivers(spark, small_dir).groupBy("month", *PILLAR_KEYS).agg(F.sum("change").alias("explained"))
    changes = reports.pillar_score_change(spark, small_dir).where("previous_month is not null")
    both = changes.join(drivers, ["month", *PILLAR_KEYS], "full")
    gap = F.abs(F.coalesce("change", F.lit(0)) - F.coalesce("explained", F.lit(0)))
    assert changes.count() > 0 and both.where(gap > 1e-7).count() == 0


def test_no_late_files_no_restatement(spark, small_dir):
    rows = reports.monthly_rows(spark, small_dir)
    early = read_table(spark, small_dir, "workbooks").withColumn("loaded_at", F.lit("2025-01-01").cast("timestamp"))
    got = history.score_restatements(rows, early, flatten_weights(read_table(spark, small_dir, "pillar_config")))
    assert got.count() > 0 and got.where("restatement is null or restatement <> 0").count() == 0


def test_streaks(spark):
    quantities = {
        "always": {1: 50, 2: 60, 4: 70}, "recovered": {1: 10, 3: 100}, "fell again": {1: 10, 2: 100, 4: 99, 6: 98}, "none": {2: 120},
    }
    rows = [("a", day(m), "T", "S", "I", name, "Percentual obtido", str(q)) for name, months in quantities.items() for m, q in months.items()]
    got = history.failing_streaks(status_summary(spark.createDataFrame(rows, COLUMNS), ["month"])).collect()
    assert {r.requirement: tuple(r)[4:] for r in got} == {
        "always": (day(1), day(4), 3, 70.0), "fell again": (day(4), day(6), 2, 98.0),
    }


def test_quarantine_keeps_every_row_and_the_scores(spark, small_dir, scratch):
    rows, config = read_table(spark, small_dir, "assessments"), read_table(spark, small_dir, "pillar_config")
    split = run_quarantine(spark, rows, read_table(spark, small_dir, "code_map"), config, scratch)
    assert split.accepted.columns == rows.columns
    assert split.accepted.count() + split.quarantined.count() == rows.count()
    assert split.quarantined.where("size(reasons) = 0").count() == 0

    def points(pillars) -> dict:
        scored = pillars.where("pillar_score <> 0 and squad not like '%NAOIDENT%' and lower(squad) not like '%naoident%'")
        return {tuple(r)[:4]: pytest.approx(r.pillar_score) for r in scored.collect()}

    accepted = score(filter_community(split.accepted), flatten_weights(config))
    assert points(accepted) == points(reports.scorecard_run(spark, small_dir))


def test_quarantine_reasons(spark, scratch):
    split = run_quarantine(spark, golden.assessments(spark), golden.code_map(spark), golden.pillar_config(spark), scratch)
    reasons = {r.sheet_row: r.reasons for r in split.quarantined.collect()}
    assert reasons == {
        7: ["invalid_quantity"], 9: ["unconfigured_check"], 10: ["unknown_status"], 11: ["null_release_train"],
        13: ["unresolved_team"],
    }


def test_month_is_in_utc(spark):
    row = spark.createDataFrame([(dt.datetime(2026, 2, 1, 0, 30, tzinfo=UTC),)], "t timestamp")
    assert row.select(utc_month("t")).first()[0] == day(2)


def test_accepted_rows_are_written_where_they_are_read(spark, scratch):
    rows = golden.assessments(spark).repartition(3)
    split = run_quarantine(spark, rows, golden.code_map(spark), golden.pillar_config(spark), scratch)
    assert len(split.accepted.inputFiles()) == 3
