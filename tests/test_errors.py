"""Guards: bad headers, empty weights, invalid pillar counts, empty filters."""

from __future__ import annotations

import golden
import pytest

from pillarscore.operators.scoring import flatten_weights, require_weights
from pillarscore.plans import reports
from pillarscore.plans.discover import run_discover_job
from pillarscore.plans.repair import run_repair_job
from pillarscore.sources.tables import HeaderError


@pytest.mark.parametrize(
    "report",
    [
        reports.team_total_score,
        reports.team_ranking,
        reports.score_by_directorate,
        reports.monthly_pillar_scores,
        reports.pillar_score_change,
        reports.score_forecast,
        reports.worst_teams_per_pillar,
        reports.score_with_suggested_weights,
        reports.score_without_redeliveries,
        reports.scheduled_reports,
    ],
)
def test_every_score_checks_headers(spark, small_dir, monkeypatch, report):
    # A null name in the header must not hide that others are missing.
    bad = golden.workbooks(spark, ["community", None])
    read = reports.read_table
    monkeypatch.setattr(reports, "read_table", lambda s, d, name: bad if name == "workbooks" else read(s, d, name))
    with pytest.raises(HeaderError):
        report(spark, small_dir)


def test_repair_requires_app_code(spark, scratch):
    header = [c for c in golden.HEADER if c != "app_code"]
    with pytest.raises(HeaderError):
        run_repair_job(spark, golden.assessments(spark), golden.workbooks(spark, header), golden.code_map(spark), scratch)


def test_only_childless_pillars_is_an_error(spark):
    cfg = golden.pillar_config(spark, [("P", 100.0, []), ("Q", 0.0, [("I", 100.0, [])])])
    with pytest.raises(ValueError):
        require_weights(flatten_weights(cfg))


def test_pillar_count_must_be_positive(spark, scratch):
    with pytest.raises(ValueError):
        run_discover_job(spark, golden.assessments(spark), golden.workbooks(spark), scratch, pillar_count=0)
