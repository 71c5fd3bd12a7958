"""Physical plans: pruned scans, broadcast dimensions, no Python in the hot path."""

from __future__ import annotations

import pytest

from pillarscore.operators import repair, scoring, weights
from pillarscore.plans import quarantine, reports
from pillarscore.plans.reference_sql import ORACLE_SQL
from pillarscore.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_only_needed_columns(spark, small_dir):
    p = plan(reports.status_summary(spark, small_dir))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, p
    assert "evidence" not in scan[0] and "collected_at" not in scan[0] and "tool" not in scan[0]


def test_summary_shuffles_once_with_partial_aggregation(spark, small_dir):
    p = plan(reports.status_summary(spark, small_dir))
    assert p.count("Exchange hashpartitioning") == 1, p
    assert "partial_sum" in p


@pytest.mark.parametrize("name", ["requirement_scores", "repair_counts", "unmapped_codes"])
def test_dimension_joins_broadcast(spark, small_dir, name):
    p = plan(getattr(reports, name)(spark, small_dir))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p, p
    assert "SortMergeJoin" not in p, p


WRITING_JOBS = {
    "score_job", "run_metrics", "repair_job", "discover_job", "scorecard_run", "incremental_ingest",
    "scorecard_upsert", "daily_check_counts", "scheduled_reports", "check_quarantine",
}
PLAIN_REPORTS = sorted(
    set(ORACLE_SQL)
    | {"similar_labels", "score_forecast", "approx_distinct_apps", "approx_result_quantiles",
       "approx_top_failing_apps", "audit_sample", "quantity_outliers", "ownership_clusters", "owner_classifier"}
)


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_no_python_evaluation(spark, small_dir, name):
    if name in WRITING_JOBS or name.startswith("stream_"):
        pytest.skip("runs jobs with writes; covered by the plan tests of its steps")
    p = plan(getattr(reports, name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in p, (name, marker)
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in p, (name, marker)


def job_steps(spark, data_dir) -> dict:
    """The tables that writing jobs compute, before they write them."""
    rows, workbooks = (tables.read_table(spark, data_dir, n) for n in ("assessments", "workbooks"))
    flat = scoring.flatten_weights(tables.read_table(spark, data_dir, "pillar_config"))
    lookup = repair.prepare_code_map(tables.read_table(spark, data_dir, "code_map"))
    inventory = weights.requirement_inventory(reports.filtered(spark, data_dir))
    return {
        "suggestion": weights.suggest_weights(inventory),
        "nested suggestion": weights.nest_weights(weights.suggest_weights(inventory)),
        "repaired rows": repair.repair_owners(rows, lookup),
        "judged rows": quarantine.with_reasons(repair.repair_owners(rows, lookup), flat),
        "ingested rows": tables.listed_rows(rows, workbooks),
        "ordered report": scoring.order_report(scoring.score(reports.filtered(spark, data_dir), flat), "pillars"),
    }


def test_steps_of_writing_jobs(spark, small_dir):
    for name, df in job_steps(spark, small_dir).items():
        p = plan(df)
        for marker in ("Python", "Pandas", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
            assert marker not in p, (name, marker)
