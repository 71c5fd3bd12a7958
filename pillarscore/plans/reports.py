"""Named reports over a folder of landed tables.

Each function takes a Spark session and the folder that holds the tables
(``assessments``, ``workbooks``, ``code_map``, ``pillar_config``,
``run_requests`` as ``<name>.parquet``) and returns a DataFrame. Jobs that
publish tables write them to a fresh folder under the session's shared
checkpoint folder and return the table their report is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarscore.operators import (
    analytics,
    audits,
    classifier,
    diagnostics,
    estimates,
    graph,
    history,
    labels,
    repair,
    scoring,
    weights,
)
from pillarscore.plans import incremental, requests
from pillarscore.plans.discover import run_discover_job
from pillarscore.plans.quarantine import run_quarantine
from pillarscore.plans.repair import run_repair_job
from pillarscore.plans.score import run_score_job
from pillarscore.session import durable, fresh_dir
from pillarscore.sources import tables
from pillarscore.sources.sinks import publish
from pillarscore.sources.tables import read_table
from pillarscore.streaming import jobs as stream_jobs


def _assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.flatten_weights(read_table(spark, data_dir, "pillar_config"))


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.prepare_code_map(read_table(spark, data_dir, "code_map"))


def filtered(spark: SparkSession, data_dir: str, directorate: str = "", community: str = scoring.DEFAULT_COMMUNITY) -> DataFrame:
    return scoring.filter_rows(tables.tag_source(_assessments(spark, data_dir)), directorate, community)


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.status_summary(filtered(spark, data_dir))


def requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.requirement_scores(summary(spark, data_dir), _weights(spark, data_dir))


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.indicator_scores(requirements(spark, data_dir))


def _require_score_headers(spark: SparkSession, data_dir: str) -> None:
    """Fail as the score job does when a landed file lacks a scored column."""
    tables.require_headers(read_table(spark, data_dir, "workbooks"), tables.SCORE_COLUMNS, "score")


def _score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights of a score, after the score job's checks of its input."""
    _require_score_headers(spark, data_dir)
    flat = _weights(spark, data_dir)
    scoring.require_weights(flat)
    return flat


def pillars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pillar table of the default score, computed in one plan (no writes)."""
    return scoring.score(filtered(spark, data_dir), _score_weights(spark, data_dir))


# Label forms and file tagging -------------------------------------------------

def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching and listing forms of every raw label value, with row counts."""
    return labels.label_forms(_assessments(spark, data_dir))


def file_directorates(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name and directorate of every landed path."""
    return tables.file_directorates(_assessments(spark, data_dir))


def filtered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the default directorate and community filters, tagged."""
    return filtered(spark, data_dir)


# The score chain ----------------------------------------------------------------

def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed passed, failed and percentage quantities per team and check."""
    return summary(spark, data_dir)


def flatten_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight hierarchy, one row per configured requirement."""
    flat = _weights(spark, data_dir)
    scoring.require_weights(flat)
    return flat


def requirement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's check summary with its weights, result and score."""
    return requirements(spark, data_dir)


def indicator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requirement scores rolled up to weighted indicator scores."""
    return indicators(spark, data_dir)


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the score job with default filters; return its pillar table."""
    report = run_score_job(
        spark,
        _assessments(spark, data_dir),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "pillar_config"),
        fresh_dir(spark, "score"),
    )
    return report.pillars


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a default score run as one row."""
    report = run_score_job(
        spark,
        _assessments(spark, data_dir),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "pillar_config"),
        fresh_dir(spark, "score"),
    )
    return report.metrics


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent community values of the unfiltered input."""
    return diagnostics.top_communities(_assessments(spark, data_dir))


def top_directorates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty file-derived directorates with most rows."""
    return diagnostics.top_directorates(_assessments(spark, data_dir))


# Repair -----------------------------------------------------------------------------

def prepare_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid, newest lookup entry per normalised application code."""
    return _lookup(spark, data_dir)


def repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job; return all rows with owners repaired."""
    report = run_repair_job(
        spark,
        _assessments(spark, data_dir),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "code_map"),
        fresh_dir(spark, "repair"),
    )
    return report.rows


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, codes on unidentified rows that the lookup cannot resolve."""
    return repair.unmapped_codes(_assessments(spark, data_dir), _lookup(spark, data_dir))


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, rows, unidentified rows and rows the repair changes."""
    return repair.repair_counts(_assessments(spark, data_dir), _lookup(spark, data_dir))


# Discover -----------------------------------------------------------------------------

def requirement_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed check pairs after the default filters."""
    return weights.requirement_inventory(filtered(spark, data_dir))


def inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct indicators and pairs of the default inventory."""
    return weights.inventory_counts(weights.requirement_inventory(filtered(spark, data_dir)))


def equal_requirement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal starting weights for each inventory indicator's requirements."""
    return weights.equal_requirement_weights(weights.requirement_inventory(filtered(spark, data_dir)))


def discover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the discover job with defaults; return the flat suggestion."""
    report = run_discover_job(
        spark,
        _assessments(spark, data_dir),
        read_table(spark, data_dir, "workbooks"),
        fresh_dir(spark, "discover"),
    )
    return report.suggestion


def pillar_weight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal pillar weights for the pillar count of every report request."""
    requests = read_table(spark, data_dir, "run_requests").select(
        "request_id",
        F.coalesce(F.col("pillar_count"), F.lit(weights.DEFAULT_PILLAR_COUNT)).alias("pillar_count"),
    )
    split = weights.split_weights(requests)
    return split.select("request_id", "pillar_index", "pillar_name", "pillar_weight", "valid")


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns each job would miss, per landed file."""
    return tables.header_report(read_table(spark, data_dir, "workbooks"))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows of the listed files as one tagged table; return it."""
    rows = tables.ingest(_assessments(spark, data_dir), read_table(spark, data_dir, "workbooks"))
    return publish(spark, rows, f"{fresh_dir(spark, 'ingest')}/unified")


def similar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator labels within two edits of each other after normalising."""
    config = labels.configured_indicators(read_table(spark, data_dir, "pillar_config"))
    return labels.similar_labels(_assessments(spark, data_dir), config)


# Views over the scorecard ---------------------------------------------------------

def team_total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's pillar scores added into one overall score."""
    return analytics.team_total_score(pillars(spark, data_dir))


def team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams ranked within their release train by overall score."""
    return analytics.team_ranking(analytics.team_total_score(pillars(spark, data_dir)))


def score_by_directorate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pillar table keyed also by file-derived directorate."""
    return scoring.score(filtered(spark, data_dir), _score_weights(spark, data_dir), ["directorate"])


def monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filtered(spark, data_dir).where(F.col("collected_at").isNotNull())
    return rows.withColumn("month", analytics.utc_month("collected_at"))


def monthly_pillar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pillar table per UTC calendar month of check collection."""
    return scoring.score(monthly_rows(spark, data_dir), _score_weights(spark, data_dir), ["month"])


def pillar_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's monthly pillar score against its previous scored month."""
    return analytics.pillar_score_change(monthly_pillar_scores(spark, data_dir))


def score_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far closed months' pillar scores moved through files that landed late."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return history.score_restatements(monthly_rows(spark, data_dir), workbooks, _score_weights(spark, data_dir))


def score_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks that caused each monthly change of a team's pillar score."""
    flat = _score_weights(spark, data_dir)
    monthly = scoring.status_summary(monthly_rows(spark, data_dir), ["month"])
    return history.score_change_drivers(scoring.requirement_scores(monthly, flat, ["month"]))


def failing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks on which a team falls short now, and since which month."""
    return history.failing_streaks(scoring.status_summary(monthly_rows(spark, data_dir), ["month"]))


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's pillar score per team from a line through its history."""
    return analytics.score_forecast(monthly_pillar_scores(spark, data_dir))


def top_failing_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pillar, the ten checks with the most failed quantity."""
    return analytics.top_failing_requirements(requirements(spark, data_dir))


def worst_teams_per_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pillar, the five teams with the lowest pillar score."""
    return analytics.worst_teams_per_pillar(pillars(spark, data_dir))


def requirement_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate of each check across all teams."""
    return analytics.requirement_pass_rates(summary(spark, data_dir))


def pillar_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and pillar: points lost to failures and to missing data."""
    ind = indicators(spark, data_dir).transform(durable)
    return analytics.pillar_headroom(scoring.pillar_scores(ind), ind, _weights(spark, data_dir))


def requirement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured check: the share of scored teams with data for it."""
    return analytics.requirement_coverage(summary(spark, data_dir).transform(durable), _weights(spark, data_dir))


def team_app_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications each identified team carries in its rows."""
    return analytics.team_app_inventory(_assessments(spark, data_dir))


def failures_by_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, failed and percentage quantities per scanner."""
    return analytics.failures_by_tool(filtered(spark, data_dir))


def dropped_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why filtered rows do or do not reach the summary."""
    return analytics.dropped_row_reasons(filtered(spark, data_dir))


def quantity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw quantity spelling, whether it parses and what it counts as."""
    return analytics.quantity_audit(_assessments(spark, data_dir))


def unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status spellings that never score, with their rows and quantity."""
    return analytics.unknown_statuses(_assessments(spark, data_dir))


def cross_directorate_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams whose scorable rows come from several directorates."""
    return analytics.cross_directorate_teams(filtered(spark, data_dir))


def squad_train_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified squads seen under more than one release train."""
    return analytics.squad_train_conflicts(_assessments(spark, data_dir))


# Estimates ----------------------------------------------------------------------------

def approx_distinct_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct applications per directorate."""
    return estimates.approx_distinct_apps(tables.tag_source(_assessments(spark, data_dir)))


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of requirement results per pillar."""
    return estimates.approx_result_quantiles(requirements(spark, data_dir))


def approx_top_failing_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty applications with the most failed quantity."""
    return estimates.top_failing_apps(filtered(spark, data_dir))


AUDIT_SEED = 20260101
AUDIT_FRACTION = 0.01


def audit_sample(spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED) -> DataFrame:
    """A reproducible one percent sample of check rows, with directorate."""
    rows = _assessments(spark, data_dir)
    sampled = estimates.sample_rows(rows, AUDIT_FRACTION, seed)
    return tables.tag_source(sampled).drop("source_file")


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows more than ten MADs from their check's median."""
    return estimates.quantity_outliers(filtered(spark, data_dir))


# Audits -------------------------------------------------------------------------------

def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, teams, unidentified share and collection range per landed file."""
    return audits.file_profile(_assessments(spark, data_dir), read_table(spark, data_dir, "workbooks"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose sheet rows arrived more than once."""
    return audits.redelivered_files(_assessments(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows collected more than thirty days before their file landed."""
    return audits.late_rows(_assessments(spark, data_dir), read_table(spark, data_dir, "workbooks"))


def repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directorate, rows without an owner and how many the lookup repairs."""
    return audits.repair_coverage(_assessments(spark, data_dir), _lookup(spark, data_dir))


def check_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows into accepted and quarantined ones; return the latter's reasons."""
    result = run_quarantine(
        spark,
        _assessments(spark, data_dir),
        read_table(spark, data_dir, "code_map"),
        read_table(spark, data_dir, "pillar_config"),
        fresh_dir(spark, "quarantine"),
    )
    return result.quarantined.select("source_path", "sheet_row", "directorate", "reasons").distinct()


def code_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with several lookup entries and the entry that wins."""
    return audits.code_map_conflicts(read_table(spark, data_dir, "code_map"))


def stale_code_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup entries whose target differs from the owner the data shows."""
    return audits.stale_code_map_entries(_assessments(spark, data_dir), _lookup(spark, data_dir))


def suggest_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed lookup entries for unresolved codes."""
    return audits.suggest_code_map(_assessments(spark, data_dir), _lookup(spark, data_dir))


def weight_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight levels whose sibling weights do not add up to 100."""
    return audits.weight_sum_audit(read_table(spark, data_dir, "pillar_config"))


def duplicate_config_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pairs configured more than once."""
    return audits.duplicate_config_pairs(_weights(spark, data_dir))


def unconfigured_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks without a weight, and whether a differently spelt one exists."""
    return audits.unconfigured_pairs(summary(spark, data_dir), _weights(spark, data_dir))


def missing_checks_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured checks each scored team has no data for."""
    return audits.missing_checks_per_team(summary(spark, data_dir), _weights(spark, data_dir))


def ownership_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and teams grouped into components linked by shared rows."""
    return graph.connected_codes(graph.ownership_edges(_assessments(spark, data_dir)))


def owner_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted owners for unidentified rows the lookup cannot resolve."""
    return classifier.owner_classifier(_assessments(spark, data_dir), _lookup(spark, data_dir))


# Score variants and requests ----------------------------------------------------------

def score_with_suggested_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores under the weight hierarchy suggested from the data itself."""
    _require_score_headers(spark, data_dir)
    inventory = weights.requirement_inventory(filtered(spark, data_dir))
    suggested = weights.suggest_weights(inventory).transform(durable)
    return scoring.score(filtered(spark, data_dir), suggested)


def score_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores counting each sheet row of each file once.

    Copies of a sheet row are identical, so the filters go first and only the
    rows they keep are compared.
    """
    needed = ["source_path", "sheet_row", "status", "quantity", *scoring.SUMMARY_KEYS]
    rows = filtered(spark, data_dir).select(*needed).distinct()
    return scoring.score(rows, _score_weights(spark, data_dir))


def scorecard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair owners, write the repaired files, then score them."""
    out = fresh_dir(spark, "scorecard")
    workbooks_table = read_table(spark, data_dir, "workbooks")
    tables.require_headers(workbooks_table, tables.SCORE_COLUMNS, "score")
    repaired = run_repair_job(
        spark, _assessments(spark, data_dir), workbooks_table, read_table(spark, data_dir, "code_map"), f"{out}/repair"
    )
    report = run_score_job(
        spark,
        repaired.rows.drop("repaired"),
        workbooks_table,
        read_table(spark, data_dir, "pillar_config"),
        f"{out}/score",
    )
    return report.pillars


def scheduled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every request's report tables; return all pillar rows by request id."""
    return requests.publish_reports(
        spark,
        _assessments(spark, data_dir),
        _score_weights(spark, data_dir),
        read_table(spark, data_dir, "run_requests"),
        fresh_dir(spark, "requests"),
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each report request is valid and selects any rows."""
    return requests.request_validation(_assessments(spark, data_dir), read_table(spark, data_dir, "run_requests"))


# Incremental and streaming ------------------------------------------------------------
# Each of these resumes where an earlier call with the same ``state_dir`` stopped;
# without one, it starts in a fresh folder.


def incremental_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest files in landing-time batches with a ledger of committed files."""
    return incremental.run_incremental_ingest(
        spark, _assessments(spark, data_dir), read_table(spark, data_dir, "workbooks"), state_dir or fresh_dir(spark, "ingest")
    )


def scorecard_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Pillar target merged batch by batch as files land."""
    return incremental.run_scorecard_upsert(
        spark,
        _assessments(spark, data_dir),
        read_table(spark, data_dir, "workbooks"),
        _weights(spark, data_dir).transform(durable),
        state_dir or fresh_dir(spark, "upsert"),
    )


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = _assessments(spark, data_dir).schema
    # As a pattern, the path may name a single file or a folder of part files.
    return stream_jobs.read_landing(spark, f"{data_dir.rstrip('/')}/assessments.parque[t]", schema)


def stream_status_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The summary maintained by a streaming query over the check rows."""
    return stream_jobs.stream_status_summary(_stream(spark, data_dir), state_dir or fresh_dir(spark, "stream-summary"))


def stream_repair(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows repaired as they stream in."""
    return stream_jobs.stream_repair(_stream(spark, data_dir), _lookup(spark, data_dir), state_dir or fresh_dir(spark, "stream-repair"))


def stream_pillar_scores(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The pillar scorecard kept current by a streaming query."""
    return stream_jobs.stream_pillar_scores(
        _stream(spark, data_dir), _weights(spark, data_dir), state_dir or fresh_dir(spark, "stream-pillars")
    )


def stream_unmapped_codes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Unresolved codes on unidentified rows, tracked as rows stream in."""
    return stream_jobs.stream_unmapped_codes(
        _stream(spark, data_dir), _lookup(spark, data_dir), state_dir or fresh_dir(spark, "stream-codes")
    )


def daily_check_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows and quantities per collection day and measure, streamed."""
    return stream_jobs.daily_check_counts(_stream(spark, data_dir), state_dir or fresh_dir(spark, "stream-daily"))


def stream_dedupe(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each sheet row of each file once, as rows stream in."""
    return stream_jobs.stream_dedupe(_stream(spark, data_dir), state_dir or fresh_dir(spark, "stream-dedupe"))
