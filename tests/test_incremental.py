"""Incremental ingest, the merged scorecard and the streaming queries survive
stops: a resumed run neither loses nor doubles anything."""

from __future__ import annotations

import datetime as dt

import compare
import golden
import pytest
from pyspark.sql import functions as F

from pillarscore.operators.repair import prepare_code_map
from pillarscore.operators.scoring import flatten_weights, score
from pillarscore.plans import incremental
from pillarscore.plans import reports
from pillarscore.plans.reference_sql import ORACLE_SQL
from pillarscore.sources.tables import ingest, read_table, tag_source
from pillarscore.streaming import jobs


def rows_of(df):
    return df.collect()


def landed_first(workbooks):
    """The files of the first two landing windows."""
    window = incremental.landing_window(incremental.DEFAULT_BATCH_DAYS)
    first = [r[0] for r in workbooks.select(window.alias("w")).distinct().orderBy("w").limit(2).collect()]
    return workbooks.where(window.isin(first))


def test_ingest_resumes_after_stop_and_crash(spark, odd_dir, scratch):
    a = read_table(spark, odd_dir, "assessments")
    w = read_table(spark, odd_dir, "workbooks")
    first = incremental.run_incremental_ingest(spark, a, landed_first(w), scratch)
    committed = incremental.Ledger(spark, scratch).entries().collect()
    assert len(committed) == 2
    assert first.count() > 0
    # A crashed attempt of the next batch leaves rows behind but no ledger entry.
    first.limit(5).write.parquet(f"{scratch}/rows/crashed")
    full = incremental.run_incremental_ingest(spark, a, w, scratch)
    expected = ingest(a, w).join(w.select("source_path", "file_id", "loaded_at"), "source_path")
    assert compare.diff_rows(rows_of(full.select(*expected.columns)), rows_of(expected)) is None
    again = incremental.run_incremental_ingest(spark, a, w, scratch)
    assert again.count() == full.count()


def test_scorecard_merge_tracks_files_so_far(spark, small_dir, scratch):
    a = read_table(spark, small_dir, "assessments")
    w = read_table(spark, small_dir, "workbooks")
    weights = flatten_weights(read_table(spark, small_dir, "pillar_config")).checkpoint()
    partial = incremental.run_scorecard_upsert(spark, a, landed_first(w), weights, scratch)
    done = [r.file_id for r in incremental.Ledger(spark, scratch).processed_files().collect()]
    so_far = tag_source(a.join(w.where(F.col("file_id").isin(done)).select("source_path"), "source_path", "left_semi"))
    from pillarscore.operators.scoring import filter_rows

    expected = score(filter_rows(so_far), weights)
    assert compare.diff_rows(rows_of(partial), rows_of(expected)) is None
    final = incremental.run_scorecard_upsert(spark, a, w, weights, scratch)
    con = compare.duck(small_dir)
    assert compare.diff(final, con, ORACLE_SQL["score_job"]) is None
    replay = incremental.run_scorecard_upsert(spark, a, w, weights, scratch)
    assert compare.diff_rows(rows_of(replay), rows_of(final)) is None


@pytest.fixture()
def landing(spark, small_dir, scratch):
    """The sample rows split over three landing files, the last one held back."""
    a = read_table(spark, small_dir, "assessments")
    parts = a.withColumn("_p", F.abs(F.xxhash64("source_path", "sheet_row")) % 3)
    folder = f"{scratch}/landing"
    for p in range(3):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/part{p}")
    return folder, a.schema


def _land(spark, folder, parts):
    """Copy landing parts into the folder the streams watch."""
    for p in parts:
        spark.read.parquet(f"{folder}/part{p}").write.mode("append").parquet(f"{folder}/all")


def test_stream_summary_and_dedupe_resume(spark, small_dir, landing, scratch):
    folder, schema = landing
    con = compare.duck(small_dir)
    for parts in ([0, 1], [2]):
        _land(spark, folder, parts)
        rows = jobs.read_landing(spark, f"{folder}/all", schema)
        summary = jobs.stream_status_summary(rows, f"{scratch}/summary")
        dedupe = jobs.stream_dedupe(rows, f"{scratch}/dedupe")
        daily = jobs.daily_check_counts(rows, f"{scratch}/daily")
    assert compare.diff(summary, con, ORACLE_SQL["status_summary"]) is None
    assert compare.diff(dedupe, con, ORACLE_SQL["stream_dedupe"]) is None
    assert compare.diff(daily, con, ORACLE_SQL["daily_check_counts"]) is None


def test_stream_repair_and_pillars_resume(spark, small_dir, landing, scratch):
    folder, schema = landing
    con = compare.duck(small_dir)
    lookup = prepare_code_map(read_table(spark, small_dir, "code_map"))
    weights = flatten_weights(read_table(spark, small_dir, "pillar_config"))
    _land(spark, folder, [0, 1])
    rows = jobs.read_landing(spark, f"{folder}/all", schema)
    jobs.stream_repair(rows, lookup, f"{scratch}/repair")
    jobs.stream_pillar_scores(rows, weights, f"{scratch}/pillars")
    jobs.stream_unmapped_codes(rows, lookup, f"{scratch}/codes")
    _land(spark, folder, [2])
    rows = jobs.read_landing(spark, f"{folder}/all", schema)
    repaired = jobs.stream_repair(rows, lookup, f"{scratch}/repair")
    pillars = jobs.stream_pillar_scores(rows, weights, f"{scratch}/pillars")
    codes = jobs.stream_unmapped_codes(rows, lookup, f"{scratch}/codes")
    assert compare.diff(repaired, con, ORACLE_SQL["repair_job"]) is None
    assert compare.diff(pillars, con, ORACLE_SQL["score_job"]) is None
    assert compare.diff(codes, con, ORACLE_SQL["stream_unmapped_codes"]) is None


def test_report_entry_points_for_streams(spark, small_dir):
    con = compare.duck(small_dir)
    assert compare.diff(reports.stream_status_summary(spark, small_dir), con, ORACLE_SQL["status_summary"]) is None


def test_registered_ingest_resumes_in_its_state_folder(spark, odd_dir, scratch):
    first = reports.incremental_ingest(spark, odd_dir, state_dir=scratch).count()
    batches = incremental.Ledger(spark, scratch).entries().count()
    assert reports.incremental_ingest(spark, odd_dir, state_dir=scratch).count() == first
    assert incremental.Ledger(spark, scratch).entries().count() == batches


def test_ingest_commits_batches_before_a_bad_header(spark, scratch):
    import golden

    from pillarscore.sources.tables import HeaderError

    header_b = [c for c in golden.HEADER if c != "status"]
    wb = golden.workbooks(spark).withColumn(
        "header", F.when(F.col("file_id") == 2, F.array(*[F.lit(c) for c in header_b])).otherwise(F.col("header"))
    )
    with pytest.raises(HeaderError):
        incremental.run_incremental_ingest(spark, golden.assessments(spark), wb, scratch)
    assert [r.file_id for r in incremental.Ledger(spark, scratch).processed_files().collect()] == [1]
    rows = incremental.committed_rows(spark, incremental.Ledger(spark, scratch), f"{scratch}/rows", golden.assessments(spark))
    assert rows.count() == 12


def merge_input(spark, files: dict[int, list[str]]):
    """Made-up rows: one file per landing day, with one check row per team."""
    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    workbooks = [(i, f"/landing/{i}.xlsx", day + dt.timedelta(days=60 * i), golden.HEADER) for i in files]
    rows = [
        (f"/landing/{i}.xlsx", "CYBER SECURITY", "T", team, "I1", "R1", "Percentual obtido", "50")
        for i, teams in files.items() for team in teams
    ]
    schema = "source_path string, community string, release_train string, squad string, indicator string, requirement string, status string, quantity string"
    return (
        spark.createDataFrame(rows, schema),
        spark.createDataFrame(workbooks, "file_id long, source_path string, loaded_at timestamp, header array<string>"),
    )


def test_merge_writes_only_the_buckets_of_its_teams(spark, scratch):
    weights = flatten_weights(golden.pillar_config(spark))
    rows, workbooks = merge_input(spark, {0: [f"S{i}" for i in range(200)], 1: ["S7"], 2: []})
    target = incremental.run_scorecard_upsert(spark, rows, workbooks, weights, scratch)
    got = {r.squad: r.pct for r in target.collect()}
    assert len(got) == 200 and got["S7"] == 100 and got["S8"] == 50
    written = [len(r.buckets or []) for r in incremental.Ledger(spark, scratch).entries().orderBy("seq").collect()]
    assert written == [incremental.TEAM_BUCKETS, 1, 0]


def test_a_path_listed_again_counts_once(spark, scratch):
    weights = flatten_weights(golden.pillar_config(spark))
    rows, workbooks = merge_input(spark, {0: ["S1"], 1: ["S1"]})
    again = workbooks.where("file_id = 0").selectExpr("9L file_id", "source_path", "loaded_at + interval 200 days loaded_at", "header")
    incremental.run_scorecard_upsert(spark, rows, workbooks, weights, scratch)
    target = incremental.run_scorecard_upsert(spark, rows, workbooks.union(again), weights, scratch)
    assert [r.pct for r in target.collect()] == [100.0]
