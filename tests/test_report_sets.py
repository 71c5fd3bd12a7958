"""Published tables: one set per run, in report order, with a file's own columns."""

from __future__ import annotations

from urllib.parse import unquote

import golden
import pytest
from pyspark.sql import functions as F

from pillarscore.operators.scoring import flatten_weights
from pillarscore.plans import repair
from pillarscore.plans.repair import run_repair_job
from pillarscore.plans.requests import publish_reports
from pillarscore.sources.tables import ASSESSMENT_COLUMNS, read_table, tag_source


def test_repaired_files_have_their_own_columns(spark, scratch):
    headers = {golden.FILE_A: [c for c in golden.HEADER if c != "tool"], golden.FILE_B: ["Total", *golden.HEADER, None]}
    workbooks = golden.workbooks(spark)
    for path, header in headers.items():
        value = F.array(*[F.lit(c) for c in header])
        workbooks = workbooks.withColumn("header", F.when(F.col("source_path") == path, value).otherwise(F.col("header")))
    rows = golden.assessments(spark)
    rows = rows.withColumn("tool", F.when(F.col("source_path") != golden.FILE_A, F.lit("scanner")))
    unlisted = rows.limit(1).withColumn("source_path", F.lit("/landing/unlisted.xlsx"))
    out = run_repair_job(spark, rows.union(unlisted), workbooks, golden.code_map(spark), scratch).rows
    assert out.count() == 14 and out.where("tool = 'scanner'").count() == 1
    found = {}
    for file in out.inputFiles():
        table = spark.read.parquet(unquote(file))
        found[table.first().source_path] = table.columns
    full = [*ASSESSMENT_COLUMNS, "repaired"]
    assert found.pop(golden.FILE_A) == [c for c in full if c != "tool"]
    assert list(found.values()) == [full, full]


def test_repair_keeps_no_second_copy_of_the_rows(spark, scratch, monkeypatch):
    rows, kept = golden.assessments(spark), []
    monkeypatch.setattr(type(rows), "persist", lambda df, *level: kept.append(df) or df)
    out = run_repair_job(spark, rows, golden.workbooks(spark), golden.code_map(spark), scratch).rows
    assert out.count() == rows.count() and not kept


def test_audits_need_no_written_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(repair, "write_with_own_columns", lambda rows, *rest: rows.limit(0).withColumn("repaired", F.lit(False)))
    rows = golden.assessments(spark)
    report = run_repair_job(spark, rows, golden.workbooks(spark), golden.code_map(spark), scratch)
    assert report.counts.agg(F.sum("rows")).first()[0] == rows.count()
