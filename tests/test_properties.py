"""Laws that hold for any input: order and partitioning independence,
row-count preservation, weight splits and conservation of measures."""

from __future__ import annotations

import compare
import golden
from pyspark.sql import functions as F

from pillarscore.operators.repair import prepare_code_map, repair_owners
from pillarscore.operators.scoring import (
    filter_rows,
    flatten_weights,
    indicator_scores,
    pillar_scores,
    requirement_scores,
    status_summary,
)
from pillarscore.operators.weights import split_weights
from pillarscore.sources.tables import read_table, tag_source


def test_summary_ignores_order_and_partitioning(spark, odd_dir):
    rows = tag_source(read_table(spark, odd_dir, "assessments"))
    a = status_summary(filter_rows(rows)).collect()
    b = status_summary(filter_rows(rows.repartition(13).orderBy(F.rand(3)))).collect()
    assert compare.diff_rows(a, b) is None


def test_repair_keeps_row_count(spark, odd_dir):
    rows = read_table(spark, odd_dir, "assessments")
    lookup = prepare_code_map(read_table(spark, odd_dir, "code_map"))
    out = repair_owners(rows, lookup)
    assert out.count() == rows.count()
    changed = out.where(~F.col("repaired"))
    assert changed.count() == rows.count() - out.where("repaired").count()


def test_pillar_split_sums_to_100(spark):
    counts = spark.range(1, 301).select(F.col("id").cast("int").alias("pillar_count"))
    split = split_weights(counts).groupBy("pillar_count").agg(F.sum("pillar_weight").alias("s"), F.count("*").alias("n"))
    for r in split.collect():
        assert abs(r.s - 100.0) < 1e-9 and r.n == r.pillar_count
    bad = split_weights(spark.createDataFrame([(0,), (-2,)], "pillar_count int")).collect()
    assert all(not r.valid and r.pillar_index is None for r in bad)


def test_measures_are_conserved_without_duplicate_weights(spark):
    rows = filter_rows(tag_source(golden.assessments(spark)))
    summary = status_summary(rows)
    weights = flatten_weights(golden.pillar_config(spark))
    pillars = pillar_scores(indicator_scores(requirement_scores(summary, weights)))
    s = summary.agg(F.sum("passed"), F.sum("failed")).first()
    p = pillars.agg(F.sum("passed"), F.sum("failed")).first()
    assert tuple(s) == tuple(p)


def test_single_pass_repair_audit_equals_separate_audits(spark, odd_dir):
    from pillarscore.operators import repair

    rows = read_table(spark, odd_dir, "assessments")
    lookup = prepare_code_map(read_table(spark, odd_dir, "code_map"))
    audit = repair.repair_audit(repair.repair_owners(rows, lookup))
    assert compare.diff_rows(repair.counts_from_audit(audit).collect(), repair.repair_counts(rows, lookup).collect()) is None
    assert compare.diff_rows(repair.unmapped_from_audit(audit).collect(), repair.unmapped_codes(rows, lookup).collect()) is None
