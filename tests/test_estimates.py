"""Sketch-based and model-based reports checked against exact brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from pillarscore.functions import normalize_text
from pillarscore.operators import audits, classifier, estimates
from pillarscore.plans import reports
from pillarscore.sources.tables import read_table, tag_source


def test_distinct_apps_within_bound(spark, odd_dir):
    est = {r.directorate: (r.rows, r.apps_estimate) for r in reports.approx_distinct_apps(spark, odd_dir).collect()}
    tagged = tag_source(read_table(spark, odd_dir, "assessments")).withColumn("_c", normalize_text("app_code"))
    exact = tagged.groupBy("directorate").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.when(F.col("_c") != "", F.col("_c"))).alias("apps")
    )
    for r in exact.collect():
        rows, apps = est[r.directorate]
        assert rows == r.rows
        assert abs(apps - r.apps) <= max(0.05 * r.apps, 2)


def test_result_quantiles_rank_bounds(spark, odd_dir):
    reqs = reports.requirement_scores(spark, odd_dir).select("pillar", "result").toPandas()
    for r in reports.approx_result_quantiles(spark, odd_dir).collect():
        values = reqs.loc[reqs.pillar == r.pillar, "result"]
        n = len(values)
        assert r.rows == n
        assert (values == r.value).any()
        assert (values < r.value).sum() <= r.q * n + 0.01 * n
        assert (values <= r.value).sum() >= r.q * n - 0.01 * n


def test_top_failing_apps_bounds(spark, odd_dir):
    got = {r.app_code: r.failed_estimate for r in reports.approx_top_failing_apps(spark, odd_dir).collect()}
    rows = reports.filtered(spark, odd_dir).select("app_code", "status", "quantity").collect()
    exact = defaultdict(float)
    for r in rows:
        status = (r.status or "").strip().upper()
        code = " ".join((r.app_code or "").split()).upper()
        if status != "FAILED" or code == "":
            continue
        q = (r.quantity or "").strip()
        try:
            v = float(q) if q and q.lower() not in ("nan", "inf", "-inf", "+inf", "infinity") and "_" not in q else 0.0
        except ValueError:
            v = 0.0
        exact[code] += v
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    s20 = ranked[19] if len(ranked) >= 20 else ranked[-1]
    assert len(got) == min(20, len(exact))
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.01 * total
        assert exact[code] >= s20 - 0.02 * total
    for code, f in exact.items():
        if f > s20 + 0.02 * total:
            assert code in got


def test_audit_sample_is_reproducible_and_sized(spark, odd_dir):
    rows = read_table(spark, odd_dir, "assessments")
    a = estimates.sample_rows(rows, 0.01, 11)
    b = estimates.sample_rows(rows.repartition(7), 0.01, 11)
    key = ["source_path", "sheet_row"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    sample = reports.audit_sample(spark, odd_dir, seed=11)
    sizes = {r.directorate: r["count"] for r in sample.groupBy("directorate").count().collect()}
    for r in tag_source(rows).groupBy("directorate").count().collect():
        k = sizes.get(r.directorate, 0)
        assert abs(k - 0.01 * r["count"]) <= 4 * math.sqrt(0.01 * r["count"]) + 2


def test_quantity_outliers_match_brute_force(spark, small_dir):
    got = reports.quantity_outliers(spark, small_dir).toPandas()
    rows = reports.filtered(spark, small_dir).select(
        "source_path", "sheet_row", "indicator", "requirement", "status", "quantity"
    ).toPandas()
    import re

    pat = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    rows["st"] = rows.status.fillna("").str.strip(ws).str.upper()
    rows["q"] = rows.quantity.fillna("").str.strip(ws)
    rows = rows[rows.st.isin(["PASSED", "FAILED"]) & rows.q.str.match(pat) & rows.quantity.notna()].copy()
    rows["value"] = rows.q.astype(float)
    expected = []
    for _, g in rows.groupby(["indicator", "requirement", "st"]):
        med = g.value.median()
        mad = (g.value - med).abs().median()
        if mad > 0:
            expected += [(r.source_path, r.sheet_row) for r in g.itertuples() if abs(r.value - med) / mad > 10]
    assert sorted(zip(got.source_path, got.sheet_row)) == sorted(expected)


def test_ownership_clusters_match_union_find(spark, small_dir):
    got = {r.app_code: (r.cluster, r.cluster_apps, r.cluster_squads) for r in reports.ownership_clusters(spark, small_dir).collect()}
    from pillarscore.operators.graph import ownership_edges

    edges = [tuple(r) for r in ownership_edges(read_table(spark, small_dir, "assessments")).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, team in edges:
        parent[find(("c", code))] = find(("t", team))
    comps = defaultdict(lambda: [set(), set()])
    for code, team in edges:
        comps[find(("c", code))][0].add(code)
        comps[find(("c", code))][1].add(team)
    expected = {}
    for codes, teams in comps.values():
        for c in codes:
            expected[c] = (min(codes), len(codes), len(teams))
    assert got == expected


def test_owner_classifier_holdout_accuracy(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.01", "assessments")
    acc = classifier.holdout_accuracy(rows).first()
    assert acc.rows > 0
    assert acc.accuracy > 0.5


def test_owner_classifier_covers_unresolved_rows(spark, small_dir):
    out = reports.owner_classifier(spark, small_dir)
    assert out.where(F.col("predicted_squad").isNull()).count() == 0
    from pillarscore.operators.repair import prepare_code_map, unmapped_codes

    assessments = read_table(spark, small_dir, "assessments")
    lookup = prepare_code_map(read_table(spark, small_dir, "code_map"))
    unresolved_with_code = unmapped_codes(assessments, lookup, per_file=False).agg(F.sum("rows")).first()[0]
    null_code = assessments.where(
        (normalize_text("squad") == "SQUAD NAOIDENTIFICADA") & F.col("app_code").isNull()
    ).count()
    assert out.count() == unresolved_with_code + null_code


def test_score_forecast_matches_least_squares(spark, small_dir):
    import numpy as np

    monthly = reports.monthly_pillar_scores(spark, small_dir).toPandas()
    got = reports.score_forecast(spark, small_dir).toPandas()
    keys = ["release_train", "squad", "pillar", "pillar_weight"]
    merged = got.set_index(keys)
    for k, g in monthly.groupby(keys):
        x = np.array([m.year * 12 + m.month - 1 for m in g.month], dtype=float)
        y = g.pillar_score.to_numpy()
        nxt = x.max() + 1
        if len(g) == 1 or np.ptp(x) == 0:
            expected = y.mean()
        else:
            slope, icpt = np.polyfit(x, y, 1)
            expected = icpt + slope * nxt
        assert math.isclose(merged.loc[k, "forecast_score"], expected, rel_tol=1e-6, abs_tol=1e-6)
    assert len(got) == monthly.groupby(keys).ngroups
    assert isinstance(pd.Timestamp(got.forecast_month.iloc[0]), pd.Timestamp)


def test_redelivered_files_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(audits, "ADDRESSES_PER_TASK", 10)
    rows = spark.createDataFrame([("a", i % 40) for i in range(60)] + [("b", i) for i in range(30)], "source_path string, sheet_row long")
    got = audits.redelivered_files(rows)
    assert [tuple(r) for r in got.collect()] == [("a", 2, 60, 40, 20)]
    assert "sheet_row#" in (plan := got._jdf.queryExecution().optimizedPlan().toString()) and ", 10" in plan
