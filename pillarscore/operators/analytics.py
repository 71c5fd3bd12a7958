"""Views over the scorecard: totals, rankings, time series and breakdowns.

All of them start from aggregated tables (summary, requirement, pillar rows)
or from one pass over the check rows with map-side partial aggregation.
Windows only ever run over aggregated rows of one team, pillar or train.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.functions import (
    FAILED,
    PASSED,
    PERCENT,
    canonical_status,
    clean_text,
    is_number,
    normalize_text,
    to_number,
)
from pillarscore.operators.ranking import top_per_group
from pillarscore.operators.repair import is_unidentified
from pillarscore.operators.scoring import (
    PILLAR_KEYS,
    TEAM_KEYS,
    UNCONFIGURED_PILLAR,
    scorable_rows,
)

# Scores are compared after rounding to this many places, so that summation
# order cannot split a tie.
SCORE_COMPARE_DIGITS = 9
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def team_total_score(pillars: DataFrame) -> DataFrame:
    return pillars.groupBy(*TEAM_KEYS).agg(
        F.sum("pillar_score").alias("total_score"),
        F.count(F.lit(1)).alias("pillars"),
        F.sum("total").alias("total"),
    )


def team_ranking(totals: DataFrame) -> DataFrame:
    """Rank within each release train: equal scores share a rank (1, 1, 3)."""
    by_train = Window.partitionBy("release_train")
    order = by_train.orderBy(F.desc(F.round("total_score", SCORE_COMPARE_DIGITS)))
    return totals.select(
        *TEAM_KEYS,
        "total_score",
        F.rank().over(order).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_train).alias("teams"),
    )


def pillar_score_change(monthly: DataFrame) -> DataFrame:
    """Each monthly pillar row with the previous scored month of its series."""
    series = Window.partitionBy(*PILLAR_KEYS).orderBy("month")
    out = monthly.select(
        "month",
        *PILLAR_KEYS,
        "pillar_score",
        F.lag("month").over(series).alias("previous_month"),
        F.lag("pillar_score").over(series).alias("previous_score"),
    )
    return out.withColumn("change", F.col("pillar_score") - F.col("previous_score"))


def top_failing_requirements(requirements: DataFrame, k: int = 10) -> DataFrame:
    per_check = requirements.groupBy("pillar", "indicator", "requirement").agg(
        F.sum("failed").alias("failed"),
        F.count_distinct(*TEAM_KEYS).alias("teams"),
    )
    top = top_per_group(per_check, ["pillar"], [F.desc("failed"), F.asc("indicator"), F.asc("requirement")], k)
    return top.select("pillar", "rank", "indicator", "requirement", "failed", "teams")


def worst_teams_per_pillar(pillars: DataFrame, k: int = 5) -> DataFrame:
    configured = pillars.where(F.col("pillar") != UNCONFIGURED_PILLAR)
    order = [F.asc(F.round("pillar_score", SCORE_COMPARE_DIGITS)), F.asc("release_train"), F.asc("squad")]
    top = top_per_group(configured, ["pillar", "pillar_weight"], order, k)
    return top.select("pillar", "pillar_weight", "rank", *TEAM_KEYS, "pillar_score")


def requirement_pass_rates(summary: DataFrame) -> DataFrame:
    """Per check across teams; summary rows are unique per team and check."""
    agg = summary.groupBy("indicator", "requirement").agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum("passed").alias("passed"),
        F.sum("failed").alias("failed"),
        F.sum("pct").alias("pct"),
        F.count_if(F.col("pct") > 0).alias("teams_with_pct"),
    )
    denom = F.col("passed") + F.col("failed")
    return agg.select(
        "indicator",
        "requirement",
        "teams",
        "passed",
        "failed",
        "pct",
        F.when(denom != 0, F.col("passed") / denom).alias("pass_rate"),
        "teams_with_pct",
    )


def identified(rows: DataFrame) -> DataFrame:
    """Rows whose team and release train are both known (matching form).

    A value normalises to '' exactly when it is blank, which trimming tells
    without the whitespace regex.
    """
    known = (clean_text("squad") != "") & ~is_unidentified("squad") & (clean_text("release_train") != "")
    return rows.where(known)


def team_app_inventory(rows: DataFrame) -> DataFrame:
    keyed = identified(rows).select(
        normalize_text("release_train").alias("release_train"),
        normalize_text("squad").alias("squad"),
        normalize_text("app_code").alias("_code"),
    )
    return keyed.groupBy(*TEAM_KEYS).agg(
        F.sort_array(F.collect_set(F.when(F.col("_code") != "", F.col("_code")))).alias("apps"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_code") == "").alias("rows_without_code"),
    )


def measured(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with a recognised status as (columns, _measure, _value)."""
    return rows.select(
        *columns, canonical_status("status").alias("_measure"), to_number("quantity").alias("_value")
    ).where(F.col("_measure").isNotNull())


def _measure_sum(measure: str) -> Column:
    return F.sum(F.when(F.col("_measure") == measure, F.col("_value")).otherwise(F.lit(0.0)))


def failures_by_tool(filtered: DataFrame) -> DataFrame:
    return measured(filtered, "tool", "source_path").groupBy("tool").agg(
        F.count(F.lit(1)).alias("rows"),
        _measure_sum(PASSED).alias("passed"),
        _measure_sum(FAILED).alias("failed"),
        _measure_sum(PERCENT).alias("pct"),
        F.count_distinct("source_path").alias("files"),
    )


def dropped_row_reasons(filtered: DataFrame) -> DataFrame:
    reason = (
        F.when(canonical_status("status").isNull(), "unknown_status")
        .when(F.col("release_train").isNull(), "null_release_train")
        .when(F.col("squad").isNull(), "null_squad")
        .when(F.col("indicator").isNull(), "null_indicator")
        .when(F.col("requirement").isNull(), "null_requirement")
        .otherwise("kept")
    )
    return filtered.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(to_number("quantity")).alias("quantity_sum")
    )


def quantity_audit(rows: DataFrame) -> DataFrame:
    """Every raw quantity spelling on recognised-status rows, parsed once."""
    counted = (
        rows.where(canonical_status("status").isNotNull())
        .groupBy("quantity")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        "quantity", is_number("quantity").alias("valid"), to_number("quantity").alias("value"), "rows"
    )


def unknown_statuses(rows: DataFrame) -> DataFrame:
    unknown = rows.where(canonical_status("status").isNull())
    return unknown.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(to_number("quantity")).alias("quantity_sum")
    )


def cross_directorate_teams(filtered: DataFrame) -> DataFrame:
    per_team = scorable_rows(filtered).groupBy(*TEAM_KEYS).agg(
        F.sort_array(F.collect_set("directorate")).alias("directorates"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_team.where(F.size("directorates") > 1)


def squad_train_conflicts(rows: DataFrame) -> DataFrame:
    pairs = (
        identified(rows)
        .select(normalize_text("squad").alias("squad"), normalize_text("release_train").alias("_train"))
        .groupBy("squad", "_train")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_squad = pairs.groupBy("squad").agg(
        F.sort_array(F.collect_list("_train")).alias("release_trains"),
        F.sum("_n").alias("rows"),
        F.min_by("_train", F.struct(-F.col("_n"), F.col("_train"))).alias("main_release_train"),
    )
    return per_squad.where(F.size("release_trains") > 1)


def score_forecast(monthly: DataFrame) -> DataFrame:
    """Next-month pillar score per series from a least-squares line.

    x is the month number and y the pillar score; the five sums of the fit
    are plain aggregates, so each series costs one grouped pass. A series
    with one month, or with all months equal, forecasts its mean.
    """
    x = (F.year("month") * 12 + F.month("month") - 1).cast("double")
    fit = monthly.select(*PILLAR_KEYS, x.alias("x"), F.col("pillar_score").alias("y")).groupBy(*PILLAR_KEYS).agg(
        F.count(F.lit(1)).alias("history_months"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_x"),
        F.max_by("y", "x").alias("last_score"),
    )
    n = F.col("history_months").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / n
    next_x = F.col("last_x") + 1
    next_month = F.make_date(
        F.floor(next_x / 12).cast("int"), (next_x % 12 + 1).cast("int"), F.lit(1)
    )
    return fit.select(
        *PILLAR_KEYS,
        next_month.alias("forecast_month"),
        (intercept + F.col("slope") * next_x).alias("forecast_score"),
        "slope",
        "last_score",
        "history_months",
    )


def pillar_headroom(pillars: DataFrame, indicators: DataFrame, weights: DataFrame) -> DataFrame:
    """Where each team's configured pillar points go.

    ``reachable_score`` is what the pillar would score if every requirement
    with data had a result of 100; ``configured_max_score`` is what it would
    score with data for every configured requirement. The gap to the actual
    score splits into points lost to failures (``reachable - score``; negative
    when summed percentages exceed 100) and points lost to missing data
    (``configured_max - reachable``). Unconfigured checks carry no weight and
    are left out.
    """
    reach = (
        indicators.where(F.col("pillar") != UNCONFIGURED_PILLAR)
        .groupBy(*PILLAR_KEYS)
        .agg(F.sum(F.col("observed_weight") * F.col("indicator_weight") / 100.0).alias("_reach"))
    )
    configured = weights.groupBy("pillar", "pillar_weight").agg(
        F.sum(F.col("requirement_weight") * F.col("indicator_weight") / 100.0).alias("_max")
    )
    scored = pillars.where(F.col("pillar") != UNCONFIGURED_PILLAR).join(reach, PILLAR_KEYS).join(
        configured, ["pillar", "pillar_weight"], "left"
    )
    reachable = F.col("_reach") * F.col("pillar_weight") / 100.0
    configured_max = F.coalesce(F.col("_max"), F.lit(0.0)) * F.col("pillar_weight") / 100.0
    return scored.select(
        *PILLAR_KEYS,
        "pillar_score",
        reachable.alias("reachable_score"),
        configured_max.alias("configured_max_score"),
        (reachable - F.col("pillar_score")).alias("lost_to_failures"),
        (configured_max - reachable).alias("lost_to_missing_data"),
    )


def requirement_coverage(summary: DataFrame, weights: DataFrame) -> DataFrame:
    """Per configured check: how many scored teams have data for it.

    Teams with data come from one grouped count of the summary (unique per
    team and check); the number of scored teams is a single value.
    """
    teams = summary.select(*TEAM_KEYS).distinct().count()
    with_data = summary.groupBy("indicator", "requirement").agg(F.count(F.lit(1)).alias("teams_with_data"))
    checks = weights.distinct().join(with_data, ["indicator", "requirement"], "left")
    return checks.select(
        "pillar",
        "pillar_weight",
        "indicator",
        "indicator_weight",
        "requirement",
        "requirement_weight",
        F.coalesce("teams_with_data", F.lit(0)).alias("teams_with_data"),
        F.lit(teams).cast("long").alias("teams"),
        (F.coalesce("teams_with_data", F.lit(0)) / F.lit(teams) if teams else F.lit(None).cast("double")).alias(
            "coverage"
        ),
    )
