"""The scorecard over time: restated months, causes of changes, failing streaks.

All of these work on sums per month, team and check. The check rows are read
and summed once, however many states or months are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.operators.analytics import SCORE_COMPARE_DIGITS, utc_date
from pillarscore.operators.scoring import (
    PILLAR_KEYS,
    SUMMARY_KEYS,
    indicator_scores,
    pillar_scores,
    requirement_result,
    requirement_scores,
    status_summary,
)
from pillarscore.session import durable, sized_broadcast

# Differences below this come from the order in which doubles are summed.
LEAST_CHANGE = 1e-9


def with_closing_flag(monthly_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows with ``on_time``: their file had landed when their month ended.

    A path listed several times landed when it was first listed; rows of
    unlisted paths are never on time.
    """
    landed = workbooks.groupBy("source_path").agg(F.min("loaded_at").alias("_landed"))
    rows = monthly_rows.join(sized_broadcast(landed), "source_path", "left")
    on_time = F.coalesce(utc_date("_landed") < F.add_months("month", 1), F.lit(False))
    return rows.withColumn("on_time", on_time).drop("_landed")


def score_restatements(monthly_rows: DataFrame, workbooks: DataFrame, weights: DataFrame) -> DataFrame:
    """Each monthly pillar score beside the one its month closed with.

    The closing score counts only rows whose file had landed by the month's
    end. Rows are summed once, split by whether they were on time; the final
    state adds both parts, the closing state takes the first.
    """
    parts = status_summary(with_closing_flag(monthly_rows, workbooks), ["month", "on_time"])
    states = F.when(F.col("on_time"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    keys = ["month", "closing"]
    summary = (
        parts.withColumn("closing", F.explode(states))
        .groupBy(*keys, *SUMMARY_KEYS)
        .agg(*[F.sum(c).alias(c) for c in ("passed", "failed", "pct", "total")])
    )
    pillars = pillar_scores(indicator_scores(requirement_scores(summary, weights, keys), keys), keys)
    score = F.col("pillar_score")
    both = pillars.groupBy("month", *PILLAR_KEYS).agg(
        F.max(F.when(F.col("closing"), score)).alias("closing_score"),
        F.max(F.when(~F.col("closing"), score)).alias("pillar_score"),
    )
    moved = F.col("pillar_score") - F.col("closing_score")
    return both.withColumn("restatement", F.when(F.abs(moved) < LEAST_CHANGE, F.lit(0.0)).otherwise(moved))


def check_points(requirements: DataFrame) -> DataFrame:
    """Points that each check adds to its pillar's score in each month."""
    hundred = F.lit(100.0)
    points = F.col("requirement_score") * F.col("indicator_weight") / hundred * F.col("pillar_weight") / hundred
    return requirements.groupBy("month", *PILLAR_KEYS, "indicator", "requirement").agg(
        F.sum(points).alias("points"), F.max("result").alias("result")
    )


def score_change_drivers(requirements: DataFrame) -> DataFrame:
    """The checks behind each change of a pillar score from one month to the next.

    ``requirements`` are scored per month. Every check's points count twice:
    for its own month, and as the previous points of the next month in which
    its pillar has a score. Adding up both finds checks that are in either
    month alone, without matching the months row by row.
    """
    points = check_points(requirements).transform(durable)
    series = Window.partitionBy(*PILLAR_KEYS).orderBy("month")
    months = points.select("month", *PILLAR_KEYS).distinct()
    months = months.select("*", F.lag("month").over(series).alias("before"), F.lead("month").over(series).alias("after"))
    placed = points.join(months, ["month", *PILLAR_KEYS])
    checks = [*PILLAR_KEYS, "indicator", "requirement"]

    def as_part(month: str, previous: str, own: bool) -> DataFrame:
        def value(name: str, here: bool) -> Column:
            return F.col(name) if here else F.lit(None).cast("double")

        return placed.where(F.col("before" if own else "after").isNotNull()).select(
            F.col(month).alias("month"), *checks, F.col(previous).alias("previous_month"),
            value("result", not own).alias("previous_result"), value("result", own).alias("result"),
            value("points", not own).alias("previous_points"), value("points", own).alias("points"),
        )

    parts = as_part("month", "before", True).union(as_part("after", "month", False))
    both = parts.groupBy("month", *checks, "previous_month").agg(
        F.max("previous_result").alias("previous_result"),
        F.max("result").alias("result"),
        F.coalesce(F.sum("previous_points"), F.lit(0.0)).alias("previous_points"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
    )
    both = both.withColumn("change", F.col("points") - F.col("previous_points"))
    return both.where(F.abs("change") >= LEAST_CHANGE)


def failing_streaks(monthly_summary: DataFrame) -> DataFrame:
    """Checks that fall short of 100 now, and since when without a break.

    Months without data for a check neither break its streak nor count.
    """
    result = requirement_result()
    months = monthly_summary.select("month", *SUMMARY_KEYS, result.alias("result"))
    short = F.round("result", SCORE_COMPARE_DIGITS) < 100
    last_good = F.max(F.when(~short, F.col("month"))).over(Window.partitionBy(*SUMMARY_KEYS))
    streak = months.withColumn("_good", last_good).where(F.col("_good").isNull() | (F.col("month") > F.col("_good")))
    return streak.groupBy(*SUMMARY_KEYS).agg(
        F.min("month").alias("since"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.max_by("result", "month").alias("result"),
    )
