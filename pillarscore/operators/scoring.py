"""The weighted scorecard: filter, summarise, weigh and roll up.

Per team (release train, squad) and check (indicator, requirement) the
quantities of each measure are summed; a requirement's result is its summed
percentage when positive, else its pass rate; results are weighted up to
indicators and then to pillars. Weights are percentages and are applied as
``value * weight / 100`` at each level. Nothing is renormalised or clamped.

Every function takes ``extra_keys`` so the same roll-up can run per
directorate, per month or per report request without another code path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarscore.functions import (
    FAILED,
    PASSED,
    PERCENT,
    WHITESPACE_CHARS,
    canonical_status,
    normalize_text,
    to_number,
)
from pillarscore.session import sized_broadcast

DEFAULT_COMMUNITY = "CYBER SECURITY"
UNCONFIGURED_PILLAR = "Nao configurado"

TEAM_KEYS = ["release_train", "squad"]
SUMMARY_KEYS = ["release_train", "squad", "indicator", "requirement"]
MEASURE_COLUMNS = ["passed", "failed", "pct", "total"]
WEIGHT_COLUMNS = [
    "pillar",
    "pillar_weight",
    "indicator",
    "indicator_weight",
    "requirement",
    "requirement_weight",
]
REQUIREMENT_COLUMNS = SUMMARY_KEYS + MEASURE_COLUMNS + [
    "pillar",
    "pillar_weight",
    "indicator_weight",
    "requirement_weight",
    "result",
    "requirement_score",
]
INDICATOR_KEYS = ["release_train", "squad", "pillar", "pillar_weight", "indicator", "indicator_weight"]
INDICATOR_COLUMNS = INDICATOR_KEYS + ["observed_weight"] + MEASURE_COLUMNS + [
    "indicator_result",
    "indicator_score",
]
PILLAR_KEYS = ["release_train", "squad", "pillar", "pillar_weight"]
PILLAR_COLUMNS = PILLAR_KEYS + MEASURE_COLUMNS + ["pillar_result", "pillar_score"]


def matches_argument(value: Column, argument: str | None) -> Column | None:
    """Filter condition for one argument, or None when the filter is off.

    Only an argument of exactly ``''`` turns the filter off. Both sides are
    compared in matching form, so a blank argument keeps null or blank values.
    """
    if argument is None or argument == "":
        return None
    target = normalize_text(F.lit(argument))
    # A value spelt exactly like the normalised target needs no normalising.
    cond = F.when(value == target, F.lit(True)).otherwise(normalize_text(value) == target)
    if argument.strip(WHITESPACE_CHARS):
        # A non-blank target never matches null; this part reaches the scan.
        cond = value.isNotNull() & cond
    return cond


def filter_directorate(rows: DataFrame, directorate: str = "") -> DataFrame:
    """Rows of one file-derived directorate (``''`` keeps all rows)."""
    cond = matches_argument(F.col("directorate"), directorate)
    return rows if cond is None else rows.where(cond)


def filter_community(rows: DataFrame, community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """Rows of one community (``''`` keeps all rows); raw text is kept."""
    cond = matches_argument(F.col("community"), community)
    return rows if cond is None else rows.where(cond)


def filter_rows(
    rows: DataFrame, directorate: str = "", community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Rows of the chosen directorate and community, untouched.

    ``rows`` must already carry the file-derived ``directorate`` column.
    """
    return filter_community(filter_directorate(rows, directorate), community)


def _weighted(value: str, weight: str) -> Column:
    return F.col(value) * F.col(weight) / F.lit(100.0)


def scorable_rows(rows: DataFrame) -> DataFrame:
    """Rows that reach the summary: a recognised status and all four keys."""
    present = F.col(SUMMARY_KEYS[0]).isNotNull()
    for k in SUMMARY_KEYS[1:]:
        present = present & F.col(k).isNotNull()
    return rows.where(present & canonical_status("status").isNotNull())


def scorable_measures(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rows with a recognised status and all four keys, as (keys, measure, value)."""
    keys = [*extra_keys, *SUMMARY_KEYS]
    present = F.col(SUMMARY_KEYS[0]).isNotNull()
    for k in SUMMARY_KEYS[1:]:
        present = present & F.col(k).isNotNull()
    return (
        rows.where(present)
        .select(*keys, canonical_status("status").alias("_measure"), to_number("quantity").alias("_value"))
        .where(F.col("_measure").isNotNull())
    )


def sum_measures(measured: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum values per measure into passed, failed, pct and total.

    One aggregation with conditional sums, which keeps a single shuffle with
    map-side partial sums (a pivot would plan a second pass for the values).
    """
    def total_of(measure: str) -> Column:
        return F.sum(F.when(F.col("_measure") == measure, F.col("_value")).otherwise(F.lit(0.0)))

    return (
        measured.groupBy(*keys)
        .agg(
            total_of(PASSED).alias("passed"),
            total_of(FAILED).alias("failed"),
            total_of(PERCENT).alias("pct"),
        )
        .withColumn("total", F.col("passed") + F.col("failed"))
    )


def status_summary(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Summed measures per team and check (raw text keys, compared exactly)."""
    keys = [*extra_keys, *SUMMARY_KEYS]
    return sum_measures(scorable_measures(rows, extra_keys), keys).select(*keys, *MEASURE_COLUMNS)


def flatten_weights(pillar_config: DataFrame) -> DataFrame:
    """One row per configured requirement of the nested weight hierarchy.

    Childless pillars and indicators give no rows; null weights become 0;
    names are copied as stored.
    """
    indicators = pillar_config.select(
        "pillar",
        F.coalesce(F.col("pillar_weight").cast("double"), F.lit(0.0)).alias("pillar_weight"),
        F.inline("indicators"),
    )
    requirements = indicators.select(
        "pillar",
        "pillar_weight",
        "indicator",
        F.coalesce(F.col("indicator_weight").cast("double"), F.lit(0.0)).alias("indicator_weight"),
        F.inline("requirements"),
    )
    return requirements.select(
        "pillar",
        "pillar_weight",
        "indicator",
        "indicator_weight",
        "requirement",
        F.coalesce(F.col("requirement_weight").cast("double"), F.lit(0.0)).alias("requirement_weight"),
    )


def require_weights(weights: DataFrame) -> None:
    """Fail when the weight hierarchy holds no requirement at all."""
    if weights.limit(1).count() == 0:
        raise ValueError("the weight hierarchy has no requirement with a weight")


def requirement_result() -> Column:
    """Positive pct wins; else the pass rate when total > 0; else 0."""
    return (
        F.when(F.col("pct") > 0, F.col("pct"))
        .when(F.col("total") > 0, F.lit(100.0) * F.col("passed") / F.col("total"))
        .otherwise(F.lit(0.0))
    )


def attach_weights(summary: DataFrame, weights: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Left-join summary rows to the flat weights on exact (indicator, requirement).

    A null pillar becomes ``Nao configurado`` and null weights become 0. No
    null-safe equality is needed: summary keys are never null.
    """
    dim = weights.select(*WEIGHT_COLUMNS)
    if broadcast is None:
        dim = sized_broadcast(dim)
    elif broadcast:
        dim = F.broadcast(dim)
    joined = summary.join(dim, ["indicator", "requirement"], "left")
    return joined.withColumns(
        {
            "pillar": F.coalesce(F.col("pillar"), F.lit(UNCONFIGURED_PILLAR)),
            "pillar_weight": F.coalesce(F.col("pillar_weight"), F.lit(0.0)),
            "indicator_weight": F.coalesce(F.col("indicator_weight"), F.lit(0.0)),
            "requirement_weight": F.coalesce(F.col("requirement_weight"), F.lit(0.0)),
        }
    )


def requirement_scores(
    summary: DataFrame, weights: DataFrame, extra_keys: Sequence[str] = (), broadcast: bool | None = None
) -> DataFrame:
    """Attach weights on exact (indicator, requirement) and score each row.

    A pair configured k times gives k rows with the full measures each; an
    unmatched pair lands in ``Nao configurado`` with zero weights. The weights
    are broadcast when their size is proven small; pass ``broadcast=False``
    when the caller has already sized (and marked) them.
    """
    scored = attach_weights(summary, weights, broadcast).withColumn("result", requirement_result())
    scored = scored.withColumn("requirement_score", _weighted("result", "requirement_weight"))
    return scored.select(*extra_keys, *REQUIREMENT_COLUMNS)


def indicator_scores(requirements: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Roll requirement scores up per team, pillar and indicator (weights are keys)."""
    keys = [*extra_keys, *INDICATOR_KEYS]
    rolled = requirements.groupBy(*keys).agg(
        F.sum("requirement_weight").alias("observed_weight"),
        *[F.sum(c).alias(c) for c in MEASURE_COLUMNS],
        F.sum("requirement_score").alias("indicator_result"),
    )
    return rolled.withColumn("indicator_score", _weighted("indicator_result", "indicator_weight")).select(
        *extra_keys, *INDICATOR_COLUMNS
    )


def pillar_scores(indicators: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Roll indicator scores up per team and pillar (the weight is a key)."""
    keys = [*extra_keys, *PILLAR_KEYS]
    rolled = indicators.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in MEASURE_COLUMNS],
        F.sum("indicator_score").alias("pillar_result"),
    )
    return rolled.withColumn("pillar_score", _weighted("pillar_result", "pillar_weight")).select(
        *extra_keys, *PILLAR_COLUMNS
    )


def score(rows: DataFrame, weights: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pillar table straight from (already filtered) rows."""
    summary = status_summary(rows, extra_keys)
    requirements = requirement_scores(summary, weights, extra_keys)
    return pillar_scores(indicator_scores(requirements, extra_keys), extra_keys)


# Presentation order of the report tables. The last columns only settle ties.
REPORT_ORDER = {
    "requirements": [*SUMMARY_KEYS, "pillar", "pillar_weight", "indicator_weight", "requirement_weight"],
    "indicators": ["release_train", "squad", "pillar", "indicator", "pillar_weight", "indicator_weight"],
    "pillars": PILLAR_KEYS,
    "inventory": ["indicator", "requirement"],
}


def order_report(table: DataFrame, kind: str, extra_keys: Sequence[str] = ()) -> DataFrame:
    """A report table in presentation order, text in binary order.

    Rows are dealt by range, so a written table has its order over all files:
    each one continues where the one before it, by name, ends.
    """
    return table.orderBy(*extra_keys, *REPORT_ORDER[kind])
