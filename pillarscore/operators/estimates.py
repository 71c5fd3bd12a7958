"""Sketches, quantiles, sampling and robust outlier detection.

Distinct counts use HyperLogLog++ and quantiles use Spark's percentile sketch,
both merged map-side. The top failing applications are summed exactly: the
per-code sums are one partial aggregation, which is cheaper and tighter than
a frequency sketch at any scale. The audit sample decides each row from a
hash of the seed and the row, so it is reproducible whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.functions import FAILED, PASSED, canonical_status, is_number, normalize_text, to_number
from pillarscore.session import durable, sized_broadcast

QUANTILES = (0.1, 0.5, 0.9)
HLL_RELATIVE_ERROR = 0.01
QUANTILE_ACCURACY = 10_000
_HASH_SPACE = float(1 << 53)


def approx_distinct_apps(tagged: DataFrame) -> DataFrame:
    code = normalize_text("app_code")
    return tagged.groupBy("directorate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(code != "", code), HLL_RELATIVE_ERROR).alias("apps_estimate"),
    )


def approx_result_quantiles(requirements: DataFrame) -> DataFrame:
    sketch = requirements.groupBy("pillar").agg(
        F.percentile_approx("result", list(QUANTILES), QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("rows"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    zipped = sketch.select("pillar", "rows", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z"))
    return zipped.select("pillar", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "rows")


def top_failing_apps(filtered: DataFrame, k: int = 20) -> DataFrame:
    failing = filtered.select(
        normalize_text("app_code").alias("app_code"), canonical_status("status").alias("_m"), to_number("quantity").alias("_v")
    ).where((F.col("_m") == FAILED) & (F.col("app_code") != ""))
    per_code = failing.groupBy("app_code").agg(F.sum("_v").alias("failed_estimate"))
    return per_code.orderBy(F.desc("failed_estimate"), F.asc("app_code")).limit(k)


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample decided by a 64-bit hash of the seed and the row."""
    u = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(_HASH_SPACE)
    return rows.where(u < F.lit(fraction))


def _median_of_counts(counts: DataFrame, group: list[str], value: str, count: str, name: str) -> DataFrame:
    """Exact median per group from (value, count) rows.

    Each group holds one row per *distinct* value, so the window never sees
    raw rows. For an even total the two middle values are averaged.
    """
    w = Window.partitionBy(*group).orderBy(value)
    cum = counts.withColumns(
        {
            "_hi": F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum(count).over(Window.partitionBy(*group)),
        }
    ).withColumn("_lo", F.col("_hi") - F.col(count))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    picked = cum.select(
        *group,
        F.when((F.col("_lo") < lo_rank) & (lo_rank <= F.col("_hi")), F.col(value)).alias("_a"),
        F.when((F.col("_lo") < hi_rank) & (hi_rank <= F.col("_hi")), F.col(value)).alias("_b"),
    )
    return picked.groupBy(*group).agg(((F.max("_a") + F.max("_b")) / 2).alias(name))


def _join_nullable(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which null keys match each other."""
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = left.alias("l").join(right.alias("r"), same)
    return joined.select("l.*", *(f"r.{c}" for c in right.columns if c not in keys))


def quantity_outliers(filtered: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Count rows far from their check's median, measured in MADs."""
    group = ["indicator", "requirement", "status"]
    rows = filtered.select(
        "source_path",
        "sheet_row",
        "indicator",
        "requirement",
        canonical_status("status").alias("status"),
        to_number("quantity").alias("value"),
        is_number("quantity").alias("_ok"),
    ).where(F.col("status").isin(PASSED, FAILED) & F.col("_ok")).drop("_ok")
    values = rows.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_c")).transform(durable)
    medians = _median_of_counts(values, group, "value", "_c", "median")
    devs = (
        _join_nullable(values, medians, group)
        .withColumn("_d", F.abs(F.col("value") - F.col("median")))
        .groupBy(*group, "_d")
        .agg(F.sum("_c").alias("_c"))
    )
    mads = _median_of_counts(devs, group, "_d", "_c", "mad")
    stats = _join_nullable(medians, mads, group).where(F.col("mad") > 0).transform(durable)
    flagged = _join_nullable(rows, sized_broadcast(stats), group).where(F.abs(F.col("value") - F.col("median")) / F.col("mad") > threshold)
    return flagged.select("source_path", "sheet_row", "indicator", "requirement", "status", "value", "median", "mad")
