"""Discovering checks and suggesting starting weights for them.

The inventory lists the distinct (indicator, requirement) pairs in listing form.
The suggestion is only a starting point: ``n`` pillars share 100 percent
(the last takes the rounding remainder), every indicator goes to pillar 1 with
weight 100, and each indicator's requirements share 100 equally, rounded to
four places without a remainder fix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.functions import clean_text, python_round, python_round_ratio
from pillarscore.operators.ranking import ordered_position
from pillarscore.operators.scoring import WEIGHT_COLUMNS

DEFAULT_PILLAR_COUNT = 6
PILLAR_NAME = "Pilar {i} - Ajustar nome"


def requirement_inventory(filtered: DataFrame) -> DataFrame:
    """Distinct trimmed pairs with their 1-based position in binary order."""
    pairs = filtered.select(
        clean_text("indicator").alias("indicator"), clean_text("requirement").alias("requirement")
    ).distinct()
    return ordered_position(pairs, ["indicator", "requirement"], "position")


def inventory_counts(inventory: DataFrame) -> DataFrame:
    """Distinct indicators and number of pairs of an inventory."""
    return inventory.agg(
        F.count_distinct("indicator").alias("indicators"), F.count(F.lit(1)).alias("pairs")
    )


def equal_requirement_weights(inventory: DataFrame) -> DataFrame:
    """Each indicator's k requirements get round(100 / k, 4)."""
    k = F.count(F.lit(1)).over(Window.partitionBy("indicator"))
    with_k = inventory.select("indicator", "requirement", k.alias("k"))
    return with_k.withColumn("requirement_weight", python_round_ratio(100, "k", 4))


def pillar_name(index: Column) -> Column:
    return F.format_string(PILLAR_NAME.replace("{i}", "%d"), index)


def split_weights(counts: DataFrame, count_col: str = "pillar_count") -> DataFrame:
    """Explode each row's pillar count n into n equal pillar weights.

    ``round(100 / n, 2)`` for pillars 1..n-1 and the remainder, rounded, for
    pillar n. Rows with n <= 0 keep one row with null pillar fields and
    ``valid`` false. Other columns of ``counts`` are carried.
    """
    n = F.col(count_col)
    valid = n > 0
    share = python_round_ratio(100, n, 2)
    rest = python_round(F.lit(100.0) - share * (n - 1).cast("double"), 2)
    exploded = counts.withColumns(
        {
            "valid": valid,
            "_share": F.when(valid, share),
            "_rest": F.when(valid, rest),
            "pillar_index": F.explode_outer(F.when(valid, F.sequence(F.lit(1), n))),
        }
    )
    return exploded.withColumns(
        {
            "pillar_index": F.col("pillar_index").cast("int"),
            "pillar_name": F.when(F.col("valid"), pillar_name(F.col("pillar_index"))),
            "pillar_weight": F.when(F.col("pillar_index") == n, F.col("_rest")).otherwise(F.col("_share")),
        }
    ).drop("_share", "_rest")


def equal_pillar_weights(spark, pillar_count: int = DEFAULT_PILLAR_COUNT) -> DataFrame:
    """``pillar_count`` pillars sharing 100 percent; the last takes the remainder."""
    if pillar_count <= 0:
        raise ValueError(f"pillar count must be positive, got {pillar_count}")
    counts = spark.range(1).select(F.lit(pillar_count).alias("pillar_count"))
    return split_weights(counts).select(
        "pillar_index", F.col("pillar_name").alias("pillar"), "pillar_weight"
    )


def suggest_weights(inventory: DataFrame, pillar_count: int = DEFAULT_PILLAR_COUNT) -> DataFrame:
    """Flat suggested hierarchy: every pair under pillar 1, other pillars empty.

    One row per inventory pair under pillar 1, plus one row with null
    indicator fields for each pillar without pairs (all of 2..n, and pillar 1
    when the inventory is empty).
    """
    if pillar_count <= 0:
        raise ValueError(f"pillar count must be positive, got {pillar_count}")
    pillars = equal_pillar_weights(inventory.sparkSession, pillar_count)
    none = F.lit(None)
    empty = pillars.select(
        "pillar_index", "pillar", "pillar_weight",
        none.cast("string").alias("indicator"), none.cast("double").alias("indicator_weight"),
        none.cast("string").alias("requirement"), none.cast("double").alias("requirement_weight"),
    )
    # The first pillar's name and share are constants, so its pairs need no join.
    first = {"pillar": F.lit(PILLAR_NAME.replace("{i}", "1")), "pillar_weight": F.lit(round(100 / pillar_count, 2))}
    pairs = equal_requirement_weights(inventory).withColumns({**first, "indicator_weight": F.lit(100.0)})
    without_pairs = inventory.agg(F.count(F.lit(1)).alias("_pairs")).where("_pairs = 0").select(
        *[c.alias(name) for name, c in first.items()], *[none.cast("string").alias(c) for c in WEIGHT_COLUMNS[2:]]
    )
    return (
        pairs.select(*WEIGHT_COLUMNS)
        .union(empty.where("pillar_index > 1").select(*WEIGHT_COLUMNS))
        .union(without_pairs.select(*[F.col(c).cast(empty.schema[c].dataType) for c in WEIGHT_COLUMNS]))
    )


def nest_weights(flat: DataFrame) -> DataFrame:
    """Nested pillar_config shape from flat rows; rows without an indicator
    give a pillar with an empty indicator list."""
    req = F.struct("requirement", "requirement_weight")
    per_indicator = flat.groupBy("pillar", "pillar_weight", "indicator", "indicator_weight").agg(
        F.sort_array(F.collect_list(F.when(F.col("requirement").isNotNull(), req))).alias("requirements")
    )
    ind = F.struct("indicator", "indicator_weight", "requirements")
    return per_indicator.groupBy("pillar", "pillar_weight").agg(
        F.sort_array(F.collect_list(F.when(F.col("indicator").isNotNull(), ind))).alias("indicators")
    )
