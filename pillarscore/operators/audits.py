"""Data-quality and configuration audits.

Landed files (profiles, redeliveries, late rows), the code lookup (conflicts,
stale entries, suggestions for unresolved codes) and the weight configuration
(sums, duplicates, unconfigured and missing checks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.functions import UNIDENTIFIED_SQUAD, clean_text, directorate_of_file, file_name_of, normalize_text
from pillarscore.operators.analytics import MICROS_PER_DAY, identified
from pillarscore.operators.repair import code_entries, is_unidentified, with_lookup
from pillarscore.operators.scoring import SUMMARY_KEYS, TEAM_KEYS, WEIGHT_COLUMNS
from pillarscore.session import durable, sized_broadcast

# Configured checks that meet a team at a time, on average.
CHECKS_PER_BLOCK = 1000
# Sheet rows whose copies one task counts.
ADDRESSES_PER_TASK = 500_000


def file_profile(assessments: DataFrame, workbooks: DataFrame) -> DataFrame:
    squad = normalize_text("squad")
    per_path = assessments.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(squad != "", squad)).alias("squads"),
        F.count_if(squad == UNIDENTIFIED_SQUAD).alias("unidentified_rows"),
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"),
    )
    joined = workbooks.select("file_id", "source_path", "loaded_at").join(per_path, "source_path", "left")
    return joined.select(
        "file_id",
        "source_path",
        directorate_of_file(file_name_of("source_path")).alias("directorate"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("squads", F.lit(0)).alias("squads"),
        F.coalesce("unidentified_rows", F.lit(0)).alias("unidentified_rows"),
        "first_collected",
        "last_collected",
        "loaded_at",
    )


def redelivered_files(assessments: DataFrame) -> DataFrame:
    rows = assessments.select("source_path", "sheet_row")
    # Addresses compress so well that tasks sized by bytes would hold too many.
    tasks = 1 + rows.count() // ADDRESSES_PER_TASK
    rows = rows.repartition(tasks, "source_path", "sheet_row")
    copies = rows.groupBy("source_path", "sheet_row").agg(F.count(F.lit(1)).alias("_c"))
    per_file = copies.groupBy("source_path").agg(
        F.max("_c").alias("copies"),
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_file.where(F.col("copies") > 1).withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))


def late_rows(assessments: DataFrame, workbooks: DataFrame, days: int = 30) -> DataFrame:
    files = workbooks.select("source_path", "loaded_at")
    joined = assessments.select("source_path", "sheet_row", "collected_at").where(
        F.col("collected_at").isNotNull()
    ).join(sized_broadcast(files), "source_path")
    lag = F.unix_micros("loaded_at") - F.unix_micros("collected_at")
    return joined.where(lag > F.lit(days * MICROS_PER_DAY)).select(
        "source_path",
        "sheet_row",
        "collected_at",
        "loaded_at",
        F.floor(lag / F.lit(MICROS_PER_DAY)).cast("long").alias("lag_days"),
    )


def repair_coverage(assessments: DataFrame, lookup: DataFrame) -> DataFrame:
    rows = assessments.select(
        directorate_of_file(file_name_of("source_path")).alias("directorate"), "squad", "app_code"
    )
    joined = with_lookup(rows, lookup)
    agg = joined.groupBy("directorate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_unidentified").alias("unidentified"),
        F.count_if(F.col("_unidentified") & F.col("_map_squad").isNotNull()).alias("repairable"),
        F.count_if(F.col("_unidentified") & (F.col("_key") == "")).alias("no_code"),
    )
    return agg.select(
        "directorate",
        "rows",
        "unidentified",
        "repairable",
        "no_code",
        (F.col("unidentified") - F.col("repairable") - F.col("no_code")).alias("unmapped"),
        (F.col("unidentified") / F.col("rows")).alias("unidentified_share"),
    )


def code_map_conflicts(code_map: DataFrame) -> DataFrame:
    entries = code_entries(code_map)
    agg = entries.groupBy("app_code").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if("valid").alias("valid_entries"),
        F.count_distinct(F.when(F.col("valid"), F.struct("squad", "release_train"))).alias("targets"),
        F.max(F.when(F.col("valid"), F.col("ordinal"))).alias("winning_ordinal"),
    )
    return agg.where(F.col("entries") > 1)


def _most_frequent_owner(rows: DataFrame, squad, train) -> DataFrame:
    """Per code: the (squad, train) with most rows, ties by squad then train."""
    pairs = rows.groupBy("_code", squad.alias("_squad"), train.alias("_train")).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct(-F.col("_n"), F.col("_squad"), F.col("_train"))
    return pairs.groupBy("_code").agg(
        F.min_by(F.struct("_squad", "_train", "_n"), order).alias("_owner"),
        F.sum("_n").alias("_code_rows"),
    )


def stale_code_map_entries(assessments: DataFrame, lookup: DataFrame) -> DataFrame:
    rows = identified(assessments).withColumn("_code", normalize_text("app_code"))
    owners = _most_frequent_owner(rows, normalize_text("squad"), normalize_text("release_train"))
    joined = lookup.join(owners, lookup["app_code"] == owners["_code"])
    stale = joined.where(
        (F.col("_owner._squad") != normalize_text("squad"))
        | (F.col("_owner._train") != normalize_text("release_train"))
    )
    return stale.select(
        "app_code",
        F.col("squad").alias("map_squad"),
        F.col("release_train").alias("map_release_train"),
        F.col("_owner._squad").alias("observed_squad"),
        F.col("_owner._train").alias("observed_release_train"),
        F.col("_owner._n").alias("support"),
    )


def suggest_code_map(assessments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Proposed entries for unresolved codes from the data's own owners.

    One grouped count over the rows, by code, cleaned team and whether the
    row is identified or unidentified, feeds both sides: the unresolved rows
    per code and the most frequent owner among identified rows.
    """
    kind = F.when(is_unidentified("squad"), F.lit("u")).when(
        (clean_text("squad") != "") & (clean_text("release_train") != ""), F.lit("i")
    )
    counts = (
        assessments.select(
            normalize_text("app_code").alias("_code"),
            clean_text("squad").alias("_squad"),
            clean_text("release_train").alias("_train"),
            kind.alias("_kind"),
        )
        .where(F.col("_kind").isNotNull() & (F.col("_code") != ""))
        .groupBy("_code", "_squad", "_train", "_kind")
        .agg(F.count(F.lit(1)).alias("_n"))
        .transform(durable)
    )
    unresolved = (
        counts.where(F.col("_kind") == "u")
        .join(sized_broadcast(lookup.select(F.col("app_code").alias("_code"))), "_code", "left_anti")
        .groupBy("_code")
        .agg(F.sum("_n").alias("unresolved_rows"))
    )
    order = F.struct(-F.col("_n"), F.col("_squad"), F.col("_train"))
    owners = counts.where(F.col("_kind") == "i").groupBy("_code").agg(
        F.min_by(F.struct("_squad", "_train", "_n"), order).alias("_owner"),
        F.sum("_n").alias("_code_rows"),
    )
    joined = unresolved.join(owners, "_code")
    return joined.select(
        F.col("_code").alias("app_code"),
        F.col("_owner._squad").alias("squad"),
        F.col("_owner._train").alias("release_train"),
        F.col("_owner._n").alias("support"),
        (F.col("_owner._n") / F.col("_code_rows")).alias("share"),
        "unresolved_rows",
    )


def weight_sum_audit(pillar_config: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Weight levels whose sibling weights do not add up to 100."""
    def total(arr, field):
        summed = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x[field].cast("double"), F.lit(0.0)))
        return F.coalesce(summed, F.lit(0.0))

    overall = pillar_config.agg(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("pillar"),
        F.lit(None).cast("string").alias("indicator"),
        F.count(F.lit(1)).cast("int").alias("children"),
        F.coalesce(F.sum(F.coalesce(F.col("pillar_weight"), F.lit(0.0))), F.lit(0.0)).alias("weight_sum"),
    )
    per_pillar = pillar_config.select(
        F.lit("pillar").alias("level"),
        "pillar",
        F.lit(None).cast("string").alias("indicator"),
        F.coalesce(F.size("indicators"), F.lit(0)).cast("int").alias("children"),
        total(F.col("indicators"), "indicator_weight").alias("weight_sum"),
    )
    per_indicator = pillar_config.select("pillar", F.explode("indicators").alias("_i")).select(
        F.lit("indicator").alias("level"),
        "pillar",
        F.col("_i.indicator").alias("indicator"),
        F.coalesce(F.size("_i.requirements"), F.lit(0)).cast("int").alias("children"),
        total(F.col("_i.requirements"), "requirement_weight").alias("weight_sum"),
    )
    levels = overall.unionByName(per_pillar).unionByName(per_indicator)
    return levels.where(F.abs(F.col("weight_sum") - F.lit(100.0)) > F.lit(tolerance))


def duplicate_config_pairs(weights: DataFrame) -> DataFrame:
    agg = weights.groupBy("indicator", "requirement").agg(
        F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_set("pillar")).alias("pillars")
    )
    return agg.where(F.col("entries") > 1)


def unconfigured_pairs(summary: DataFrame, weights: DataFrame) -> DataFrame:
    """Summary checks with no exact weight match, and whether a spelling-
    insensitive match exists among the configured pairs."""
    dim = weights.select("indicator", "requirement").where(
        F.col("indicator").isNotNull() & F.col("requirement").isNotNull()
    ).distinct()
    unmatched = summary.join(sized_broadcast(dim), ["indicator", "requirement"], "left_anti")
    per_pair = unmatched.groupBy("indicator", "requirement").agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum("passed").alias("passed"),
        F.sum("failed").alias("failed"),
        F.sum("pct").alias("pct"),
    )
    near = dim.select(
        normalize_text("indicator").alias("_ni"), normalize_text("requirement").alias("_nr"), F.lit(True).alias("_m")
    ).distinct()
    keyed = per_pair.withColumns({"_ni": normalize_text("indicator"), "_nr": normalize_text("requirement")})
    out = keyed.join(sized_broadcast(near), ["_ni", "_nr"], "left")
    return out.select(
        "indicator", "requirement", "teams", "passed", "failed", "pct",
        F.coalesce("_m", F.lit(False)).alias("near_match"),
    )


def missing_checks_per_team(summary: DataFrame, weights: DataFrame) -> DataFrame:
    """Configured checks each scored team has no data for.

    The configuration is cut into blocks of bounded size. Every team meets
    every block by an equal key, and the checks it has are removed with an
    anti join on the aggregated summary.
    """
    summary = summary.select(*SUMMARY_KEYS).transform(durable)
    checks = weights.select(*WEIGHT_COLUMNS).distinct().transform(durable)
    blocks = 1 + checks.count() // CHECKS_PER_BLOCK
    block = F.pmod(F.xxhash64(*WEIGHT_COLUMNS), F.lit(blocks)).alias("_block")
    configured = checks.groupBy(block).agg(F.collect_list(F.struct(*WEIGHT_COLUMNS)).alias("_checks"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    teams = summary.select(*TEAM_KEYS).distinct().withColumn("_block", F.explode(numbers))
    expanded = teams.join(sized_broadcast(configured), "_block").select(*TEAM_KEYS, F.inline("_checks"))
    missing = expanded.join(summary, SUMMARY_KEYS, "left_anti")
    return missing.select(*TEAM_KEYS, *WEIGHT_COLUMNS)
