"""Owner repair: give unidentified teams their owners from the code lookup.

A row is unidentified when its squad, in matching form, is the unidentified
marker; null or blank squads are not. If the row's application code (matching
form) is a lookup key, both ``squad`` and ``release_train`` are replaced by the
lookup's targets, even when the release train was valid. Nothing else changes
and the row count is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarscore.functions import UNIDENTIFIED_SQUAD, clean_text, normalize_text
from pillarscore.session import sized_broadcast


def code_entries(code_map: DataFrame) -> DataFrame:
    """Raw lookup entries with key, cleaned targets and validity."""
    return code_map.select(
        normalize_text("app_code").alias("app_code"),
        clean_text("squad").alias("squad"),
        clean_text("release_train").alias("release_train"),
        "ordinal",
    ).withColumn(
        "valid",
        (F.col("app_code") != "") & (F.col("squad") != "") & (F.col("release_train") != ""),
    )


def prepare_code_map(code_map: DataFrame) -> DataFrame:
    """One valid, newest entry per normalised code.

    Invalid entries (empty key or target after cleaning) never override a
    valid one; among valid entries the largest ordinal wins.
    """
    valid = code_entries(code_map).where("valid")
    newest = valid.groupBy("app_code").agg(
        F.max_by(F.struct("squad", "release_train", "ordinal"), "ordinal").alias("_w")
    )
    return newest.select("app_code", "_w.squad", "_w.release_train", "_w.ordinal")


def is_unidentified(squad: Column | str = "squad") -> Column:
    """Squad in matching form equals the unidentified marker.

    The marker's last word must appear in the upper-cased text, a cheap test
    that lets most rows skip the whitespace normalisation.
    """
    c = F.col(squad) if isinstance(squad, str) else squad
    marker_word = UNIDENTIFIED_SQUAD.rsplit(" ", 1)[-1]
    return F.coalesce(
        F.when(F.upper(c).contains(marker_word), normalize_text(c) == F.lit(UNIDENTIFIED_SQUAD)), F.lit(False)
    )


def with_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows with ``_unidentified``, ``_key`` and the lookup's targets attached.

    Only unidentified rows can be repaired, so only they normalise their code
    and only they can match (``_candidate`` is part of the join key). Other
    rows get a hash of their file, sheet row and code as key: if the lookup is too large to
    broadcast and the join shuffles, they spread evenly over all partitions
    however hot their code is, and a hot code among unidentified rows is left
    to adaptive skew splitting. The lookup is unique per key, so the left
    join keeps the row count.
    """
    dim = lookup.select(
        F.lit(True).alias("_candidate"),
        F.col("app_code").alias("_key"),
        F.col("squad").alias("_map_squad"),
        F.col("release_train").alias("_map_release_train"),
    )
    unidentified = is_unidentified("squad")
    keyed = rows.withColumn("_unidentified", unidentified).withColumns(
        {
            "_candidate": F.col("_unidentified"),
            "_key": F.when(F.col("_unidentified"), normalize_text("app_code")).otherwise(
                F.xxhash64(*[F.col(c) for c in ("source_path", "sheet_row", "app_code") if c in rows.columns]).cast(
                    "string"
                )
            ),
        }
    )
    return keyed.join(sized_broadcast(dim), ["_candidate", "_key"], "left").drop("_candidate")


def repair_owners(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """All rows with owners repaired and ``repaired`` marking the changes."""
    joined = with_lookup(rows, lookup)
    repaired = F.col("_unidentified") & F.col("_map_squad").isNotNull()
    out = joined.withColumns(
        {
            "repaired": repaired,
            "squad": F.when(repaired, F.col("_map_squad")).otherwise(F.col("squad")),
            "release_train": F.when(repaired, F.col("_map_release_train")).otherwise(F.col("release_train")),
        }
    )
    return out.select(*rows.columns, "repaired")


def repair_counts(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per source file: rows, unidentified rows and rows the repair changes."""
    joined = with_lookup(rows.select("source_path", "squad", "app_code"), lookup)
    return joined.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_unidentified").alias("unidentified_rows"),
        F.count_if(F.col("_unidentified") & F.col("_map_squad").isNotNull()).alias("repaired_rows"),
    )


def unmapped_codes(rows: DataFrame, lookup: DataFrame, per_file: bool = True) -> DataFrame:
    """Codes on unidentified rows that the lookup cannot resolve.

    Codes are listed trimmed but with their case, so ``abc`` and ``ABC`` are
    separate; null codes are dropped.
    """
    keys = ["source_path"] if per_file else []
    unidentified = rows.where(is_unidentified("squad") & F.col("app_code").isNotNull())
    unresolved = unidentified.select(*keys, "app_code", normalize_text("app_code").alias("_key")).join(
        sized_broadcast(lookup.select(F.col("app_code").alias("_key"))), "_key", "left_anti"
    )
    return unresolved.groupBy(*keys, clean_text("app_code").alias("app_code")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def repair_audit(repaired: DataFrame) -> DataFrame:
    """One grouped count per file that serves both repair audits.

    Takes rows after the repair, so nothing is looked up again: a row was
    unidentified if it was repaired or is still marked. ``repair_counts`` and
    ``unmapped_codes`` can both be derived from the result.
    """
    unidentified = F.col("repaired") | is_unidentified("squad")
    unmapped_code = F.when(unidentified & ~F.col("repaired") & F.col("app_code").isNotNull(), clean_text("app_code"))
    return repaired.groupBy(
        "source_path",
        unidentified.alias("unidentified"),
        "repaired",
        unmapped_code.alias("unmapped_code"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def counts_from_audit(audit: DataFrame) -> DataFrame:
    return audit.groupBy("source_path").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("unidentified"), F.col("rows")).otherwise(0)).alias("unidentified_rows"),
        F.sum(F.when(F.col("repaired"), F.col("rows")).otherwise(0)).alias("repaired_rows"),
    )


def unmapped_from_audit(audit: DataFrame) -> DataFrame:
    return (
        audit.where(F.col("unmapped_code").isNotNull())
        .groupBy("source_path", F.col("unmapped_code").alias("app_code"))
        .agg(F.sum("rows").alias("rows"))
    )
