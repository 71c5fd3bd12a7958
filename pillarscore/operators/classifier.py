"""Predicting owners of unidentified rows the lookup cannot resolve.

A back-off majority model learnt from identified rows: a row's owner is the
team (squad and release train, matching form) most often seen with its
application code; codes never seen on identified rows fall back to the most
frequent team of the row's directorate, then to the most frequent team
overall. Every level is one grouped count over the training rows, and
prediction is an equi-join on the feature, so the model trains and scores in
a few shuffles whatever the data size. ``holdout_accuracy`` measures it on a
hash-split of the identified rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.functions import directorate_of_file, file_name_of, normalize_text
from pillarscore.operators.analytics import identified
from pillarscore.operators.repair import is_unidentified
from pillarscore.session import durable, sized_broadcast

_HASH_SPACE = float(1 << 53)


def owner_features(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "_code": normalize_text("app_code"),
            "_directorate": directorate_of_file(file_name_of("source_path")),
            "_squad": normalize_text("squad"),
            "_train": normalize_text("release_train"),
        }
    )


def _majority(counts: DataFrame, feature: list[str], prefix: str) -> DataFrame:
    """Per feature value: the team with most rows (ties by squad, then train)."""
    per_team = counts.groupBy(*feature, "_squad", "_train").agg(F.sum("_n").alias("_n"))
    order = F.struct(-F.col("_n"), F.col("_squad"), F.col("_train"))
    best = per_team.groupBy(*feature).agg(
        F.min_by(F.struct("_squad", "_train", "_n"), order).alias("_best"), F.sum("_n").alias("_all")
    )
    return best.select(
        *feature,
        F.col("_best._squad").alias(f"{prefix}_squad"),
        F.col("_best._train").alias(f"{prefix}_train"),
        (F.col("_best._n") / F.col("_all")).alias(f"{prefix}_share"),
    )


def fit_owner_model(training: DataFrame) -> dict:
    """Majority tables per code and per directorate, and the overall majority.

    One grouped count over the training rows (by code, directorate and team)
    is checkpointed; every level is derived from those counts, so the rows
    are read once. The overall majority is a single row, kept as values.
    """
    train = owner_features(training)
    counts = train.groupBy("_code", "_directorate", "_squad", "_train").agg(F.count(F.lit(1)).alias("_n")).transform(durable)
    by_code = _majority(counts.where(F.col("_code") != ""), ["_code"], "code")
    by_dir = _majority(counts, ["_directorate"], "dir")
    overall = _majority(counts.withColumn("_all_rows", F.lit(1)), ["_all_rows"], "any").first()
    return {"code": by_code, "directorate": by_dir, "overall": overall}


def predict_owners(rows: DataFrame, model: dict) -> DataFrame:
    """Rows with ``predicted_squad``, ``predicted_release_train``, ``basis``
    (which level decided) and ``confidence`` (that level's majority share)."""
    feats = owner_features(rows)
    joined = feats.join(sized_broadcast(model["code"]), "_code", "left").join(
        sized_broadcast(model["directorate"]), "_directorate", "left"
    )
    top = model["overall"]
    any_squad, any_train, any_share = (
        (F.lit(top["any_squad"]), F.lit(top["any_train"]), F.lit(top["any_share"]))
        if top is not None
        else (F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("double"))
    )
    basis = (
        F.when(F.col("code_squad").isNotNull(), F.lit("app_code"))
        .when(F.col("dir_squad").isNotNull(), F.lit("directorate"))
        .when(any_squad.isNotNull(), F.lit("overall"))
    )
    return joined.withColumns(
        {
            "predicted_squad": F.coalesce("code_squad", "dir_squad", any_squad),
            "predicted_release_train": F.coalesce("code_train", "dir_train", any_train),
            "basis": basis,
            "confidence": F.coalesce("code_share", "dir_share", any_share),
        }
    )


def owner_classifier(assessments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predicted owners for unidentified rows whose code has no lookup entry."""
    model = fit_owner_model(identified(assessments))
    keyed = assessments.withColumn("_key", normalize_text("app_code"))
    unresolved = keyed.where(is_unidentified("squad")).join(
        sized_broadcast(lookup.select(F.col("app_code").alias("_key"))), "_key", "left_anti"
    )
    predicted = predict_owners(unresolved.drop("_key"), model)
    return predicted.select(
        "source_path",
        "sheet_row",
        "app_code",
        "predicted_squad",
        "predicted_release_train",
        "basis",
        "confidence",
    )


def holdout_split(rows: DataFrame, fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Deterministic (train, test) split by a hash of the seed and the row key."""
    u = F.xxhash64(F.lit(seed), "source_path", "sheet_row").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(_HASH_SPACE)
    marked = rows.withColumn("_u", u)
    return marked.where(F.col("_u") >= fraction).drop("_u"), marked.where(F.col("_u") < fraction).drop("_u")


def holdout_accuracy(assessments: DataFrame, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Share of held-out identified rows whose owner the model predicts."""
    train, test = holdout_split(identified(assessments), fraction, seed)
    predicted = predict_owners(test, fit_owner_model(train))
    hit = (F.col("predicted_squad") == F.col("_squad")) & (F.col("predicted_release_train") == F.col("_train"))
    return predicted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.coalesce(hit, F.lit(False)).cast("double")).alias("accuracy"),
        F.avg((F.col("basis") == "app_code").cast("double")).alias("code_coverage"),
    )
