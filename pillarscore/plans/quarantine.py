"""Split check rows into accepted ones and those that go back to their senders.

Owners are repaired first, so a row is judged as the score would see it. Accepted
rows, which are most, are written where they are read; only the others are
shuffled, to be written with every reason into a folder for each directorate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarscore.functions import canonical_status, is_number
from pillarscore.operators.repair import is_unidentified, prepare_code_map, repair_owners
from pillarscore.operators.scoring import SUMMARY_KEYS, flatten_weights
from pillarscore.session import durable, sized_broadcast
from pillarscore.sources.sinks import publish, write_table
from pillarscore.sources.tables import tag_source

# Longest part of a directorate's name that names its folder.
FOLDER_CHARS = 60


@dataclass
class Quarantine:
    accepted: DataFrame
    quarantined: DataFrame


def with_reasons(repaired: DataFrame, weights: DataFrame) -> DataFrame:
    """Repaired rows with ``reasons``: why they cannot score, in a fixed order."""
    pairs = weights.select("indicator", "requirement").dropna().distinct().withColumn("_configured", F.lit(True))
    rows = repaired.join(sized_broadcast(pairs), ["indicator", "requirement"], "left")
    named = F.col("indicator").isNotNull() & F.col("requirement").isNotNull()
    tests = {
        "unknown_status": canonical_status("status").isNull(),
        **{f"null_{key}": F.col(key).isNull() for key in SUMMARY_KEYS},
        "invalid_quantity": ~is_number("quantity"),
        "unresolved_team": is_unidentified("squad") & ~F.col("repaired"),
        "unconfigured_check": named & F.col("_configured").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in tests.items()]))
    return rows.select(*repaired.columns, reasons.alias("reasons"))


def run_quarantine(
    spark: SparkSession, assessments: DataFrame, code_map: DataFrame, pillar_config: DataFrame, output_dir: str
) -> Quarantine:
    """Write accepted and quarantined rows; return both as written.

    Every row, copies included, is in exactly one of them. Accepted rows have
    the columns of ``assessments``; quarantined ones also have ``directorate``
    and ``reasons``.
    """
    lookup = prepare_code_map(code_map).transform(durable)
    judged = with_reasons(repair_owners(assessments, lookup), flatten_weights(pillar_config))
    judged = tag_source(judged).drop("repaired", "source_file")
    refused = F.size("reasons") > 0
    accepted = publish(spark, judged.where(~refused).select(*assessments.columns), f"{output_dir}/accepted")
    quarantined = judged.where(refused).withColumn("sender", F.left("directorate", F.lit(FOLDER_CHARS)))
    # Rows of one folder come together; large folders are spread over tasks.
    path = f"{output_dir}/quarantined"
    write_table(quarantined.hint("rebalance", "sender"), path, partition_by=["sender"])
    return Quarantine(accepted=accepted, quarantined=spark.read.schema(quarantined.schema).parquet(path).drop("sender"))
