"""Structured Streaming versions of the summary, repair and scorecard.

Check rows arrive as Parquet files in a landing folder. Every query keeps its
progress in a checkpoint folder, so a restart neither loses nor recounts rows.

* Aggregates (summary, unmapped codes, daily counts) run as stateful
  streaming aggregations in update mode. Each micro-batch merges its updated
  groups into a snapshot of the whole table, written by ``foreachBatch`` to a
  folder named by the batch id and replacing any earlier attempt of the same
  batch, so a replayed batch is idempotent. The current table is the newest
  snapshot.
* Repair and de-duplication are appends to a file sink, whose own commit log
  gives exactly-once output.
* The pillar scorecard reads the summary's updated groups per batch and
  recomputes the pillar rows of the teams the batch touched.

No watermark is used: late rows, even months late, still count. The state is
bounded by the number of groups (teams x checks, codes, days), not by rows;
de-duplication remembers every (file, sheet row) key, partitioned over the
state store by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pillarscore.functions import UNIDENTIFIED_SQUAD, canonical_status, clean_text, normalize_text, to_number
from pillarscore.operators.analytics import utc_date
from pillarscore.operators.repair import repair_owners
from pillarscore.operators.scoring import (
    DEFAULT_COMMUNITY,
    MEASURE_COLUMNS,
    SUMMARY_KEYS,
    TEAM_KEYS,
    filter_rows,
    indicator_scores,
    pillar_scores,
    requirement_scores,
    scorable_measures,
    sum_measures,
)
from pillarscore.session import durable, sized_broadcast
from pillarscore.sources.tables import tag_source

BATCH_COLUMN = "batch_id"


def read_landing(
    spark: SparkSession, landing_dir: str, schema: T.StructType, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of check rows from the Parquet files of ``landing_dir``.

    A micro-batch takes all files that are there unless ``files_per_batch``
    limits it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def _null_safe_anti(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is not in ``keys_df`` (nulls compare equal)."""
    other = keys_df.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = [table[k].eqNullSafe(other[f"_k_{k}"]) for k in keys]
    return table.join(sized_broadcast(other), cond, "left_anti")


def snapshot_ids(spark: SparkSession, output_dir: str) -> list[int]:
    """Batch ids of the snapshots written so far, ascending."""
    try:
        ids = spark.read.parquet(output_dir).select(BATCH_COLUMN).distinct().collect()
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return []
        raise
    return sorted(int(r[0]) for r in ids)


def read_snapshot(spark: SparkSession, output_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest snapshot, or the newest one older than batch ``before``."""
    ids = [i for i in snapshot_ids(spark, output_dir) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output_dir}/{BATCH_COLUMN}={ids[-1]}")


def _snapshot_sink(
    output_dir: str,
    keys: list[str],
    schema: T.StructType,
    after: Callable[[DataFrame, int], None] | None = None,
):
    """foreachBatch writer keeping a full snapshot of the current table.

    Batch ``b`` writes the previous snapshot with the updated keys replaced,
    so each batch costs in proportion to the table of groups, not to the
    history of batches. A replayed batch finds the same previous snapshot and
    rewrites the same result.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        changed = updates.select(*schema.names).transform(durable)
        previous = read_snapshot(spark, output_dir, schema, before=batch_id)
        merged = _null_safe_anti(previous, changed, keys).unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{output_dir}/{BATCH_COLUMN}={batch_id}")
        if after is not None:
            after(changed, batch_id)

    return write_batch


def _summary_stream(rows: DataFrame, directorate: str, community: str) -> DataFrame:
    filtered = filter_rows(tag_source(rows), directorate, community)
    return sum_measures(scorable_measures(filtered), SUMMARY_KEYS).select(*SUMMARY_KEYS, *MEASURE_COLUMNS)


SUMMARY_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in SUMMARY_KEYS]
    + [T.StructField(m, T.DoubleType()) for m in MEASURE_COLUMNS]
)


def stream_status_summary(
    rows: DataFrame,
    state_dir: str,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
) -> DataFrame:
    """Run the continuous summary over all available rows; return it."""
    spark = rows.sparkSession
    out = f"{state_dir}/summary"
    writer = _summary_stream(rows, directorate, community).writeStream.outputMode("update").foreachBatch(
        _snapshot_sink(out, SUMMARY_KEYS, SUMMARY_SCHEMA)
    )
    _run(writer, f"{state_dir}/checkpoint")
    return read_snapshot(spark, out, SUMMARY_SCHEMA)


def stream_pillar_scores(
    rows: DataFrame,
    weights: DataFrame,
    state_dir: str,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
) -> DataFrame:
    """Keep the pillar scorecard current; return it after all available rows.

    After each batch the teams it touched get their pillar rows recomputed
    from the current summary; other teams' rows are left as they were.
    """
    spark = rows.sparkSession
    summary_dir = f"{state_dir}/summary"
    pillar_dir = f"{state_dir}/pillars"
    dim = weights.transform(durable)
    pillar_schema = pillar_scores(
        indicator_scores(requirement_scores(spark.createDataFrame([], SUMMARY_SCHEMA), dim))
    ).schema

    def refresh(updates: DataFrame, batch_id: int) -> None:
        touched = updates.select(*TEAM_KEYS).distinct()
        current = read_snapshot(spark, summary_dir, SUMMARY_SCHEMA, before=batch_id + 1).join(
            sized_broadcast(touched), TEAM_KEYS, "left_semi"
        )
        fresh = pillar_scores(indicator_scores(requirement_scores(current, dim)))
        previous = read_snapshot(spark, pillar_dir, pillar_schema, before=batch_id)
        kept = previous.join(sized_broadcast(touched), TEAM_KEYS, "left_anti")
        kept.unionByName(fresh).write.mode("overwrite").parquet(f"{pillar_dir}/{BATCH_COLUMN}={batch_id}")

    writer = _summary_stream(rows, directorate, community).writeStream.outputMode("update").foreachBatch(
        _snapshot_sink(summary_dir, SUMMARY_KEYS, SUMMARY_SCHEMA, refresh)
    )
    _run(writer, f"{state_dir}/checkpoint")
    return read_snapshot(spark, pillar_dir, pillar_schema)


def stream_repair(rows: DataFrame, lookup: DataFrame, state_dir: str) -> DataFrame:
    """Append every arriving row, repaired, to a file sink; return the sink."""
    spark = rows.sparkSession
    dim = lookup.transform(durable)
    repaired = repair_owners(rows, dim)
    out = f"{state_dir}/rows"
    writer = repaired.writeStream.format("parquet").option("path", out).outputMode("append")
    _run(writer, f"{state_dir}/checkpoint")
    return spark.read.schema(repaired.schema).parquet(out)


UNMAPPED_SCHEMA = T.StructType(
    [
        T.StructField("app_code", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_collected", T.TimestampType()),
    ]
)


def stream_unmapped_codes(rows: DataFrame, lookup: DataFrame, state_dir: str) -> DataFrame:
    """Codes on unidentified rows with no lookup entry, over all files."""
    spark = rows.sparkSession
    keys = lookup.select(F.col("app_code").alias("_key")).transform(durable)
    unidentified = rows.where(
        (normalize_text("squad") == UNIDENTIFIED_SQUAD) & F.col("app_code").isNotNull()
    ).withColumn("_key", normalize_text("app_code"))
    unresolved = unidentified.join(sized_broadcast(keys), "_key", "left_anti")
    agg = unresolved.groupBy(clean_text("app_code").alias("app_code")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("collected_at").alias("first_collected")
    )
    out = f"{state_dir}/codes"
    writer = agg.writeStream.outputMode("update").foreachBatch(_snapshot_sink(out, ["app_code"], UNMAPPED_SCHEMA))
    _run(writer, f"{state_dir}/checkpoint")
    return read_snapshot(spark, out, UNMAPPED_SCHEMA)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("measure", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)


def daily_check_counts(rows: DataFrame, state_dir: str) -> DataFrame:
    """Rows and quantities per UTC collection day and measure."""
    spark = rows.sparkSession
    measured = rows.where(F.col("collected_at").isNotNull()).select(
        utc_date("collected_at").alias("day"),
        canonical_status("status").alias("measure"),
        to_number("quantity").alias("_v"),
    ).where(F.col("measure").isNotNull())
    agg = measured.groupBy("day", "measure").agg(F.count(F.lit(1)).alias("rows"), F.sum("_v").alias("quantity"))
    out = f"{state_dir}/daily"
    writer = agg.writeStream.outputMode("update").foreachBatch(_snapshot_sink(out, ["day", "measure"], DAILY_SCHEMA))
    _run(writer, f"{state_dir}/checkpoint")
    return read_snapshot(spark, out, DAILY_SCHEMA)


def stream_dedupe(rows: DataFrame, state_dir: str) -> DataFrame:
    """Each (file, sheet row) once, the first time it arrives."""
    spark = rows.sparkSession
    unique = rows.dropDuplicates(["source_path", "sheet_row"])
    out = f"{state_dir}/rows"
    writer = unique.writeStream.format("parquet").option("path", out).outputMode("append")
    _run(writer, f"{state_dir}/checkpoint")
    return spark.read.schema(rows.schema).parquet(out)
