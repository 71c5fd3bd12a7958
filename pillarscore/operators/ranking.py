"""Positions, ranks and per-group top-k without funnelling data into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.session import durable


def ordered_position(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based position in ascending ``order`` across the whole frame.

    The frame is range-partitioned on the order and checkpointed so partition
    ids are stable; each partition numbers its rows, and a small table of
    per-partition counts gives every partition its offset. No step holds more
    than one range partition.
    """
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).transform(durable)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their rank 1..k.

    A window per group; callers pass frames that are already aggregated, so a
    group holds one row per distinct candidate, not raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
