"""Consecutive numbers over a sorted table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.session import staged

_ROW_BITS = 33  # of monotonically_increasing_id


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, their place from 0 in the order of ``order``.

    Sorts by range, so no task holds more than its share, and adds to each
    row's place in its partition the rows of the partitions before it. Only
    those counts, one per partition, meet in one task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).transform(staged, "numbered")
    task = F.shiftright("_place", _ROW_BITS).alias("_task")
    counts = placed.groupBy(task).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    out = placed.withColumn("_task", task).join(F.broadcast(counts), "_task")
    number = F.col("_before") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return out.withColumn(name, number).drop("_task", "_place", "_before")
