"""Connected components of any undirected graph given as an edge table.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then every node links its smaller
neighbours (and itself) to the smallest of them. Long chains shrink to stars
within a number of rounds that grows with the logarithm of their length, and
the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.session import staged


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component.

    Has a row for every node with an edge, except the smallest ones themselves.

    ``edges`` has two columns of one orderable type; direction, repeated edges
    and loops do not matter, and edges with a null end are ignored.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
    edges = edges.where(F.col("node") > F.col("label")).distinct().transform(staged, "edges")
    state = None
    while True:
        both = edges.union(edges.select("label", "node"))
        smallest = both.groupBy("node").agg(F.min("label").alias("least"))
        smallest = smallest.select("node", F.least("least", "node").alias("least"))
        larger = both.where(F.col("label") > F.col("node")).join(smallest, "node")
        edges = larger.select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        edges = edges.transform(staged, "edges")
        smallest = edges.groupBy("node").agg(F.min("label").alias("least"))
        smaller = edges.join(smallest, "node").where(F.col("label") > F.col("least"))
        edges = smaller.select(F.col("label").alias("node"), F.col("least").alias("label")).union(smallest)
        edges = edges.distinct().transform(staged, "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if now == state:
            return edges
        state = now
