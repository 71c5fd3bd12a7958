"""Connected components of the code-team ownership graph.

Nodes are application codes and identified teams; an edge joins a code and a
team that share an identified row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.functions import normalize_text
from pillarscore.operators.analytics import identified
from pillarscore.operators.components import component_labels
from pillarscore.session import durable

def ownership_edges(assessments: DataFrame) -> DataFrame:
    rows = identified(assessments).select(
        normalize_text("app_code").alias("code"), normalize_text("squad").alias("team")
    )
    return rows.where(F.col("code") != "").distinct()


def connected_codes(edges: DataFrame) -> DataFrame:
    """Per code: ``cluster`` = smallest code of its component, and sizes."""
    edges = edges.transform(durable)
    # Codes sort before teams, so a component's smallest node is a code.
    nodes = edges.select(F.concat(F.lit("c"), "code").alias("code"), F.concat(F.lit("t"), "team").alias("team"))
    found = component_labels(nodes).where(F.col("node").startswith("c"))
    found = found.select(F.substring("node", 2, 2**30).alias("code"), F.substring("label", 2, 2**30).alias("label"))
    # A component's smallest code is no node of its own in the labels.
    labels = edges.select("code").distinct().join(found, "code", "left")
    labels = labels.withColumn("label", F.coalesce("label", "code")).transform(durable)
    team_cluster = edges.join(labels, "code").groupBy("team").agg(F.min("label").alias("cluster"))
    squads = team_cluster.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_squads"))
    apps = labels.groupBy(F.col("label").alias("cluster")).agg(F.count(F.lit(1)).alias("cluster_apps"))
    out = labels.withColumnRenamed("label", "cluster").join(apps, "cluster").join(squads, "cluster", "left")
    return out.select(
        "code", "cluster", "cluster_apps", F.coalesce("cluster_squads", F.lit(0)).alias("cluster_squads")
    ).withColumnRenamed("code", "app_code")
