"""The discover job: the checks present after the filters, and a suggestion.

The suggestion is written in the nested shape of the weight configuration so
that it can be edited and fed straight back to the score job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pillarscore.operators.diagnostics import top_communities, top_directorates
from pillarscore.operators.scoring import DEFAULT_COMMUNITY, filter_rows
from pillarscore.operators.weights import (
    DEFAULT_PILLAR_COUNT,
    inventory_counts,
    nest_weights,
    requirement_inventory,
    suggest_weights,
)
from pillarscore.sources.sinks import publish
from pillarscore.sources.tables import DISCOVER_COLUMNS, require_headers, tag_source


@dataclass
class DiscoverReport:
    inventory: DataFrame
    counts: DataFrame
    suggestion: DataFrame
    nested: DataFrame
    top_communities: DataFrame | None = None
    top_directorates: DataFrame | None = None


def run_discover_job(
    spark: SparkSession,
    assessments: DataFrame,
    workbooks: DataFrame,
    output_dir: str,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
    pillar_count: int = DEFAULT_PILLAR_COUNT,
) -> DiscoverReport:
    if pillar_count <= 0:
        raise ValueError(f"pillar count must be positive, got {pillar_count}")
    require_headers(workbooks, DISCOVER_COLUMNS, "discover")
    filtered = filter_rows(tag_source(assessments), directorate, community)
    inventory = publish(spark, requirement_inventory(filtered), f"{output_dir}/inventory")
    counts = publish(spark, inventory_counts(inventory), f"{output_dir}/inventory_counts")
    diag_c = diag_d = None
    if inventory.limit(1).count() == 0:
        diag_c = publish(spark, top_communities(assessments), f"{output_dir}/top_communities")
        diag_d = publish(spark, top_directorates(assessments), f"{output_dir}/top_directorates")
    suggestion = publish(spark, suggest_weights(inventory, pillar_count), f"{output_dir}/suggestion")
    nested = publish(spark, nest_weights(suggestion), f"{output_dir}/pillar_config")
    return DiscoverReport(inventory, counts, suggestion, nested, diag_c, diag_d)
