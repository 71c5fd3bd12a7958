"""Report requests: validate them and run all of them in one plan.

A request names a directorate and a community filter. Running the score job
once per request would scan the check rows once per request; instead the
rows are summarised once per (directorate, community, team, check) in
matching form, and each distinct filter combination picks its slice of that
summary with an equi-join. Sums are additive, so re-summing the slices gives
exactly the per-request summary. Requests with equivalent filters share one
combination and get identical rows under their own ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarscore.functions import normalize_text
from pillarscore.operators.scoring import (
    DEFAULT_COMMUNITY,
    PILLAR_COLUMNS,
    SUMMARY_KEYS,
    indicator_scores,
    order_report,
    pillar_scores,
    requirement_scores,
    scorable_measures,
    sum_measures,
)
from pillarscore.session import durable, sized_broadcast, staged
from pillarscore.sources.report_sets import new_set, publish_set, read_set
from pillarscore.sources.sinks import publish
from pillarscore.sources.tables import tag_source


def request_filters(requests: DataFrame) -> DataFrame:
    """Per request: the matching-form filter keys, null where a filter is off.

    A null directorate means no filter and a null community means the default
    community; an empty argument turns a filter off.
    """
    directorate = F.coalesce(F.col("directorate"), F.lit(""))
    community = F.coalesce(F.col("community"), F.lit(DEFAULT_COMMUNITY))
    return requests.select(
        "request_id",
        F.when(directorate != "", normalize_text(directorate)).alias("dir_key"),
        F.when(community != "", normalize_text(community)).alias("comm_key"),
    )


def _keyed_rows(assessments: DataFrame) -> DataFrame:
    tagged = tag_source(assessments)
    return tagged.withColumns(
        {"_dir": normalize_text("directorate"), "_comm": normalize_text("community")}
    )


def _slice(partials: DataFrame, combos: DataFrame) -> DataFrame:
    """Rows of ``partials`` (keyed by _dir, _comm) tagged with every combo
    whose filters they pass; four equi-joins, one per on/off pattern."""
    both = combos.where(F.col("dir_key").isNotNull() & F.col("comm_key").isNotNull())
    dir_only = combos.where(F.col("dir_key").isNotNull() & F.col("comm_key").isNull())
    comm_only = combos.where(F.col("dir_key").isNull() & F.col("comm_key").isNotNull())
    neither = combos.where(F.col("dir_key").isNull() & F.col("comm_key").isNull())
    parts = [
        partials.join(
            sized_broadcast(both.select("combo", F.col("dir_key").alias("_dir"), F.col("comm_key").alias("_comm"))),
            ["_dir", "_comm"],
        ),
        partials.join(sized_broadcast(dir_only.select("combo", F.col("dir_key").alias("_dir"))), "_dir"),
        partials.join(sized_broadcast(comm_only.select("combo", F.col("comm_key").alias("_comm"))), "_comm"),
    ]
    # At most one combination has both filters off, since combinations are distinct.
    off = neither.select("combo").limit(1).collect()
    if off:
        parts.append(partials.withColumn("combo", F.lit(off[0]["combo"])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_OFF = "\u0000off"


def _combo_id(dir_key, comm_key):
    """Id of a filter combination; equal filters give equal ids."""
    return F.xxhash64(F.coalesce(dir_key, F.lit(_OFF)), F.coalesce(comm_key, F.lit(_OFF)))


def _with_combos(requests: DataFrame) -> DataFrame:
    filters = request_filters(requests)
    return filters.withColumns(
        {
            "combo": _combo_id(F.col("dir_key"), F.col("comm_key")),
            "dir_combo": _combo_id(F.col("dir_key"), F.lit(None).cast("string")),
        }
    )


def publish_reports(
    spark: SparkSession, assessments: DataFrame, weights: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the report tables of every request; return all pillar rows.

    Requests with the same filters share one set of tables, stored under the
    ``combo`` that ``requests`` maps them to. Filtered rows are stored once,
    however many requests keep them; ``slices`` says which combination keeps
    which directorates and communities. ``request_report`` puts the tables of
    one request together.
    """
    folder, written = new_set(output_dir), {}

    def write(name: str, table: DataFrame) -> DataFrame:
        written[name] = publish(spark, table, f"{folder}/{name}")
        return written[name]

    tagged = _with_combos(requests)
    combos = tagged.select("combo", "dir_key", "comm_key").distinct().transform(durable)
    ids = write("requests", tagged.select("request_id", "combo"))
    weights = write("weights", weights)
    rows = _keyed_rows(assessments)
    present = rows.select("_dir", "_comm").distinct().transform(durable)
    slices = write("slices", _slice(present, combos).select("combo", "_dir", "_comm"))
    kept = slices.select("_dir", "_comm").distinct()
    filtered = write("filtered", rows.join(sized_broadcast(kept), ["_dir", "_comm"], "left_semi"))

    # Every slice reads the summary per directorate and community, not the rows.
    keys = ["_dir", "_comm", *SUMMARY_KEYS]
    partials = sum_measures(scorable_measures(filtered, ["_dir", "_comm"]), keys)
    summary = partials.join(sized_broadcast(slices), ["_dir", "_comm"]).groupBy("combo", *SUMMARY_KEYS).agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"), F.sum("pct").alias("pct")
    ).withColumn("total", F.col("passed") + F.col("failed"))
    # In the order of combinations, a request's part lies in few row groups.
    requirements = requirement_scores(summary, weights, ["combo"]).transform(staged, "request-requirements")
    write("requirements", order_report(requirements, "requirements", ["combo"]))
    indicators = write("indicators", order_report(indicator_scores(requirements, ["combo"]), "indicators", ["combo"]))
    pillars = write("pillars", order_report(pillar_scores(indicators, ["combo"]), "pillars", ["combo"]))
    publish_set(spark, output_dir, folder, list(written))
    return pillars.join(sized_broadcast(ids), "combo").select("request_id", *PILLAR_COLUMNS)


def request_report(spark: SparkSession, output_dir: str, request_id: int) -> dict[str, DataFrame]:
    """The five report tables of one request from the newest published set."""
    tables = read_set(spark, output_dir)
    found = tables["requests"].where(F.col("request_id") == request_id).first() if tables else None
    if found is None:
        raise KeyError(f"no report has been published for request {request_id}")
    own = F.col("combo") == F.lit(found.combo)
    report = {name: tables[name].where(own).drop("combo") for name in ("requirements", "indicators", "pillars")}
    slices = tables["slices"].where(own).select("_dir", "_comm")
    filtered = tables["filtered"].join(sized_broadcast(slices), ["_dir", "_comm"], "left_semi").drop("_dir", "_comm")
    return {"filtered": filtered, "weights": tables["weights"], **report}


def request_validation(assessments: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: pillar count check and how many rows its filters keep.

    Rows are counted once per (directorate, community) in matching form and
    the counts are sliced per request like the scheduled reports.
    """
    tagged = _with_combos(requests)
    combos = tagged.select("combo", "dir_key", "comm_key").distinct()
    dir_combos = tagged.select(
        F.col("dir_combo").alias("combo"), "dir_key", F.lit(None).cast("string").alias("comm_key")
    ).distinct()
    counts = _keyed_rows(assessments).groupBy("_dir", "_comm").agg(F.count(F.lit(1)).alias("_rows")).transform(durable)
    matched = _slice(counts, combos).groupBy("combo").agg(F.sum("_rows").alias("matched_rows"))
    by_dir = _slice(counts, dir_combos).groupBy(F.col("combo").alias("dir_combo")).agg(
        F.sum("_rows").alias("directorate_rows")
    )
    req = (
        requests.select("request_id", "pillar_count")
        .join(tagged.select("request_id", "combo", "dir_combo"), "request_id")
        .join(matched, "combo", "left")
        .join(by_dir, "dir_combo", "left")
    )
    ok = F.col("pillar_count").isNull() | (F.col("pillar_count") > 0)
    matched_rows = F.coalesce("matched_rows", F.lit(0)).cast("long")
    return req.select(
        "request_id",
        ok.alias("pillar_count_ok"),
        F.coalesce("directorate_rows", F.lit(0)).cast("long").alias("directorate_rows"),
        matched_rows.alias("matched_rows"),
        (ok & (matched_rows > 0)).alias("runnable"),
    )
