"""Incremental ingest and an incrementally merged scorecard.

Files are taken in landing order, in landing-time windows (``batch_days``
long), each file exactly once. A ledger under ``state_dir`` records every
committed batch with its file ids; it is the durable record of processed
files. A run numbers the pending batches, writes their rows in one job to a
folder of its own and only then appends their ledger entries, which name that
folder. Readers see only folders that the ledger names, so a stop at any
point loses nothing and a replayed batch adds nothing twice. A file that lands late, even with rows
collected long before, is simply pending until a run picks it up. Headers
are checked per batch: batches before a failing one are committed, and the
run then fails naming the bad files.

The scorecard merge keeps two tables, both cut into buckets of teams: the
running summary (sums are additive, so a batch's partial summary is added to
the previous one) and the pillar target, recomputed from it. A batch writes new
versions of the buckets whose teams it touches and leaves all others alone, so
the bytes written follow the batch, not the target. The ledger says which
version of each bucket is current. Keys are never deleted: a team's summary
rows only ever grow.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pillarscore.operators.scoring import (
    DEFAULT_COMMUNITY,
    MEASURE_COLUMNS,
    SUMMARY_KEYS,
    TEAM_KEYS,
    filter_rows,
    indicator_scores,
    pillar_scores,
    requirement_scores,
    status_summary,
)
from pillarscore.session import durable, sized_broadcast
from pillarscore.sources.tables import (
    ASSESSMENT_COLUMNS,
    INGEST_COLUMNS,
    SCORE_COLUMNS,
    listed_rows,
    missing_columns,
    require_headers,
    tag_source,
)

DEFAULT_BATCH_DAYS = 30
# Teams are spread over this many buckets, the unit in which the merge writes.
TEAM_BUCKETS = 16

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("window", T.LongType()),
        T.StructField("file_ids", T.ArrayType(T.LongType())),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
    ]
)


class Ledger:
    """Committed batches of one incremental job, stored as Parquet."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir}/ledger"

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def processed_files(self) -> DataFrame:
        return self.entries().select(F.explode("file_ids").alias("file_id"))

    def attempts(self) -> list[str]:
        """Folders of the runs whose rows are committed, one for each run."""
        rows = self.entries().where("attempt is not null").select("attempt").distinct().collect()
        return sorted(r.attempt for r in rows)

    def next_seq(self) -> int:
        last = self.entries().agg(F.max("seq")).first()[0]
        return 0 if last is None else int(last) + 1

    def last_seq(self) -> int | None:
        return self.entries().agg(F.max("seq")).first()[0]

    def versions(self) -> dict[int, str]:
        """The folder of the current version of every bucket."""
        written = self.entries().select("seq", "attempt", F.explode("buckets").alias("bucket"))
        newest = written.groupBy("bucket").agg(F.max_by("attempt", "seq").alias("attempt"))
        return {r.bucket: r.attempt for r in newest.collect()}

    def commit_batches(self, files: DataFrame, attempt: str | None = None, buckets: list[int] | None = None) -> None:
        """Append one entry per batch of ``files`` (columns seq, _window,
        file_id) in a single write, so the batches commit together.
        ``attempt`` names the folder that holds their rows, ``buckets`` the
        team buckets that it has new versions of."""
        entries = files.groupBy("seq", "_window").agg(F.sort_array(F.collect_list("file_id")).alias("file_ids"))
        entries = entries.select(
            F.col("seq").cast("long").alias("seq"),
            F.col("_window").cast("long").alias("window"),
            "file_ids",
            F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("committed_at"),
            F.lit(attempt).cast("string").alias("attempt"),
            (F.array(*map(F.lit, buckets)) if buckets else F.lit(None)).cast("array<int>").alias("buckets"),
        )
        entries.coalesce(1).write.mode("append").parquet(self.path)


def landing_window(batch_days: int):
    """Landing-time window number of a file: days since epoch // batch_days."""
    return F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000 * batch_days)).cast("long")


def pending_windows(workbooks: DataFrame, ledger: Ledger, batch_days: int) -> tuple[DataFrame, list[int]]:
    """Files not yet committed, with their window, and the windows in order.

    Only the distinct window numbers reach the driver (a few per year).
    """
    pending = workbooks.join(ledger.processed_files(), "file_id", "left_anti").withColumn(
        "_window", landing_window(batch_days)
    )
    windows = [r[0] for r in pending.select("_window").distinct().orderBy("_window").collect()]
    return pending, windows


def plan_batches(
    spark: SparkSession,
    workbooks: DataFrame,
    ledger: Ledger,
    batch_days: int,
    required: list[str],
) -> tuple[DataFrame, list[tuple[int, int]], int | None]:
    """Pending files with their batch sequence number, the (window, seq)
    pairs in landing order, and the first batch whose headers fail (or None).

    Batches before a failing one are still taken; the failing batch and all
    later ones wait until its files are fixed.
    """
    pending, windows = pending_windows(workbooks, ledger, batch_days)
    start = ledger.next_seq()
    order = [(w, start + i) for i, w in enumerate(windows)]
    mapping = spark.createDataFrame(order, "_window long, seq long")
    files = pending.join(F.broadcast(mapping), "_window").transform(durable)
    bad = files.where(F.size(missing_columns("header", required)) > 0).agg(F.min("seq")).first()[0]
    return files, order, bad


def _fail_on(files: DataFrame, bad: int | None, required: list[str], job: str) -> None:
    if bad is not None:
        require_headers(files.where(F.col("seq") == bad), required, f"{job}, batch {bad}")


def run_incremental_ingest(
    spark: SparkSession,
    assessments: DataFrame,
    workbooks: DataFrame,
    state_dir: str,
    batch_days: int = DEFAULT_BATCH_DAYS,
) -> DataFrame:
    """Ingest pending files in landing batches; return all committed rows.

    All pending batches are written by one job, so the check rows are scanned
    once per run however many batches are pending. The ledger entries are
    appended after the write. A call with the ``state_dir`` of an earlier one
    resumes after the last committed batch.
    """
    ledger = Ledger(spark, state_dir)
    out = f"{state_dir}/rows"
    files, order, bad = plan_batches(spark, workbooks, ledger, batch_days, INGEST_COLUMNS)
    good = [(w, s) for w, s in order if bad is None or s < bad]
    if good:
        last_good = good[-1][1]
        chosen = files.where(F.col("seq") <= last_good)
        attempt = uuid.uuid4().hex
        listed_rows(assessments, chosen, carry=["file_id", "loaded_at"]).write.parquet(f"{out}/{attempt}")
        ledger.commit_batches(chosen, attempt)
    _fail_on(files, bad, INGEST_COLUMNS, "incremental ingest")
    return committed_rows(spark, ledger, out, assessments)


def committed_rows(spark: SparkSession, ledger: Ledger, out: str, assessments: DataFrame) -> DataFrame:
    """Rows of the ledger-committed batches only; folders of unfinished
    attempts are never read."""
    schema = T.StructType(
        [assessments.schema[c] for c in ASSESSMENT_COLUMNS]
        + [
            T.StructField("source_file", T.StringType()),
            T.StructField("directorate", T.StringType()),
            T.StructField("file_id", T.LongType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    )
    attempts = ledger.attempts()
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{out}/{a}" for a in attempts))


def first_listings(workbooks: DataFrame) -> DataFrame:
    """The file id under which each path was listed first.

    A path listed again lands no new rows.
    """
    first = F.min_by("file_id", F.struct("loaded_at", "file_id"))
    return workbooks.groupBy("source_path").agg(first.alias("file_id")).select("file_id")


def run_scorecard_upsert(
    spark: SparkSession,
    assessments: DataFrame,
    workbooks: DataFrame,
    weights: DataFrame,
    state_dir: str,
    batch_days: int = DEFAULT_BATCH_DAYS,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
    buckets: int = TEAM_BUCKETS,
) -> DataFrame:
    """Merge each pending batch into the pillar target; return the target.

    The pending rows are summarised once per (batch, team, check) in a single
    scan; the merge loop then works on those partial sums only. ``buckets``
    must stay the same for one ``state_dir``.
    """
    ledger = Ledger(spark, state_dir)
    files, order, bad = plan_batches(spark, workbooks, ledger, batch_days, SCORE_COLUMNS)
    good = [(w, s) for w, s in order if bad is None or s < bad]
    bucket = F.pmod(F.xxhash64(*TEAM_KEYS), F.lit(buckets)).cast("int").alias("bucket")
    summary_schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in SUMMARY_KEYS] + [T.StructField(m, T.DoubleType()) for m in MEASURE_COLUMNS]
    )
    if good:
        chosen = files.where(F.col("seq") <= good[-1][1]).join(first_listings(workbooks), "file_id", "left_semi")
        rows = tag_source(assessments.join(sized_broadcast(chosen.select("source_path", "seq")), "source_path"))
        partials = status_summary(filter_rows(rows, directorate, community), ["seq"]).transform(durable)
        touched = {}
        for r in partials.groupBy("seq").agg(F.sort_array(F.collect_set(bucket)).alias("buckets")).collect():
            touched[r.seq] = r.buckets
    versions = ledger.versions()
    for _, seq in good:
        own, attempt = touched.get(seq, []), f"{seq}-{uuid.uuid4().hex}"
        if own:
            summary = _buckets(spark, state_dir, "summary", versions, own, summary_schema)
            summary = summary.unionByName(partials.where(F.col("seq") == seq).drop("seq")).groupBy(*SUMMARY_KEYS).agg(
                *[F.sum(m).alias(m) for m in MEASURE_COLUMNS]
            )
            path = f"{state_dir}/summary/{attempt}"
            _write_buckets(summary.select("*", bucket), path)
            summary = spark.read.schema(summary_schema).parquet(path)
            pillars = pillar_scores(indicator_scores(requirement_scores(summary, weights)))
            _write_buckets(pillars.select("*", bucket), f"{state_dir}/target/{attempt}")
        ledger.commit_batches(files.where(F.col("seq") == seq), attempt, own)
        versions |= dict.fromkeys(own, attempt)
    _fail_on(files, bad, SCORE_COLUMNS, "scorecard merge")
    empty = spark.createDataFrame([], summary_schema)
    target_schema = pillar_scores(indicator_scores(requirement_scores(empty, weights))).schema
    return _buckets(spark, state_dir, "target", versions, list(versions), target_schema)


def _write_buckets(rows: DataFrame, path: str) -> None:
    """Write a folder for each bucket, small ones by one task each."""
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def _buckets(spark: SparkSession, state_dir: str, name: str, versions: dict[int, str], wanted: list[int], schema: T.StructType) -> DataFrame:
    """The current rows of some buckets of a table."""
    paths = [f"{state_dir}/{name}/{versions[b]}/bucket={b}" for b in wanted if b in versions]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
