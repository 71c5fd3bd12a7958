"""Pages written to WARC archives, and archives read back in parallel.

Writing: pages with equal payloads of a certain size are stored once, as a
``response`` record; the others become ``revisit`` records that name it.

Reading: an archive is cut at every ``WARC/1.0`` line, so that many tasks can
read one file. Such a line may also stand inside a payload. Every cut
therefore is only a candidate for a record, with the offset at which its
declared length says that the next record starts. These links are followed
from the start of the file by pointer jumping: first within windows of the
file, then from window to window, twice as far in each round. Candidates that
are never reached belong to the payload around them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillarscore.session import durable, fresh_dir, sized_broadcast

VERSION = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
LEAST_SHARED = 1000  # bytes from which equal payloads are stored once
WINDOW_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line; empty if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8, empty if it is null. Of pages with equal
    payloads of at least ``least_shared`` bytes, the largest page_id holds the
    payload. Rows that repeat that page_id hold it, too. A null page_id or url
    gives no header line; line breaks in a url are percent-encoded.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    large = F.col("size") >= least_shared
    shared = own.where(large).groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("pages"))
    shared = shared.where("pages > 1").drop("pages").transform(durable)
    rows = own.join(sized_broadcast(shared), "digest", "left")
    again = F.coalesce(large & F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id")), F.lit(False))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit(BLANK),
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(VERSION),
        _line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(now)),
        _line("WARC-Target-URI", url),
        _line("WARC-Refers-To", F.when(again, _record_id(F.col("first_id")))),
        _line("WARC-Profile", F.when(again, F.lit(SAME_PAYLOAD))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(BLANK), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def header(head: str, name: str) -> Column:
    """The value of a header line, or null."""
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _cut(spark: SparkSession, path: str) -> DataFrame:
    """The archive between its version lines, numbered in reading order.

    ``length`` is what the text needs to be a whole record, or null. The table
    is written once: the numbers stay the same when executors are lost.
    """
    text = spark.read.option("lineSep", VERSION).text(path)
    head = F.substring_index("value", BLANK, 1)
    rows = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value",
        F.octet_length("value").cast("long").alias("size"), head.alias("head"),
    )
    length = F.octet_length("head") + len(2 * BLANK) + header("head", "Content-Length").try_cast("long")
    rows = rows.select("file", "block", "place", "value", "size", length.alias("length"))
    out = fresh_dir(spark, "archive-cuts")
    rows.write.option("compression", "zstd").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def _candidates(cuts: DataFrame) -> DataFrame:
    """Every cut with its offset ``at`` and the offset ``to`` of its successor."""
    step = F.col("size") + len(VERSION)
    cuts = cuts.select("file", "block", "place", "size", "length")
    earlier = Window.orderBy("block").partitionBy("file").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cuts.groupBy("file", "block").agg(F.sum(step).alias("bytes"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("base") + F.coalesce(F.sum(step).over(inside), F.lit(0)) - len(VERSION)
    rows = cuts.join(sized_broadcast(blocks), ["file", "block"]).withColumn("at", at)
    whole = F.coalesce(F.col("length") == F.col("size"), F.lit(False))
    return rows.select("file", "place", "at", (F.col("at") + len(VERSION) + F.col("length")).alias("to"), whole.alias("whole"))


def _successors(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by ``at``: the row each one links to, itself if none,
    and whether its link leads to an offset after the last row."""
    at, to = rows["at"].to_numpy(), rows["to"].fillna(-1).to_numpy(np.int64)
    found = np.minimum(np.searchsorted(at, to), len(at) - 1)
    inside = (at[found] == to) & (to > at)
    return np.where(inside, found, np.arange(len(at))), to > at[-1]


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each candidate of one window leaves the window."""
    rows = rows.sort_values("at", ignore_index=True)
    last, leaves = _successors(rows)
    for _ in range(len(rows).bit_length()):
        last = last[last]
    out = pd.DataFrame({"file": rows["file"], "at": rows["at"], "to": rows["to"].to_numpy()[last]})
    return out[leaves[last]]


def _reached(rows: pd.DataFrame) -> pd.DataFrame:
    """Which candidates of one window the chain from its entry visits."""
    rows = rows.sort_values("at", ignore_index=True)
    following, _ = _successors(rows)
    seen = np.zeros(len(rows), bool)
    for i in np.flatnonzero(rows["entry"]).tolist():
        while not seen[i]:
            seen[i] = True
            i = following[i]
    return rows.assign(reached=seen)[["file", "place", "at", "to", "whole", "reached"]]


def _entries(candidates: DataFrame, window_bytes: int) -> DataFrame:
    """The first true record of every window, by pointer jumping from offset 0."""
    window = F.floor(F.col("at") / window_bytes)
    exits = candidates.groupBy("file", window).applyInPandas(_exits, "file string, at long, to long")
    starts = exits.select("file", F.col("to").alias("at")).distinct()
    known = candidates.select("file", "at")
    jumps = exits.join(starts.union(known.where("at = 0")), ["file", "at"], "left_semi")
    targets = known.select("file", F.col("at").alias("to"))
    jumps = jumps.join(targets, ["file", "to"], "left_semi").transform(durable)
    reached = known.where("at = 0")
    while jumps.limit(1).count():
        reached = reached.union(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).transform(durable)
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")).transform(durable)
    return reached


def read_archive(spark: SparkSession, path: str, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """The records of all WARC files of a folder: file, head, block (bytes).

    ``head`` holds the header lines. A file is read up to the first place
    where no record follows; a record that ends neither at another one nor at
    the end of its file is left out. An empty folder gives no rows.
    """
    cuts = _cut(spark, path)
    candidates = _candidates(cuts).transform(durable)
    entries = _entries(candidates, window_bytes).withColumn("entry", F.lit(True))
    window = F.floor(F.col("at") / window_bytes)
    marked = candidates.join(entries, ["file", "at"], "left").withColumn("entry", F.coalesce("entry", F.lit(False)))
    schema = "file string, place long, at long, to long, whole boolean, reached boolean"
    marked = marked.groupBy("file", window).applyInPandas(_reached, schema)
    # Few cuts are no whole record: those at a version line inside a payload.
    parts = marked.where("not (whole and reached)").transform(durable)

    by_offset = Window.partitionBy("file").orderBy("at")
    start = F.last(F.when(F.col("reached"), F.struct("at", "to")), ignorenulls=True).over(by_offset)
    owned = parts.withColumn("record", start).where("at < record.to")
    texts = cuts.select("place", F.col("value").cast("binary").alias("value"))
    pieces = texts.join(sized_broadcast(owned.select("place", "file", "at", "record")), "place")
    joined = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("pieces"))
    glue = F.lit(VERSION).cast("binary")
    value = F.aggregate(
        F.slice("pieces", 2, F.greatest(F.size("pieces") - 1, F.lit(0))), F.col("pieces")[0]["value"],
        lambda text, piece: F.concat(text, glue, piece["value"]),
    )
    size = F.col("record.to") - F.col("record.at") - len(VERSION)
    joined = joined.select("file", value.alias("value"), size.alias("length")).where(F.octet_length("value") == F.col("length"))

    whole = cuts.where("length = size").join(sized_broadcast(parts.select("place")), "place", "left_anti")
    records = whole.select("file", F.col("value").cast("binary").alias("value")).union(joined.select("file", "value"))
    records = records.withColumn("head", F.substring_index(F.col("value").cast("string"), BLANK, 1))
    begin = F.octet_length("head") + len(BLANK)
    block = F.substring("value", begin + 1, F.octet_length("value") - begin - len(BLANK))
    return records.select("file", "head", block.alias("block"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Pages of archives that ``write_archive`` wrote, from their records.

    Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload (bytes). The size and digest of a response are
    those of the payload read; a revisit declares those of its response, and
    its payload is null.
    """

    def page(name: str) -> Column:
        return F.regexp_extract(F.coalesce(header("head", name), F.lit("")), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    rows = records.select("*", http.alias("http"), header("head", "WARC-Type").alias("record_type"))
    response = F.col("record_type") == "response"
    begin = F.octet_length("http") + len(BLANK)
    payload = F.when(response, F.substring("block", begin + 1, F.octet_length("block") - begin))
    rows = rows.withColumn("payload", payload)
    declared = F.regexp_extract(F.coalesce(header("head", "WARC-Payload-Digest"), F.lit("")), "^sha1:(.*)$", 1)
    return rows.select(
        page("WARC-Record-ID").alias("page_id"),
        header("head", "WARC-Target-URI").alias("url"),
        "record_type",
        page("WARC-Refers-To").alias("refers_to"),
        F.when(response, F.octet_length("payload")).otherwise(header("http", "Content-Length").try_cast("int")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(declared).alias("payload_digest"),
        "payload",
    )
