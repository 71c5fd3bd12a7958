"""Benchmark items that stand inside documents, found by MinHash containment.

Comparing a short item with a long document by the usual MinHash fails: their
Jaccard similarity is tiny even if the document holds the whole item. Instead
the item's own smallest shingle hashes are looked up in the document; the share
found estimates how much of the item is there. Items are divided by size, and
each division takes as many hashes as it needs to miss nothing: an item of n
shingles that is contained to three quarters lacks at most n/4 of them, so of
more than n/4 hashes some must be found. Every candidate is then verified with
the exact shingles. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarscore.session import sized_broadcast, staged

SHINGLE_WORDS = 5
MIN_PERCENT = 75
SPACE = r"[\x09-\x0D ]+"


def _with_words(rows: DataFrame) -> DataFrame:
    """Rows whose ``text`` has words, with the array ``words`` in lower case.

    The words are a column of their own, because expressions that name them
    several times would otherwise split the text as often.
    """
    rows = rows.where(F.col("text").rlike(r"[^\x09-\x0D ]"))
    return rows.withColumn("words", F.split(F.lower(F.regexp_replace("text", f"^{SPACE}|{SPACE}$", "")), SPACE))


def _shingles(words: str) -> Column:
    """Structs of five neighbouring elements, null beyond the end."""
    count = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    return F.arrays_zip(*(F.slice(words, k + 1, count).alias(f"w{k}") for k in range(SHINGLE_WORDS)))


def _hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``hashes``, the words as numbers."""
    return rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def _strings(words: str) -> Column:
    """The distinct shingles of a text as strings."""
    parts = [f"w{k}" for k in range(SHINGLE_WORDS)]
    return F.array_distinct(F.transform(_shingles(words), lambda s: F.concat_ws(" ", *(s[p] for p in parts))))


def item_sketches(items: DataFrame) -> DataFrame:
    """One row per looked-up hash: item, hash, and how many must be found."""
    hashes = F.array_sort(F.array_distinct(F.transform(_shingles("hashes"), lambda s: F.xxhash64(s))))
    n = F.size("shingles")
    division = F.floor(F.log2(n))
    taken = F.greatest(F.lit(1), F.pow(F.lit(2), division - 1)).cast("int")
    return items.select(
        "item", F.explode(F.slice(hashes, 1, taken)).alias("hash"), (taken - F.floor(n / 4)).alias("needed")
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, crc (checksum of the text), item_id, n_shingles of the
    item and n_shared. A pair is returned if the document has at least 75 % of
    the item's distinct five-word shingles, ignoring case. A text of fewer
    than five words is one shingle as a whole, so an item that short is found
    only in texts that equal it, not inside longer ones. Texts that are null
    or without words match nothing. Repeated rows count once.
    """
    items = _hashed(_with_words(benchmark.select("item_id", "text").distinct()))
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), "hashes", _strings("words").alias("shingles"))
    items = items.transform(staged, "benchmark-shingles")
    sketches = item_sketches(items)

    rows = documents.select("doc_id", "text", F.crc32("text").alias("crc"))
    words = _hashed(_with_words(rows)).select("doc_id", "crc", F.explode(_shingles("hashes")).alias("s"))
    hashed = words.select("doc_id", "crc", F.xxhash64(*(f"s.w{k}" for k in range(SHINGLE_WORDS))).alias("hash"))
    hits = hashed.join(sized_broadcast(sketches), "hash").distinct()
    found = hits.groupBy("doc_id", "crc", "item").agg(F.count("*").alias("found"), F.first("needed").alias("needed"))
    pairs = found.where("found >= needed").select("doc_id", "crc", "item").transform(staged, "leak-candidates")

    near = sized_broadcast(pairs.groupBy("doc_id", "crc").agg(F.collect_set("item").alias("items")))
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.crc") == F.col("p.crc"))
    texts = rows.alias("d").join(near.alias("p"), same).select("d.*", "p.items").dropDuplicates(["doc_id", "crc"])
    texts = _with_words(texts).select("doc_id", "crc", "items", _strings("words").alias("there"))
    checked = texts.withColumn("item", F.explode("items")).join(sized_broadcast(items), "item")
    shared = F.size(F.array_intersect("shingles", "there"))
    return checked.select(
        "doc_id", "crc", "item_id", F.size("shingles").alias("n_shingles"), shared.alias("n_shared")
    ).where(100 * F.col("n_shared") >= MIN_PERCENT * F.col("n_shingles"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that contain a benchmark item."""
    leaks = find_leaks(documents, benchmark).select("doc_id", "crc").distinct().transform(staged, "leaks")
    same = F.col("documents.doc_id").eqNullSafe(F.col("leaks.doc_id"))
    same = same & (F.crc32("documents.text") == F.col("leaks.crc"))
    return documents.alias("documents").join(sized_broadcast(leaks).alias("leaks"), same, "left_anti")
