"""Near duplicates: an exact Jaccard join on sets of five-word shingles.

1. Hashed shingles of all documents meet by key range. Those found in one
   document only can link nothing; all others return to their documents with
   their document frequency, rarest first. A document whose shared shingles
   could not reach the threshold is out from here on.
2. Documents with equal sets are joined into one.
3. Two sets that are similar enough share a shingle in their prefixes, the
   rarest quarter or so. Joining prefixes, with filters on length, position
   and suffix, gives the candidates; each pair is then verified once.
4. Large groups of near copies would have a quadratic number of pairs. So
   every set is first compared with a few hubs that it meets in its prefix.
   After that, only pairs that are not yet connected are left to compare,
   which loses no link between groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.llm import exchange
from pillarscore.llm.hashing import mixed, prefix_hashes, substring_hashes, word_bounds
from pillarscore.operators.components import component_labels
from pillarscore.session import staged

SHINGLE_WORDS = 5
# Least similarity in percent: 100 * intersection >= 75 * union.
MIN_PERCENT = 75
# Rounds of comparing each set with one hub.
HUB_ROUNDS = 2
# Groups of the suffix filter's histogram.
SUFFIX_GROUPS = 8

_SHINGLE, _DOCUMENT = 0, 1
_ENTRY = [np.uint32, np.uint16, np.int64, np.uint32]
_SHARED = [np.uint64, np.int64, np.uint32, np.int32]
_SIZE = [np.int64, np.uint32, np.int64]


def shingle_set(raw: bytes) -> np.ndarray:
    """Hashes of the distinct shingles of a UTF-8 text.

    Letters A-Z count as lower case; words stand between ASCII white space. A
    text of one to four words has its whole sequence as its only shingle.
    """
    data = np.frombuffer(raw.lower(), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = substring_hashes(prefix_hashes(data), starts, ends)
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return np.unique(mixed(out))


def _owner_part(doc: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(doc.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def _send(bits: int, unique: bool):
    """All shingles and set sizes; where ids are ``unique``, shingles carry no checksum."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in exchange.blocks(batches):
            raw = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
            sets = [shingle_set(r) for r in raw]
            sizes = np.array([len(s) for s in sets], np.int64)
            doc = exchange.ids_of(batch["doc_id"])
            crc = np.array([exchange.checksum(r) for r in raw], np.uint32)
            part, low = exchange.split_keys(np.concatenate(sets), bits)
            owner = np.repeat(np.zeros_like(crc) if unique else crc, sizes)
            rows = list(exchange.parcels(part, [*low, np.repeat(doc, sizes), owner], _SHINGLE))
            # The sizes travel along, to meet the shared shingles at the end.
            rows += exchange.parcels(_owner_part(doc, bits), [doc, crc, sizes], _DOCUMENT)
            yield exchange.frame(rows)

    return run


def _shared(bits: int):
    """Of one key range, the shingles of two or more documents."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sent = rows["kind"] == _SHINGLE
        low, high, doc, crc = exchange.unpack(list(rows["body"][sent]), _ENTRY)
        keys = exchange.join_keys(key[0], low, high)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        counts = np.diff(np.append(first, len(keys)))
        counts = np.repeat(counts, counts)
        some = counts > 1
        order = order[some]
        columns = [keys[some], doc[order], crc[order], counts[some].astype(np.int32)]
        out = list(exchange.parcels(_owner_part(doc[order], bits), columns, _SHINGLE))
        out += [(key[0], _DOCUMENT, body) for body in rows["body"][~sent]]
        return exchange.frame(out)

    return run


def _least_overlap(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` must share with any set it links to."""
    return -(-n * MIN_PERCENT // 100)


def _collect(unique: bool):
    """One row per document, with its shared shingles in rare-first order."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sent = rows["kind"] == _SHINGLE
        keys, doc, crc, count = exchange.unpack(list(rows["body"][sent]), _SHARED)
        order = np.lexsort((keys, count, crc, doc))
        keys, doc, crc = keys[order], doc[order], crc[order]
        change = (doc[1:] != doc[:-1]) | (crc[1:] != crc[:-1])
        first = np.flatnonzero(np.append(True, change)) if len(keys) else np.zeros(0, int)
        ends = np.append(first[1:], len(keys))
        at = {(d, c): (a, b) for d, c, a, b in zip(doc[first].tolist(), crc[first].tolist(), first, ends)}
        out = []
        for d, c, n in zip(*(x.tolist() for x in exchange.unpack(list(rows["body"][~sent]), _SIZE))):
            a, b = at.get((d, 0 if unique else c), (0, 0))
            tokens = list(dict.fromkeys(keys[a:b].tolist()))  # rows given twice sent theirs twice
            linkable = n > 0 and len(tokens) >= _least_overlap(n)
            out.append((None if d == exchange.NULL_ID else d, c, n, np.array(tokens, np.uint64).tobytes() if linkable else None))
        return pd.DataFrame(out, columns=["doc_id", "crc", "n", "tokens"]).astype({"doc_id": "Int64"})

    return run


def _postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shared part of each set's prefix, one row per shingle."""
    for batch in batches:
        out = []
        for key, n, body in zip(batch["set"], batch["n"], batch["tokens"]):
            tokens = np.frombuffer(body, np.uint64)
            alone = n - len(tokens)  # shingles of no other document come first
            groups = np.eye(SUFFIX_GROUPS, dtype=np.int32)[(tokens % np.uint64(SUFFIX_GROUPS)).astype(int)]
            after = groups[::-1].cumsum(axis=0)[::-1] - groups
            for i in range(max(0, n - int(_least_overlap(n)) + 1 - alone)):
                out.append((tokens[i].astype(np.int64), key, n, alone + i, after[i].tolist()))
        yield pd.DataFrame(out, columns=["shingle", "set", "n", "at", "after"])


def _fits(n: str, m: str):
    """Length filter: the smaller set alone must reach the threshold."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * MIN_PERCENT


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, by exact overlap."""

    @F.pandas_udf("boolean")
    def similar(n: pd.Series, a: pd.Series, m: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for n1, x, n2, y in zip(n, a, m, b):
            both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
            common = len(both) - len(np.unique(both))
            out.append(100 * common >= MIN_PERCENT * (n1 + n2 - common))
        return pd.Series(out, dtype=bool)

    left = sets.select(F.col("set").alias("a"), F.col("n").alias("n1"), F.col("tokens").alias("t1"))
    right = sets.select(F.col("set").alias("b"), F.col("n").alias("n2"), F.col("tokens").alias("t2"))
    found = pairs.join(left, "a").join(right, "b")
    return found.where(similar("n1", "t1", "n2", "t2")).select("a", "b")


def _hub_pairs(postings: DataFrame, seed: int) -> DataFrame:
    """Each set with one hub: the same few sets for all that meet them."""
    hub = F.struct(F.xxhash64("set", F.lit(seed)).alias("rank"), F.col("set").alias("b"), F.col("n").alias("m"))
    hubs = postings.groupBy("shingle").agg(F.min(hub).alias("hub"), F.count("*").alias("sets"))
    met = postings.join(hubs.where("sets > 1"), "shingle").where(F.col("set") != F.col("hub.b"))
    met = met.where(_fits("n", "hub.m"))
    return met.groupBy(F.col("set").alias("a")).agg(F.min("hub").alias("hub")).select("a", "hub.b")


def _labelled(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings in shingles where several components meet.

    Adds each set's component and the largest one in the shingle's list.
    """
    labels = labels.withColumnRenamed("node", "set")
    p = postings.join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    sizes = p.groupBy("shingle", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.count("*").alias("groups"))
    return p.join(main.where("groups > 1"), "shingle").transform(staged, "open-postings")


def _outsider_pairs(p: DataFrame) -> DataFrame:
    """Sets outside a list's largest component, with one member of it each.

    Every shingle has a member of its own, so a set meets many of them.
    """
    member = F.struct(F.xxhash64("set", "shingle").alias("rank"), F.col("set").alias("b"), F.col("n").alias("m"))
    members = p.where("label = main").groupBy("shingle").agg(F.min(member).alias("hub"))
    met = p.where("label != main").join(members, "shingle").where(_fits("n", "hub.m"))
    return met.select(F.col("set").alias("a"), "hub.b").distinct()


def _open_pairs(p: DataFrame) -> DataFrame:
    """Candidate pairs of sets that no chain of links connects yet.

    In each shingle's list, the largest component need not be compared within
    itself, so its members only meet the sets of other components.
    """
    x, y = p.where("label != main").alias("x"), p.alias("y")
    # Nothing before the first common shingle is shared: what follows is all.
    suffix = F.aggregate(F.zip_with("x.after", "y.after", lambda v, w: F.least(v, w)), F.lit(1), lambda s, v: s + v)
    rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    need = MIN_PERCENT * (F.col("x.n") + F.col("y.n"))
    pairs = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.label") != F.col("y.label"))
        & ((F.col("y.label") == F.col("y.main")) | (F.col("x.set") < F.col("y.set")))
        & _fits("x.n", "y.n")
        & (rest * (100 + MIN_PERCENT) >= need)
        & (suffix * (100 + MIN_PERCENT) >= need),
    )
    return pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles and component_id.

    ``crc`` and ``component_crc`` are checksums of the texts, which tell rows
    with one id apart.
    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the own one included. Two documents link when their sets of five-word
    shingles have a Jaccard similarity of 0.75 or more; a document without
    words links with nothing. A null id names a component only if no linked
    document has an id.
    """
    # Sorting takes many times the memory of what it sorts, so ranges are small.
    bits = exchange.range_bits(documents) + 2
    # A checksum with each shingle takes a third of the shuffled bytes.
    unique = documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    sent = documents.select("doc_id", "text").mapInPandas(_send(bits, unique), exchange.PARCEL)
    shared = sent.groupBy("part").applyInPandas(_shared(bits), exchange.PARCEL)
    found = shared.groupBy("part").applyInPandas(_collect(unique), "doc_id long, crc long, n long, tokens binary")
    # Equal sets have equal tokens; a set with shingles of its own has no equal.
    equal = F.when(F.octet_length("tokens") == F.col("n") * 8, F.xxhash64("tokens", "n"))
    found = found.withColumn("set", F.coalesce(equal, F.xxhash64("doc_id", "crc", "n")))
    found = found.transform(staged, "shingle-sets")

    linkable = found.where("tokens is not null")
    owner = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "crc")
    chosen = linkable.groupBy("set").agg(F.min(owner).alias("o")).select("set", "o.doc_id", "o.crc")
    same = F.col("f.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("f.crc") == F.col("c.crc"))
    sets = chosen.alias("c").join(linkable.dropDuplicates(["doc_id", "crc"]).alias("f"), same)
    sets = sets.select("c.set", "f.n", "f.tokens").transform(staged, "distinct-sets")
    schema = "shingle long, set long, n long, at long, after array<int>"
    postings = sets.mapInPandas(_postings, schema).transform(staged, "prefixes")

    hubs = _hub_pairs(postings, 0)
    for seed in range(1, HUB_ROUNDS):
        hubs = hubs.union(_hub_pairs(postings, seed))
    links = _verified(hubs.distinct(), sets).transform(staged, "hub-links")
    labels = component_labels(links)
    more = _verified(_outsider_pairs(_labelled(postings, labels)), sets)
    links = links.union(more).transform(staged, "hub-links")
    labels = component_labels(links)
    rest = _verified(_open_pairs(_labelled(postings, labels)), sets)
    labels = component_labels(links.union(rest))

    rows = found.join(labels.withColumnRenamed("node", "set"), "set", "left")
    # A document that can link to nothing forms a group with its equals only.
    rows = rows.withColumn("label", F.coalesce("label", "set"))
    least = rows.groupBy("label").agg(F.min(owner).alias("o"))
    return rows.join(least, "label").select(
        "doc_id",
        "crc",
        F.col("n").alias("n_shingles"),
        F.col("o.doc_id").alias("component_id"),
        F.col("o.crc").alias("component_crc"),
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates.

    The row with the smallest id stays, with any exact repeats of that row
    (same id, same text). A null id yields to all others.
    """
    groups = near_duplicates(documents)
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("crc") == F.col("component_crc"))
    keep = groups.where(first).select("doc_id", "crc").distinct()
    text = F.crc32(F.coalesce("documents.text", F.lit("")))
    null = F.lit(exchange.NULL_ID)
    same = F.coalesce("documents.doc_id", null) == F.coalesce("keep.doc_id", null)
    return documents.alias("documents").join(keep.alias("keep"), same & (text == F.col("keep.crc")), "left_semi")
