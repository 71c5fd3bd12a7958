"""Packing documents into sequences of a fixed length, as cutting stock.

A document longer than a sequence gives whole sequences and one rest, so all
that must be combined are pieces of at most one sequence. Their lengths are
counted in 256 classes. A linear program chooses how often to use each pattern
(how many pieces of which classes share a sequence); new patterns come from a
knapsack priced by the program's duals, until none would help. Whole counts of
patterns are taken first, and the few pieces left over are filled in from the
longest down. Pieces are then dealt to patterns by their number within their
class. Only the histogram and the patterns, both of bounded size, are on the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.llm.exchange import blocks
from pillarscore.llm.numbering import numbered
from pillarscore.llm.tokens import word_encoder
from pillarscore.session import staged

SEQUENCE_TOKENS = 4096
END_ID = 2
CLASSES = 256
# The program ends when its number of sequences is proven this close to the
# least possible.
GAP = 0.0005

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token pieces of at most ``length``, in which only the last is shorter.

    Every row's text (null: empty) is encoded whole and ends with ``end_id``.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in blocks(batches):
            out = []
            for doc, ids in zip(batch["doc_id"], encoder.encode_all(list(batch["text"]))):
                ids = np.append(ids, end_id).astype("<u4")
                doc = None if pd.isna(doc) else int(doc)
                for start in range(0, len(ids), length):
                    raw = ids[start : start + length].tobytes()
                    out.append((doc, start, len(raw) // 4, len(ids), raw))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(run, PIECE)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The pattern of highest total price that fits into one sequence."""
    value, chosen = np.zeros(CLASSES + 1), np.full(CLASSES + 1, -1)
    for room in range(1, CLASSES + 1):
        fit = np.searchsorted(sizes, room, "right")
        value[room] = value[room - 1]
        if fit:
            totals = value[room - sizes[:fit]] + prices[:fit]
            best = int(totals.argmax())
            if totals[best] > value[room] + 1e-12:
                value[room], chosen[room] = totals[best], best
    pattern, room = np.zeros(len(sizes)), CLASSES
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return float(value[CLASSES]), pattern


def plan_patterns(counts: dict[int, int], gap: float = GAP) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill by which pattern, for ``counts`` by class.

    A pattern maps classes (1 to 256, in parts of a sequence) to numbers of
    pieces. Together the patterns hold every piece exactly once.
    """
    sizes = np.array(sorted(c for c, n in counts.items() if n), int)
    if not len(sizes):
        return []
    left = np.array([counts[c] for c in sizes.tolist()], float)
    patterns = np.diag((CLASSES // sizes).astype(float))  # a column each
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ left
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(sizes, prices)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        able = change > 1e-9
        ratio = np.where(able, np.maximum(used, 0) / np.where(able, change, 1), np.inf)
        out = int(ratio.argmin())
        used -= ratio[out] * change
        used[out] = ratio[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    whole = np.floor(np.maximum(used, 0) + 1e-9)
    rest = left - patterns @ whole
    while (rest < 0).any():  # rounding of the last digit
        whole[np.flatnonzero(patterns[rest.argmin()] * whole)[0]] -= 1
        rest = left - patterns @ whole
    plan = [(int(n), patterns[:, i]) for i, n in enumerate(whole) if n]
    while rest.any():
        pattern, room = np.zeros(len(sizes)), CLASSES
        for i in np.flatnonzero(rest)[::-1]:
            pattern[i] = min(rest[i], room // sizes[i])
            room -= int(pattern[i]) * sizes[i]
        some = pattern > 0
        times = int((rest[some] // pattern[some]).min())
        plan.append((times, pattern))
        rest = rest - times * pattern
    return [(n, {int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}) for n, p in plan]


def _slots(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """For ranges of numbers within a class, the sequences they go to."""
    taken: dict[int, int] = {}
    out, sequence = [], 0
    for times, pattern in plan:
        for size, each in pattern.items():
            low = taken.get(size, 0)
            taken[size] = low + times * each
            out.append((size, low, low + times * each, each, sequence))
        sequence += times
    return out


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Pieces in a sequence follow each other without a gap and are at most
    ``length`` tokens together; sequences are numbered from 0. Works for any
    table with ``doc_id``, ``start`` and a ``length`` of 1 to ``length``; ties
    and repeated rows are packed one by one. An empty table stays empty.
    """
    spark = pieces.sparkSession
    size = F.ceil(F.col("length") * CLASSES / F.lit(length)).cast("int")
    rows = numbered(pieces.withColumn("_size", size), ["_size", "doc_id", "start"], "_number")
    counts = {r["_size"]: r["count"] for r in rows.groupBy("_size").count().collect()}
    before, firsts = 0, []
    for c in sorted(counts):
        firsts.append((c, before))
        before += counts[c]
    first = dict(firsts)
    slots = [(c, first[c] + a, first[c] + b, each, s) for c, a, b, each, s in _slots(plan_patterns(counts))]
    slots = spark.createDataFrame(slots, "_class int, _low long, _high long, _each long, _first long")
    inside = (F.col("_size") == F.col("_class")) & F.col("_number").between(F.col("_low"), F.col("_high") - 1)
    placed = rows.join(F.broadcast(slots), inside)
    sequence = F.col("_first") + F.floor((F.col("_number") - F.col("_low")) / F.col("_each"))
    placed = placed.withColumn("sequence_id", sequence)
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_number")).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return placed.select(*pieces.columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole documents and pack them into sequences of ``length`` tokens.

    Returns the rows of ``pieces`` with their token ids, ``ids_crc32`` (the
    checksum of these ids), ``sequence_id`` and ``offset``. The ids of a
    sequence are those of its pieces, put end to end by ``offset``.
    """
    # Written first: sorting by range would encode all texts a second time.
    rows = pieces(documents, tokenizer, length).withColumn("_piece", F.monotonically_increasing_id())
    rows = staged(rows, "token-pieces")
    # Only lengths are sorted and numbered; the ids move once, to their places.
    places = pack(rows.select("doc_id", "start", "length", "_piece"), length)
    placed = rows.join(places.select("_piece", "sequence_id", "offset"), "_piece").drop("_piece")
    return placed.withColumn("ids_crc32", F.crc32("ids"))
