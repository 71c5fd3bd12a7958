"""Repeated passages, found by content-defined chunks.

A gear rolling hash over the last bytes decides where a chunk ends, so equal
passages are cut alike wherever they stand, and an insertion changes only the
chunks it touches. A chunk whose digest occurred earlier (in a document with a
smaller id, or earlier in the same one) is a repeat; unbroken runs of repeats
that are long enough are removed from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.llm import exchange
from pillarscore.llm.hashing import BYTES, prefix_hashes, substring_hashes

# A chunk starts where the rolling hash is smaller than at this many bytes on
# both sides; chunks are then about twice as long on average.
REACH = 16
# Repeats are removed in unbroken runs of at least this many characters.
MIN_RUN = 120

_ENTRY = [np.uint32, np.uint16, np.int64, np.uint32, np.int32, np.int32]
KEEP = "array<struct<start: int, length: int>>"


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the chunks of a text start, 0 first."""
    gear = BYTES[data]
    for step in (1, 2, 4, 8, 16):  # the hash of the last 32 bytes
        gear[step:] = gear[step:] + (gear[:-step] << np.uint64(step))
    edge = np.full(REACH, np.iinfo(np.uint64).max)
    least = np.concatenate([edge, gear, edge])
    for step in (1, 2, 4, 8):  # the smallest of the next 16
        least = np.minimum(least[:-step], least[step:])
    n = len(data)
    cuts = np.flatnonzero((least[:n] > gear) & (least[REACH + 1 : REACH + 1 + n] > gear))
    inside = (data & 0xC0) == 0x80  # never cut inside a character
    for _ in range(3):
        cuts = cuts + (inside[np.minimum(cuts, n - 1)] & (cuts < n))
    return np.unique(np.concatenate([[0], cuts[cuts < n]]))


def _cut(bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in exchange.blocks(batches):
            found = []
            for doc, text in zip(exchange.ids_of(batch["doc_id"]), batch["text"]):
                if not text:
                    continue
                raw = text.encode("utf-8", "surrogatepass")
                data = np.frombuffer(raw, np.uint8)
                starts = chunk_starts(data)
                ends = np.append(starts[1:], len(data))
                keys = substring_hashes(prefix_hashes(data), starts, ends)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                n = len(keys)
                found.append((
                    keys, np.full(n, doc), np.full(n, exchange.checksum(raw), np.uint32),
                    chars[starts].astype(np.int32), chars[ends].astype(np.int32),
                ))
            if found:
                keys, *rest = map(np.concatenate, zip(*found))
                part, low = exchange.split_keys(keys, bits)
                yield exchange.frame(list(exchange.parcels(part, [*low, *rest])))

    return run


def _repeats(bits: int):
    """Of one range of digests, all chunks but the first with each digest."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high, doc, crc, start, end = exchange.unpack(list(rows["body"]), _ENTRY)
        keys = exchange.join_keys(0, low, high)
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        some = order[np.append(same, False) | np.append(False, same)]
        some = some[np.lexsort((start[some], crc[some], doc[some], keys[some]))]
        # Rows given twice sent their chunks twice: those are no repeats.
        other = np.any([np.diff(c[some]) != 0 for c in (doc, crc, start)], axis=0)
        later = some[1:][(np.diff(keys[some]) == 0) & other]
        to = (doc[later].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
        columns = [doc[later], crc[later], start[later], end[later]]
        return exchange.frame(list(exchange.parcels(to.astype(np.int64), columns)))

    return run


def _runs(min_run: int):
    """Per document with a long enough run of repeats, what to keep of it."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        doc, crc, start, end = exchange.unpack(list(rows["body"]), _ENTRY[2:])
        order = np.lexsort((start, crc, doc))
        doc, crc, start, end = doc[order], crc[order], start[order], end[order]
        joined = (doc[1:] == doc[:-1]) & (crc[1:] == crc[:-1]) & (start[1:] <= end[:-1])
        first = np.flatnonzero(np.append(True, ~joined))
        last = np.append(first[1:], len(doc)) - 1
        long = end[last] - start[first] >= min_run
        first, last = first[long], last[long]
        out: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for f, t in zip(first.tolist(), last.tolist()):
            out.setdefault((int(doc[f]), int(crc[f])), []).append((int(start[f]), int(end[t])))
        rows = []
        for (i, c), spans in out.items():
            starts = [0, *(b for _, b in spans)]
            ends = [*(a for a, _ in spans), np.iinfo(np.int32).max]
            keep = [{"start": a + 1, "length": b - a} for a, b in zip(starts, ends) if b > a]
            rows.append((i, c, keep, sum(b - a for a, b in spans), len(spans)))
        return pd.DataFrame(rows, columns=["owner", "crc", "keep", "n_removed", "n_spans"])

    return run


def remove_repeats(documents: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """``documents`` with repeated passages removed from ``text``.

    Adds ``n_removed`` (characters) and ``n_spans`` (removed runs); further
    columns stay as they are, except that existing ones of these two names are
    replaced. What remains on both sides of a removed run is joined by a
    space. The earliest copy of a passage stays. Null and empty texts stay as
    they are. Rows that share id and text count as one document and get the
    same result; a null id sorts first.
    """
    bits = exchange.range_bits(documents)
    chunks = documents.select("doc_id", "text").mapInPandas(_cut(bits), exchange.PARCEL)
    later = chunks.groupBy("part").applyInPandas(_repeats(bits), exchange.PARCEL)
    runs = later.groupBy("part").applyInPandas(
        _runs(min_run), f"owner long, crc long, keep {KEEP}, n_removed long, n_spans long"
    )
    rest = documents.drop("n_removed", "n_spans").alias("d")
    own = F.coalesce(F.col("d.doc_id"), F.lit(exchange.NULL_ID))
    joined = rest.join(
        runs.alias("r"), (own == F.col("r.owner")) & (F.crc32(F.col("d.text")) == F.col("r.crc")), "left"
    )
    pieces = F.transform("r.keep", lambda k: F.substring(F.col("d.text"), k["start"], k["length"]))
    text = F.when(F.col("r.keep").isNull(), F.col("d.text")).otherwise(F.array_join(pieces, " "))
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in rest.columns),
        F.coalesce("r.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("r.n_spans", F.lit(0)).alias("n_spans"),
    )
