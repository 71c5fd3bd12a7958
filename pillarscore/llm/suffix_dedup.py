"""Repeated 100-byte strings, found exactly by sorting suffixes.

1. Every 100-byte window is filed under the smallest hash among its 50-byte
   substrings. Equal windows have the same smallest hash, and neighbouring
   windows mostly share theirs, so a text becomes few fragments.
2. Fragments whose hash occurs once in the corpus hold no repeat. The others
   are sent, with their bytes, to the task of their hash.
3. There, equal fragments are reduced to the earliest. Of the rest, all
   suffixes whose first 100 bytes share their hash with another are sorted: by
   their first eight bytes, then by mergesort. A comparison finds the common
   length of two suffixes by binary search over hashes of their prefixes, in a
   logarithmic number of steps.
   Neighbours with 100 bytes in common are compared byte by byte, so a hash
   collision cannot remove text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.llm import exchange
from pillarscore.llm.hashing import powers, prefix_hashes, substring_hashes

WINDOW = 100
GRAM = 50

_FILED = [np.uint32, np.uint16, np.int64, np.uint32, np.int32, np.int32]
_FRAGMENT = [np.int64, np.int64, np.uint32, np.int32, np.int32]
_SPAN = [np.int64, np.uint32, np.int32, np.int32]


def fragments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first window and number of windows of each fragment of a text.

    The number is negative if the hash stands more than once in the text: such
    a fragment may repeat itself.
    """
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    starts = np.arange(len(data) - GRAM + 1)
    least = grams = substring_hashes(prefix_hashes(data), starts, starts + GRAM)
    width, wanted = 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    keys, count = least[first], np.diff(np.append(first, len(least)))
    # The lowest bits tell most other substrings from the fragments' own.
    bits = np.uint64(0xFFFF)
    own = np.zeros(1 << 16, bool)
    own[keys & bits] = True
    values, times = np.unique(grams[own[grams & bits]], return_counts=True)
    return keys, first, np.where(np.isin(keys, values[times > 1]), -count, count)


def _file(bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in exchange.blocks(batches):
            found = []
            for doc, text in zip(exchange.ids_of(batch["doc_id"]), batch["text"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                keys, first, count = fragments(np.frombuffer(raw, np.uint8))
                n = len(keys)
                crc = np.full(n, exchange.checksum(raw), np.uint32)
                found.append((keys, np.full(n, doc), crc, first.astype(np.int32), count.astype(np.int32)))
            keys, *rest = map(np.concatenate, zip(*found))
            part, low = exchange.split_keys(keys, bits)
            yield exchange.frame(list(exchange.parcels(part, [*low, *rest])))

    return run


def _owner_part(doc: np.ndarray, bits: int) -> np.ndarray:
    return ((doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _met(bits: int):
    """Of one range of hashes, the fragments that do not stand alone."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high, doc, crc, first, count = exchange.unpack(list(rows["body"]), _FILED)
        keys = exchange.join_keys(key[0], low, high)
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        some = order[np.append(same, False) | np.append(False, same) | (count[order] < 0)] if len(keys) else order
        columns = [keys[some].astype(np.int64), doc[some], crc[some], first[some], count[some]]
        return exchange.frame(list(exchange.parcels(_owner_part(doc[some], bits), columns)))

    return run


def _by_document(kinds: list, at: int):
    """One row per document with its packed entries; ``at``: the id's column."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        columns = exchange.unpack(list(rows["body"]), kinds)
        doc, crc = columns[at], columns[at + 1]
        order = np.lexsort((columns[at + 3], columns[at + 2], crc, doc))
        # Rows given twice sent their entries twice.
        new = np.any([np.diff(c[order]) != 0 for c in columns[at : at + 4]], axis=0) if len(doc) else []
        order = order[np.append(True, new)] if len(doc) else order
        columns, doc, crc = [c[order] for c in columns], doc[order], crc[order]
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (crc[1:] != crc[:-1]))) if len(doc) else []
        ends = np.append(first[1:], len(doc)).astype(int) if len(doc) else []
        out = [(doc[a], crc[a], exchange.pack(*(c[a:b] for c in columns))) for a, b in zip(first, ends)]
        return pd.DataFrame(out, columns=["owner", "crc", "entries"])

    return run


def _send_bytes(bits: int):
    """Fragments with their bytes, to the range of their hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in exchange.blocks(batches):
            columns = exchange.unpack(list(batch["entries"]), _FRAGMENT)
            # A fragment is called by the place of its bytes in this block.
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            width = sum(np.dtype(k).itemsize for k in _FRAGMENT)
            counts = [len(e) // width for e in batch["entries"]]
            shift = np.repeat(np.cumsum([0, *map(len, texts[:-1])]), counts)
            whole = b"".join(texts)
            mask = np.uint64((1 << bits) - 1)
            part = (columns[0].astype(np.uint64) & mask).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = [0, *(np.flatnonzero(np.diff(part[order])) + 1).tolist(), len(order)]
            rows = []
            for a, b in zip(bounds, bounds[1:]):
                own = order[a:b]
                if not len(own):
                    continue
                begin = shift[own] + columns[3][own]
                end = begin + abs(columns[4][own]) + WINDOW - 1
                body = b"".join(whole[x:y] for x, y in zip(begin.tolist(), end.tolist()))
                head = np.array([len(own)], np.uint32).tobytes()
                rows.append((int(part[own[0]]), 0, head + exchange.pack(*(c[own] for c in columns)) + compressor.compress(body)))
            yield exchange.frame(rows)

    return run


class Suffixes:
    """Suffixes of a byte array, compared by hashes of their prefixes."""

    def __init__(self, data: np.ndarray):
        self.data = np.append(data, np.zeros(WINDOW, np.uint8))
        self.prefix = prefix_hashes(self.data)
        self.inverse = powers(len(self.prefix))[1]

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int = WINDOW) -> np.ndarray:
        """Whether the first ``size`` bytes of two suffixes have equal hashes."""
        x = (self.prefix[a + size] - self.prefix[a]) * self.inverse[a]
        return x == (self.prefix[b + size] - self.prefix[b]) * self.inverse[b]

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, 0 or positive as ``a`` sorts before, with or after ``b``.

        Only the first 100 bytes count. The common beginning of unequal
        suffixes is found by binary search.
        """
        out = np.zeros(len(a), np.int16)
        differ = np.flatnonzero(~self.equal(a, b))
        a, b = a[differ], b[differ]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), WINDOW - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        out[differ] = self.data[a + low].astype(np.int16) - self.data[b + low]
        return out

    def shared(self, starts: np.ndarray) -> np.ndarray:
        """Which of ``starts`` begin a string whose hash others have, too."""
        hashes = substring_hashes(self.prefix, starts, starts + WINDOW)
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        out = np.zeros(len(starts), bool)
        out[order] = np.append(same, False) | np.append(False, same)
        return out

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """A stable order of ``starts`` by group, then by suffix.

        Bottom-up mergesort of all groups at once: the place of an element in
        a merged run is its own rank plus its rank in the neighbouring run.
        """
        eight = sum(self.data[starts + k].astype(np.uint64) << np.uint64(56 - 8 * k) for k in range(8))
        order = np.lexsort((eight, groups))
        tied = (np.diff(groups[order]) == 0) & (np.diff(eight[order]) == 0)
        first = np.flatnonzero(np.append(True, ~tied))
        sizes = np.diff(np.append(first, len(order)))
        begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        width = 1
        while width < (sizes.max() if len(sizes) else 0):
            at = np.flatnonzero(size > width)
            own = at - begin[at]
            run = own // width
            other = np.minimum((run ^ 1) * width, size[at])
            low, high = other.copy(), np.minimum(other + width, size[at])
            mine = starts[order[at]]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                theirs = starts[order[begin[at] + np.minimum(middle, size[at] - 1)]]
                # Of equal suffixes, those of the left run come first.
                after = self.compare(theirs, mine) < run % 2
                low = np.where(open_ & after, middle + 1, low)
                high = np.where(open_ & ~after, middle, high)
            to = begin[at] + (run - run % 2) * width + own % width + low - other
            order[to] = order[at].copy()
            width *= 2
        return order


def _repeats(bits: int):
    """Of one range of hashes, the windows that also start earlier."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        width = sum(np.dtype(k).itemsize for k in _FRAGMENT)
        heads, bytes_ = [], []
        for body in rows["body"]:
            n = int(np.frombuffer(body, np.uint32, 1)[0])
            heads.append(body[4 : 4 + n * width])
            bytes_.append(zstandard.decompress(body[4 + n * width :]))
        keys, doc, crc, first, count = exchange.unpack(heads, _FRAGMENT)
        data = np.frombuffer(b"".join(bytes_), np.uint8)
        turning, count = count < 0, abs(count)
        ends = np.cumsum(count.astype(np.int64) + WINDOW - 1)
        begins = ends - count - WINDOW + 1
        content = [hashlib.blake2b(data[a:b], digest_size=8).digest() for a, b in zip(begins.tolist(), ends.tolist())]
        content = np.frombuffer(b"".join(content), np.uint64)
        order = np.lexsort((first, crc, doc, content, keys))
        again = (np.diff(keys[order]) == 0) & (np.diff(content[order]) == 0)
        again = np.append(False, again)
        out = [(doc[order[again]], crc[order[again]], first[order[again]], count[order[again]] + WINDOW - 1)]

        left = order[~again]
        alone = np.append(True, np.diff(keys[left]) != 0) & np.append(np.diff(keys[left]) != 0, True)
        left = left[~alone | turning[left]]
        if len(left):
            n = count[left].astype(np.int64)
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            starts, owner = np.repeat(begins[left], n) + inside, np.repeat(left, n)
            where = first[owner] + inside
            suffixes = Suffixes(data)
            some = np.flatnonzero(suffixes.shared(starts))
            age = some[np.lexsort((where[some], crc[owner[some]], doc[owner[some]]))]
            starts, owner, where = starts[age], owner[age], where[age]
            by_suffix = suffixes.sort(starts, keys[owner])
            a, b = by_suffix[:-1], by_suffix[1:]
            near = np.flatnonzero((keys[owner[a]] == keys[owner[b]]))
            equal = near[suffixes.equal(starts[a[near]], starts[b[near]])]
            for i in range(0, len(equal), 100_000):
                part = equal[i : i + 100_000]
                span = np.arange(WINDOW)
                x, y = data[starts[a[part], None] + span], data[starts[b[part], None] + span]
                later = b[part[(x == y).all(axis=1)]]
                out.append((doc[owner[later]], crc[owner[later]], where[later], np.full(len(later), WINDOW)))
        doc, crc, start, size = (np.concatenate(c) for c in zip(*out))
        doc, crc, start, end = merged(doc, crc, start, start + size)
        columns = [doc, crc, start.astype(np.int32), end.astype(np.int32)]
        return exchange.frame(list(exchange.parcels(_owner_part(doc, bits), columns)))

    return run


def merged(doc: np.ndarray, crc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans with those that touch or overlap in one document made one."""
    if not len(doc):
        return doc, crc, start, end
    order = np.lexsort((start, crc, doc))
    doc, crc, start, end = doc[order], crc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    new = np.append(True, (doc[1:] != doc[:-1]) | (crc[1:] != crc[:-1]))
    base = np.cumsum(new) << 33  # keeps the ends of earlier documents below
    reach = np.maximum.accumulate(end + base) - base
    apart = new | np.append(True, start[1:] > reach[:-1])
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], crc[first], start[first], reach[last]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, text, entries in zip(batch["doc_id"], batch["text"], batch["entries"]):
            raw = (text or "").encode("utf-8", "surrogatepass")
            doc_, crc, start, end = exchange.unpack([entries] if entries else [], _SPAN)
            _, _, start, end = merged(doc_, crc, start, end)
            kept = b"".join(raw[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(raw)]))
            doc = None if pd.isna(doc) else int(doc)
            out.append((doc, len(raw), len(raw) - len(kept), len(start), hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """What is left of each text without strings that start earlier, too.

    A byte is removed if a 100-byte string that covers it also starts earlier:
    in a document with a smaller id, or further ahead in the same one. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    ``kept``, the remaining bytes, per row. A null text is empty. Rows that
    share id and text count as one document; of different texts under one id,
    the one with the smaller checksum is earlier. A null id sorts first.
    """
    # Sorting takes many times the memory of what it sorts, so ranges are small.
    bits = exchange.range_bits(documents) + 2
    filed = documents.select("doc_id", "text").mapInPandas(_file(bits), exchange.PARCEL)
    met = filed.groupBy("part").applyInPandas(_met(bits), exchange.PARCEL)
    entries = "owner long, crc long, entries binary"
    live = met.groupBy("part").applyInPandas(_by_document(_FRAGMENT, 1), entries)

    owner = F.coalesce("doc_id", F.lit(exchange.NULL_ID)).alias("owner")
    texts = documents.select("doc_id", "text", owner, F.crc32(F.coalesce("text", F.lit(""))).alias("crc"))
    same = ["owner", "crc"]
    # With the same columns as in the last join, the texts are shuffled once.
    sent = texts.join(live, same).dropDuplicates(same).select("doc_id", "text", "entries")
    sent = sent.mapInPandas(_send_bytes(bits), exchange.PARCEL)
    spans = sent.groupBy("part").applyInPandas(_repeats(bits), exchange.PARCEL)
    spans = spans.groupBy("part").applyInPandas(_by_document(_SPAN, 0), entries)
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.join(spans, same, "left").select("doc_id", "text", "entries").mapInPandas(_cut, columns)
