"""Periodic runs of words: stretches that repeat one phrase over and over.

A run of period ``q`` that repeats its phrase four times covers three
neighbouring points of the grid 0, q, 2q, ... with the same word at each. Going
over the grids of all periods takes n/1 + n/2 + n/3 + ... steps. From each such
point the run is measured to both sides: how far do the texts at ``i`` and
``i + q`` agree?

That longest common extension (LCE) is answered in constant time. Only
suffixes at places whose remainder modulo 7 is in a difference cover are
sorted. For any two places, some shift below 7 takes both into the cover; the
words up to there are compared one by one, the rest is the minimum, from a
sparse table, of the common lengths between neighbours in the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_REPEATS = 4
BLOCK_CHARS = 4_000_000  # texts are worked on in blocks of about this size
POINTS_AT_ONCE = 1_000_000

PERIOD = 7
COVER = np.array([1, 2, 4])  # every difference modulo 7 lies between two of them
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: The smallest shift that takes both remainders into the cover.
SHIFT = np.array(
    [[next(s for s in range(PERIOD) if _IN_COVER[(a + s) % PERIOD] and _IN_COVER[(b + s) % PERIOD]) for b in range(PERIOD)] for a in range(PERIOD)]
)


class Extensions:
    """Longest common extensions of any two suffixes of an integer array."""

    def __init__(self, words: np.ndarray):
        # Different negative numbers end every comparison at the end of the array.
        self.words = np.concatenate([words, -1 - np.arange(2 * PERIOD)])
        places = np.arange(len(words) + PERIOD)
        self.places = places[_IN_COVER[places % PERIOD]]
        self._sort()
        self._fill_table()

    def _sort(self) -> None:
        """Rank the sampled suffixes by prefix doubling, seven words at first."""
        columns = [self.words[self.places + k] for k in reversed(range(PERIOD))]
        order = np.lexsort(columns)
        new = np.any([np.diff(c[order]) != 0 for c in columns], axis=0)
        count = len(self.places)
        sample = np.full(len(self.words) + PERIOD, -1, np.int32)
        sample[self.places] = np.arange(count)
        levels, length = [], PERIOD
        while True:
            rank = np.empty(count, np.int32)
            rank[order] = np.concatenate([[0], np.cumsum(new)])
            levels.append((length, rank))
            if rank[order[-1]] == count - 1:
                break
            at = self.places + length
            later = sample[np.minimum(at, len(sample) - 1)]
            # Past the end, suffixes already differ by their last words.
            key = rank.astype(np.int64) * (count + 1) + np.where(later >= 0, rank[later] + 1, 0)
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order]) != 0
            length *= 2
        self.rank = np.zeros(len(sample), np.int32)
        self.rank[self.places] = levels[-1][1]

        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(count - 1, np.int64)
        for length, rank in reversed(levels[:-1]):
            same = (a >= 0) & (b >= 0)
            same[same] = rank[a[same]] == rank[b[same]]
            common[same] += length
            for side in (a, b):
                side[same] = sample[np.minimum(self.places[side[same]] + length, len(sample) - 1)]
        x, y = self.places[order[:-1]] + common, self.places[order[1:]] + common
        self.common = (common + self._compared(x, y, PERIOD)).astype(np.int32)

    def _compared(self, a: np.ndarray, b: np.ndarray, most: int | np.ndarray) -> np.ndarray:
        """How many of at most ``most`` words agree, compared one by one."""
        out = np.zeros(len(a), np.int64)
        most = np.broadcast_to(most, len(a))
        open_ = np.flatnonzero(most > 0)
        while len(open_):
            open_ = open_[self.words[a[open_] + out[open_]] == self.words[b[open_] + out[open_]]]
            out[open_] += 1
            open_ = open_[out[open_] < most[open_]]
        return out

    def _fill_table(self) -> None:
        """Minimum of every 2**k neighbouring common lengths."""
        self.table = [self.common]
        width = 1
        while 2 * width <= len(self.common):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at ``a`` and ``b`` (different places)."""
        shift = SHIFT[a % PERIOD, b % PERIOD]
        out = self._compared(a, b, shift)
        on = np.flatnonzero(out == shift)
        x, y = self.rank[a[on] + shift[on]], self.rank[b[on] + shift[on]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            some = np.flatnonzero(level == k)
            row = self.table[k]
            out[on[some]] += np.minimum(row[low[some]], row[high[some] - (1 << k)])
        return out


def grid_points(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, int]]:
    """Places at which a run may lie, on the grid of each period.

    ``longest`` is the length of the longest text in ``words``.
    """
    for q in range(1, longest // LEAST_REPEATS + 1):
        grid = words[::q]
        same = grid[1:] == grid[:-1]
        # Three neighbouring pairs of a run with four repeats agree.
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            yield found * q, q


def _measured(places: list[np.ndarray], periods: list[int], forward: Extensions, backward: Extensions) -> np.ndarray:
    """The runs around some grid points."""
    at, period = np.concatenate(places), np.repeat(periods, [len(p) for p in places])
    last = len(forward.words) - 2 * PERIOD - 1
    end = at + period + forward(at, at + period)
    start = at + 1 - backward(last - at, last - at - period)
    keep = end - start >= np.maximum(LEAST_LENGTH, LEAST_REPEATS * period)
    return _distinct(np.stack([start, end - start, period], axis=1)[keep])


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period: multiples find it again."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.any(np.diff(runs[:, :2], axis=0) != 0, axis=1)
    return runs[np.append(True, new)] if len(runs) else runs


def runs_of(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, length and smallest period of every run, ordered by start, then period.

    A run has at least six words and four repeats, and no neighbouring word
    extends it. Texts in one array must be kept apart by numbers of their own.
    """
    runs, structures = [np.zeros((0, 3), np.int64)], None
    places, periods, waiting = [], [], 0
    for at, q in grid_points(words, len(words) if longest is None else longest):
        structures = structures or (Extensions(words), Extensions(words[::-1]))
        places.append(at)
        periods.append(q)
        waiting += len(at)
        if waiting >= POINTS_AT_ONCE:
            runs.append(_measured(places, periods, *structures))
            places, periods, waiting = [], [], 0
    if waiting:
        runs.append(_measured(places, periods, *structures))
    found = _distinct(np.concatenate(runs))
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[bytes]]]]:
    """Rows with the words of their texts, in blocks of bounded size."""
    for batch in batches:
        block = batch["text"].str.len().fillna(0).cumsum() // BLOCK_CHARS
        for _, rows in batch.groupby(block.to_numpy(), sort=False):
            # Splitting bytes takes exactly the six ASCII white-space characters.
            yield rows, [(t or "").encode("utf-8", "surrogatepass").split() for t in rows["text"]]


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, texts in _texts(batches):
        sizes = np.array([len(t) for t in texts])
        flat = np.empty(sizes.sum(), object)
        flat[:] = [w for t in texts for w in t]
        ids = pd.factorize(flat)[0]
        begins = np.cumsum(sizes) - sizes
        # A number of its own before every text keeps runs inside one.
        words = np.insert(ids, begins, -1 - np.arange(len(texts)) - 2 * PERIOD)
        begins = begins + np.arange(len(texts)) + 1

        runs = np.zeros((0, 3), np.int64)
        candidate = np.zeros(len(texts), bool)
        for at, _ in grid_points(words, int(sizes.max(initial=0))):
            candidate[np.searchsorted(begins, at, side="right") - 1] = True
        some = np.flatnonzero(candidate)
        if len(some):  # texts without such a point need no sorting
            parts = [words[begins[i] - 1 : begins[i] + sizes[i]] for i in some]
            runs = runs_of(np.concatenate(parts), int(sizes[some].max()))
            ends = np.cumsum([len(p) for p in parts])
            part = np.searchsorted(ends, runs[:, 0], side="right")
            owner = some[part]
            runs[:, 0] -= ends[part] - sizes[owner]
        else:
            owner = np.zeros(0, np.int64)

        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        found, collapsed = [], []
        for text, a, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
            own = runs[a:b].tolist()
            if own:
                kept = np.ones(len(text), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                text = [w for w, k in zip(text, kept.tolist()) if k]
            found.append([{"start": s, "length": n, "period": q} for s, n, q in own])
            collapsed.append(b" ".join(text).decode("utf-8", "surrogatepass"))
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_words": sizes, "runs": found, "collapsed": collapsed})


def find_runs(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with each repeated once.

    Returns doc_id, n_words, runs (start, length and smallest period in words,
    ordered by start, then period) and ``collapsed``: the words that are left
    when every run keeps only its first period, joined by one space. Words lie
    between ASCII white space and are compared exactly. A null or empty text
    has no words and no runs. Each row is judged alone, so repeated rows and
    null ids give one row each; other columns are not carried.
    """
    schema = "doc_id string, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    # As text, large ids stay exact beside null ones.
    found = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(_find, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document of ``find_runs``: its number of runs, the longest
    one (of equally long ones the first, then the one of smaller period) and
    digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("from_end"), (-r["period"]).alias("brevity"))))
    rows = found.withColumn("longest", ranked)
    length, period = F.col("longest.length"), -F.col("longest.brevity")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.from_end")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
