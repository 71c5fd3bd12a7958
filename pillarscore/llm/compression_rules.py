"""Quality rules: repetition, length and compression-ratio bands.

Repetitive text compresses far better than prose, and encoded or random text
far worse. Both ratios depend on the length of the text and on the corpus, so
each band of lengths has its own limits, set from documents that are labelled
good. Long texts are also judged chunk by chunk, which finds a document whose
good half hides a repetitive one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pillarscore.llm.hashing import mixed
from pillarscore.llm.tokens import forget_encoders
from pillarscore.session import sized_broadcast

# (bytes from, lowest ratio, highest ratio): compressed by original size.
# Short texts carry the fixed cost of the format and get no upper limit. These
# limits are wide; they serve where too few labelled documents can set them.
BANDS = (
    (0, 0.0, 99.0),
    (100, 0.35, 99.0),
    (256, 0.30, 0.95),
    (1024, 0.25, 0.80),
    (4096, 0.20, 0.75),
    (16384, 0.15, 0.72),
)
# Where the bands with limits from labelled documents start, in bytes. Chunks
# are as long as the texts in the middle of their band.
FITTED_FROM = (100, 256, 700, 1400, 2800, 5600, 11200, 22400)
# Limits are set in bands that have at least so many good documents.
MIN_GOOD = 30
# Ratios are counted to so many decimals: few values for any number of documents.
RATIO_DECIMALS = 5
# A limit lies this many times as far from the median as the outermost
# hundredth of the good documents: little below, where repetitive text is close
# to prose, and more above, where encoded text is far away.
REACH_LOW, REACH_HIGH = 1.3, 2.0
CHUNK_BYTES = 4096
# Share of a text's whole chunks that may lie outside their band.
MAX_BAD_CHUNKS = 0.25
ZSTD_LEVEL = 3

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# Bytes inside a UTF-8 character; all others begin one.
_INNER_BYTES = bytes(range(0x80, 0xC0))

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, n_chunks int, n_bad_chunks int"
)


def _repeat_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more."""
    if len(words) <= WINDOW_WORDS:
        return 0
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint64, len(words))
    values = mixed(numbers + np.uint64(1))
    n = len(words) - WINDOW_WORDS + 1
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + values[k : k + n]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[WINDOW_WORDS:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def _dup_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in data.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _band(size: int, bands: tuple) -> tuple[float, float]:
    """The lowest and highest ratio for a text of ``size`` bytes."""
    return next((low, high) for least, low, high in reversed(bands) if size >= least)


def _fails_base(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


def _judge(text: str | None, compressor, bands: tuple = BANDS) -> tuple:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = len(words), len(data)
    repeat = _repeat_words(words)
    inner = b"".join(words)
    chars = len(inner.translate(None, _INNER_BYTES))
    symbols = size - len(data.translate(None, b"#*$%&|<>"))
    failed = _fails_base(n, repeat)
    ratio = len(compressor.compress(data)) / size if size else 0.0
    low, high = _band(size, bands)
    chunk_low, chunk_high = _band(CHUNK_BYTES, bands)
    # The last chunk ends with the text and may overlap the one before it.
    starts = [*range(0, size - CHUNK_BYTES, CHUNK_BYTES), size - CHUNK_BYTES] if size > CHUNK_BYTES else []
    chunks = [data[i : i + CHUNK_BYTES] for i in starts]
    bad = sum(
        not chunk_low <= len(compressor.compress(c)) / CHUNK_BYTES <= chunk_high for c in chunks
    )
    good = low <= ratio <= high and bad <= MAX_BAD_CHUNKS * len(chunks)
    return (
        n, chars, symbols, _dup_lines(data), repeat,
        failed, good and not failed, ratio, len(chunks), bad,
    )


def quality(text: Column, bands: tuple = BANDS) -> Column:
    """A struct of measures and the verdict ``kept`` for a text column.

    Words are runs between ASCII white space. ``base_failed`` marks texts with
    fewer than 20 words or with over 30 % of the words in repeated windows of
    eight words. ``kept`` also needs the compression ratios of the whole text
    and of its 4096-byte chunks inside ``bands``, best those of
    ``fitted_bands``. A null or empty text has no words and is not kept.
    """

    @F.pandas_udf(RESULT)
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard

        forget_encoders()
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        names = [c.split()[0] for c in RESULT.split(", ")]
        for batch in texts:
            yield pd.DataFrame([_judge(t, compressor, bands) for t in batch], columns=names)

    return measure(text)


@F.pandas_udf(DoubleType())
def _passing_ratio(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Compressed by original size; null for texts that fail the base rules."""
    import zstandard

    forget_encoders()
    compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)

    def ratio(text: str | None) -> float | None:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        if _fails_base(len(words), _repeat_words(words)):
            return None
        return len(compressor.compress(data)) / len(data)

    for batch in texts:
        yield pd.Series([ratio(t) for t in batch], dtype="float64")


def fitted_bands(documents: DataFrame, labels: DataFrame) -> tuple:
    """Bands with limits from all documents whose label has ``quality`` 1.

    Bands with fewer than 30 good documents that pass the base rules get the
    wide limits of ``BANDS``.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    rows = documents.select("doc_id", "text").join(sized_broadcast(good), "doc_id", "left_semi")
    rows = rows.select(F.octet_length("text").alias("size"), _passing_ratio("text").alias("ratio"))
    start = F.greatest(F.lit(0), *(F.when(F.col("size") >= n, n) for n in FITTED_FROM))
    counted = rows.groupBy(start.alias("start"), F.round("ratio", RATIO_DECIMALS).alias("ratio")).agg(
        F.count("ratio").alias("n")
    )
    found = counted.groupBy("start").agg(
        F.sum("n").alias("n"), F.percentile("ratio", [0.01, 0.5, 0.99], F.col("n")).alias("ratios")
    )
    limits = {r["start"]: r["ratios"] for r in found.collect() if r["n"] >= MIN_GOOD}
    bands = [(0, *_band(0, BANDS))]
    for start in FITTED_FROM:
        low, high = _band(start, BANDS)
        if start in limits:
            least, middle, most = limits[start]
            low, high = middle - REACH_LOW * (middle - least), middle + REACH_HIGH * (most - middle)
        bands.append((start, low, high))
    return tuple(bands)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``text`` the rules keep, unchanged.

    ``labels`` (doc_id, quality) tells good documents, which set the limits.
    """
    return documents.where(quality(documents["text"], fitted_bands(documents, labels))["kept"])
