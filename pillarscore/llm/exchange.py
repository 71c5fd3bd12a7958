"""Meeting of equal keys from all documents, without a row per key.

Finding which of billions of hashed shingles or chunks occur more than once
takes a shuffle on the hash. A row for each would spend most of its bytes and
time on row overhead. Here a task sends one row for each range of hashes, with
the hashes and their owners as packed numpy arrays, and the receiving task
sorts its range as one array. The number of ranges grows with the input, so a
range always fits in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pillarscore.llm.tokens import forget_encoders

# Documents for each range of keys; ranges are a power of two.
DOCS_PER_RANGE = 2000

# Texts are worked on in blocks of about this many characters.
BLOCK_CHARS = 4_000_000

# The owner of a key: the document's id and a checksum of its text, which
# keeps rows apart that share an id. A null id sorts before all others.
NULL_ID = np.iinfo(np.int64).min

PARCEL = "part int, kind int, body binary"


def range_bits(documents: DataFrame) -> int:
    """How many leading bits of a key name its range."""
    return max(4, (max(1, documents.count() // DOCS_PER_RANGE) - 1).bit_length())


def text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames whose texts are a bounded number of characters.

    A single text is never divided.
    """
    for batch in batches:
        ends = batch["text"].str.len().fillna(0).cumsum() // BLOCK_CHARS
        for _, block in batch.groupby(ends.to_numpy(), sort=False):
            yield block


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``text_blocks`` after letting go of earlier tasks' encoders, to save memory."""
    forget_encoders()
    return text_blocks(batches)


def ids_of(column: pd.Series) -> np.ndarray:
    """Document ids with nulls as ``NULL_ID``."""
    return np.array([NULL_ID if pd.isna(x) else int(x) for x in column], np.int64)


def checksum(data: bytes) -> int:
    """What tells apart two texts under one id."""
    return zlib.crc32(data)


def split_keys(keys: np.ndarray, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The range of each key, and its lowest 48 bits in two columns.

    The two together tell keys apart; the 48 bits alone save shuffled bytes.
    """
    low = [keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.uint16)]
    return (keys >> np.uint64(64 - bits)).astype(np.int64), low


def join_keys(part: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The keys of one range from the columns of ``split_keys``."""
    return (np.uint64(part) << np.uint64(48)) | (high.astype(np.uint64) << np.uint64(32)) | low


def pack(*columns: np.ndarray) -> bytes:
    """Equally long arrays as one byte string, column after column.

    Each column is stored byte by byte (all lowest bytes first), so that the
    shuffle's compression finds the bytes that hardly change.
    """
    return b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)


def unpack(bodies: list[bytes], kinds: list) -> list[np.ndarray]:
    """The columns of several packed byte strings, each put end to end."""
    kinds = [np.dtype(k) for k in kinds]
    width = sum(k.itemsize for k in kinds)
    sizes = [len(body) // width for body in bodies]
    out = [np.empty(sum(sizes), k) for k in kinds]
    row = 0
    for body, rows in zip(bodies, sizes):
        at = 0
        for column in out:
            size = column.itemsize
            planes = np.frombuffer(body, np.uint8, rows * size, at).reshape(size, rows)
            column[row : row + rows].view(np.uint8).reshape(rows, size)[:] = planes.T
            at += rows * size
        row += rows
    return out


def parcels(part: np.ndarray, columns: list[np.ndarray], kind: int = 0) -> Iterator[tuple[int, int, bytes]]:
    """One packed row for each part that occurs in ``part``."""
    if not len(part):
        return
    order = np.argsort(part.astype(np.uint16) if part.max() < 1 << 16 else part, kind="stable")
    part = part[order]
    columns = [c[order] for c in columns]
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(bounds, bounds[1:]):
        yield int(part[a]), kind, pack(*(c[a:b] for c in columns))


def frame(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    """Parcels as a pandas frame of the schema ``PARCEL``."""
    return pd.DataFrame(rows, columns=["part", "kind", "body"])
