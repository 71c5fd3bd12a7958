"""Compact token files: bit planes of fixed-size blocks, compressed.

A file holds the token ids of many documents, end to end. Every block of 65,536
ids is turned on its side: first the lowest bit of all ids, then the next one,
and so on. Planes of high bits are almost constant and shrink to a few bytes,
so each plane is compressed by itself with zstandard. The index at the end of
the file tells where each block's planes lie and which documents the file has:

    b"PLANES01" | planes of block 0, 1, ... | index (zstandard) | its size, 8 bytes

The index is a run of arrays of 64-bit integers, each after its length: sizes
of all planes (32 a block), ids of the documents, 1 for those whose id is null,
and tokens of each document. Any block can be read without the others.

Every task writes a file of its own under a new name and reports it in a table
that Spark commits; files of lost or repeated tasks are never in that table.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarscore.llm.exchange import text_blocks
from pillarscore.llm.tokens import word_encoder
from pillarscore.session import fresh_dir, staged

BLOCK_IDS = 65_536
PLANES = 32
MAGIC = b"PLANES01"
END_ID = 2


def _open(path: str):
    """The file system and the path on it, for local and remote folders."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def _turned(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number as a square of 8 by 8 bits, with rows and columns swapped."""
    for shift, mask in ((7, 0x00AA00AA00AA00AA), (14, 0x0000CCCC0000CCCC), (28, 0x00000000F0F0F0F0)):
        moved = (x ^ (x >> np.uint64(shift))) & np.uint64(mask)
        x = x ^ moved ^ (moved << np.uint64(shift))
    return x


def to_planes(ids: np.ndarray, compressor) -> list[bytes]:
    """The 32 compressed bit planes of a block, lowest bit first."""
    octets = np.zeros((4, -(-len(ids) // 8) * 8), np.uint8)
    octets[:, : len(ids)] = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    squares = _turned(octets.view("<u8").byteswap())
    planes = squares.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1).reshape(PLANES, -1)
    return [compressor.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], decompressor) -> np.ndarray:
    """The ids of a block, followed by up to seven zeros."""
    rows = np.frombuffer(b"".join(map(decompressor.decompress, planes)), np.uint8).reshape(4, 8, -1)
    squares = np.ascontiguousarray(rows.transpose(0, 2, 1)).reshape(4, -1).view("<u8")
    octets = _turned(squares).byteswap().view(np.uint8)
    return np.ascontiguousarray(octets.T).reshape(-1).view("<u4")


class PlaneWriter:
    """Writes documents' ids to one file; holds one block at a time."""

    def __init__(self, out):
        import zstandard

        self.out, self.compressor = out, zstandard.ZstdCompressor(level=1)
        self.waiting, self.sizes, self.documents = np.zeros(0, np.uint32), [], []
        out.write(MAGIC)

    def add(self, documents: list[tuple[int, int]], ids: list[np.ndarray]) -> None:
        """Documents as (id, 1 if the id is null), with their token ids."""
        self.documents += [(d, null, len(i)) for (d, null), i in zip(documents, ids)]
        self.waiting = np.concatenate([self.waiting, *ids])
        whole = len(self.waiting) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self._block(self.waiting[at : at + BLOCK_IDS])
        self.waiting = self.waiting[whole:]

    def _block(self, ids: np.ndarray) -> None:
        planes = to_planes(ids, self.compressor)
        self.sizes += map(len, planes)
        self.out.write(b"".join(planes))

    def finish(self) -> None:
        if len(self.waiting):
            self._block(self.waiting)
        arrays = [self.sizes, *([d[k] for d in self.documents] for k in range(3))]
        index = self.compressor.compress(b"".join(np.array([len(a), *a], "<i8").tobytes() for a in arrays))
        self.out.write(index + len(index).to_bytes(8, "little"))


def read_documents(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, block by block, in file order."""
    import zstandard

    decompressor = zstandard.ZstdDecompressor()
    file.seek(file.size() - 8)
    length = int.from_bytes(file.read(8), "little")
    file.seek(file.size() - 8 - length)
    numbers = np.frombuffer(decompressor.decompress(file.read(length)), "<i8")
    arrays = []
    for _ in range(4):
        arrays.append(numbers[1 : 1 + numbers[0]])
        numbers = numbers[1 + numbers[0] :]
    sizes, docs, nulls, lengths = arrays
    left = int(lengths.sum())
    file.seek(len(MAGIC))
    block, ready = 0, np.zeros(0, np.uint32)
    for doc, null, n in zip(docs.tolist(), nulls.tolist(), lengths.tolist()):
        parts, have = [ready], len(ready)
        while have < n:
            planes = [file.read(s) for s in sizes[block * PLANES : (block + 1) * PLANES].tolist()]
            parts.append(from_planes(planes, decompressor)[: min(BLOCK_IDS, left)])
            left -= len(parts[-1])
            have += len(parts[-1])
            block += 1
        ids = np.concatenate(parts) if len(parts) > 1 else ready
        ready = ids[n:]
        yield (None if null else doc), ids[:n]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids in ascending order of ``doc_id``.

    Every row's text (null: empty) is encoded whole and ends with ``end_id``.
    Rows with a null id come first; rows that share an id follow the checksum
    of their text. Returns one row per file: its place in the order, path,
    documents and tokens. An empty table has no files.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, path, writer, docs, tokens = word_encoder(tokenizer), f"{folder}/{uuid.uuid4().hex}.planes", None, 0, 0
        for batch in text_blocks(batches):
            if writer is None:
                system, name = _open(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                writer = PlaneWriter(system.open_output_stream(name))
            ids = [np.append(i, np.uint32(end_id)) for i in encoder.encode_all(list(batch["text"]))]
            writer.add([(0, 1) if pd.isna(d) else (int(d), 0) for d in batch["doc_id"]], ids)
            docs += len(ids)
            tokens += sum(map(len, ids))
        if writer is not None:
            writer.finish()
            writer.out.close()
            place = TaskContext.get().partitionId()
            yield pd.DataFrame([(place, path, docs, tokens)], columns=["place", "path", "docs", "tokens"])

    ordered = documents.select("doc_id", "text", F.crc32("text").alias("crc"))
    ordered = ordered.repartitionByRange("doc_id", "crc").sortWithinPartitions("doc_id", "crc")
    files = ordered.select("doc_id", "text").mapInPandas(run, "place int, path string, docs long, tokens long")
    return files.transform(staged, "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: where it starts, its length and a checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist()):
                system, name = _open(path)
                out = []
                with system.open_input_file(name) as file:
                    for doc, ids in read_documents(file):
                        out.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    before = F.sum("tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("place", "path", F.coalesce(before, F.lit(0)).alias("start"))
    spread = files.repartitionByRange(max(1, files.count()), "place").select("path", "start")
    return spread.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_positions(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents to new token files and report what these hold."""
    folder = fresh_dir(documents.sparkSession, "token-planes")
    return read_token_files(write_token_files(documents, tokenizer, folder))
