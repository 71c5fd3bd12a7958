"""Token counts that follow edits, without encoding whole texts again.

A text is cut before every white space that follows a word; no token crosses
such a place. A segment tree per document holds the characters and tokens of
these pieces. An edit finds its pieces by descending the tree, encodes only
them (and a neighbour, where the edit removes the white space between two) and
updates the sums on the way up.

Trees can be kept in a table between edits: ``edited_trees`` takes the trees
that an earlier run returned and encodes nothing but the edited places::

    trees = edited_trees(documents, first_edits, tokenizer)
    trees.write.parquet(folder)
    edited_trees(spark.read.parquet(folder), next_edits, tokenizer)
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.llm.exchange import blocks
from pillarscore.llm.tokens import word_encoder

# White space with the word after it. Control characters that only some
# libraries take for white space stay inside a piece.
_SPACE = r"[^\S\x1c-\x1f]"
_PIECE = re.compile(rf"{_SPACE}*(?:\S|[\x1c-\x1f])+|{_SPACE}+")
_STARTS = re.compile(_SPACE)
_ENDS = re.compile(_SPACE + r"\Z")

EDITS = "array<struct<at: int, length: int, text: string>>"
COUNTS = "doc_id long, n_before long, n_after long, n_edits int, n_encoded long"

# Distinct pieces whose counts a worker keeps before its memory starts afresh.
MAX_PIECES = 300_000


class PieceCounts:
    """Token counts of pieces; each distinct piece is encoded once."""

    def __init__(self, tokenizer: str):
        self.encoder, self.known = word_encoder(tokenizer), {}

    def __call__(self, pieces: list[str]) -> list[int]:
        counts = list(map(self.known.get, pieces))
        if None in counts:
            self._learn(pieces)
            counts = list(map(self.known.__getitem__, pieces))
        return counts

    def _learn(self, pieces: list[str]) -> None:
        new = list(set(pieces).difference(self.known))
        self.known.update(zip(new, self.encoder.count_all(new)))

    def prepare(self, texts: list[str]) -> None:
        """Encode the new pieces of many texts at once, which is faster."""
        if len(self.known) > MAX_PIECES:
            self.known = {}
        self._learn([p for text in texts for p in _PIECE.findall(text)])


class TokenTree:
    """The pieces of one text with sums of their characters and tokens.

    ``leaves`` are the characters and tokens of each piece, where an earlier
    tree of the same text has them; then nothing is encoded here.
    """

    def __init__(self, text: str, count, leaves: tuple[np.ndarray, np.ndarray] | None = None):
        self.text, self.count, self.changed, self.encoded = text, count, {}, 0
        if leaves is None:
            leaves = self._leaves(text)
        self.length = len(leaves[0])
        self.starts = np.concatenate([[0], np.cumsum(leaves[0], dtype=np.int64)])
        self.size = 1 << (self.length - 1).bit_length()
        sums = np.zeros((2, 2 * self.size), np.int64)
        sums[:, self.size : self.size + self.length] = leaves
        level = self.size
        while level > 1:
            np.add(sums[:, level : 2 * level : 2], sums[:, level + 1 : 2 * level : 2], out=sums[:, level // 2 : level])
            level //= 2
        self.chars, self.tokens = sums

    def _leaves(self, text: str) -> tuple[list[int], list[int]]:
        pieces = _PIECE.findall(text) or [""]
        return list(map(len, pieces)), self.count(pieces)

    def _piece(self, piece: int) -> str:
        own = self.changed.get(piece)
        return self.text[self.starts[piece] : self.starts[piece + 1]] if own is None else own

    def edited(self) -> tuple[str, np.ndarray, np.ndarray]:
        """The text after its edits and the leaves of its tree."""
        texts, chars, tokens, at = [], [], [], 0
        leaves = slice(self.size, self.size + self.length)
        old_chars, old_tokens = self.chars[leaves], self.tokens[leaves]
        for piece in sorted(self.changed):
            # An edited place may hold many words by now, so it is cut again.
            own = self._leaves(self.changed[piece]) if self.changed[piece] else ([], [])
            texts += [self.text[self.starts[at] : self.starts[piece]], self.changed[piece]]
            chars += [old_chars[at:piece], own[0]]
            tokens += [old_tokens[at:piece], own[1]]
            at = piece + 1
        text = "".join([*texts, self.text[self.starts[at] :]])
        if not text:
            return text, np.zeros(1, np.uint32), np.zeros(1, np.uint32)
        return text, *(np.concatenate(x).astype(np.uint32) for x in ([*chars, old_chars[at:]], [*tokens, old_tokens[at:]]))

    def _find(self, at: int) -> tuple[int, int]:
        """The piece with character ``at``, and the place of ``at`` in it."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= int(self.chars[node])
                node += 1
        return node - self.size, at

    def _set(self, piece: int, text: str, tokens: int) -> None:
        self.changed[piece] = text
        node = self.size + piece
        more = len(text) - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def _neighbour(self, piece: int, step: int) -> int | None:
        """The next piece that has text, if any."""
        piece += step
        while 0 <= piece < self.length:
            if self.chars[self.size + piece]:
                return piece
            piece += step
        return None

    def edit(self, at: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``at`` by ``text``."""
        total = int(self.chars[1])
        at = min(max(at, 0), total)
        length = min(max(length, 0), total - at)
        first, offset = self._find(at)
        last, left = self._find(at + length)
        old = "".join(map(self._piece, range(first, last + 1)))
        touched = old[:offset] + text + old[offset + length :]
        before = self._neighbour(first, -1)
        while before is not None and not _STARTS.match(touched):
            touched, first = self._piece(before) + touched, before
            before = self._neighbour(first, -1)
        after = self._neighbour(last, 1)
        while after is not None and (not touched or _ENDS.search(touched)):
            touched, last = touched + self._piece(after), after
            after = self._neighbour(last, 1)
        self.encoded += len(touched)
        self._set(first, touched, int(self.count([touched])[0]))
        for piece in range(first + 1, last + 1):
            if self.chars[self.size + piece]:
                self._set(piece, "", 0)


def _edited(rows: DataFrame, edits: DataFrame, tokenizer: str, keep_trees: bool) -> DataFrame:
    """Apply the edits to texts, or to the trees that come with them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = PieceCounts(tokenizer)
        for batch in blocks(batches):
            count.prepare(batch.loc[batch["chars"].isna(), "text"].dropna().tolist())
            out, kept = [], []
            for doc, text, chars, tokens, changes in batch.itertuples(index=False):
                stored = None if chars is None else (np.frombuffer(chars, "<u4"), np.frombuffer(tokens, "<u4"))
                tree = TokenTree(text or "", count, stored)
                n, changes = int(tree.tokens[1]), [] if changes is None else changes
                for change in changes:
                    tree.edit(change["at"] or 0, change["length"] or 0, change["text"] or "")
                doc = None if pd.isna(doc) else int(doc)
                out.append((doc, n, int(tree.tokens[1]), len(changes), tree.encoded))
                if keep_trees:
                    text, *leaves = tree.edited()
                    kept.append((text, *(x.astype("<u4").tobytes() for x in leaves)))
            names = ["doc_id", "n_before", "n_after", "n_edits", "n_encoded"]
            frame = pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})
            if keep_trees:
                frame[["text", "chars", "tokens"]] = pd.DataFrame(kept, columns=["text", "chars", "tokens"])
            yield frame

    repeated = F.raise_error(F.concat(F.lit("several rows of edits for document "), F.col("doc_id").cast("string")))
    only = F.when(F.count("*") > 1, repeated).otherwise(F.first("edits"))
    own = edits.where("doc_id is not null").groupBy("doc_id").agg(only.alias("edits"))
    schema = COUNTS + (", text string, chars binary, tokens binary" if keep_trees else "")
    return rows.join(own, "doc_id", "left").mapInPandas(run, schema)


def count_after_edits(documents: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of each document before and after its edits.

    ``edits`` has one row per document with edits: doc_id and ``edits``, an
    array of (at, length, text) in characters, applied in order, each to the
    text that the ones before it left. A second row for a document is an error,
    as the order of the two would be unknown. Places beyond the text mean its end;
    nulls inside an edit mean 0 or no text. Returns doc_id, n_before, n_after,
    n_edits and n_encoded, the characters encoded again. Null texts are empty;
    edits without a document are ignored; repeated documents each get a row.
    """
    no_tree = [F.lit(None).cast("binary").alias(c) for c in ("chars", "tokens")]
    return _edited(documents.select("doc_id", "text", *no_tree), edits, tokenizer, False)


def edited_trees(trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Edited texts with their trees, for the next edits to start from.

    ``trees`` is a table of documents, or what this function returned before;
    then only edited places are encoded. ``edits`` and the counts returned are
    those of ``count_after_edits``. Further columns: text, the text after its
    edits (null texts become empty), and the characters and tokens of its
    pieces as little-endian unsigned 32-bit integers.
    """
    if not {"chars", "tokens"} <= set(trees.columns):
        trees = trees.select("doc_id", "text", *(F.lit(None).cast("binary").alias(c) for c in ("chars", "tokens")))
    return _edited(trees.select("doc_id", "text", "chars", "tokens"), edits, tokenizer, True)
