"""Exact and fast token ids for whole texts.

Byte-pair tokenizers merge bytes inside short pieces of text only. A piece ends
where a word is followed by a space, and where a letter or number is followed by
a line break or an ASCII sign other than an apostrophe. So a text can be cut
before its spaces and each distinct word encoded once per worker; a new word is
itself put together from parts that other words share, such as the word without
its full stop. Natural text repeats its words, which makes this several times
faster than encoding every text as a whole. Texts in which a space stands
inside a longer run of white space are encoded as a whole instead, because
there the cut could change the pieces; so are texts that contain an added token
such as ``<|endoftext|>``.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa

# A space with white space on both sides (or at the end).
_UNSAFE = re.compile(r" (?<=\s )(?:\s|\Z)")

# Control characters that are white space for some libraries only, and those
# that have a meaning of their own below.
_CONTROLS = "\x01\x1c\x1d\x1e\x1f"

# Where a word is cut into parts: after a letter or number and before a sign, and
# after a single line break.
_CUT = re.compile(r"(?<=[^\W_])(?=[\n!-&(-/:-@\[-`{-~])|(?<=\S\n)(?=\S)")

# Stands between parts that are encoded together; no merge contains it.
_MARK = " \x01"

# Stands before the first word of a text, which has no space of its own.
_FIRST = "\x01"

# Stand between words and between parts while new words are cut.
_WORD, _PART = "\x1c", "\x1d"

# Distinct words and parts kept per worker before their memory starts afresh.
MAX_WORDS = 300_000
MAX_PARTS = 600_000

# Texts are encoded in blocks of about this many characters.
BLOCK_CHARS = 2_000_000


def _take(ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the given rows, end to end, and how many each row has."""
    starts = bounds[rows]
    lengths = bounds[rows + 1] - starts
    ends = np.cumsum(lengths)
    pick = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    return ids[pick], lengths


def _sums(lengths: np.ndarray, counts: list[int]) -> np.ndarray:
    """Sums over runs of ``counts`` lengths; every run has one at least."""
    return np.add.reduceat(lengths, np.cumsum([0, *counts[:-1]]))


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """The same array, or a longer copy where it is shorter than ``size``."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


class IdMemory:
    """Token ids of distinct strings, numbered in the order they first come."""

    def __init__(self):
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.bounds = np.zeros(1 << 10, np.int64)  # string i has ids[bounds[i]:bounds[i + 1]]
        self.ids = np.zeros(1 << 16, np.uint32)

    def rows(self, strings: list[str], learn) -> np.ndarray:
        """The number of each string; ``learn`` gives ids and lengths of new ones."""
        known = len(self.index)
        rows = np.fromiter(map(self.index.__getitem__, strings), np.int64, len(strings))
        if len(self.index) > known:
            new = list(islice(reversed(self.index), len(self.index) - known))[::-1]
            ids, lengths = learn(new)
            used = int(self.bounds[known])
            self.ids = _with_room(self.ids, used + len(ids))
            self.ids[used : used + len(ids)] = ids
            self.bounds = _with_room(self.bounds, len(self.index) + 1)
            self.bounds[known + 1 : len(self.index) + 1] = used + np.cumsum(lengths)
        return rows


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, word by word.

    Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``:
    the string of an added token in a text becomes that token's one id. A null
    or empty text has no ids.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS, max_parts: int = MAX_PARTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words, self.max_parts = max_words, max_parts
        self.mark_ids = len(self._whole(f"a{_MARK}")) - 1
        self.mark_id = self._whole(_MARK)[-1]
        self.words, self.parts = IdMemory(), IdMemory()

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A part that starts with a sign would run into the mark before it.
        alone = np.array([not (p[:1] == " " or p[:1].isalpha()) for p in parts])
        order = np.argsort(~alone, kind="stable")
        first, ordered = int(alone.sum()), [parts[i] for i in order]
        lines = [p + _MARK for p in ordered[:first]]
        lines += [_MARK.join([*ordered[i : i + 200], ""]) for i in range(first, len(ordered), 200)]
        found, bounds, used = [], [np.zeros(1, np.int64)], 0
        for line in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.asarray(line.ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark_id)
            bounds.append(used + marks + 1 - self.mark_ids * np.arange(1, len(marks) + 1))
            found.append(np.delete(ids, [marks - k for k in range(self.mark_ids)]))
            used += len(found[-1])
        return _take(np.concatenate(found), np.concatenate(bounds), np.argsort(order))

    def _compose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, from those of their parts."""
        # All words at once: one pass over a long string is much faster.
        cut = _CUT.sub(_PART, (_WORD + _WORD.join(words)).replace(_WORD, _WORD + " "))
        cut = cut.replace(f"{_WORD} {_FIRST}", _WORD)[1:]
        counts = [w.count(_PART) + 1 for w in cut.split(_WORD)]
        rows = self.parts.rows(cut.replace(_WORD, _PART).split(_PART), self._encode_parts)
        ids, lengths = _take(self.parts.ids, self.parts.bounds, rows)
        return ids, _sums(lengths, counts)

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.words.index) > self.max_words:
            self.words = IdMemory()
        if len(self.parts.index) > self.max_parts:
            self.parts = IdMemory()
        return self.words.rows(words, self._compose)

    def _block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, counts = [], []
        for text in texts:
            own = text.split(" ")
            own[0] = _FIRST + own[0]
            words += own
            counts.append(len(own))
        rows = self._rows(words)
        ids, lengths = _take(self.words.ids, self.words.bounds, rows)
        return ids, _sums(lengths, counts)

    def _cuttable(self, text: str) -> bool:
        return not (_UNSAFE.search(text) or any(c in text for c in (*_CONTROLS, *self.added)))

    def count_all(self, texts: list[str]) -> list[int]:
        """The number of token ids of every text; meant for many short ones."""
        if len(texts) < 4:
            return [len(self._whole(t)) for t in texts]
        if self._cuttable("\n".join(texts)):
            return self._block(texts)[1].tolist()
        return list(map(len, self.encode_all(texts)))

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of every whole text, as unsigned 32-bit integers."""
        out = [np.zeros(0, np.uint32)] * len(texts)
        block, size = [], 0
        for i, text in enumerate(texts):
            if text and not self._cuttable(text):
                out[i] = np.asarray(self._whole(text), np.uint32)
            elif text:
                block.append(i)
                size += len(text)
            if block and (size >= BLOCK_CHARS or i + 1 == len(texts)):
                ids, lengths = self._block([texts[k] for k in block])
                for k, part in zip(block, np.split(ids, np.cumsum(lengths)[:-1])):
                    out[k] = part
                block, size = [], 0
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's own encoder for a tokenizer file, loaded once."""
    return WordEncoder(path)


def forget_encoders() -> None:
    """Let go of what encoders remember.

    A worker serves one stage after another. Tasks that encode nothing call
    this first, so that their memory does not come on top of an earlier stage's.
    """
    word_encoder.cache_clear()
    pa.default_memory_pool().release_unused()
