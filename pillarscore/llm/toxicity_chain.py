"""Toxicity categories, predicted one after another by a classifier chain.

Categories depend on each other: abusive spam is toxic to begin with. So the
models form a chain, in which each gets the probabilities of the categories
before it as further features. A model would trust probabilities too much that
were fitted on its own training rows, so the chain is trained with predictions
for rows that a model had not seen (out-of-fold predictions).

All models are sparse logistic regressions on the words of a text and on the
beginnings of its words, which also catches unseen endings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents used for training at most; which ones depends on a hash
# of their ids. The models are fitted on the driver, which this bounds.
MAX_TRAINING_ROWS = 6_000
# Terms must stand in this many training documents.
MIN_DOCUMENTS = 4
FOLDS = 3
PENALTY = 0.001
STEPS = 80
THRESHOLD = 0.3

# The categories in chain order, as conditions on the labels.
CATEGORIES = {"toxic": "toxic = 1", "toxic_spam": "toxic = 1 and quality = 0"}

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The distinct words of a text and their first four and five letters."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:4] + "*" for w in words} | {w[:5] + "*" for w in words}


class Examples:
    """Which terms each training document has, as a sparse matrix."""

    def __init__(self, texts: list[str | None]):
        rows = [sorted(terms(t)) for t in texts]
        flat = np.array([t for r in rows for t in r], dtype=object)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        codes, names = pd.factorize(flat)
        common = np.bincount(codes, minlength=len(names)) >= MIN_DOCUMENTS
        place = np.cumsum(common) - 1
        used = common[codes] if len(codes) else np.zeros(0, bool)
        self.row, self.term = row[used], place[codes[used]]
        self.names, self.size = list(np.asarray(names, dtype=object)[common]), len(rows)

    def fit(self, target: np.ndarray, known: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the terms, and of the columns of ``known`` and a constant.

        Accelerated gradient steps with a penalty on the terms' absolute
        weights, over the documents in ``use``.
        """
        some = use[self.row]
        row, term, width = self.row[some], self.term[some], len(self.names)
        extra = np.column_stack([known, np.ones(self.size)])
        # Frequent terms take smaller steps, which keeps all of them stable.
        count = np.bincount(term, minlength=width)
        length = np.bincount(row, minlength=self.size)[use].max(initial=1)
        step = 4 * use.sum() / (np.sqrt(np.maximum(count, 1) * use.sum()) * np.sqrt(length))
        weights, others = np.zeros(width), np.zeros(extra.shape[1])
        ahead, ahead_others, speed = weights, others, 1.0
        for _ in range(STEPS):
            total = np.bincount(row, ahead[term], self.size) + extra @ ahead_others
            error = np.where(use, 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target, 0) / use.sum()
            moved = ahead - step * np.bincount(term, error[row], width)
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
            new_others = ahead_others - error @ extra
            faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
            ahead = new + (speed - 1) / faster * (new - weights)
            ahead_others = new_others + (speed - 1) / faster * (new_others - others)
            weights, others, speed = new, new_others, faster
        return weights, others

    def predict(self, weights: np.ndarray, others: np.ndarray, known: np.ndarray) -> np.ndarray:
        total = np.bincount(self.row, weights[self.term], self.size) + known @ others[:-1] + others[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_chain(documents: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES) -> list[tuple]:
    """Per category in chain order: name, term weights, further weights.

    ``labels`` has doc_id and the columns that the conditions of ``categories``
    name; a condition that is null counts as false. Labels without a document
    are left out. Without any labelled document all weights are zero.
    """
    flags = [F.coalesce(F.expr(c), F.lit(False)).cast("double").alias(name) for name, c in categories.items()]
    chosen = labels.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", *flags)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = rows.toPandas().sort_values("doc_id")
    if rows.empty:
        return [(name, {}, [0.0] * (i + 1)) for i, name in enumerate(categories)]
    examples = Examples(list(rows["text"]))
    fold = np.arange(len(rows)) % FOLDS
    known, chain = np.zeros((len(rows), 0)), []
    for i, name in enumerate(categories):
        target = rows[name].to_numpy()
        weights, others = examples.fit(target, known, np.ones(len(rows), bool))
        used = np.flatnonzero(weights)
        chain.append((name, {examples.names[k]: float(weights[k]) for k in used}, others.tolist()))
        if i + 1 < len(categories):
            unseen = np.zeros(len(rows))
            for k in range(FOLDS):
                held = fold == k
                unseen[held] = examples.predict(*examples.fit(target, known, ~held), known)[held]
            known = np.column_stack([known, unseen])
    return chain


def score(documents: DataFrame, chain: list[tuple]) -> DataFrame:
    """Per document: doc_id, a probability for each category, and ``is_toxic``.

    ``is_toxic`` is true from a probability of 0.3 for any category. A null or
    empty text has no terms and gets the models' base rates.
    """
    columns = [f"p_{name}" for name, _, _ in chain]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                there, known = terms(text), []
                for _, weights, others in chain:
                    total = sum(weights[t] for t in there & weights.keys()) + others[-1]
                    total += sum(p * w for p, w in zip(known, others))
                    known.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
                out.append(known)
            scores = pd.DataFrame(out, columns=columns, index=batch.index)
            scores.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            scores["is_toxic"] = scores[columns].max(axis=1) >= THRESHOLD
            yield scores

    schema = ", ".join(["doc_id long", *(f"{c} double" for c in columns), "is_toxic boolean"])
    return documents.select("doc_id", "text").mapInPandas(run, schema)


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train the chain on labelled documents and score all documents."""
    return score(documents, fit_chain(documents, labels))
