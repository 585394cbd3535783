"""Toxicity scores by a factorization machine over hashed terms.

A factorization machine adds to the usual weight of each term a weight for
every pair of terms, the product of two short factor vectors. It so learns
that two terms mean more together than apart, and that a term weighs less in a
long text, where it may stand by chance: the text's length is a term as well.

Terms are lower-case words and their beginnings, so inflected and compound
forms share what is learned. Only terms take part whose presence goes with the
label or against it in the training texts, alone or as one of a pair that says
more than either member; the rest of a text adds no noise to its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.text import LOWER, range_hash, word_blocks

TERM_BITS = 22
#: Labelled documents that a fit uses at most, chosen by the hash of their id.
FIT_ROWS = 8000
#: Bytes of the beginnings of words that count as terms, besides whole words.
PREFIXES = (4, 5, 6, 7)
#: Terms need this log-likelihood ratio against the label to take part.
LEAST_ASSOCIATION = 12.0
#: A pair must tell this much more than its stronger member; there are far more pairs than terms.
LEAST_PAIR_GAIN = 40.0
#: Terms, the most frequent ones, that are looked at in pairs.
PAIR_TERMS = 2000
LENGTH_TERMS = 24
FACTORS = 6
_EPOCHS, _RATE, _DECAY = 200, 0.04, 3e-5


def text_terms(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct hashed terms of a text, how often each occurs, and its number of words."""
    found, count = [], 0
    for words in word_blocks(text):
        sums = words.running(LOWER)
        length = words.ends - words.starts
        count += len(length)
        found.append(range_hash(sums, words.starts, words.ends) >> np.uint64(64 - TERM_BITS))
        for size in PREFIXES:
            longer = words.starts[length > size]
            hashed = range_hash(sums, longer, longer + size) + np.uint64(size)
            found.append(hashed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TERM_BITS))
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    terms, times = np.unique(np.concatenate(found).astype(np.int64), return_counts=True)
    return terms, times, count


def _length_term(words: int) -> int:
    return min(int(2 * np.log2(words + 1)), LENGTH_TERMS - 1)


@dataclass(frozen=True)
class FactorizationMachine:
    """``terms`` sorted; the first LENGTH_TERMS rows of the parameters are the lengths'."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def encode(self, terms: np.ndarray, times: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Parameter rows of the known terms of a text and their values."""
        if not len(self.terms) or not len(terms):
            return np.array([_length_term(words)]), np.ones(1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        return (np.concatenate([[_length_term(words)], LENGTH_TERMS + at[known]]),
                np.concatenate([[1.0], np.log2(1.0 + times[known])]))

    def score(self, rows: np.ndarray, values: np.ndarray) -> float:
        weighted = values[:, None] * self.factors[rows]
        pairs = (weighted.sum(axis=0) ** 2 - (weighted ** 2).sum(axis=0)).sum() / 2
        raw = self.bias + values @ self.weights[rows] + pairs
        return float(1 / (1 + np.exp(-np.clip(raw, -40, 40))))


def _ratio(hits: np.ndarray, seen: np.ndarray, base: float) -> np.ndarray:
    """Log-likelihood ratio of ``hits`` labelled texts among ``seen``, against a share of ``base``."""
    log = lambda x, y: np.where(x > 0, x * np.log(np.maximum(x, 1e-12) / np.maximum(y, 1e-12)), 0.0)
    return 2 * (log(hits, seen * base) + log(seen - hits, seen * (1 - base)))


def _paired(texts: list[tuple[np.ndarray, np.ndarray, int]], labels: np.ndarray, alone: np.ndarray,
            seen: np.ndarray) -> np.ndarray:
    """Frequent terms that tell much more about the label together with another one than either does ``alone``."""
    frequent = np.sort(np.argsort(-seen, kind="stable")[:PAIR_TERMS])
    frequent = frequent[seen[frequent] > 0]
    present = np.zeros((len(texts), len(frequent)), np.float32)
    for row, (terms, _, _) in zip(present, texts):
        row[np.isin(frequent, terms, assume_unique=True)] = 1
    marked, alone, kept = present[labels > 0], alone[frequent], []
    # In blocks, so that no full table of pairs is held.
    for block in np.array_split(np.arange(len(frequent)), -(-len(frequent) // 200) or 1):
        ratio = _ratio(marked[:, block].T @ marked, present[:, block].T @ present, labels.mean())
        kept.append(frequent[block][(ratio - np.maximum(alone[block, None], alone) >= LEAST_PAIR_GAIN).any(axis=1)])
    return np.concatenate(kept)


def _associated(texts: list[tuple[np.ndarray, np.ndarray, int]], labels: np.ndarray) -> np.ndarray:
    """Terms whose presence, alone or in a pair, changes how often texts have the label more than chance allows."""
    size = 1 << TERM_BITS
    hit = np.zeros(size)
    seen = np.zeros(size)
    for (terms, _, _), label in zip(texts, labels):
        seen[terms] += 1
        if label:
            hit[terms] += 1
    terms = np.flatnonzero(seen)
    alone = np.zeros(size)
    alone[terms] = _ratio(hit[terms], seen[terms], labels.mean())
    often = np.maximum(hit[terms], seen[terms] * labels.mean()) >= 3
    return np.union1d(terms[often & (alone[terms] >= LEAST_ASSOCIATION)], _paired(texts, labels, alone, seen))


def fit_machine(texts: list[tuple[np.ndarray, np.ndarray, int]], labels: np.ndarray,
                seed: int = 3) -> FactorizationMachine:
    """Fit by Adam on the logistic loss over all texts at once."""
    labels = labels.astype(float)
    if not len(labels) or labels.min() == labels.max():
        bias = 0.0 if not len(labels) else (8.0 if labels[0] else -8.0)
        return FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros(LENGTH_TERMS),
                                    np.zeros((LENGTH_TERMS, FACTORS)))
    terms = _associated(texts, labels)
    width = LENGTH_TERMS + len(terms)
    start = np.random.default_rng(seed).normal(0, 0.05, (width, FACTORS))
    model = FactorizationMachine(terms, 0.0, np.zeros(width), start)
    encoded = [model.encode(*t) for t in texts]
    starts = np.cumsum([0, *(len(r) for r, _ in encoded[:-1])])
    rows = np.concatenate([r for r, _ in encoded])
    values = np.concatenate([v for _, v in encoded])
    text = np.repeat(np.arange(len(texts)), [len(r) for r, _ in encoded])
    order = np.argsort(rows, kind="stable")
    present, firsts = np.unique(rows[order], return_index=True)

    state = np.hstack([np.zeros((width, 1)), start])
    bias = np.array([np.log(labels.mean() / (1 - labels.mean()))])
    moments = [np.zeros_like(state), np.zeros_like(state), np.zeros(1), np.zeros(1)]
    for step in range(1, _EPOCHS + 1):
        picked = values[:, None] * state[rows]
        sums = np.add.reduceat(picked, starts)
        squares = np.add.reduceat(picked[:, 1:] ** 2, starts).sum(axis=1)
        raw = bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
        wrong = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - labels) / len(labels)
        slope = np.hstack([np.ones((len(rows), 1)), sums[text, 1:] - picked[:, 1:]])
        slope *= (values * wrong[text])[:, None]
        gradient = _DECAY * state
        gradient[present] += np.add.reduceat(slope[order], firsts)
        for x, g, k in ((state, gradient, 0), (bias, wrong.sum(keepdims=True), 2)):
            moments[k] = 0.9 * moments[k] + 0.1 * g
            moments[k + 1] = 0.999 * moments[k + 1] + 0.001 * g ** 2
            x -= _RATE * (moments[k] / (1 - 0.9 ** step)) / (np.sqrt(moments[k + 1] / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(bias[0]), state[:, 0].copy(), state[:, 1:].copy())


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on at most ``fit_rows`` documents that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1."""
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fit_rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic").cast(pa.int32()),
                 pa.array([t.astype(np.int32) for t, _, _ in found], pa.list_(pa.int32())),
                 pa.array([c.astype(np.int32) for _, c, _ in found], pa.list_(pa.int32())),
                 pa.array([n for _, _, n in found], pa.int32())],
                names=["doc_id", "toxic", "terms", "times", "words"])

    rows = labelled.mapInArrow(
        terms, "doc_id long, toxic int, terms array<int>, times array<int>, words int").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("words", "ascending")])
    lists = [[x.values.to_numpy() for x in rows.column(c)] for c in ("terms", "times")]
    return fit_machine(list(zip(*lists, rows.column("words").to_pylist())), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; only ``text`` is looked at.

    NULL and wordless texts get the score of a text without any known term.
    An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        machine = shared.value
        return pd.Series([machine.score(*machine.encode(*text_terms(t))) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score("text"))
