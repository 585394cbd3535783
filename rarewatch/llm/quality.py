"""Quality grades of documents by ordinal (cumulative-link) regression on hashed text.

One weight per hashed text feature gives every document a single score, and
ordered thresholds cut that score into grades: the chance of a grade above k
is ``sigmoid(score - threshold_k)``. All grades share the weights, so ratings
of any number of steps are learned from together, and selection can use the
expected grade or the chance of reaching a given grade.

The features are the shares of words of each shape (small letters, capitals,
digits and marks, whatever the letters) and of each ending of a shape, and, at
a lower weight, of each word itself. Shapes tell running prose from shouting,
tables and text with symbols strewn in, in any language; words let ratings
teach wording.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.text import LOWER, SHAPE, range_hash, word_blocks

FEATURE_BITS = 14
#: What a word itself counts against each of its shape's endings.
WORDING_WEIGHT = 0.25
#: Rated documents that a fit uses at most, chosen by the hash of their id.
FIT_ROWS = 6000
_EPOCHS, _RATE, _DECAY = 300, 0.1, 1e-5


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature indices of a text and their values; the values' squares sum to 1."""
    counts = np.zeros(1 << FEATURE_BITS)
    for words in word_blocks(text):
        shapes = words.running(SHAPE)
        parts = [(range_hash(shapes, np.maximum(words.starts, words.ends - length), words.ends), 1.0)
                 for length in (1, 2, 4, 8)]
        parts.append((range_hash(words.running(LOWER), words.starts, words.ends), WORDING_WEIGHT))
        for kind, (hashed, weight) in enumerate(parts):
            place = (hashed + np.uint64(kind * 0x9E3779B9)) >> np.uint64(64 - FEATURE_BITS)
            counts += weight * np.bincount(place.astype(np.int64), minlength=len(counts))
    index = np.flatnonzero(counts)
    values = np.sqrt(counts[index])
    return index, values / max(np.linalg.norm(values), 1e-12)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """``grades`` in ascending order, shared ``weights`` and one threshold between neighbours."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: float | np.ndarray) -> np.ndarray:
        """Chances of a grade above each but the last."""
        return _sigmoid(np.asarray(score)[..., None] - self.thresholds)

    def expected_grade(self, above: np.ndarray) -> np.ndarray:
        return self.grades[0] + above @ np.diff(self.grades)


def fit_ordinal(features: list[tuple[np.ndarray, np.ndarray]], ratings: np.ndarray) -> OrdinalModel:
    """Maximum likelihood by Adam; thresholds stay in order as sums of positive steps."""
    grades, level = np.unique(ratings.astype(float), return_inverse=True)
    cuts = max(len(grades) - 1, 0)
    if not cuts:
        return OrdinalModel(grades, np.zeros(1 << FEATURE_BITS), np.zeros(0))
    row = np.repeat(np.arange(len(features)), [len(i) for i, _ in features])
    column = np.concatenate([i for i, _ in features])
    value = np.concatenate([v for _, v in features])
    size = 1 << FEATURE_BITS
    state = np.zeros(size + cuts)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    pick = np.arange(len(level))
    for step in range(1, _EPOCHS + 1):
        weights, raw = state[:size], state[size:]
        thresholds = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        score = np.bincount(row, value * weights[column], len(level))
        above = np.hstack([np.ones((len(level), 1)), _sigmoid(score[:, None] - thresholds),
                           np.zeros((len(level), 1))])
        chance = np.maximum(above[pick, level] - above[pick, level + 1], 1e-12)
        slope = above * (1 - above)
        upper, lower = slope[pick, level] / chance, slope[pick, level + 1] / chance
        by_score = (lower - upper) / len(level)
        by_cut = (np.bincount(level, upper, cuts + 1)[1:] - np.bincount(level, lower, cuts + 1)[:-1]) / len(level)
        tail = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(column, value * by_score[row], size) + _DECAY * weights,
            tail * np.concatenate([[1.0], np.exp(raw[1:])])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        state -= _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    raw = state[size:]
    return OrdinalModel(grades, state[:size], np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])])))


def fit_quality(docs: DataFrame, ratings: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``fit_rows`` documents that ``ratings`` (``doc_id``, ``grade``) covers.

    Rows without a grade are left out. Without any rated text the model knows
    no grades, and every document's quality is NULL.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").select("doc_id", "grade")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(fit_rows))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grade").cast(pa.float64()),
                 pa.array([i.tolist() for i, _ in found], pa.list_(pa.int32())),
                 pa.array([v.tolist() for _, v in found], pa.list_(pa.float32()))],
                names=["doc_id", "grade", "index", "value"])

    rows = rated.mapInArrow(features, "doc_id long, grade double, index array<int>, value array<float>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    pairs = [(np.array(i, np.int64), np.array(v)) for i, v in
             zip(rows.column("index").to_pylist(), rows.column("value").to_pylist())]
    return fit_ordinal(pairs, rows.column("grade").to_numpy())


def score_quality(docs: DataFrame, model: OrdinalModel, at_least: float | None = None) -> DataFrame:
    """Add ``expected_grade`` and ``good_chance`` to every row of ``docs``.

    ``good_chance`` is the chance of a grade of ``at_least`` or more (by
    default the highest grade but for two-grade ratings the upper one). NULL
    and wordless texts score like a text without any feature. Existing columns
    of those names are replaced.
    """
    docs = docs.drop("expected_grade", "good_chance")
    if not len(model.thresholds):
        only = F.lit(float(model.grades[0]) if len(model.grades) else None).cast("double")
        return docs.withColumn("expected_grade", only).withColumn("good_chance", F.lit(None).cast("double"))
    wanted = model.grades[-1] if at_least is None else at_least
    cut = int(np.searchsorted(model.grades, wanted)) - 1
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, good_chance double")
    def grade(texts):
        import pandas as pd

        fitted = shared.value
        scores = np.array([v @ fitted.weights[i] for i, v in map(text_features, texts)])
        above = fitted.above(scores)
        return pd.DataFrame({"expected_grade": fitted.expected_grade(above),
                             "good_chance": above[:, cut] if cut >= 0 else 1.0})

    return (docs.withColumn("_grade", grade("text"))
            .withColumns({c: F.col(f"_grade.{c}") for c in ("expected_grade", "good_chance")}).drop("_grade"))


def select_by_quality(docs: DataFrame, ratings: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose chance of the highest grade is at least ``least_chance``.

    When nothing is rated, or every rating is the same, all rows stay.
    """
    scored = score_quality(docs, fit_quality(docs, ratings))
    return scored.where(F.col("good_chance").isNull() | (F.col("good_chance") >= least_chance)).select(*docs.columns)
