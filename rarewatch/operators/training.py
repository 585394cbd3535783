"""Model preparation, training and search with Spark ML.

Splits are taken from a hash-free rule on the row key (``key % 5``), so a row
always lands in the same part whatever the partitioning. Before a fit the rows
are placed deterministically (hash-partitioned on the key and sorted within
each partition): Spark ML's sampling and summation order then repeat exactly,
and the same input and seed give the same model. The rare class is given
weight ``total / (2 * class rows)`` so that the fit does not ignore it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import usable
from rarewatch.operators.small import settled

ROLE_TRAIN, ROLE_VALID, ROLE_TEST = "train", "valid", "test"
WEIGHT = "class_weight"


def model_rows(df: DataFrame, features: Sequence[str], label: str, key: str) -> DataFrame:
    """Distinct rows with label 0 or 1 and every feature present, with a split role.

    ``fold = key mod 5``: folds 0-2 train, 3 validates, 4 is the held-out test.
    Rows are brought together by key before copies are dropped: looking for
    copies in every part of the input first would hold nearly all of its wide
    rows in memory and spill them.
    """
    ok = F.col(label).isin(0, 1)
    for c in features:
        ok = ok & usable(F.col(c).cast("double"))
    fold = F.pmod(F.col(key), F.lit(5)).cast("int")
    return (df.where(ok).repartition(key).distinct()
            .withColumn("fold", fold)
            .withColumn("role", F.when(F.col("fold") <= 2, ROLE_TRAIN)
                        .when(F.col("fold") == 3, ROLE_VALID).otherwise(ROLE_TEST)))


def placed(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Deterministic placement of rows for a repeatable fit.

    Rows are hash-partitioned on the key and sorted within each partition.
    Without an explicit count, adaptive execution sizes the partitions from
    the measured data (a few for a small training set, many for a large one),
    which keeps iterative fits from paying for thousands of near-empty tasks.
    """
    parts = df.repartition(partitions, key) if partitions else df.repartition(key)
    return parts.sortWithinPartitions(key)


def kept_placed(df: DataFrame, key: str) -> DataFrame:
    """Rows placed for several fits, written to the shared folder and read back.

    Unlike a cached table, which has as many parts as the shuffle before it,
    files are read in parts that suit their size. Iterative fits start a task
    for each part hundreds of times.
    """
    return settled(placed(df, key))


def with_class_weights(df: DataFrame, label: str, out: str = WEIGHT) -> DataFrame:
    """Add ``total / (2 * rows of the row's class)`` as a weight column.

    The two class counts come from one aggregation and are applied as literals.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    total = sum(counts.values())
    w0 = total / (2.0 * counts.get(0, 1) or 1)
    w1 = total / (2.0 * counts.get(1, 1) or 1)
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))


def assemble(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def positive_probability(df: DataFrame, col: str = "probability", out: str = "probability") -> DataFrame:
    """Replace the class-probability vector with the probability of class 1."""
    return df.withColumn(out, vector_to_array(F.col(col))[1])


def naive_bayes(features: Sequence[str], label: str) -> Pipeline:
    """Gaussian naive Bayes on the raw features (closed form, one aggregation)."""
    return Pipeline(stages=[assemble(features),
                            NaiveBayes(modelType="gaussian", labelCol=label,
                                       featuresCol="features", smoothing=0.0)])


def weighted_logistic(features: Sequence[str], label: str, reg: float = 0.001,
                      standardize: bool = False, weight: str | None = WEIGHT,
                      max_iter: int = 1000, tol: float = 1e-12) -> Pipeline:
    """Logistic regression minimising weighted mean log-loss + ``reg / 2 * |b|^2``."""
    lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=reg,
                            elasticNetParam=0.0, standardization=standardize,
                            maxIter=max_iter, tol=tol, fitIntercept=True)
    if weight:
        lr = lr.setWeightCol(weight)
    return Pipeline(stages=[assemble(features), lr])


def random_forest(features: Sequence[str], label: str, seed: int = 42, trees: int = 200,
                  depth: int = 5, weight: str | None = WEIGHT) -> Pipeline:
    """Class-weighted random forest with a fixed seed."""
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees,
                                maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    if weight:
        rf = rf.setWeightCol(weight)
    return Pipeline(stages=[assemble(features), rf])


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """``(term, coefficient)`` of a fitted logistic model, intercept first."""
    lr = model.stages[-1]
    return ([("intercept", float(lr.intercept))]
            + [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())])


def bill_model(numeric: Sequence[str], categories: Sequence[str], label: str,
               classifier: str = "logistic") -> Pipeline:
    """Preparation and classifier for bill rows as one pipeline.

    Categories are indexed as stored text (unseen and NULL share one code) and
    one-hot encoded; NULL numbers are replaced by the training median plus a
    missing indicator.
    """
    from pyspark.ml.feature import OneHotEncoder, SQLTransformer

    numeric, categories = list(numeric), list(categories)
    flags = [f"{c}__missing" for c in numeric]
    cast_sql = ", ".join(
        [f"CAST(`{c}` AS DOUBLE) AS `{c}__num`" for c in numeric]
        + [f"CAST(`{c}` IS NULL OR isnan(CAST(`{c}` AS DOUBLE)) AS DOUBLE) AS `{f}`"
           for c, f in zip(numeric, flags)])
    prepare = SQLTransformer(statement=f"SELECT *, {cast_sql} FROM __THIS__")
    imputer = Imputer(inputCols=[f"{c}__num" for c in numeric],
                      outputCols=[f"{c}__imp" for c in numeric], strategy="median")
    indexer = StringIndexer(inputCols=categories, outputCols=[f"{c}__idx" for c in categories],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categories],
                            outputCols=[f"{c}__vec" for c in categories], handleInvalid="keep")
    raw = VectorAssembler(inputCols=[f"{c}__imp" for c in numeric] + flags
                          + [f"{c}__vec" for c in categories], outputCol="raw_features")
    if classifier == "gbt":
        clf = GBTClassifier(labelCol=label, featuresCol="raw_features", maxIter=40, maxDepth=3,
                            seed=42, weightCol=WEIGHT)
        return Pipeline(stages=[prepare, imputer, indexer, encoder, raw, clf])
    # Logistic regression standardises its features internally (and reports
    # coefficients on the original scale), so no separate scaling pass is needed.
    clf = LogisticRegression(labelCol=label, featuresCol="raw_features", regParam=0.01,
                             elasticNetParam=0.0, weightCol=WEIGHT, maxIter=200,
                             standardization=True)
    return Pipeline(stages=[prepare, imputer, indexer, encoder, raw, clf])


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail early when a feature the model needs is missing from the input."""
    have = set(df.columns)
    missing = [c for c in cols if c not in have]
    if missing:
        raise ValueError(f"input lacks model feature columns: {missing}")


# ---------------------------------------------------------------- search

@dataclass
class Trial:
    trial: int
    algorithm: str
    params: str
    estimator: Pipeline = field(repr=False)


def candidate_trials(features: Sequence[str], label: str) -> list[Trial]:
    """The fixed, ordered list of classifiers and settings the search tries."""
    out: list[Trial] = []

    def add(algorithm, params, est):
        out.append(Trial(len(out) + 1, algorithm, params, est))

    for reg in (0.0001, 0.001, 0.01):
        add("logistic_regression", f"regParam={reg}",
            weighted_logistic(features, label, reg=reg, standardize=True, max_iter=100, tol=1e-6))
    add("naive_bayes", "gaussian", naive_bayes(features, label))
    for depth in (4, 8):
        dt = DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=depth,
                                    seed=42, weightCol=WEIGHT)
        add("decision_tree", f"maxDepth={depth}", Pipeline(stages=[assemble(features), dt]))
    for trees, depth in ((50, 6), (100, 10)):
        add("random_forest", f"numTrees={trees},maxDepth={depth}",
            random_forest(features, label, trees=trees, depth=depth))
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=30, maxDepth=4,
                        seed=42, weightCol=WEIGHT)
    add("gradient_boosted_trees", "maxIter=30,maxDepth=4", Pipeline(stages=[assemble(features), gbt]))
    return out


def run_search(train: DataFrame, valid: DataFrame, trials: Sequence[Trial], label: str,
               evaluate, timeout_minutes: float = 20.0) -> list[dict]:
    """Fit trials, a few at a time and in order, until the time budget is spent; always finish the first.

    ``evaluate(model, valid)`` returns a dict of validation metrics. The
    deadline is checked before each fit, so a started fit always completes.
    """
    deadline = time.monotonic() + timeout_minutes * 60.0

    def attempt(t: Trial) -> dict | None:
        started = time.monotonic()
        if started >= deadline and t is not trials[0]:
            return None
        model = t.estimator.fit(train)
        metrics = evaluate(model, valid)
        return {"trial": t.trial, "algorithm": t.algorithm, "params": t.params,
                "fit_seconds": time.monotonic() - started, "model": model, **metrics}

    return [r for r in in_parallel(train, attempt, trials) if r]


def in_parallel(df: DataFrame, work: Callable, items: Sequence, parallelism: int = 4) -> list:
    """``work(item)`` for every item, a few at a time, in the order of ``items``.

    Fits on small tables wait for the driver more than for the executors, so
    several of them share the cluster better than one after the other.
    """
    with ThreadPool(parallelism) as pool:
        return pool.map(inheritable_thread_target(df.sparkSession)(work), items, chunksize=1)


def by_recall(result: dict) -> tuple:
    """Sort key of search results: best recall first, then best precision, then first tried."""
    return tuple(-(-1.0 if result[m] is None else result[m]) for m in ("recall", "precision")) + (result["trial"],)


def halving_search(train: DataFrame, valid: DataFrame, trials: Sequence[Trial], label: str, key: str, evaluate,
                   rounds: int = 3, timeout_minutes: float = 20.0) -> list[dict]:
    """Try many settings on few rows, and the better half of them again on twice as many.

    Successive halving (Jamieson and Talwalkar, 2016). The last round fits on
    all of ``train``. Every round takes all rows of class 1, which are rare, and
    a share of the others chosen by a hash of ``key``. ``evaluate(model, valid)``
    returns validation metrics with ``recall`` and ``precision``. Returns one
    result for each trial, from the last round it reached: those that got
    furthest first, and among them the best recall. At least one fit always
    completes; after the deadline no other one starts.
    """
    deadline, results, left = time.monotonic() + timeout_minutes * 60.0, {}, list(trials)
    for last in range(rounds - 1, -1, -1):
        chosen = (F.col(label) == 1) | (F.pmod(F.xxhash64(key), F.lit(2 ** last)) == 0)
        weighted = with_class_weights(kept_placed(train.where(chosen), key), label)

        def attempt(t: Trial) -> dict | None:
            started = time.monotonic()
            if started >= deadline and (results or t is not left[0]):
                return None
            model = t.estimator.fit(weighted)
            return {"trial": t.trial, "algorithm": t.algorithm, "params": t.params, "model": model,
                    "round": rounds - last, "fit_seconds": time.monotonic() - started, **evaluate(model, valid)}

        tried = [r for r in in_parallel(weighted, attempt, left) if r]
        results |= {r["trial"]: r for r in tried}
        best = {r["trial"] for r in sorted(tried, key=by_recall)[:(len(tried) + 1) // 2]}
        left = [t for t in left if t.trial in best]
    return sorted(results.values(), key=lambda r: (-r["round"], *by_recall(r)))
