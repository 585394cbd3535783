"""Model jobs over the labelled transactions (``card_txn``).

They prepare feature vectors, fit and compare fraud classifiers on a fixed
key-based split (folds 0-2 train, 3 validate, 4 test), score held-out rows,
estimate recall by cross-validation, and rebalance the training rows.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from rarewatch.functions.columns import DEFAULT_THRESHOLD, flag_expr
from rarewatch.operators import features, metrics, scoring, training
from rarewatch.operators.anomaly import complete
from rarewatch.operators.features import drop_features
from rarewatch.operators.resample import oversample_minority
from rarewatch.operators.small import settled
from rarewatch.plans.schema import LABEL, STRONG_FEATURES, V_COLS, WEAK_FEATURES
from rarewatch.session import fresh_location
from rarewatch.sources.registry import mark_production, production_model
from rarewatch.sources.tables import load_table, overwrite_table, query_tables

KEY = "txn_id"
ALL_FEATURES = [*V_COLS, "Amount"]
FOREST_FEATURES = ["Time", *STRONG_FEATURES, "Amount"]
SCORING_FEATURES = [*STRONG_FEATURES, "Amount"]
TRAINING_TABLE = "card_training_month"
#: Transactions up to here (five days) can retrain the model; later ones judge it.
RETRAIN_UNTIL = 5 * 86_400
#: What the production mark of the card model is filed under.
CARD_FRAUD = "card_fraud"

_log = logging.getLogger(__name__)


def card_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "card_txn")


def _split(spark: SparkSession, data_dir: str, feats) -> DataFrame:
    return training.model_rows(card_txn(spark, data_dir), feats, LABEL, KEY)


def _role(rows: DataFrame, role: str) -> DataFrame:
    return rows.where(F.col("role") == role)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's V1..V28 and amount as one ordered array (rows with a NULL left out)."""
    return features.assemble_features(card_txn(spark, data_dir), ALL_FEATURES,
                                      keep=[KEY, LABEL])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature divided by its sample standard deviation, not centred."""
    return features.standardize(card_txn(spark, data_dir), ALL_FEATURES, keep=[KEY])


def feature_vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class statistics of every element of the feature vector."""
    return features.vector_summary(card_txn(spark, data_dir), ALL_FEATURES, by=LABEL)


def naive_bayes_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the 22 informative features; probability of fraud on test rows."""
    rows = _split(spark, data_dir, STRONG_FEATURES)
    model = training.naive_bayes(STRONG_FEATURES, LABEL).fit(
        training.placed(_role(rows, training.ROLE_TRAIN), KEY))
    scored = training.positive_probability(model.transform(_role(rows, training.ROLE_TEST)))
    return scored.select(KEY, LABEL, "probability")


def score_card_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted logistic model on all features; test rows with probability and decision."""
    rows = _split(spark, data_dir, ALL_FEATURES)
    train = training.with_class_weights(training.placed(_role(rows, training.ROLE_TRAIN), KEY), LABEL)
    model = training.weighted_logistic(ALL_FEATURES, LABEL, reg=0.001, standardize=True,
                                       max_iter=200, tol=1e-6).fit(train)
    scored = training.positive_probability(model.transform(_role(rows, training.ROLE_TEST)))
    return scored.select(KEY, LABEL, "probability",
                         (F.col("probability") >= F.lit(DEFAULT_THRESHOLD)).cast("int").alias("prediction"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest (seed 42) on the training-table features; test rows scored."""
    rows = _split(spark, data_dir, FOREST_FEATURES)
    train = training.with_class_weights(training.placed(_role(rows, training.ROLE_TRAIN), KEY), LABEL)
    model = training.random_forest(FOREST_FEATURES, LABEL, seed=42).fit(train)
    scored = training.positive_probability(model.transform(_role(rows, training.ROLE_TEST)))
    return scored.select(KEY, LABEL, "probability",
                         (F.col("probability") >= F.lit(0.5)).cast("int").alias("prediction"))


def train_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of a class-weighted, lightly regularised logistic regression."""
    rows = _split(spark, data_dir, STRONG_FEATURES)
    train = training.with_class_weights(training.placed(_role(rows, training.ROLE_TRAIN), KEY), LABEL)
    model = training.weighted_logistic(STRONG_FEATURES, LABEL, reg=0.001, standardize=False).fit(train)
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])
    return spark.createDataFrame(training.coefficients(model, STRONG_FEATURES), schema)


def kfold_recall_estimate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Recall and precision of a weighted logistic model in five-fold cross-validation."""
    # Made distinct and sorted once for all folds; the rows of a key are together already.
    rows = settled(training.model_rows(card_txn(spark, data_dir), STRONG_FEATURES, LABEL, KEY)
                   .select(KEY, LABEL, "fold", *STRONG_FEATURES).sortWithinPartitions(KEY))
    results = []
    for k in range(folds):
        train = training.with_class_weights(rows.where(F.col("fold") != k), LABEL)
        model = training.weighted_logistic(STRONG_FEATURES, LABEL, reg=0.001, standardize=True,
                                           max_iter=500, tol=1e-10).fit(train)
        held = training.positive_probability(model.transform(rows.where(F.col("fold") == k)))
        results.append(metrics.confusion_counts(
            held.withColumn("fold", F.lit(k)), ["fold"], label=LABEL, score="probability",
            threshold=0.5))
    rates = metrics.with_rates(reduce(DataFrame.unionByName, results))
    return rates.select(F.col("fold").cast("int").alias("fold"), "n",
                        (F.col("tp") + F.col("fn")).alias("n_fraud"), "recall", "precision")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic fraud rows between fraud rows and their neighbours."""
    rows = _role(_split(spark, data_dir, ALL_FEATURES), training.ROLE_TRAIN)
    return oversample_minority(rows, ALL_FEATURES, LABEL, KEY, k=5)


def _evaluate(model, valid: DataFrame) -> dict:
    # Scored once for all measures.
    scored = settled(training.positive_probability(model.transform(valid)).select(LABEL, "prediction", "probability"))
    c = metrics.confusion_counts(scored.withColumn("_g", F.lit(0)), ["_g"], label=LABEL,
                                 score="prediction", threshold=0.5)
    at = metrics.confusion_counts(scored.withColumn("_g", F.lit(0)), ["_g"], label=LABEL,
                                  score="probability", threshold=DEFAULT_THRESHOLD)
    auc = metrics.ranking_metrics(scored.withColumn("_g", F.lit(0)), ["_g"], label=LABEL,
                                  score="probability")
    row = metrics.with_rates(c).first()
    row_at = metrics.with_rates(at).first()
    auc_row = auc.first()
    return {"recall": row["recall"], "precision": row["precision"],
            "recall_at_threshold": row_at["recall"],
            "auc_roc": auc_row["auc_roc"] if auc_row else None}


SEARCH_SCHEMA = StructType([
    StructField("trial", IntegerType()), StructField("algorithm", StringType()),
    StructField("params", StringType()), StructField("recall", DoubleType()),
    StructField("precision", DoubleType()), StructField("recall_at_threshold", DoubleType()),
    StructField("auc_roc", DoubleType()), StructField("fit_seconds", DoubleType()),
    StructField("rank", IntegerType()), StructField("test_recall", DoubleType()),
    StructField("test_precision", DoubleType()), StructField("model_path", StringType())])


def search_fraud_classifier(spark: SparkSession, data_dir: str,
                            timeout_minutes: float = 20.0) -> DataFrame:
    """Try classifiers within a time budget and keep the one with the best fraud recall.

    Training uses the training table's features (the weak ones dropped) with
    class weights; trials are ranked on validation recall of class 1, then
    precision, then trial number. The winner is saved to the shared folder and
    judged once on the test rows. Returns the leaderboard.
    """
    feats = FOREST_FEATURES
    # Placed and kept once for all trials.
    rows = training.kept_placed(_split(spark, data_dir, feats).select(KEY, LABEL, "role", *feats), KEY)
    train = training.with_class_weights(_role(rows, training.ROLE_TRAIN), LABEL)
    valid = _role(rows, training.ROLE_VALID)
    results = training.run_search(train, valid, training.candidate_trials(feats, LABEL), LABEL,
                                  _evaluate, timeout_minutes)

    ranked = sorted(results, key=training.by_recall)
    best = ranked[0]
    path = scoring.save_model(best["model"], fresh_location(spark, "fraud_classifier"), feats)
    test_metrics = _evaluate(best["model"], _role(rows, training.ROLE_TEST))
    out = []
    for rank, r in enumerate(ranked, start=1):
        out.append((r["trial"], r["algorithm"], r["params"], r["recall"], r["precision"],
                    r["recall_at_threshold"], r["auc_roc"], float(r["fit_seconds"]), rank,
                    test_metrics["recall"] if rank == 1 else None,
                    test_metrics["precision"] if rank == 1 else None,
                    path if rank == 1 else None))
    return spark.createDataFrame(out, SEARCH_SCHEMA)


def _recall_on(model, valid: DataFrame) -> dict:
    """Recall and precision of the fraud class in one pass."""
    scored = training.positive_probability(model.transform(valid)).withColumn("_all", F.lit(0))
    rates = metrics.with_rates(metrics.confusion_counts(scored, ["_all"], label=LABEL, score="probability",
                                                        threshold=0.5)).first()
    return {"recall": rates["recall"], "precision": rates["precision"]} if rates else {"recall": None, "precision": None}


def train_search_winner(spark: SparkSession, data_dir: str, timeout_minutes: float = 20.0) -> tuple[str, list[dict]]:
    """Store the training month, search it for the best fraud recall and save the winner.

    Returns the saved model's path and the ranked trials. Folds 0 to 2 are
    fitted on; the others judge.
    """
    overwrite_table(drop_features(load_table(spark, data_dir, "card_txn_train"), WEAK_FEATURES), TRAINING_TABLE,
                    path=fresh_location(spark, TRAINING_TABLE))
    stored_rows = query_tables(spark, f"SELECT * FROM {TRAINING_TABLE} WHERE {LABEL} IN (0, 1)")
    rows = settled(training.model_rows(stored_rows, SCORING_FEATURES, LABEL, KEY))
    ranked = training.halving_search(
        _role(rows, training.ROLE_TRAIN), rows.where(F.col("role") != training.ROLE_TRAIN),
        training.candidate_trials(SCORING_FEATURES, LABEL), LABEL, KEY, _recall_on, timeout_minutes=timeout_minutes)
    path = scoring.save_model(ranked[0]["model"], fresh_location(spark, "fraud_winner"), SCORING_FEATURES)
    return path, ranked


def score_with_search_winner(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the week after the training month with the classifier that won the search on it.

    One row per transaction; a missing feature value gives a NULL probability
    and flag. A winner saved earlier is used when its path is given.
    """
    model = scoring.load_model(model_path or train_search_winner(spark, data_dir)[0])
    txns = card_txn(spark, data_dir).dropDuplicates([KEY])
    return scoring.score_complete_rows(txns, model).select(
        KEY, F.col(LABEL).cast("int").alias(LABEL), "probability",
        flag_expr("probability", DEFAULT_THRESHOLD).alias("flag"))


def labelled_once(txns: DataFrame) -> DataFrame:
    """Each transaction once, if it has a class, a time and every scoring feature."""
    return txns.where(F.col(LABEL).isin(0, 1) & complete(["Time", *SCORING_FEATURES])).dropDuplicates([KEY])


def fit_card_model(rows: DataFrame) -> PipelineModel:
    """Class-weighted logistic model on the scoring features."""
    return training.weighted_logistic(SCORING_FEATURES, LABEL, standardize=True, max_iter=200, tol=1e-6).fit(
        training.with_class_weights(training.kept_placed(rows, KEY), LABEL))


PROMOTION_SCHEMA = ("model string, n_train long, n_test long, n_fraud long, recall double, precision double, "
                    "auc_roc double, promoted boolean")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model of the training month with one that also knows the latest days, and promote the better.

    Both are saved and judged on transactions that neither has seen. The
    challenger wins with a higher recall at the decision threshold, or the same
    recall and a higher precision. A model whose training rows lack a class
    isn't fitted, has no measures and is never put into production.
    """
    month = settled(labelled_once(load_table(spark, data_dir, "card_txn_train")))
    week = settled(labelled_once(card_txn(spark, data_dir)))
    test = week.where(F.col("Time") >= RETRAIN_UNTIL)
    learned = {"champion": month, "challenger": month.unionByName(week.where(F.col("Time") < RETRAIN_UNTIL))}

    def sizes(rows: DataFrame) -> tuple[int, int]:
        return tuple(rows.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first())

    n_train = {name: sizes(rows) for name, rows in learned.items()}
    fitted = [name for name, (n, frauds) in n_train.items() if 0 < frauds < n]
    paths = dict(zip(fitted, training.in_parallel(month, lambda name: scoring.save_model(
        fit_card_model(learned[name]), fresh_location(spark, f"card_model_{name}"), SCORING_FEATURES), fitted)))

    measured = {}
    if paths:
        scored = settled(reduce(DataFrame.unionByName, [
            scoring.score_complete_rows(test, scoring.load_model(path)).select(F.lit(name).alias("model"), LABEL, "probability")
            for name, path in paths.items()]))
        rates = metrics.classification_metrics(scored, ["model"], label=LABEL, score="probability")
        areas = metrics.ranking_metrics(scored, ["model"], label=LABEL, score="probability")
        measured = {r["model"]: (r["recall"], r["precision"], r["auc_roc"]) for r in
                    rates.join(areas.select("model", "auc_roc"), "model", "left").collect()}

    unknown = (None, None, None)
    merit = {name: tuple(-1.0 if m is None else m for m in measured.get(name, unknown)[:2]) for name in learned}
    best = "challenger" if merit["challenger"] > merit["champion"] else "champion"
    if best in paths:
        mark_production(spark, CARD_FRAUD, paths[best])
        # Loaded as the scoring jobs do, so that a broken mark shows here and not in them.
        _log.info("%s in production, reads %s", best, scoring.model_features(production_model(spark, CARD_FRAUD)))
    return spark.createDataFrame([(name, n_train[name][0], *sizes(test), *measured.get(name, unknown), name == best)
                                  for name in learned], PROMOTION_SCHEMA)
