"""The daily bill scoring job and the model it loads.

Training takes the distinct bill rows whose fraud outcome is known, up to a
cut-off month; scoring reads the distinct rows of the day, scores them with
the saved model, flags and stamps them, and publishes them into a daily table
partitioned by run date, replacing only that date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import metrics, scoring, training
from rarewatch.operators.explanation import explained, typical_values
from rarewatch.operators.small import settled
from rarewatch.plans.schema import (BILL_CATEGORIES, BILL_FEATURES, BILL_KEYS, BILL_LABEL,
                                    BILL_NUMERIC)
from rarewatch.session import fresh_location
from rarewatch.sources.tables import load_table, publish_daily

# Last reference month whose outcomes train the model, and the month held out to judge it.
TRAIN_UNTIL_MONTH = 202609
HOLDOUT_MONTH = 202610

# Generation time of the registered daily run; a scheduler passes its own.
DEFAULT_RUN_TS = dt.datetime(2026, 12, 1, 6, 0, 0)


def bill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bill_snapshot").distinct()


def fit_bill_model(rows: DataFrame, classifier: str = "logistic",
                   until_month: int = TRAIN_UNTIL_MONTH) -> PipelineModel:
    """Fit preparation and classifier on distinct rows with a known outcome, up to a month."""
    training.require_columns(rows, BILL_FEATURES)
    train = rows.where(F.col(BILL_LABEL).isNotNull() & (F.col("ano_mes_ref") <= until_month))
    # Counting classes and every stage of the pipeline pass over the rows; keep them for the fit only.
    train = training.placed(train.withColumn(BILL_LABEL, F.col(BILL_LABEL).cast("double")), "id_cartao").persist()
    try:
        # A column without any value yet has no median to fill in.
        known = train.agg(*(F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c)
                            for c in BILL_NUMERIC)).first()
        numeric = [c for c in BILL_NUMERIC if known[c]]
        return training.bill_model(numeric, BILL_CATEGORIES, BILL_LABEL, classifier).fit(
            training.with_class_weights(train, BILL_LABEL))
    finally:
        train.unpersist()


def train_and_save(spark: SparkSession, data_dir: str) -> str:
    """Fit the bill model and save it (with its feature list) to the shared folder."""
    model = fit_bill_model(bill_rows(spark, data_dir))
    return scoring.save_model(model, fresh_location(spark, "bill_model"), BILL_FEATURES)


def fit_bill_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the bill model; score the held-out month's labelled rows."""
    rows = bill_rows(spark, data_dir)
    path = scoring.save_model(fit_bill_model(rows), fresh_location(spark, "bill_model"), BILL_FEATURES)
    model = scoring.load_model(path)
    held = rows.where((F.col("ano_mes_ref") == HOLDOUT_MONTH) & F.col(BILL_LABEL).isNotNull())
    scored = scoring.score_table(held, model, BILL_FEATURES)
    return scored.select(*BILL_KEYS, BILL_LABEL, "probability")


def score_daily_bills(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      table: str = "bill_scores_daily", model_path: str | None = None) -> DataFrame:
    """The daily job: dedupe, score, flag, stamp, publish the run date; keys kept.

    Loads the model saved by training (training first when no path is given).
    Empty input writes nothing and returns no rows. Returns the published rows
    of the run date as read back from the daily table.
    """
    path = model_path or train_and_save(spark, data_dir)
    source = load_table(spark, data_dir, "bill_snapshot")
    scored = scoring.score_with_saved_model(source, path, run_ts)
    out_cols = [*BILL_KEYS, *BILL_FEATURES, "probabilidade", "flag", "data_geracao"]
    day = run_ts.date()
    written = publish_daily(scored.select(*out_cols), table, day,
                            path=fresh_location(spark, table), source=source)
    if written == 0:
        return scored.select(*out_cols, "run_date").limit(0)
    return (spark.read.table(table).where(F.col("run_date") == F.lit(day))
            .select(*out_cols, "run_date"))


def walk_forward_bill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each past month's fraud would have been ranked by a model of the months before it.

    Preparation and classifier are fitted anew for every month, on the distinct
    rows of all earlier months, so nothing they learn comes from the month they
    score or from a later one. ``auc_roc`` is NULL when that month or its
    training rows lack a class.
    """
    rows = settled(bill_rows(spark, data_dir).where(F.col(BILL_LABEL).isin(0, 1)))
    # One row a month: a few hundred even after decades.
    months = rows.groupBy("ano_mes_ref").agg(
        F.count("*").alias("n"), F.count_if(F.col(BILL_LABEL) == 1).alias("n_fraud")).orderBy("ano_mes_ref").collect()
    report, judgeable, n_train, fraud_train = [], [], 0, 0
    for before, month in zip([None, *months], months):
        if before:
            report.append((month["ano_mes_ref"], n_train, month["n"], month["n_fraud"]))
            if 0 < fraud_train < n_train and 0 < month["n_fraud"] < month["n"]:
                judgeable.append((before["ano_mes_ref"], month["ano_mes_ref"]))
        n_train, fraud_train = n_train + month["n"], fraud_train + month["n_fraud"]
    counts = spark.createDataFrame(report, "ano_mes_ref int, n_train long, n long, n_fraud long")
    if not judgeable:
        return counts.withColumn("auc_roc", F.lit(None).cast("double"))

    def scored(months: tuple[int, int]) -> DataFrame:
        model = fit_bill_model(rows, until_month=months[0])
        held = scoring.score_table(rows.where(F.col("ano_mes_ref") == months[1]), model, BILL_FEATURES)
        return held.select("ano_mes_ref", BILL_LABEL, "probability")

    judged = reduce(DataFrame.unionByName, training.in_parallel(rows, scored, judgeable))
    areas = metrics.ranking_metrics(judged, ["ano_mes_ref"], label=BILL_LABEL, score="probability")
    return counts.join(areas.select("ano_mes_ref", "auc_roc"), "ano_mes_ref", "left")


def explain_bill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the bills of the newest months and name the three features that raised each score most."""
    rows = settled(bill_rows(spark, data_dir))
    learned = (F.col("ano_mes_ref") <= TRAIN_UNTIL_MONTH) & F.col(BILL_LABEL).isNotNull()
    typical = typical_values(rows.where(learned), BILL_NUMERIC, BILL_CATEGORIES)
    why = explained(rows.where(F.col("ano_mes_ref") > TRAIN_UNTIL_MONTH), fit_bill_model(rows), typical)
    return why.drop(*BILL_FEATURES)
