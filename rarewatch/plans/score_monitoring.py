"""Jobs over the log of daily scoring runs (``score_runs``).

They replay the runs into the daily table, report on each published day's
scores, audit reruns, and judge each model version against the confirmed
outcomes that arrive later in ``bill_snapshot``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import DEFAULT_THRESHOLD, band_expr, digits_only, flag_expr, nan_to_null
from rarewatch.operators import metrics, scores
from rarewatch.operators.calibration import calibrate
from rarewatch.operators.features import select_columns
from rarewatch.plans.schema import BILL_FEATURES, BILL_KEYS, BILL_LABEL, BILL_LABEL_KEYS
from rarewatch.session import fresh_location
from rarewatch.sources.tables import load_table, publish_latest_per_day

SCORE = "probabilidade"


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "score_runs")


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score in the high band (above 0.90) or the low band (0.90 or below)."""
    df = score_runs(spark, data_dir)
    return df.select("data_geracao", "id_cartao", "ano_mes_ref", SCORE,
                     band_expr(SCORE, DEFAULT_THRESHOLD).alias("band"))


def flag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score turned into the stored decision, 1 at or above 0.90."""
    df = score_runs(spark, data_dir)
    return df.select("data_geracao", "id_cartao", "ano_mes_ref", SCORE,
                     flag_expr(SCORE, DEFAULT_THRESHOLD).alias("flag"))


def score_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact score over all runs."""
    return scores.score_frequency(score_runs(spark, data_dir), SCORE)


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-band and low-band score frequencies of all runs, stacked."""
    return scores.score_report(score_runs(spark, data_dir), SCORE).select("band", SCORE, "n")


def daily_score_report(spark: SparkSession, data_dir: str,
                       run_date: dt.date | str | None = None) -> DataFrame:
    """Band report of one published day (by default the latest day with a run)."""
    df = score_runs(spark, data_dir)
    pub = scores.published_rows(df)
    if run_date is None:
        day = pub.agg(F.max("run_date")).first()[0]
    else:
        day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    if day is None:
        return scores.score_report(pub.limit(0), SCORE).select("band", SCORE, "n")
    one_day = pub.where(F.col("run_date") == F.lit(day))
    return scores.score_report(one_day, SCORE).select("band", SCORE, "n")


def daily_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published day: scored, flagged, high-band and unscored rows."""
    return scores.daily_flag_summary(score_runs(spark, data_dir), SCORE)


def rerun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: runs, first and last run, rows kept and replaced, repeated keys."""
    return scores.rerun_audit(score_runs(spark, data_dir), BILL_KEYS)


def score_histogram_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten fixed score bins per published day, with each bin's share."""
    return scores.score_histogram_by_day(score_runs(spark, data_dir), SCORE)


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles and 99th percentile of each published day's scores."""
    return scores.score_quantiles_by_day(score_runs(spark, data_dir), SCORE)


def publish_daily_scores(spark: SparkSession, data_dir: str,
                         table: str = "daily_scores") -> DataFrame:
    """Replay the run log into a daily table partitioned by run date.

    Each run replaces its own date. Since a later run of a date replaces all
    of an earlier one, replaying the log in time order leaves exactly each
    date's latest run; that final state is written in one dynamic partition
    overwrite, which touches only the dates present: other dates of the table
    survive, and an empty log changes nothing. The dates of the log are
    returned as read back.
    """
    df = score_runs(spark, data_dir)
    final = scores.published_rows(df).withColumn("flag", flag_expr(SCORE, DEFAULT_THRESHOLD))
    publish_latest_per_day(final.select(*df.columns, "flag", "run_date"), table,
                           path=fresh_location(spark, table))
    return (spark.read.table(table).join(final.select("run_date").distinct(), "run_date", "left_semi")
            .select(*df.columns, "run_date", "flag"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    bills = load_table(spark, data_dir, "bill_snapshot")
    runs = score_runs(spark, data_dir).withColumn("score", nan_to_null(SCORE))
    return metrics.label_scores(runs, bills, BILL_LABEL_KEYS, BILL_LABEL, "score")


def recall_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of confirmed frauds each model version flagged at 0.90."""
    c = metrics.confusion_counts(_labelled(spark, data_dir), ["model_version"])
    return c.select("model_version", "tp", "fn",
                    F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn"))).alias("recall"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 per model version at 0.90."""
    m = metrics.classification_metrics(_labelled(spark, data_dir), ["model_version"])
    return m.select("model_version", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def model_version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model versions ranked by recall at 0.90, then precision, then name."""
    m = metrics.classification_metrics(_labelled(spark, data_dir), ["model_version"])
    ranked = metrics.leaderboard(m.select("model_version", "n", "recall", "precision"),
                                 "model_version")
    return ranked.select("model_version", "n", "recall", "precision", "rank")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves per model version."""
    return metrics.ranking_metrics(_labelled(spark, data_dir), ["model_version"])


def calibrate_bill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and score, the share of frauds that stands behind it, never falling as scores rise."""
    return calibrate(_labelled(spark, data_dir), "model_version", SCORE, "_label")


def attach_bill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row with the bill features it was scored on.

    Joined to the distinct bill rows on the card, month, due date and the
    taxpayer number compared on its digits only.
    """
    runs = score_runs(spark, data_dir)
    bills = load_table(spark, data_dir, "bill_snapshot").distinct()
    select_columns(bills, BILL_KEYS + BILL_FEATURES)
    return scores.attach_keys(
        runs, bills, on=["id_cartao", "ano_mes_ref", "data_util_vencimento_fatura", "cpf_cnpj"],
        features=BILL_FEATURES, normalise={"cpf_cnpj": scores.digits_key})


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published day and model version: rows, mean score, flagged and unscored shares."""
    return scores.score_drift_by_day(score_runs(spark, data_dir), SCORE, "model_version")


def daily_fraud_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published day, the holders with flagged bills, their cards and the amount at stake.

    A bill counts once for each holder and day, however often it was flagged or
    stored; it stays on the list, without an amount, when its row is missing.
    """
    flagged = (scores.published_rows(score_runs(spark, data_dir)).where(flag_expr(SCORE, DEFAULT_THRESHOLD) == 1)
               .groupBy("run_date", digits_only("cpf_cnpj").alias("holder"), *BILL_LABEL_KEYS)
               .agg(F.max(SCORE).alias("score")))
    amounts = (load_table(spark, data_dir, "bill_snapshot").groupBy(*BILL_LABEL_KEYS)
               .agg(F.max(nan_to_null("vlr_fatura")).alias("amount")))
    return (flagged.join(amounts, BILL_LABEL_KEYS, "left").groupBy("run_date", "holder")
            .agg(F.count_distinct("id_cartao").alias("n_cards"), F.count("*").alias("n_bills"),
                 F.max("score").alias("max_score"), F.min("data_util_vencimento_fatura").alias("first_due"),
                 F.sum("amount").alias("amount")))
