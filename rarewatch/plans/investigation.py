"""Jobs that help investigators: frauds joined into cases, and unusual arrivals that no label explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators.anomaly import anomaly_scores
from rarewatch.operators.campaigns import campaigns
from rarewatch.plans.schema import LABEL, V_COLS
from rarewatch.sources.tables import load_table

#: Length of the training month; the later transactions count their time from its end.
TRAINING_SECONDS = 30 * 86_400


def fraud_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All known frauds, joined through shared cards and merchants into one row for each campaign."""
    def frauds(table: str, starts: int) -> DataFrame:
        return load_table(spark, data_dir, table).where(F.col(LABEL) == 1).select(
            "txn_id", "card_id", "merchant_id", (F.col("Time") + starts).alias("at"), "Amount")

    return campaigns(frauds("card_txn_train", 0).unionByName(frauds("card_txn", TRAINING_SECONDS)))


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each arriving transaction lies from the legitimate ones of the training month."""
    normal = load_table(spark, data_dir, "card_txn_train").where(F.col(LABEL) == 0).dropDuplicates(["txn_id"])
    return anomaly_scores(load_table(spark, data_dir, "txn_feed"), normal, [*V_COLS, "Amount"],
                          keep=["txn_id", "arrival_ts"])
