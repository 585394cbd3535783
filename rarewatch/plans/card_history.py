"""Jobs over the history of each card in the labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import nan_to_null
from rarewatch.operators import card_history
from rarewatch.plans.schema import LABEL, V_COLS
from rarewatch.sources.tables import load_table


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its card's recent counts, amount, last purchase and new merchants."""
    return card_history.recent_activity(load_table(spark, data_dir, "card_txn"))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the cards that had a fraud elsewhere after visiting it: where data may have been stolen."""
    return card_history.purchase_points(load_table(spark, data_dir, "card_txn"))


def card_txn_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, each feature's mean and the fraud share, and how far they are from the training month.

    Every row becomes one value for each feature inside the scan, so only one
    partial row for each day, feature and task is shuffled.
    """
    names = [*V_COLS, "Amount", "fraud"]
    fraud = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL).cast("double"))
    values = F.posexplode(F.array(*(nan_to_null(c) for c in names[:-1]), fraud)).alias("i", "value")
    days = (load_table(spark, data_dir, "card_txn").withColumn("Time", nan_to_null("Time")).where("Time is not null")
            .select(F.floor(F.col("Time") / 86_400).cast("int").alias("day"), values)
            .groupBy("day", "i").agg(F.count("value").alias("n"), F.avg("value").alias("mean")))
    month = (load_table(spark, data_dir, "card_txn_train").select(values)
             .groupBy("i").agg(F.avg("value").alias("train_mean"), F.stddev_samp("value").alias("spread")))
    # One row a feature: small whatever the size of the tables.
    return days.join(F.broadcast(month), "i", "left").select(
        "day", F.get(F.array(*map(F.lit, names)), F.col("i")).alias("feature"), "n", "mean", "train_mean",
        F.try_divide(F.col("mean") - F.col("train_mean"), nan_to_null("spread")).alias("shift"))
