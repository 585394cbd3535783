"""Jobs over the monthly bill rows to be scored (``bill_snapshot``).

They select the rows the daily scoring reads, describe and correlate the
model's features, measure missing values, map the text categories to model
codes, and follow the share of confirmed frauds month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import pct
from rarewatch.operators import correlation, features, profiling
from rarewatch.plans.schema import (BILL_CATEGORIES, BILL_FEATURES, BILL_KEYS, BILL_LABEL,
                                    BILL_LABEL_KEYS, BILL_NUMERIC)
from rarewatch.sources.tables import load_table


def bill_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bill_snapshot")


def distinct_bill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the daily scoring reads: whole-row duplicates removed."""
    return profiling.distinct_rows(bill_snapshot(spark, data_dir))


def select_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bill rows projected onto the four keys and the nineteen model features."""
    return features.select_columns(distinct_bill_rows(spark, data_dir), BILL_KEYS + BILL_FEATURES)


def describe_bill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric model feature."""
    return profiling.describe_columns(bill_snapshot(spark, data_dir), BILL_NUMERIC)


def missing_counts_bill_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs (and NaNs in double columns) per bill column; blank text is not missing."""
    return profiling.missing_counts(bill_snapshot(spark, data_dir))


def bill_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric model features and the outcome."""
    return correlation.correlation_matrix(bill_snapshot(spark, data_dir), BILL_NUMERIC + [BILL_LABEL])


def index_bill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model codes for the text categories, most frequent first."""
    return features.index_categories(bill_snapshot(spark, data_dir), BILL_CATEGORIES)


def label_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills, labelled bills, frauds and fraud share per reference month.

    A bill is one card, month and due date; its repeated and restated rows
    are first folded into one (the outcome is the same on all of them).
    """
    bills = (bill_snapshot(spark, data_dir).groupBy(*BILL_LABEL_KEYS)
             .agg(F.max(BILL_LABEL).alias("y")))
    per_month = bills.groupBy("ano_mes_ref").agg(
        F.count(F.lit(1)).alias("n_bills"), F.count("y").alias("n_labelled"),
        F.count_if(F.col("y") == 1).alias("n_fraud"))
    return per_month.withColumn("fraud_pct", pct(F.col("n_fraud"), F.col("n_labelled")))
