"""Streaming jobs over the transaction feed (``txn_feed``).

Each job reads the feed as a stream, runs to the end of what has arrived
(``availableNow``) and returns the table it wrote. The output and checkpoint
live in a fresh folder below the shared root; pointing a job at the same
checkpoint again resumes it without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import scoring, training
from rarewatch.plans.schema import LABEL, V_COLS
from rarewatch.session import fresh_location
from rarewatch.sources.tables import load_table
from rarewatch.streaming import dashboard, feed

SCORE_FEATURES = [*V_COLS, "Amount"]


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/txn_feed.parquet"


def _feed_schema(spark: SparkSession, data_dir: str):
    return spark.read.parquet(_feed_path(data_dir)).schema


def stream_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feed into a table partitioned by arrival date, exactly once."""
    base = fresh_location(spark, "feed_copy")
    stream = feed.read_feed(spark, _feed_path(data_dir), _feed_schema(spark, data_dir))
    feed.run_to_end(feed.copy_feed(stream, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def dedupe_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first arrival of each transaction from the feed stream."""
    base = fresh_location(spark, "feed_dedupe")
    schema = _feed_schema(spark, data_dir)
    stream = feed.read_feed(spark, _feed_path(data_dir), schema)
    feed.run_to_end(feed.dedupe_first_arrival(stream, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select(*schema.names)


def train_feed_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the feed scoring model on labelled transactions (folds 0-3) and save it."""
    rows = training.model_rows(load_table(spark, data_dir, "card_txn"), SCORE_FEATURES, LABEL, "txn_id")
    train = training.with_class_weights(
        training.placed(rows.where(F.col("fold") <= 3), "txn_id"), LABEL)
    model = training.weighted_logistic(SCORE_FEATURES, LABEL, reg=0.001, standardize=True,
                                       max_iter=500, tol=1e-10).fit(train)
    return scoring.save_model(model, fresh_location(spark, "feed_model"), SCORE_FEATURES)


def score_txn_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the feed as it arrives with the saved model; return the scores table."""
    path = model_path or train_feed_model(spark, data_dir)
    model = scoring.load_model(path)
    base = fresh_location(spark, "feed_scores")
    stream = feed.read_feed(spark, _feed_path(data_dir), _feed_schema(spark, data_dir))
    feed.run_to_end(feed.score_feed(stream, model, SCORE_FEATURES, f"{base}/table",
                                    f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def fraud_dashboard_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the feed as it arrives and keep hourly totals of all and of flagged transactions."""
    model = scoring.load_model(model_path or train_feed_model(spark, data_dir))
    base = fresh_location(spark, "fraud_dashboard")
    stream = feed.read_feed(spark, _feed_path(data_dir), _feed_schema(spark, data_dir))
    feed.run_to_end(dashboard.keep_hourly_totals(
        scoring.score_complete_rows(stream, model), f"{base}/totals", f"{base}/checkpoint"))
    return dashboard.read_totals(spark, f"{base}/totals")
