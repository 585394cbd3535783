"""Ingest of landed CSV files of labelled transactions (``txn_csv_lines``).

Every line is validated against the fixed schema. Good rows replace the
contents of a named table; bad lines go, verbatim and with a reason, to a
quarantine table. Both tables are written through Spark's commit protocol, so
a failed write raises and leaves no partial table behind.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import DEFAULT_THRESHOLD, flag_expr
from rarewatch.operators import scoring
from rarewatch.operators.small import settled
from rarewatch.plans.card_models import SCORING_FEATURES, fit_card_model, labelled_once
from rarewatch.session import fresh_location
from rarewatch.sources.card_csv import CSV_COLUMNS, classify_lines, good_rows, rejected_lines
from rarewatch.sources.tables import load_table, overwrite_table, publish_latest_per_day


_log = logging.getLogger(__name__)


def load_csv_lines(lines: DataFrame, good_table: str, quarantine_table: str,
                   location_root: str | None = None) -> int:
    """Validate lines, write good rows and quarantined lines, return rows written.

    Raises when there is no line at all (no file was found).
    """
    spark = lines.sparkSession
    if lines.isEmpty():
        raise FileNotFoundError("no landed file to ingest")
    classified = classify_lines(lines)
    good_path = f"{location_root}/{good_table}" if location_root else fresh_location(spark, good_table)
    bad_path = (f"{location_root}/{quarantine_table}" if location_root
                else fresh_location(spark, quarantine_table))
    overwrite_table(good_rows(classified), good_table, path=good_path)
    overwrite_table(rejected_lines(classified), quarantine_table, path=bad_path)
    written = spark.read.table(good_table).count()
    _log.info("%s: %d rows written", good_table, written)
    return written


def ingest_card_csv(spark: SparkSession, data_dir: str, table: str = "card_txn_ingested",
                    quarantine: str = "card_txn_quarantine") -> DataFrame:
    """Parse the landed lines, store good rows and quarantine; return the good table."""
    load_csv_lines(load_table(spark, data_dir, "txn_csv_lines"), table, quarantine)
    return spark.read.table(table)


def quarantine_card_csv(spark: SparkSession, data_dir: str, table: str = "card_txn_ingested",
                        quarantine: str = "card_txn_quarantine") -> DataFrame:
    """Parse the landed lines and return the quarantine table of rejected lines."""
    load_csv_lines(load_table(spark, data_dir, "txn_csv_lines"), table, quarantine)
    return spark.read.table(quarantine)


def publish_landed_scores(lines: DataFrame, model_path: str, table: str, quarantine: str) -> DataFrame:
    """Parse landed lines, set bad ones aside, score each transaction once and publish the scores by day.

    Lines equal in all parsed values are one transaction, named by the first
    file and line that hold it. ``lines`` are all lines landed so far: the days
    they hold are replaced, so publishing them again changes nothing. Returns
    what these days now hold and logs how many lines were read and set aside.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines)
    overwrite_table(rejected_lines(classified), quarantine, path=fresh_location(spark, quarantine))
    txns = (good_rows(classified).groupBy(*CSV_COLUMNS).agg(F.min(F.struct("file_name", "line_no")).alias("first"))
            .select("first.*", *CSV_COLUMNS, F.floor(F.col("Time") / 86_400).try_cast("int").alias("day")))
    scored = scoring.score_complete_rows(txns, scoring.load_model(model_path)).select(
        "file_name", "line_no", "Class", "probability", flag_expr("probability", DEFAULT_THRESHOLD).alias("flag"), "day")
    publish_latest_per_day(scored, table, date_col="day", path=fresh_location(spark, table))
    days = settled(txns.select("day").distinct())
    stored = spark.read.table(table)
    published = stored.join(days, stored["day"].eqNullSafe(days["day"]), "left_semi")
    _log.info("%s: %d lines read, %d quarantined, %d transactions published", table, lines.count(),
              spark.read.table(quarantine).count(), published.count())
    return published.select("file_name", "line_no", "day", "Class", "probability", "flag")


def score_landed_files(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       table: str = "landed_scores", quarantine: str = "landed_quarantine") -> DataFrame:
    """Take the landed files to published fraud scores, with a model of the training month unless one is given."""
    path = model_path or scoring.save_model(
        fit_card_model(labelled_once(load_table(spark, data_dir, "card_txn_train"))),
        fresh_location(spark, "landed_model"), SCORING_FEATURES)
    return publish_landed_scores(load_table(spark, data_dir, "txn_csv_lines"), path, table, quarantine)
