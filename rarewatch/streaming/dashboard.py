"""Hourly totals of a scored transaction feed, kept up to date for a dashboard.

Each transaction counts once, by its first arrival. Repeats within a batch are
dropped by arrival time; Spark's state store remembers the transactions of
earlier batches as long as they may be sent again, and the watermark on arrival
times clears it afterwards. What is new in a batch is added to the hours it
happened in, however late it came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarewatch.functions.columns import DEFAULT_THRESHOLD, flag_expr, nan_to_null
from rarewatch.streaming.feed import start_stream

#: A transaction is not sent again later than this after its first arrival.
REPEAT_DAYS = 3

TOTALS = ["n", "n_unscored", "n_flagged", "amount", "amount_flagged"]
#: The totals table; ``last_batch`` is the last batch whose transactions a day's rows hold.
TABLE = ("hour_start timestamp_ntz, n long, n_unscored long, n_flagged long, amount double, amount_flagged double, "
         "last_batch long, day date")


def _first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest row of each transaction among the rows of one partition."""
    held = list(batches)
    if held:
        rows = pa.Table.from_batches(held).sort_by([("txn_id", "ascending"), ("arrived", "ascending")])
        ids = rows.column("txn_id").to_numpy()
        yield from rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[:len(ids)])).to_batches()


def counted_once(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each transaction of a scored stream once, with what it adds to the totals of its hour.

    ``scored`` has ``txn_id``, ``event_ts``, ``arrival_ts``, ``Amount`` and
    ``probability`` (NULL where a row could not be scored). Batches must come in
    the order of arrival, to within REPEAT_DAYS; rows older than that are
    dropped as repeats of what the state has forgotten.
    """
    flagged = F.coalesce(flag_expr("probability", threshold), F.lit(0)).cast("long")
    amount = F.coalesce(nan_to_null("Amount"), F.lit(0.0))
    # Watermarks need a time with a zone: the clock reading counts as UTC, whatever the session's zone.
    arrived = F.timestamp_micros(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', arrival_ts)"))
    rows = scored.select(
        "txn_id", arrived.alias("arrived"), F.window("event_ts", "1 hour")["start"].alias("hour_start"),
        F.lit(1).cast("long").alias("n"), F.col("probability").isNull().cast("long").alias("n_unscored"),
        flagged.alias("n_flagged"), amount.alias("amount"), (amount * flagged).alias("amount_flagged"))
    return (rows.repartition("txn_id").mapInArrow(_first_arrivals, rows.schema)
            .withWatermark("arrived", f"{REPEAT_DAYS} days").dropDuplicatesWithinWatermark(["txn_id"]))


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per hour with a transaction, as the dashboard shows it."""
    return spark.read.schema(TABLE).parquet(table_path).where("n > 0").select("hour_start", *TOTALS)


def create_totals(spark: SparkSession, table_path: str) -> None:
    """Make the totals table exist; what it holds stays."""
    spark.createDataFrame([], TABLE).write.mode("append").partitionBy("day").parquet(table_path)


def add_to_totals(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add a batch's transactions to their hours, rewriting only the days that it touches.

    Each day carries the number of the last batch it holds, so a batch that is
    repeated after a failure skips the days that it had already changed:
    nothing is lost or counted twice.
    """
    changes = batch.groupBy("hour_start").agg(*(F.sum(c).alias(c) for c in TOTALS)).persist()
    try:
        # A few days: as many as transactions of one batch can be late.
        days = [r[0] for r in changes.select(F.to_date("hour_start")).distinct().collect()]
        old = changes.sparkSession.read.schema(TABLE).parquet(table_path).where(F.col("day").isin(days))
        done = [r[0] for r in old.where(F.col("last_batch") >= batch_id).select("day").distinct().collect()]
        new = changes.select("*", F.lit(batch_id).cast("long").alias("last_batch"), F.to_date("hour_start").alias("day"))
        (old.unionByName(new).where(~F.col("day").isin(done)).groupBy("hour_start", "day")
         .agg(*(F.sum(c).alias(c) for c in TOTALS))
         .select("hour_start", *TOTALS, F.lit(batch_id).cast("long").alias("last_batch"), "day")
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(table_path))
    finally:
        changes.unpersist()


def keep_hourly_totals(scored: DataFrame, table_path: str, checkpoint: str, threshold: float = DEFAULT_THRESHOLD,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the hourly totals of a scored stream in a table that a dashboard reads."""
    create_totals(scored.sparkSession, table_path)
    writer = (counted_once(scored, threshold).writeStream
              .foreachBatch(lambda batch, batch_id: add_to_totals(batch, batch_id, table_path))
              .option("checkpointLocation", checkpoint))
    return start_stream(writer, available_now)
