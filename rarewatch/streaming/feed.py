"""Streams over the transaction feed.

Every job reads new files of the feed as micro-batches and keeps its progress
in a checkpoint folder, so a stopped or failed job restarts where it left off.
Sinks are exactly-once: either Spark's file sink (which commits each batch in
its own metadata log) or a ``foreachBatch`` write that is idempotent, so a
batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rarewatch.functions.columns import DEFAULT_THRESHOLD, flag_expr
from rarewatch.operators.scoring import score_complete_rows


def watch_path(path: str) -> str:
    """A path the file stream source accepts for a folder or for a single file.

    The stream source lists a folder; a single file is matched with a glob
    that stands for exactly its own name.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if not name or any(ch in name for ch in "*?[{"):
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def read_feed(spark: SparkSession, path: str, schema: StructType,
              files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files of the feed as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(watch_path(path))


def start_stream(writer, available_now: bool) -> StreamingQuery:
    """Start a stream that ends when it has read what is there, or one that runs on."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


def copy_feed(stream: DataFrame, out_path: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    """Append every feed row, redeliveries included, to a table partitioned by arrival date.

    Spark's file sink records each committed batch in the table's metadata
    log; a restart from the checkpoint neither loses nor repeats a batch.
    """
    rows = stream.withColumn("arrival_date", F.to_date("arrival_ts"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("arrival_date")
              .option("path", out_path))
    return start_stream(writer, available_now)


def _first_arrivals(batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key inside a batch: the earliest by ``order_col``.

    ``min_by`` over the whole row folds copies map-side, so a key with many
    redeliveries never gathers in one task.
    """
    cols = [c for c in batch.columns]
    firsts = batch.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(order_col), *[
            F.col(c) for c in cols if c not in (key, order_col)])).alias("r"))
    return firsts.select("r.*")


def dedupe_first_arrival(stream: DataFrame, out_path: str, checkpoint: str, key: str = "txn_id",
                         order_col: str = "arrival_ts", horizon: str = "15 minutes",
                         available_now: bool = True) -> StreamingQuery:
    """Append only the first arrival of each key; later redeliveries are dropped.

    Each batch keeps its earliest copy per key, then drops keys already
    written within ``horizon`` before the batch's earliest arrival (copies
    arrive within that horizon of the first, so older rows need not be
    consulted, and the lookup reads only the arrival dates it can touch).
    Because already-written keys are skipped, replaying a batch after a
    failure adds nothing: the write is idempotent.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        firsts = _first_arrivals(batch, key, order_col)
        # Passed on as text: a literal made from a Python time would shift with the machine's time zone.
        lo = F.lit(batch.agg(F.min(order_col).cast("string")).first()[0]).cast(batch.schema[order_col].dataType)
        try:
            seen = (spark.read.parquet(out_path)
                    .where((F.col("arrival_date") >= F.to_date(lo - F.expr(f"INTERVAL {horizon}")))
                           & (F.col(order_col) >= lo - F.expr(f"INTERVAL {horizon}")))
                    .select(key))
            firsts = firsts.join(seen, on=key, how="left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        (firsts.withColumn("arrival_date", F.to_date(order_col))
         .write.mode("append").partitionBy("arrival_date").parquet(out_path))

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return start_stream(writer, available_now)


def score_feed(stream: DataFrame, model: PipelineModel, features: Sequence[str], out_path: str,
               checkpoint: str, keep: Sequence[str] = ("txn_id", "event_ts", "arrival_ts"),
               threshold: float = DEFAULT_THRESHOLD, available_now: bool = True) -> StreamingQuery:
    """Score every arriving row with a fitted model and append it to a table.

    Rows with a NULL or NaN feature get a NULL probability and flag. The model
    is applied inside the stream's own plan, so the scores of a batch equal
    those of scoring the same rows at once.
    """
    out = score_complete_rows(stream, model, features).select(
        *keep, "probability", flag_expr("probability", threshold).alias("flag"))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return start_stream(writer, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
