"""Streams over the feed: restart safety and equality with batch results.

The tests land the feed table as several files (one per arrival day) in a
scratch folder, run a stream over the first files, land the rest, and restart
the stream from the same checkpoint.
"""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rarewatch.operators import scoring
from rarewatch.plans import streams
from rarewatch.streaming import feed


def land_feed(data_dir: str, landing: str) -> list[list[str]]:
    """Split the feed into one Parquet file per arrival day; return them in order."""
    table = pq.read_table(os.path.join(data_dir, "txn_feed.parquet"))
    days = pc.cast(table["arrival_ts"], "date32")
    batches = []
    for i, day in enumerate(sorted(set(days.to_pylist()))):
        part = table.filter(pc.equal(days, day))
        path = os.path.join(landing, f"feed_{i:03d}.parquet")
        batches.append((path, part))
    return batches


def write(paths):
    for i, (path, part) in enumerate(paths):
        pq.write_table(part, path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))


def test_feed_copy_restarts_without_loss_or_repeats(spark, sf01, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = land_feed(sf01, landing)
    schema = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet")).schema
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    half = len(files) // 2
    write(files[:half])
    feed.run_to_end(feed.copy_feed(feed.read_feed(spark, landing, schema, 1), out, ckpt))
    write(files[half:])
    feed.run_to_end(feed.copy_feed(feed.read_feed(spark, landing, schema, 1), out, ckpt))
    got = spark.read.parquet(out)
    whole = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet"))
    assert got.count() == whole.count()
    assert got.drop("arrival_date").exceptAll(whole).count() == 0
    assert got.where(F.col("arrival_date") != F.to_date("arrival_ts")).count() == 0


def test_dedupe_keeps_first_arrival_across_restarts(spark, sf01, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = land_feed(sf01, landing)
    schema = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet")).schema
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    half = len(files) // 2
    write(files[:half])
    feed.run_to_end(feed.dedupe_first_arrival(feed.read_feed(spark, landing, schema, 2), out, ckpt))
    write(files[half:])
    feed.run_to_end(feed.dedupe_first_arrival(feed.read_feed(spark, landing, schema, 2), out, ckpt))
    got = spark.read.parquet(out).select(*schema.names)
    whole = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet"))
    first = whole.groupBy("txn_id").agg(F.min("arrival_ts").alias("arrival_ts"))
    assert got.count() == first.count() == got.select("txn_id").distinct().count()
    assert got.select("txn_id", "arrival_ts").exceptAll(first).count() == 0


def test_dedupe_registered_job(spark, sf01):
    got = streams.dedupe_feed_stream(spark, sf01)
    whole = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet"))
    assert got.count() == whole.select("txn_id").distinct().count()


def test_stream_scores_equal_batch_scores(spark, sf01, scratch_dir):
    path = streams.train_feed_model(spark, sf01)
    got = streams.score_txn_stream(spark, sf01, model_path=path)
    whole = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet"))
    assert got.count() == whole.count()
    model = scoring.load_model(path)
    batch = scoring.score_table(whole.na.drop(subset=streams.SCORE_FEATURES)
                                .where(~F.isnan("Amount")), model, streams.SCORE_FEATURES)
    want = {(r["txn_id"], r["arrival_ts"]): r["probability"] for r in batch.collect()}
    rows = got.collect()
    for r in rows:
        if r["probability"] is None:
            assert r["flag"] is None
            continue
        assert abs(want[(r["txn_id"], r["arrival_ts"])] - r["probability"]) < 1e-12
        assert r["flag"] == (1 if r["probability"] >= 0.9 else 0)
    assert sum(1 for r in rows if r["probability"] is not None) == len(want)


def test_score_stream_restarts_without_loss_or_repeats(spark, sf01, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = land_feed(sf01, landing)
    schema = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet")).schema
    model = scoring.load_model(streams.train_feed_model(spark, sf01))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    half = len(files) // 2
    write(files[:half])
    feed.run_to_end(feed.score_feed(feed.read_feed(spark, landing, schema, 1), model,
                                    streams.SCORE_FEATURES, out, ckpt))
    first = spark.read.parquet(out).count()
    write(files[half:])
    feed.run_to_end(feed.score_feed(feed.read_feed(spark, landing, schema, 1), model,
                                    streams.SCORE_FEATURES, out, ckpt))
    got = spark.read.parquet(out)
    whole = spark.read.parquet(os.path.join(sf01, "txn_feed.parquet"))
    assert 0 < first < got.count() == whole.count()
    assert (got.select("txn_id", "arrival_ts")
            .exceptAll(whole.select("txn_id", "arrival_ts")).count() == 0)
