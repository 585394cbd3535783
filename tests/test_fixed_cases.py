"""Hand-written cases for ingest rules, category codes, ranking, publishing and redelivery."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import correlation
from rarewatch.operators.features import index_categories
from rarewatch.plans import card_profile, score_monitoring
from rarewatch.streaming import feed


def test_extra_category_index_counts_null_rows(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), (None,)], "c string")
    found = {r["label"]: (r["index"], r["n"]) for r in index_categories(rows, ["c"]).collect()}
    assert found == {"a": (0.0, 2), "b": (1.0, 1), None: (2.0, 3)}


def test_merchants_rank_by_exact_share(spark, scratch_dir):
    rows = spark.range(40000).select(
        F.when(F.col("id") < 20000, 1).otherwise(2).cast("long").alias("merchant_id"),
        (F.col("id") % 20000 < F.when(F.col("id") < 20000, 2000).otherwise(2001)).cast("int").alias("Class"))
    rows.write.parquet(f"{scratch_dir}/card_txn.parquet")
    found = card_profile.merchant_fraud_rank(spark, scratch_dir).orderBy("rank").collect()
    assert [(r["rank"], r["merchant_id"]) for r in found] == [(1, 2), (2, 1)]


def test_publishing_keeps_other_dates(spark, sf01, scratch_dir):
    table = "scores_of_two_logs"
    log = spark.read.parquet(f"{sf01}/score_runs.parquet")
    old = log.limit(7).withColumn("data_geracao", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    for name, rows in (("old", old), ("new", log), ("none", log.limit(0))):
        rows.write.parquet(f"{scratch_dir}/{name}/score_runs.parquet")
    for name in ("old", "new", "new", "none"):
        score_monitoring.publish_daily_scores(spark, f"{scratch_dir}/{name}", table).count()
        assert spark.read.table(table).where("run_date = '2020-01-01'").count() == 7


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Tokyo"])
def test_redelivery_in_the_next_batch_is_dropped_in_any_time_zone(spark, scratch_dir, zone, monkeypatch):
    schema = "txn_id long, arrival_ts timestamp_ntz"
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        for minute in (0, 10):
            row = spark.range(1).select(F.lit(1).cast("long").alias("txn_id"), F.lit(
                str(dt.datetime(2026, 12, 1, 12, minute))).cast("timestamp_ntz").alias("arrival_ts"))
            row.write.mode("append").parquet(f"{scratch_dir}/in")
            stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
            feed.run_to_end(feed.dedupe_first_arrival(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    finally:
        monkeypatch.undo()
        time.tzset()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 1


def test_correlation_sees_a_small_spread_around_a_large_mean(spark):
    rows = [(1e11, 0.0, 7.3), (1e11 + 1, 1.0, 7.3), (1e11, 0.0, 7.3), (1e11 + 1, 1.0, 7.3)]
    df = spark.createDataFrame(rows, "x double, y double, same double")
    r = {(a, b): v for a, b, v in correlation.correlation_matrix(df, ["x", "y", "same"]).collect()}
    assert abs(r["x", "y"] - 1) < 1e-9
    assert r["x", "same"] is None and r["same", "same"] is None
