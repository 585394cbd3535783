"""Small hand-built cases for the operators: NULL, NaN, ties, boundaries and empty input."""

import math

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import correlation, distributions, features, metrics, order_stats, profiling, scores


def test_hour_bucket(spark):
    df = spark.createDataFrame([(0.0,), (3599.0,), (3600.0,), (86400.0,), (-1.0,), (None,)], "t double")
    got = [r[0] for r in features.hour_bucket(df, "t").select("Hour").collect()]
    assert got == [0, 0, 1, 24, -1, None]


def test_distinct_rows_groups_nan_null_and_signed_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,), (None,)], "x double")
    assert profiling.distinct_rows(df).count() == 3


def test_describe_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("nan"),), (None,)], "x double")
    r = profiling.describe_columns(df, ["x"]).first()
    assert (r["n"], r["mean"], r["stddev"], r["min"], r["max"]) == (3, 2.0, 1.0, 1.0, 3.0)


def test_missing_counts_by_type(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "NaN"), (None, None)], "x double, s string")
    got = {r["feature"]: r["n_missing"] for r in profiling.missing_counts(df).collect()}
    assert got == {"x": 2, "s": 1}


def test_class_balance_rounds_half_up(spark):
    df = spark.createDataFrame([(0,)] * 799 + [(1,)], "Class int")
    got = {r["Class"]: r["pct"] for r in profiling.class_balance(df, "Class").collect()}
    assert got == {0: 99.88, 1: 0.13}


def test_histogram_and_density(spark):
    df = spark.createDataFrame([(0, float(x)) for x in range(5)], "Class int, t double")
    rows = distributions.class_density_histogram(df, "t", "Class", bins=2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 3]
    assert [round(r["density"], 12) for r in rows] == [0.2, 0.3]


def test_histogram_of_a_constant_class(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0)], "Class int, t double")
    rows = distributions.class_histogram(df, "t", "Class", bins=50).where("n > 0").collect()
    assert len(rows) == 1 and rows[0]["bin"] == 25 and rows[0]["n"] == 2


def test_kernel_density_small_case(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 1.0), (0, 2.0)], "Class int, x double")
    rows = distributions.feature_densities(df, {"x": F.col("x")}, "Class", bw_adjust=0.5,
                                           cut=3.0, points=3).collect()
    mid = [r for r in rows if r["grid_index"] == 1][0]
    h = 0.5 * 1.0 * 3 ** (-0.2)
    assert math.isclose(h, 0.401371, abs_tol=1e-6)
    assert mid["x"] == pytest.approx(1.0)
    assert mid["density"] == pytest.approx(0.361058, abs=1e-6)


def test_kernel_density_of_constant_values_gives_no_rows(spark):
    df = spark.createDataFrame([(0, 5.0)] * 3, "Class int, x double")
    assert distributions.feature_densities(df, {"x": F.col("x")}, "Class").count() == 0


def test_box_summary_and_outliers(spark):
    df = spark.createDataFrame([(0, float(x)) for x in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "Class int, a double")
    r = order_stats.box_summary(df, "a", "Class").first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 8.0, 1)
    flagged = [r["a"] for r in order_stats.flag_outliers(df, "a", "Class").where("is_outlier").collect()]
    assert flagged == [100.0]


def test_correlation_skips_incomplete_pairs_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, 2.0, 7.0), (3.0, 3.0, 7.0), (None, 9.0, 7.0)],
                               "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in correlation.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0) and got[("b", "a")] == pytest.approx(1.0)
    assert got[("a", "c")] is None and got[("c", "c")] is None
    lab = {r[0]: r[1] for r in correlation.label_correlation(df, ["a", "c"], "b").collect()}
    assert lab["a"] == pytest.approx(1.0) and lab["c"] is None


def test_ks_distance(spark):
    rows = [(0, float(x)) for x in (1, 2, 3, 4)] + [(1, float(x)) for x in (3, 4, 5, 6)]
    df = spark.createDataFrame(rows, "Class int, x double")
    r = order_stats.class_separation(df, ["x"], "Class").first()
    assert r["ks"] == pytest.approx(0.5) and r["keep"] is True
    one_class = spark.createDataFrame([(0, 1.0)], "Class int, x double")
    r = order_stats.class_separation(one_class, ["x"], "Class").first()
    assert r["ks"] is None and r["keep"] is None


def test_bands_flags_and_report(spark):
    df = spark.createDataFrame([(0.1,), (0.1,), (0.9,), (0.95,), (None,)], "p double")
    flags = [r["flag"] for r in scores.flag_scores(df, "p").collect()]
    assert flags == [0, 0, 1, 1, None]
    report = sorted(tuple(r) for r in scores.score_report(df, "p").select("band", "p", "n").collect())
    assert report == [("high", 0.95, 1), ("low", 0.1, 2), ("low", 0.9, 1)]


def test_confusion_rates(spark):
    rows = [(1, 1.0)] + [(1, 0.0)] * 3 + [(0, 0.0)] * 6
    df = spark.createDataFrame(rows, "y int, s double").withColumn("g", F.lit(0))
    r = metrics.classification_metrics(df, ["g"], label="y", score="s", threshold=0.9).first()
    assert (r["tp"], r["fn"], r["fp"], r["tn"]) == (1, 3, 0, 6)
    assert (r["recall"], r["precision"], r["accuracy"]) == (0.25, 1.0, 0.7)
    assert r["f1"] == pytest.approx(0.4)
    recall = metrics.positive_recall(df.withColumn("pred", (F.col("s") >= 0.9).cast("int")), "y", "pred")
    assert recall.first()[0] == 0.25


def test_ranking_metrics_perfect_and_tied(spark):
    perfect = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.2), (0, 0.1)], "y int, s double")
    r = metrics.ranking_metrics(perfect.withColumn("g", F.lit(0)), ["g"], label="y", score="s").first()
    assert r["auc_roc"] == pytest.approx(1.0) and r["auc_pr"] == pytest.approx(1.0)
    tied = spark.createDataFrame([(1, 0.5), (0, 0.5)], "y int, s double")
    r = metrics.ranking_metrics(tied.withColumn("g", F.lit(0)), ["g"], label="y", score="s").first()
    assert r["auc_roc"] == pytest.approx(0.5) and r["auc_pr"] == pytest.approx(0.5)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "Class int, x double")
    assert profiling.class_balance(empty, "Class").count() == 0
    assert distributions.class_histogram(empty, "x", "Class").count() == 0
    assert order_stats.box_summary(empty, "x", "Class").count() == 0


def test_stamp_run_keeps_wall_clock_time(spark):
    import datetime as dt
    run_ts = dt.datetime(2026, 12, 1, 0, 0, 0)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = scores.stamp_run(spark.createDataFrame([(1,)], "k int"), run_ts).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["data_geracao"] == run_ts and row["run_date"] == run_ts.date()
