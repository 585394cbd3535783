"""Invariants of the distributed building blocks, over generated inputs."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarewatch.operators import distributions, order_stats

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5).map(float)), min_size=1, max_size=60)


@SETTINGS
@given(rows=values, parts=st.integers(1, 7))
def test_running_totals_match_cumulative_sums(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, v double")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    got = {(r["g"], r["v"]): r["cum_c"] for r in
           order_stats.running_totals(counts, ["g"], "v", ["c"], num_partitions=parts).collect()}
    for g in {r[0] for r in rows}:
        vs = sorted(v for gg, v in rows if gg == g)
        for v in set(vs):
            assert got[(g, v)] == sum(1 for x in vs if x <= v)


@SETTINGS
@given(rows=values, parts=st.integers(1, 7))
def test_exact_quantiles_match_numpy(spark, rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame(rows, "g int, v double")
        got = {r["g"]: r for r in order_stats.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in {r[0] for r in rows}:
        vs = np.array([v for gg, v in rows if gg == g])
        want = np.quantile(vs, [0.25, 0.5, 0.75])
        assert got[g]["n"] == len(vs)
        assert [got[g][f"q_{i}"] for i in range(3)] == pytest.approx(list(want))


@pytest.mark.parametrize("shape", ["even", "heavy tail", "half equal", "two values"])
def test_exact_quantiles_by_narrowing_bounds(spark, shape):
    rng = np.random.default_rng(5)
    vs = {"even": rng.random(20_001), "heavy tail": np.exp(6 * rng.standard_normal(20_000)),
          "half equal": np.where(rng.random(20_000) < 0.5, 0.25, rng.random(20_000)),
          "two values": np.repeat([1.0, 2.0], 10_000)}[shape]
    df = spark.createDataFrame([(None, float(v)) for v in vs] + [(1, 3.0), (1, None), (1, float("nan"))],
                               "g int, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r["g"]: r for r in order_stats.exact_quantiles(df, ["g"], "v", probs, few=50).collect()}
    assert [got[None][f"q_{i}"] for i in range(6)] == pytest.approx(list(np.quantile(vs, probs)), rel=1e-12)
    assert got[1]["n"] == 1 and got[1]["q_0"] == got[1]["q_5"] == 3.0


def test_densities_equal_the_sum_over_all_values(spark):
    rng = np.random.default_rng(6)
    vs = np.concatenate([rng.standard_normal(3000), 40 + 0.01 * rng.standard_normal(50), [300.0]])
    df = spark.createDataFrame([(0, float(v)) for v in vs], "Class int, x double").repartition(4)
    rows = distributions.feature_densities(df, {"x": F.col("x")}, "Class").orderBy("grid_index").collect()
    h = 0.5 * vs.std(ddof=1) * len(vs) ** -0.2
    x = np.linspace(vs.min() - 3 * h, vs.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((x[:, None] - vs) / h) ** 2).sum(axis=1) / (len(vs) * h * np.sqrt(2 * np.pi))
    assert [r["x"] for r in rows] == pytest.approx(list(x))
    assert np.abs(np.array([r["density"] for r in rows]) - want).max() <= 1e-9 * want.max()


@SETTINGS
@given(rows=values)
def test_histogram_counts_sum_to_class_rows(spark, rows):
    df = spark.createDataFrame(rows, "Class int, t double")
    h = distributions.class_density_histogram(df, "t", "Class", bins=5).collect()
    for g in {r[0] for r in rows}:
        mine = [r for r in h if r["Class"] == g]
        assert sum(r["n"] for r in mine) == sum(1 for gg, _ in rows if gg == g)
        area = sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in mine)
        assert area == pytest.approx(1.0)


def test_running_totals_across_small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(g, float(v)) for g in (0, 1) for v in range(10)] + [(None, 1.0), (None, 2.0)]
        df = spark.createDataFrame(rows, "g int, v double")
        counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
        got = {(r["g"], r["v"]): r["cum_c"] for r in
               order_stats.running_totals(counts, ["g"], "v", ["c"], num_partitions=2).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got[(0, 9.0)] == 10 and got[(1, 0.0)] == 1 and got[(1, 9.0)] == 10
    assert got[(None, 1.0)] == 1 and got[(None, 2.0)] == 2


def test_correlation_does_not_depend_on_partitioning(spark, sf01):
    from rarewatch.operators import correlation
    df = spark.read.parquet(f"{sf01}/card_txn.parquet").select("Time", "V1", "V2", "Amount", "Class")
    cols = ["Time", "V1", "V2", "Amount", "Class"]
    one = {(r[0], r[1]): r[2] for r in correlation.correlation_matrix(df.coalesce(1), cols).collect()}
    many = {(r[0], r[1]): r[2] for r in correlation.correlation_matrix(df.repartition(7), cols).collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert many[k] == pytest.approx(one[k], rel=1e-9, abs=1e-12)
