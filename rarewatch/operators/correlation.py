"""Pearson correlation over pairwise-complete rows.

For every pair of columns the correlation uses the rows where both values are
present (NaN counts as missing), the way a data frame library skips pairs.
That needs, per pair, the count, the two means, the two sums of squared
deviations and the sum of co-deviations over the pair's own rows. Written as
column aggregates that is several buffers for each of p*p pairs, far past what
one generated aggregation handles, so each task instead folds its Arrow
batches into p-by-p matrices with a few matrix products (values shifted by the
task's first batch means, which keeps the sums well conditioned) and emits
centred moments per pair. The per-task moments are merged with the pairwise
update of Chan, Golub and LeVeque (1979) in an ordinary aggregation. One pass
over the data; only p*p rows per task cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from rarewatch.functions.columns import nan_to_null

_MOMENTS = ["n", "ma", "mb", "m2a", "m2b", "cab", "lo_a", "hi_a", "lo_b", "hi_b"]
_PARTIAL_SCHEMA = StructType(
    [StructField("a", IntegerType()), StructField("b", IntegerType())]
    + [StructField(name, DoubleType()) for name in _MOMENTS])


def _task_moments(p: int):
    def fold(batches):
        shift = None
        n = np.zeros((p, p))
        s = np.zeros((p, p))
        q = np.zeros((p, p))
        cross = np.zeros((p, p))
        low = np.full((p, p), np.inf)
        high = -low
        for batch in batches:
            x = batch.to_numpy(dtype=float, na_value=np.nan)
            if not len(x):
                continue
            present = ~np.isnan(x)
            if shift is None:
                counts = present.sum(axis=0)
                sums = np.where(present, x, 0.0).sum(axis=0)
                shift = np.divide(sums, counts, out=np.zeros(p), where=counts > 0)
            m = present.astype(float)
            z = np.where(present, x - shift, 0.0)
            n += m.T @ m
            s += z.T @ m
            q += (z * z).T @ m
            cross += z.T @ z
            for b in range(p):
                rows = present[:, b]
                low[:, b] = np.fmin(low[:, b], np.fmin.reduce(x[rows], axis=0, initial=np.inf))
                high[:, b] = np.fmax(high[:, b], np.fmax.reduce(x[rows], axis=0, initial=-np.inf))
        if shift is None:
            return
        with np.errstate(invalid="ignore", divide="ignore"):
            mean_dev_a = np.where(n > 0, s / n, 0.0)
            ma = shift[:, None] + mean_dev_a
            mb = ma.T
            m2a = q - s * mean_dev_a
            m2b = m2a.T
            cab = cross - s * mean_dev_a.T
        a, b = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        keep = (n > 0).ravel()
        yield pd.DataFrame({
            "a": a.ravel()[keep].astype("int32"), "b": b.ravel()[keep].astype("int32"),
            "n": n.ravel()[keep], "ma": ma.ravel()[keep], "mb": mb.ravel()[keep],
            "m2a": np.maximum(m2a.ravel()[keep], 0.0), "m2b": np.maximum(m2b.ravel()[keep], 0.0),
            "cab": cab.ravel()[keep],
            "lo_a": low.ravel()[keep], "hi_a": high.ravel()[keep],
            "lo_b": low.T.ravel()[keep], "hi_b": high.T.ravel()[keep]})

    return fold


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Per ordered pair ``(a, b)``: count, means, squared and co-deviation sums, and whether a side is constant."""
    cols = list(cols)
    x = df.select([nan_to_null(F.col(c).cast("double")).alias(f"c{i}")
                   for i, c in enumerate(cols)])
    partial = x.mapInPandas(_task_moments(len(cols)), _PARTIAL_SCHEMA)
    pair = Window.partitionBy("a", "b")
    total = F.sum("n").over(pair)
    with_means = partial.select(
        "*", total.alias("pair_n"),
        (F.sum(F.col("n") * F.col("ma")).over(pair) / total).alias("pair_ma"),
        (F.sum(F.col("n") * F.col("mb")).over(pair) / total).alias("pair_mb"))
    da, db = F.col("ma") - F.col("pair_ma"), F.col("mb") - F.col("pair_mb")
    merged = with_means.groupBy("a", "b").agg(
        F.first("pair_n").alias("n"), F.first("pair_ma").alias("mean_a"),
        F.first("pair_mb").alias("mean_b"),
        F.sum(F.col("m2a") + F.col("n") * da * da).alias("m2a"),
        F.sum(F.col("m2b") + F.col("n") * db * db).alias("m2b"),
        F.sum(F.col("cab") + F.col("n") * da * db).alias("cab"),
        ((F.min("lo_a") == F.max("hi_a")) | (F.min("lo_b") == F.max("hi_b"))).alias("constant"))
    return merged, cols


def _r_from_moments() -> F.Column:
    degenerate = (F.col("n") < 2) | F.col("constant")
    r = F.try_divide(F.col("cab"), F.sqrt(F.col("m2a") * F.col("m2b")))
    # Rounding can push |r| a hair past 1 on perfectly collinear pairs.
    return F.when(degenerate, F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _names(cols: list[str], idx: str) -> F.Column:
    names = F.array(*[F.lit(c) for c in cols])
    return F.element_at(names, F.col(idx) + 1)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Full square of Pearson correlations: ``(feature_a, feature_b, r)``.

    ``r`` is NULL when a pair has fewer than two complete rows or a side is
    constant on them; never an error. The matrix is symmetric by construction.
    Pairs without any complete row are listed with NULL ``r``.
    """
    merged, cols = pairwise_moments(df, cols)
    spark = df.sparkSession
    p = len(cols)
    grid = spark.range(p * p).select((F.col("id") / p).cast("int").alias("a"),
                                     (F.col("id") % p).cast("int").alias("b"))
    out = grid.join(F.broadcast(merged.select("a", "b", _r_from_moments().alias("r"))),
                    on=["a", "b"], how="left")
    return out.select(_names(cols, "a").alias("feature_a"), _names(cols, "b").alias("feature_b"), "r")


def label_correlation(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Pearson correlation of each column with ``label``: ``(feature, r)``.

    A NULL (or NaN) on either side drops the row from that pair only; it is
    never read as zero. One pass: the columns are unpivoted inside the scan
    stage into ``(column, x, y)`` and each column's covariance and variances
    come from Spark's streaming central-moment aggregates, which are
    numerically stable and merge across tasks map-side. ``r`` is NULL for
    fewer than two rows or a constant side.
    """
    cols = list(cols)
    y = nan_to_null(F.col(label).cast("double"))
    cells = df.select(y.alias("y"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), nan_to_null(F.col(c).cast("double")).alias("x"))
        for i, c in enumerate(cols)])).alias("c"))
    pairs = cells.select("c.i", "c.x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cxy"),
                                   F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    r = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(
                   F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy"))))))
    names = F.array(*[F.lit(c) for c in cols])
    found = stats.select(F.col("i"), r.alias("r"))
    every = df.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("i"))
    return (every.join(F.broadcast(found), on="i", how="left")
            .select(F.element_at(names, F.col("i") + 1).alias("feature"), "r"))
