"""How far rows lie from what is normal, without labels of what is not."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import usable
from rarewatch.operators.correlation import pairwise_moments
from rarewatch.operators.order_stats import running_totals
from rarewatch.operators.small import settled


def complete(cols: Sequence[str]) -> F.Column:
    """Whether no column of the row is NULL or NaN."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & usable(F.col(c).cast("double"))
    return ok


def whitening(normal: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Means of ``cols`` and the matrix that turns deviations from them into uncorrelated units.

    None when the covariance matrix has no inverse. ``normal`` must be complete.
    The matrix is taken from correlations, so units of measurement don't matter.
    """
    p = len(cols)
    # One row a pair of columns, whatever the size of the table.
    rows = pairwise_moments(normal, cols)[0].collect()
    if not rows or rows[0]["n"] <= p or any(r["constant"] for r in rows):
        return None
    means, cov = np.zeros(p), np.zeros((p, p))
    for r in rows:
        means[r["a"]] = r["mean_a"]
        cov[r["a"], r["b"]] = r["cab"] / (r["n"] - 1)
    spread = np.sqrt(np.diag(cov))
    correlation = cov / np.outer(spread, spread)
    if np.linalg.matrix_rank(correlation, hermitian=True) < p:
        return None
    return means, np.linalg.inv(np.linalg.cholesky(correlation)) / spread


def with_distance(df: DataFrame, cols: Sequence[str], means: np.ndarray, whiten: np.ndarray) -> DataFrame:
    """Add ``distance``, the Mahalanobis distance of complete rows."""
    @F.pandas_udf("double")
    def distance(values: pd.DataFrame) -> pd.Series:
        deviations = values.to_numpy(float) - means
        units = np.zeros_like(deviations)
        # Column by column, so that equal rows get equal distances wherever they stand in a batch.
        for j in range(len(means)):
            units += deviations[:, j, None] * whiten[:, j]
        total = np.zeros(len(units))
        for j in range(len(means)):
            total += units[:, j] ** 2
        return pd.Series(np.sqrt(total))

    return df.withColumn("distance", distance(F.struct(*[F.col(c).cast("double").alias(c) for c in cols])))


def anomaly_scores(rows: DataFrame, normal: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep``, ``distance`` from the normal rows, and ``rarity``: the share of them at least as far out.

    Normal rows with a NULL or NaN in ``cols`` are left out. Both measures are
    NULL for rows that have one, and for all rows when the normal ones don't
    span every direction. Ranks come from one distributed prefix sum over the
    distances of both tables.
    """
    normal = settled(normal.where(complete(cols)).select(*cols))
    fitted = whitening(normal, cols)
    unknown = F.lit(None).cast("double")
    if fitted is None:
        return rows.select(*keep, unknown.alias("distance"), unknown.alias("rarity"))
    scored = settled(with_distance(rows.where(complete(cols)), cols, *fitted).select(*keep, "distance"))
    outward = (-F.col("distance")).alias("nearness")
    counts = (with_distance(normal, cols, *fitted).select(outward, F.lit(1).alias("n"))
              .unionByName(scored.select(outward, F.lit(0).alias("n")))
              .groupBy("nearness").agg(F.sum("n").alias("n")).withColumn("all", F.lit(0)))
    ranks = running_totals(counts, ["all"], "nearness", ["n"])
    known = (scored.withColumn("nearness", outward).join(ranks.select("nearness", "cum_n"), "nearness")
             .select(*keep, "distance", (F.col("cum_n") / F.lit(normal.count())).alias("rarity")))
    return known.unionByName(rows.where(~complete(cols)).select(*keep, unknown.alias("distance"),
                                                                unknown.alias("rarity")))
