"""Scores: bands, decisions, frequency reports and the published daily view.

A scoring run is the set of rows sharing one generation time. Its run date is
the calendar date of that time (a run at exactly midnight belongs to that
day). Publishing a run replaces all rows of its date, so what a date finally
shows is its latest run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import (DEFAULT_THRESHOLD, band_expr, digits_only, flag_expr,
                                         nan_to_null, ratio, usable)
from rarewatch.operators.small import settled


def score_band(df: DataFrame, score: str, threshold: float = DEFAULT_THRESHOLD,
               out: str = "band") -> DataFrame:
    """Add 'high' (above the threshold) or 'low' (at or below); NULL for no score."""
    return df.withColumn(out, band_expr(score, threshold))


def flag_scores(df: DataFrame, score: str, threshold: float = DEFAULT_THRESHOLD,
                out: str = "flag") -> DataFrame:
    """Add the stored decision: 1 at or above the threshold, 0 below, NULL for no score.

    The decision uses ``>=`` while the band report uses ``>``, so a score equal
    to the threshold is flagged yet reported in the low band.
    """
    return df.withColumn(out, flag_expr(score, threshold))


def stamp_run(df: DataFrame, run_ts: dt.datetime, ts_col: str = "data_geracao",
              date_col: str | None = "run_date") -> DataFrame:
    """Put one generation time (and its date) on every row of a run.

    The time is taken as wall-clock time without a zone, independent of the
    machine's and the session's time zone.
    """
    ts = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    cols = {ts_col: ts}
    if date_col:
        cols[date_col] = F.to_date(ts)
    return df.withColumns(cols)


def score_frequency(df: DataFrame, score: str) -> DataFrame:
    """Rows per exact score value (NULL and NaN left out): ``(score, n)``."""
    return (df.where(usable(score)).groupBy(score)
            .agg(F.count(F.lit(1)).alias("n")))


def score_report(df: DataFrame, score: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """High and low band frequency tables stacked: ``(band, score, n)``.

    The bands are disjoint, so one grouping on ``(band, score)`` gives exactly
    the rows of the two filtered groupings put together with UNION ALL.
    """
    return (df.where(usable(score))
            .groupBy(band_expr(score, threshold).alias("band"), F.col(score))
            .agg(F.count(F.lit(1)).alias("n")))


def with_run_date(df: DataFrame, ts_col: str = "data_geracao", out: str = "run_date") -> DataFrame:
    return df.withColumn(out, F.to_date(F.col(ts_col)))


def latest_runs(df: DataFrame, ts_col: str = "data_geracao", date_col: str = "run_date") -> DataFrame:
    """One row per run date: the date and its latest generation time."""
    return (with_run_date(df, ts_col, date_col).groupBy(date_col)
            .agg(F.max(ts_col).alias(ts_col)))


def published_rows(df: DataFrame, ts_col: str = "data_geracao",
                   date_col: str = "run_date") -> DataFrame:
    """The rows each date finally shows: all rows of the date's latest run.

    The per-date latest runs form a table of one row per day, matched on the
    generation time; it is small enough that the run log need not be shuffled.
    """
    latest = settled(latest_runs(df, ts_col, date_col).select(F.col(ts_col).alias("_latest")))
    return (with_run_date(df, ts_col, date_col)
            .join(latest, on=F.col(ts_col) == F.col("_latest"), how="left_semi"))


def daily_flag_summary(df: DataFrame, score: str = "probabilidade",
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per published day: rows, flagged, high-band and unscored counts."""
    pub = published_rows(df)
    s = nan_to_null(score)
    agg = pub.groupBy("run_date").agg(
        F.max("data_geracao").alias("data_geracao"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(s >= F.lit(threshold)).alias("n_flagged"),
        F.count_if(s > F.lit(threshold)).alias("n_high"),
        F.count_if(s.isNull()).alias("n_missing"))
    return agg.withColumn("flagged_pct", F.round(ratio(F.col("n_flagged"), F.col("n")) * 100.0, 2))


def rerun_audit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per run date: runs, first and last run, rows kept and replaced, repeated keys."""
    runs = with_run_date(df).groupBy("run_date", "data_geracao").agg(
        F.count(F.lit(1)).alias("rows"))
    per_day = runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_runs"), F.min("data_geracao").alias("first_run"),
        F.max("data_geracao").alias("last_run"), F.sum("rows").alias("rows_all"),
        F.max_by("rows", "data_geracao").alias("rows_published"))
    dup = (published_rows(df).groupBy("run_date", *keys).agg(F.count(F.lit(1)).alias("c"))
           .groupBy("run_date").agg(F.count_if(F.col("c") > 1).alias("dup_keys_published")))
    return (per_day.join(dup, on="run_date", how="left")
            .select("run_date", "n_runs", "first_run", "last_run",
                    F.col("rows_all").cast("long").alias("rows_all"),
                    F.col("rows_published").cast("long").alias("rows_published"),
                    (F.col("rows_all") - F.col("rows_published")).cast("long").alias("rows_replaced"),
                    F.coalesce(F.col("dup_keys_published"), F.lit(0)).alias("dup_keys_published")))


def score_histogram_by_day(df: DataFrame, score: str = "probabilidade", bins: int = 10) -> DataFrame:
    """Per published day, fixed-width bins over [0, 1]: ``(run_date, bin, bin_lo, n, share)``."""
    pub = published_rows(df)
    s = nan_to_null(score)
    binned = pub.where(s.isNotNull()).select(
        "run_date", F.least(F.floor(s * F.lit(bins)), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("run_date", "bin").agg(F.count(F.lit(1)).alias("n"))
    days = pub.select("run_date").distinct()
    grid = days.select("run_date", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    # At most days x bins rows: one run date per day of the calendar.
    out = grid.join(F.broadcast(counts), on=["run_date", "bin"], how="left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    from pyspark.sql import Window
    day_total = F.sum("n").over(Window.partitionBy("run_date"))
    return out.select("run_date", F.col("bin").cast("int").alias("bin"),
                      (F.col("bin") / F.lit(float(bins))).alias("bin_lo"), "n",
                      ratio(F.col("n"), day_total).alias("share"))


def score_quantiles_by_day(df: DataFrame, score: str = "probabilidade",
                           probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Sketched score quantiles of each published day, ``n`` exact."""
    pub = published_rows(df)
    s = nan_to_null(score)
    agg = pub.groupBy("run_date").agg(
        F.count(s).alias("n"), F.percentile_approx(s, list(probs), accuracy).alias("qs"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return agg.select("run_date", "n", *[F.col("qs")[i].alias(nm) for i, nm in enumerate(names)])


def attach_keys(scores: DataFrame, rows: DataFrame, on: Sequence[str],
                features: Sequence[str], normalise: dict | None = None) -> DataFrame:
    """Left join scored rows to the rows they were scored from.

    ``normalise`` maps a key to a function of a column used on both sides, e.g.
    digits only for a taxpayer number written with or without punctuation.
    Every scored row is kept; one without a match gets NULL features.
    """
    normalise = normalise or {}

    def key(k):
        return normalise.get(k, lambda c: c)(F.col(k)).alias(f"_k_{k}")

    left = scores.select("*", *[key(k) for k in on])
    right = rows.select(*[key(k) for k in on],
                        *[F.col(c).alias(f"_f_{c}") for c in features])
    joined = left.join(right, on=[f"_k_{k}" for k in on], how="left")
    return joined.select(*scores.columns, *[F.col(f"_f_{c}").alias(c) for c in features])


def digits_key(c):
    """Key normaliser: digits only."""
    return digits_only(c)


def score_drift_by_day(df: DataFrame, score: str = "probabilidade", by: str = "model_version",
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per published day and model: rows, mean score, flagged and unscored shares."""
    pub = published_rows(df)
    s = nan_to_null(score)
    agg = pub.groupBy("run_date", by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_score"),
        F.count_if(s >= F.lit(threshold)).alias("n_flagged"),
        F.count_if(s.isNull()).alias("n_missing"))
    return agg.select("run_date", by, "n", "mean_score",
                      ratio(F.col("n_flagged"), F.col("n")).alias("flagged_share"),
                      ratio(F.col("n_missing"), F.col("n")).alias("missing_share"))
