"""Profiling jobs over the labelled transactions (``card_txn``).

These answer the exploration questions asked before training: how unbalanced
the classes are, what the columns look like, where values are missing or
repeated, how time and amount differ between fraud and legitimate rows, which
columns correlate, and which features fail to separate the classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import hour_bucket_expr
from rarewatch.operators import correlation, distributions, order_stats, profiling
from rarewatch.operators.features import drop_features
from rarewatch.plans.schema import LABEL, V_COLS, WEAK_FEATURES
from rarewatch.session import fresh_location, reliable_checkpoint
from rarewatch.sources.tables import load_table, overwrite_table, preview

PROFILE_COLS = ["Time", *V_COLS, "Amount", LABEL]


def card_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "card_txn")


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("Hour", hour_bucket_expr("Time"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class and each class's percentage of all rows."""
    return profiling.class_balance(card_txn(spark, data_dir), LABEL)


def add_elapsed_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the whole hours elapsed since the first one."""
    return card_txn(spark, data_dir).select("txn_id", "Time", hour_bucket_expr("Time").alias("Hour"))


def describe_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the features, amount, time and hour."""
    df = card_txn(spark, data_dir)
    return profiling.describe_columns(df, [*V_COLS, "Amount", "Time"],
                                      exprs={"Hour": hour_bucket_expr("Time")})


def missing_counts_card_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs (and NaNs in float columns) per column of the transactions."""
    return profiling.missing_counts(card_txn(spark, data_dir))


def hourly_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and fraud percentage per elapsed hour."""
    df = card_txn(spark, data_dir).where(F.col("Time").isNotNull())
    return profiling.group_fraud_share(df, hour_bucket_expr("Time"), LABEL, key_name="hour")


def merchant_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and fraud percentage per merchant (one merchant is hot)."""
    return profiling.group_fraud_share(card_txn(spark, data_dir), "merchant_id", LABEL)


def duplicate_txn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows are whole-row repeats, and how many ids repeat."""
    return profiling.duplicate_report(card_txn(spark, data_dir), "txn_id")


def preview_card_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions in time order (NULL time last, then id)."""
    return preview(card_txn(spark, data_dir), n,
                   order_by=[F.col("Time").asc_nulls_last(), F.col("txn_id").asc()])


def class_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of transaction time, binned separately per class."""
    h = distributions.class_histogram(card_txn(spark, data_dir), "Time", LABEL, bins=50)
    return h.select(LABEL, "bin", "bin_lo", "bin_hi", "n")


def class_time_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time histogram scaled to area one per class."""
    return distributions.class_density_histogram(card_txn(spark, data_dir), "Time", LABEL, bins=50)


def class_time_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of time per class over the class's own range."""
    return distributions.class_density_curve(card_txn(spark, data_dir), "Time", LABEL)


def _density_features(df: DataFrame) -> dict:
    feats = {c: F.col(c) for c in PROFILE_COLS}
    feats["Hour"] = hour_bucket_expr("Time")
    return feats


def feature_class_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact kernel density of every column per class (bandwidth 0.5 x Scott)."""
    df = card_txn(spark, data_dir)
    return distributions.feature_densities(df, _density_features(df), LABEL, bw_adjust=0.5, cut=3.0)


def feature_class_densities_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly binned kernel densities: the scalable form of the exact job."""
    df = card_txn(spark, data_dir)
    return distributions.feature_densities_binned(df, _density_features(df), LABEL,
                                                  bw_adjust=0.5, cut=3.0)


def amount_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier count of the amount per class."""
    return order_stats.box_summary(card_txn(spark, data_dir), "Amount", LABEL)


def amount_box_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles, exact whiskers and outliers, of the amount per class."""
    return order_stats.box_summary_approx(card_txn(spark, data_dir), "Amount", LABEL)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction marked when its amount lies beyond its class's fences."""
    return order_stats.flag_outliers(card_txn(spark, data_dir), "Amount", LABEL, keep=["txn_id"])


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of columns, with the label and the hour."""
    df = _with_hour(card_txn(spark, data_dir))
    return correlation.correlation_matrix(df, [*PROFILE_COLS, "Hour"])


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each column with the fraud label."""
    df = _with_hour(card_txn(spark, data_dir))
    return correlation.label_correlation(df, ["Time", *V_COLS, "Amount", "Hour"], LABEL)


def class_separation_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact two-class KS distance per feature; weak features get ``keep = false``."""
    return order_stats.class_separation(card_txn(spark, data_dir), ["Time", *V_COLS, "Amount"], LABEL)


def class_separation_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based KS distance per feature, within 0.01 of the exact value."""
    return order_stats.class_separation_approx(card_txn(spark, data_dir),
                                               ["Time", *V_COLS, "Amount"], LABEL)


def build_training_table(spark: SparkSession, data_dir: str, table: str = "card_training") -> DataFrame:
    """Store the transactions without the weak features as the training table.

    The reduced rows replace any earlier contents of ``table``; the returned
    DataFrame reads the stored table back.
    """
    reduced = drop_features(card_txn(spark, data_dir), WEAK_FEATURES)
    overwrite_table(reduced, table, path=fresh_location(spark, table))
    return spark.read.table(table)


def _long(df: DataFrame, section: str, feature, label, items: dict) -> DataFrame:
    """Reshape a profile table into ``(section, feature, Class, item, value)`` rows."""
    feature_col = F.col(feature) if isinstance(feature, str) else feature
    label_col = F.col(label) if isinstance(label, str) else label
    return df.select(
        F.lit(section).alias("section"), feature_col.cast("string").alias("feature"),
        label_col.cast("int").alias(LABEL),
        F.explode(F.array(*[F.struct(F.lit(k).alias("item"), v.cast("double").alias("value"))
                            for k, v in items.items()])).alias("kv")
    ).select("section", "feature", LABEL, "kv.item", "kv.value")


def explore_card_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long profile of the transactions, section by section.

    Sections: column statistics, missing values, class balance, per-class time
    histogram, amount box per class, correlation with the label, two-class KS
    distance, and per-class kernel densities (the binned, scalable form). Each
    row is ``(section, feature, Class, item, value)``; every section is its own
    distributed aggregation over the pruned columns it needs.
    """
    none = F.lit(None)
    parts = [
        _long(describe_card_features(spark, data_dir), "describe", "feature", none,
              {k: F.col(k) for k in ("n", "mean", "stddev", "min", "max")}),
        _long(missing_counts_card_txn(spark, data_dir), "missing", "feature", none,
              {"n_missing": F.col("n_missing")}),
        _long(class_balance(spark, data_dir), "class_balance", none, LABEL,
              {"n": F.col("n"), "pct": F.col("pct")}),
        _long(class_time_density_histogram(spark, data_dir), "time_histogram", F.lit("Time"), LABEL,
              {"bin": F.col("bin"), "bin_lo": F.col("bin_lo"), "bin_hi": F.col("bin_hi"),
               "n": F.col("n"), "density": F.col("density")}),
        _long(amount_box_summary_approx(spark, data_dir), "amount_box", F.lit("Amount"), LABEL,
              {k: F.col(k) for k in ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                     "n_outliers")}),
        _long(label_correlation(spark, data_dir), "label_correlation", "feature", none,
              {"r": F.col("r")}),
        _long(class_separation_ks_approx(spark, data_dir), "class_separation", "feature", none,
              {"ks": F.col("ks"), "keep": F.col("keep").cast("double")}),
        _long(feature_class_densities_binned(spark, data_dir), "density", "feature", LABEL,
              {"grid_index": F.col("grid_index"), "x": F.col("x"), "density": F.col("density")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merchant_fraud_rank(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    """All merchants with enough rows, ranked by their fraud share.

    Merchants with at least ``min_rows`` transactions are ranked by their exact
    fraud share, then by rows, then by id. The per-merchant counts are combined
    map-side (the hot merchant costs one partial row per task). The ranking is
    a distributed sort: a row's rank is its place in its sorted partition plus
    the rows of earlier partitions, so the list is never sorted in one place.
    """
    per_merchant = profiling.group_fraud_share(card_txn(spark, data_dir), "merchant_id", LABEL)
    order = [(F.col("n_fraud") / F.col("n")).desc(), F.col("n").desc(), F.col("merchant_id").asc()]
    ranked = reliable_checkpoint(per_merchant.where(F.col("n") >= min_rows).orderBy(*order)
                                 .withColumn("part", F.spark_partition_id()))
    sizes = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("earlier"))
    in_part = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (ranked.join(F.broadcast(earlier), "part")
            .withColumn("rank", (in_part + F.col("earlier")).cast("int")).drop("part", "earlier"))
