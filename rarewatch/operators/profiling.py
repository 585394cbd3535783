"""Table profiling: counts, summary statistics, missing values, class shares.

Each profile is a single aggregation over the input (partial aggregates are
combined map-side before the shuffle), and the wide one-row result is turned
into a long table with ``inline`` so that callers get one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import col_type, is_float_type, is_missing, nan_to_null, pct


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row table ``(n)``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed, before any projection.

    Spark groups NULL with NULL, NaN with NaN and -0.0 with 0.0, and combines
    exact copies map-side, so a heavily repeated row never lands whole on one
    reducer.
    """
    return df.distinct()


def _value(df: DataFrame, name: str):
    c = F.col(name)
    if is_float_type(col_type(df, name)):
        c = nan_to_null(c)
    return c.cast("double")


def describe_columns(df: DataFrame, cols: Sequence[str],
                     exprs: dict | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    NULL and NaN are skipped. ``exprs`` maps extra output names to derived
    column expressions (for example an hour bucket). The columns are unpivoted
    inside the scan stage (each row yields one ``(column index, value)`` pair
    per column) and aggregated by column index: five small aggregates that
    stay in generated code, combined map-side so only one partial row per
    column and task is shuffled. Returns ``(feature, n, mean, stddev, min, max)``.
    """
    items = [(name, _value(df, name)) for name in cols]
    items += [(name, expr.cast("double")) for name, expr in (exprs or {}).items()]
    names = F.array(*[F.lit(name) for name, _ in items])
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), v.alias("v")) for i, (_, v) in enumerate(items)])).alias("c"))
    stats = cells.groupBy(F.col("c.i").alias("i")).agg(
        F.count("c.v").alias("n"), F.avg("c.v").alias("mean"), F.stddev_samp("c.v").alias("stddev"),
        F.min("c.v").alias("min"), F.max("c.v").alias("max"))
    return stats.select(F.element_at(names, F.col("i") + 1).alias("feature"),
                        "n", "mean", "stddev", "min", "max")


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column, plus NaNs for float columns: ``(feature, n_missing)``.

    ``isnan`` is applied only where the type allows it, so text, date and
    boolean columns never raise.
    """
    cols = list(cols) if cols is not None else df.columns
    counts = [F.struct(F.lit(name).alias("feature"),
                       F.count_if(is_missing(df, name)).alias("n_missing"))
              for name in cols]
    return df.agg(F.array(*counts).alias("s")).select(F.inline("s"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and their share of all rows: ``(label, n, pct)``.

    A NULL label is its own group. The grouped result has one row per class,
    so the total over it is taken with an unpartitioned window on that tiny
    table rather than with a second scan.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", pct(F.col("n"), total).alias("pct"))


def group_fraud_share(df: DataFrame, key, label: str, positive=1,
                      key_name: str | None = None) -> DataFrame:
    """Rows, positive rows and their percentage per key value.

    Rows with a NULL label count in ``n`` only. Partial aggregation before the
    shuffle keeps a key that holds a large share of the rows cheap.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    key_name = key_name or (key if isinstance(key, str) else "key")
    return (df.groupBy(key_col.alias(key_name))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(label) == F.lit(positive)).alias("n_fraud"))
            .withColumn("fraud_pct", pct(F.col("n_fraud"), F.col("n"))))


def duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Whole-row repetition: ``(n_rows, n_distinct, n_removed, n_repeated_ids)``.

    The first aggregation groups whole rows (NULL = NULL, NaN = NaN,
    0.0 = -0.0) and combines copies map-side; the second counts, per key,
    how many rows the key had. Both stay distributed; only four numbers
    reach the driver.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(key).agg(F.sum("copies").alias("rows"),
                                       F.count(F.lit(1)).alias("versions"))
    totals = per_key.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"),
                         F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("n_distinct"),
                         F.count_if(F.col("rows") > 1).alias("n_repeated_ids"))
    return totals.select("n_rows", "n_distinct",
                         (F.col("n_rows") - F.col("n_distinct")).alias("n_removed"),
                         "n_repeated_ids")
