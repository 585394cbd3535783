"""Feature preparation: projections, derived columns, vectors and resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import hour_bucket_expr, usable
from rarewatch.operators.small import settled


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project onto ``cols`` in the given order; a missing column is an error."""
    missing = [c for c in cols if c.lower() not in {x.lower() for x in df.columns}]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*cols)


def drop_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns, matched without regard to case; unknown names are ignored."""
    lowered = {c.lower() for c in cols}
    return df.select(*[c for c in df.columns if c.lower() not in lowered])


def hour_bucket(df: DataFrame, col: str, seconds: int = 3600, out: str = "Hour") -> DataFrame:
    """Add whole hours elapsed (``floor(col / seconds)``); this runs past 23."""
    return df.withColumn(out, hour_bucket_expr(col, seconds))


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Keep the rows of one class (a filter pushed down to the scan)."""
    return df.where(F.col(label) == F.lit(value))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Pack ``cols`` into one ``array<double>`` column, in order.

    Rows with a NULL in any of the columns are left out; NaN is kept. The array
    form feeds ``array_to_vector`` for Spark ML and stays readable in SQL.
    """
    cols = list(cols)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return df.where(present).select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                center: bool = False) -> DataFrame:
    """Divide each column by its sample standard deviation (and centre if asked).

    The deviations come from one aggregation (NULL and NaN skipped) and are
    applied as literals, so the scaling is a narrow projection. NULL stays NULL,
    NaN stays NaN; a column without spread becomes 0.0 wherever it has a value.
    """
    cols = list(cols)
    clean = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in cols}
    stats = df.agg(*[F.stddev_samp(clean[c]).alias(f"s{i}") for i, c in enumerate(cols)],
                   *[F.avg(clean[c]).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        s, m = stats[f"s{i}"], stats[f"m{i}"]
        x = F.col(c).cast("double")
        if center and m is not None:
            x = x - F.lit(float(m))
        if s is None or s == 0:
            scaled = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
                F.isnan(F.col(c).cast("double")), F.lit(float("nan"))).otherwise(F.lit(0.0))
        else:
            scaled = x / F.lit(float(s))
        out.append(scaled.alias(c))
    return df.select(*keep, *out)


def index_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Category codes, most frequent first, ties by value: ``(column, label, index, n)``.

    Values are taken exactly as stored. NULL and unseen values share one extra
    index, equal to the number of distinct values (the row with NULL label).
    This is the mapping ``StringIndexer(handleInvalid="keep")`` fits, computed as
    one aggregation whose small result is ranked.
    """
    cols = list(cols)
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("label"))
        for c in cols])).alias("cell")).select("cell.column", "cell.label")
    counts = cells.where(F.col("label").isNotNull()).groupBy("column", "label").agg(
        F.count(F.lit(1)).alias("n"))
    counts = settled(counts)
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("label").asc())
    ranked = counts.select("column", "label",
                           (F.row_number().over(order) - 1).cast("double").alias("index"), "n")
    extra = ranked.groupBy("column").agg(F.count(F.lit(1)).cast("double").alias("index"))
    spark = df.sparkSession
    all_cols = spark.createDataFrame([(c,) for c in cols], "column string")
    missing = cells.groupBy("column").agg(F.count_if(F.col("label").isNull()).alias("n"))
    extra = all_cols.join(extra, on="column", how="left").join(missing, on="column", how="left").select(
        "column", F.lit(None).cast("string").alias("label"),
        F.coalesce(F.col("index"), F.lit(0.0)).alias("index"), F.coalesce("n", F.lit(0)).alias("n"))
    return ranked.unionByName(extra)


def vector_summary(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Per-element statistics of a feature vector, optionally per group.

    Uses ``pyspark.ml.stat.Summarizer`` (one aggregation with a vector buffer)
    and returns ``(by, idx, feature, n, mean, variance, min, max, num_nonzeros)``.
    Rows with a NULL or NaN element are skipped.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    cols = list(cols)
    ok = F.lit(True)
    for c in cols:
        ok = ok & usable(F.col(c))
    rows = df.where(ok)
    if by is not None:
        rows = rows.where(F.col(by).isNotNull())
    vec = rows.select(*([by] if by else []),
                      array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])).alias("fv"))
    summ = Summarizer.metrics("count", "mean", "variance", "min", "max", "numNonZeros")
    grouped = vec.groupBy(*([by] if by else [])).agg(summ.summary(F.col("fv")).alias("s"))
    names = F.array(*[F.lit(c) for c in cols])
    expanded = grouped.select(
        *([by] if by else []), F.col("s.count").alias("n"),
        F.arrays_zip(vector_to_array("s.mean").alias("mean"),
                     vector_to_array("s.variance").alias("variance"),
                     vector_to_array("s.min").alias("min"),
                     vector_to_array("s.max").alias("max"),
                     vector_to_array("s.numNonZeros").alias("nnz")).alias("z"))
    out = expanded.select(*([by] if by else []), "n", F.posexplode("z").alias("idx", "e"))
    return out.select(*([by] if by else []), F.col("idx").cast("int").alias("idx"),
                      F.element_at(names, F.col("idx") + 1).alias("feature"),
                      F.col("n").cast("long").alias("n"), F.col("e.mean").alias("mean"),
                      F.when(F.col("n") >= 2, F.col("e.variance")).alias("variance"),
                      F.col("e.min").alias("min"), F.col("e.max").alias("max"),
                      F.col("e.nnz").cast("long").alias("num_nonzeros"))
