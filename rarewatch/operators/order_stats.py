"""Exact and approximate order statistics without whole groups in one task.

Exact quantiles need only the values around a few ranks:
:func:`exact_quantiles` closes in on them by counting, without any sort.

Kolmogorov-Smirnov distances need each value's rank within its group. A window ``partitionBy(group).orderBy(value)`` would send a whole
group -- nearly the whole table for the majority class -- to a single task.
Instead :func:`running_totals` computes ranks as a distributed prefix sum:

1. equal values are counted together (combined map-side before the shuffle);
2. the counts are range-partitioned on ``(group, value)``, so a large group is
   spread over many tasks in value order, and checkpointed to the shared
   folder so that every later use sees the same partitions;
3. each task sums its own rows in order (Arrow batches, carrying the running
   total from one batch to the next);
4. the per-task totals -- one row per task and group -- give each task its
   starting offset, which is joined back.

The approximate variants use Spark's mergeable quantile sketch
(``percentile_approx``) and never sort the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rarewatch.functions.columns import usable
from rarewatch.operators.small import settled
from rarewatch.session import reliable_checkpoint

_PID = "_part"
#: A quantile is looked up once at most this many values lie between its bounds.
FEW_VALUES = 100_000
#: Steps of the sketch that narrows a quantile's bounds.
SKETCH_STEPS = 1000


def _local_running(group_cols: list[str], value_col: str, count_cols: list[str]):
    """Per-partition running sums over rows sorted by (group, value).

    Vectorised per Arrow batch: a grouped cumulative sum, plus the running
    total carried from the previous batch for the one group that continues
    across the batch boundary (groups are contiguous after the sort).
    """
    keys = group_cols

    def continues(pdf: pd.DataFrame, last_key) -> np.ndarray:
        same = np.ones(len(pdf), dtype=bool)
        for k, v in zip(keys, last_key):
            col = pdf[k]
            if pd.isna(v):
                same &= col.isna().to_numpy()
            else:
                same &= (col == v).fillna(False).to_numpy(dtype=bool)
        return same

    def run(batches):
        last_key, last_cum = None, {c: 0 for c in count_cols}
        for pdf in batches:
            if pdf.empty:
                continue
            out = pdf.copy()
            carry = continues(pdf, last_key) if (keys and last_key is not None) else None
            for c in count_cols:
                if keys:
                    local = pdf.groupby(keys, sort=False, dropna=False)[c].cumsum().to_numpy()
                    if carry is not None:
                        local = local + np.where(carry, last_cum[c], 0)
                else:
                    local = pdf[c].cumsum().to_numpy() + last_cum[c]
                out[f"cum_{c}"] = local.astype("int64")
            last_key = tuple(pdf[k].iloc[-1] for k in keys)
            last_cum = {c: int(out[f"cum_{c}"].iloc[-1]) for c in count_cols}
            yield out

    return run


def running_totals(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                   count_cols: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>``: the inclusive running sum of ``c`` in value order per group.

    ``counts`` must hold one row per ``(group, value)``. See the module notes
    for how the work is spread.
    """
    spark = counts.sparkSession
    group_cols, count_cols = list(group_cols), list(count_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (counts.repartitionByRange(n, *group_cols, value_col)
               .sortWithinPartitions(*group_cols, value_col)
               .withColumn(_PID, F.spark_partition_id()))
    ordered = reliable_checkpoint(ordered)
    schema = StructType(ordered.schema.fields
                        + [StructField(f"cum_{c}", LongType()) for c in count_cols])
    local = ordered.mapInPandas(_local_running(group_cols, value_col, count_cols), schema)
    totals = ordered.groupBy(_PID, *group_cols).agg(
        *[F.sum(c).alias(f"tot_{c}") for c in count_cols])
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *group_cols, *[
        F.coalesce(F.sum(f"tot_{c}").over(before), F.lit(0)).alias(f"off_{c}")
        for c in count_cols])
    # One row per task and group: bounded by partitions times groups.
    offsets = settled(offsets)
    # Group keys may be NULL (a class of its own), so they match null-safely.
    cond = [F.col(f"l.{_PID}") == F.col(f"o.{_PID}")] + [
        F.col(f"l.{g}").eqNullSafe(F.col(f"o.{g}")) for g in group_cols]
    joined = local.alias("l").join(offsets.alias("o"), on=cond, how="left")
    return joined.select(
        *[F.col(f"l.{c}").alias(c) for c in counts.columns],
        *[(F.col(f"l.cum_{c}") + F.coalesce(F.col(f"o.off_{c}"), F.lit(0))).alias(f"cum_{c}")
          for c in count_cols])


# ---------------------------------------------------------------- quantiles

def _between(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Values ``(g, v)`` with every bounds of their group that they lie strictly between."""
    above = F.col("lo").isNull() | (F.col("v") > F.col("lo"))
    under = F.col("hi").isNull() | (F.col("v") < F.col("hi"))
    return values.join(bounds, on="g").where(above & under)


def _narrowed(values: DataFrame, bounds: DataFrame, few: int) -> DataFrame:
    """``bounds`` moved closer to the quantile's ranks, by a sketch of the values between them.

    The values are then counted exactly. Bounds that would miss a rank are not
    moved, and a quantile whose bounds cannot move is no longer ``open``.
    """
    waiting = bounds.where("open")
    cuts = _between(values, waiting).groupBy("g", "qi").agg(F.percentile_approx(
        "v", [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)], 10 * SKETCH_STEPS).alias("cuts"))

    def step(rank: str) -> Column:
        return (F.col(rank) - F.col("upto")) / F.col("between") * SKETCH_STEPS

    low, high = F.floor(step("first")).cast("int") - 1, F.ceil(step("last")).cast("int") + 1
    moved = waiting.join(cuts, on=["g", "qi"]).withColumns({
        "new_lo": F.when(low >= 0, F.get("cuts", low)).otherwise(F.col("lo")),
        "new_hi": F.when(high <= SKETCH_STEPS, F.get("cuts", high)).otherwise(F.col("hi"))}).drop("cuts")
    moved = settled(moved)
    v, new_lo, new_hi = F.col("v"), F.col("new_lo"), F.col("new_hi")
    counts = _between(values, moved).groupBy("g", "qi").agg(
        F.count_if(v < new_lo).alias("under_lo"), F.count_if(v <= new_lo).alias("upto_lo"),
        F.count_if(v < new_hi).alias("under_hi"), F.count_if(v <= new_hi).alias("upto_hi"))
    right = ((new_lo.eqNullSafe(F.col("lo")) | (F.col("upto") + F.col("under_lo") <= F.col("first")))
             & (new_hi.eqNullSafe(F.col("hi")) | (F.col("upto") + F.col("upto_hi") > F.col("last"))))
    under_hi = F.when(new_hi.isNull(), F.col("between")).otherwise(F.col("under_hi"))
    left = F.greatest(under_hi - F.col("upto_lo"), F.lit(0))
    moved = moved.join(counts, on=["g", "qi"]).select(
        "g", "n", "qi", "pos", "first", "last",
        F.when(right, new_lo).otherwise(F.col("lo")).alias("lo"),
        F.when(right, new_hi).otherwise(F.col("hi")).alias("hi"),
        F.when(right, F.col("upto") + F.col("upto_lo")).otherwise(F.col("upto")).alias("upto"),
        F.when(right, left).otherwise(F.col("between")).alias("between"),
        (right & (left > few) & (left < F.col("between"))).alias("open"))
    return settled(bounds.where("not open").unionByName(moved))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], few: int = FEW_VALUES) -> DataFrame:
    """Linearly interpolated quantiles per group: ``(group..., n, q_0, q_1, ...)``.

    The p-quantile sits at 0-based position ``(n - 1) * p`` of the sorted
    values, interpolating between the two neighbouring order statistics.
    NULL and NaN values are skipped. At least one grouping column is needed.

    The table is never sorted. Bounds around every quantile are narrowed by
    counting until at most ``few`` values lie between them, each time to under
    a hundredth of those before; only these last values are shuffled.
    """
    values = df.where(usable(value_col)).select(F.struct(*group_cols).alias("g"),
                                                F.col(value_col).cast("double").alias("v"))
    want = F.explode(F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p"))
                               for i, p in enumerate(probs)])).alias("t")
    nothing = F.lit(None).cast("double")
    bounds = (values.groupBy("g").agg(F.count("*").alias("n")).select("g", "n", want)
              .select("g", "n", "t.qi", ((F.col("n") - 1) * F.col("t.p")).alias("pos"))
              .select("*", F.floor("pos").alias("first"), F.least(F.ceil("pos"), F.col("n") - 1).alias("last"),
                      nothing.alias("lo"), nothing.alias("hi"), F.lit(0).cast("long").alias("upto"),
                      F.col("n").alias("between"), (F.col("n") > few).alias("open")))
    bounds = settled(bounds)
    while not bounds.where("open").isEmpty():
        bounds = _narrowed(values, bounds, few)

    counted = _between(values, bounds).groupBy("g", "qi", "v", "first", "last", "upto").agg(F.count("*").alias("c"))
    in_order = Window.partitionBy("g", "qi").orderBy("v")
    end = F.col("upto") + F.sum("c").over(in_order)
    ranked = counted.select("g", "qi", "v", "first", "last", (end - F.col("c")).alias("start"), end.alias("end"))

    def holds(rank: str) -> Column:
        return F.max(F.when((F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("end")), F.col("v")))

    found = ranked.groupBy("g", "qi").agg(holds("first").alias("at_first"), holds("last").alias("at_last"))

    def value(rank: str) -> Column:
        return (F.when(F.col(rank) < F.col("upto"), F.col("lo"))
                .when(F.col(rank) >= F.col("upto") + F.col("between"), F.col("hi")).otherwise(F.col(f"at_{rank}")))

    share = F.col("pos") - F.col("first")
    q = (bounds.join(found, on=["g", "qi"], how="left")
         .select("g", "n", "qi", (value("first") + share * (value("last") - value("first"))).alias("q")))
    return (q.groupBy("g", "n").agg(*[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q_{i}")
                                      for i in range(len(probs))])
            .select("g.*", "n", *[f"q_{i}" for i in range(len(probs))]))


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quantiles per group, rank error at most ``n / accuracy``.

    Returns the same columns as :func:`exact_quantiles`, with ``n`` exact.
    """
    group_cols = list(group_cols)
    v = F.col(value_col).cast("double")
    agg = (df.where(usable(value_col)).groupBy(*group_cols)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx(v, list(probs), accuracy).alias("qs")))
    return agg.select(*group_cols, "n",
                      *[F.col("qs")[i].alias(f"q_{i}") for i in range(len(probs))])


# ---------------------------------------------------------------- box plots

def _box_from_quartiles(df: DataFrame, label: str, value_col: str, quartiles: DataFrame,
                        whisker: float) -> DataFrame:
    stats = quartiles.select(
        label, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumns({"fence_lo": F.col("q1") - F.lit(whisker) * iqr,
                               "fence_hi": F.col("q3") + F.lit(whisker) * iqr})
    stats = settled(stats)
    v = F.col(value_col)
    rows = df.where(usable(value_col) & F.col(label).isNotNull()).select(label, v.cast("double").alias("v"))
    joined = rows.join(stats, on=label)
    agg = joined.groupBy(label).agg(
        F.min(F.when(F.col("v") >= F.col("fence_lo"), F.col("v"))).alias("in_lo"),
        F.max(F.when(F.col("v") <= F.col("fence_hi"), F.col("v"))).alias("in_hi"),
        F.count_if((F.col("v") < F.col("fence_lo")) | (F.col("v") > F.col("fence_hi")))
        .alias("n_outliers"))
    out = stats.join(agg, on=label)
    return out.select(
        F.col(label), "n", "q1", "median", "q3",
        F.least(F.col("in_lo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("in_hi"), F.col("q3")).alias("whisker_hi"),
        "n_outliers")


def box_summary(df: DataFrame, value_col: str, label: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per class, as a box plot draws them.

    Returns ``(label, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers)``.
    A whisker is the furthest observed value inside its fence, never inside the
    box; outliers lie strictly beyond a fence. Rows with a NULL label, and NULL
    or NaN values, are skipped.
    """
    base = df.where(F.col(label).isNotNull())
    quartiles = exact_quantiles(base, [label], value_col, [0.25, 0.5, 0.75])
    return _box_from_quartiles(base, label, value_col, quartiles, whisker)


def box_summary_approx(df: DataFrame, value_col: str, label: str, whisker: float = 1.5,
                       accuracy: int = 10_000) -> DataFrame:
    """:func:`box_summary` with sketched quartiles, for tables too large to sort."""
    base = df.where(F.col(label).isNotNull())
    quartiles = approx_quantiles(base, [label], value_col, [0.25, 0.5, 0.75], accuracy)
    return _box_from_quartiles(base, label, value_col, quartiles, whisker)


def flag_outliers(df: DataFrame, value_col: str, label: str, whisker: float = 1.5,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Each row with a class and a value, marked when beyond its class's fences.

    Returns ``(keep..., label, value, is_outlier)``; a value on a fence is not
    an outlier.
    """
    base = df.where(F.col(label).isNotNull() & usable(value_col))
    quartiles = exact_quantiles(base, [label], value_col, [0.25, 0.75])
    iqr = F.col("q_1") - F.col("q_0")
    fences = quartiles.select(label, (F.col("q_0") - F.lit(whisker) * iqr).alias("lo"),
                              (F.col("q_1") + F.lit(whisker) * iqr).alias("hi"))
    fences = settled(fences)
    v = F.col(value_col)
    return (base.join(fences, on=label)
            .select(*keep, label, value_col, ((v < F.col("lo")) | (v > F.col("hi"))).alias("is_outlier")))


# ---------------------------------------------------------------- two-sample KS

def _long_values(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(feature index, label, value) for every usable value of classes 0 and 1."""
    cols = list(cols)
    rows = df.where(F.col(label).isin(0, 1))
    cells = rows.select(F.col(label).cast("int").alias("cls"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("fi"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(cols)])).alias("cell"))
    cells = cells.select("cell.fi", "cls", "cell.v")
    return cells.where(usable("v"))


def _ks_output(cols: list[str], per_feature: DataFrame, min_ks: float) -> DataFrame:
    names = F.array(*[F.lit(c) for c in cols])
    spark = per_feature.sparkSession
    all_features = spark.createDataFrame([(i,) for i in range(len(cols))], "fi int")
    out = all_features.join(per_feature, on="fi", how="left")
    return out.select(F.element_at(names, F.col("fi") + 1).alias("feature"), "ks",
                      (F.col("ks") >= F.lit(min_ks)).alias("keep"))


def class_separation(df: DataFrame, cols: Sequence[str], label: str,
                     min_ks: float = 0.15) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance per feature: ``(feature, ks, keep)``.

    ``ks`` is the largest gap between the empirical distribution functions of
    class 0 and class 1 over all observed values; ``keep`` is ``ks >= min_ks``.
    A feature missing one class gets NULL ``ks`` and ``keep``.
    """
    cols = list(cols)
    cells = _long_values(df, cols, label)
    counts = cells.groupBy("fi", "v").agg(F.count_if(F.col("cls") == 0).alias("c0"),
                                          F.count_if(F.col("cls") == 1).alias("c1"))
    ranked = running_totals(counts, ["fi"], "v", ["c0", "c1"])
    sizes = counts.groupBy("fi").agg(F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    sizes = settled(sizes)
    gaps = ranked.join(sizes, on="fi").select(
        "fi", F.abs(F.try_divide(F.col("cum_c0").cast("double"), F.col("n0"))
                    - F.try_divide(F.col("cum_c1").cast("double"), F.col("n1"))).alias("gap"),
        "n0", "n1")
    per_feature = gaps.groupBy("fi").agg(
        F.when((F.min("n0") > 0) & (F.min("n1") > 0), F.max("gap")).alias("ks"))
    return _ks_output(cols, per_feature, min_ks)


def class_separation_approx(df: DataFrame, cols: Sequence[str], label: str,
                            min_ks: float = 0.15, steps: int = 1000,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate :func:`class_separation` from quantile sketches alone.

    One aggregation builds a mergeable sketch per feature and class and reads
    its quantiles ``q_j`` at ranks ``j / steps``. Each sketched value has a rank
    within ``n / accuracy`` of the requested one, so for any ``x`` with
    ``q_j <= x < q_(j+1)`` the class's distribution function lies in
    ``[j / steps - 1 / accuracy, (j + 1) / steps + 1 / accuracy]``; taking the
    midpoint puts it within ``1 / (2 * steps) + 1 / accuracy`` (0.0006 with the
    defaults). The two step functions change only at sketched values, so the
    largest gap is found among those: a window over at most
    ``2 * (steps + 1)`` points per feature. The data is scanned once and only
    sketches are shuffled.
    """
    cols = list(cols)
    probs = [i / steps for i in range(steps + 1)]
    rows = df.where(F.col(label).isin(0, 1))
    cells = rows.select(F.col(label).cast("int").alias("cls"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("fi"),
                 F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("v"))
        for i, c in enumerate(cols)])).alias("cell")).select("cls", "cell.fi", "cell.v")
    sketches = (cells.where(F.col("v").isNotNull()).groupBy("fi", "cls")
                .agg(F.percentile_approx("v", probs, accuracy).alias("q")))
    points = sketches.select("fi", "cls", F.posexplode("q").alias("j", "x"))
    upto = Window.partitionBy("fi").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)

    def cdf(cls: int) -> F.Column:
        j = F.max(F.when(F.col("cls") == cls, F.col("j"))).over(upto)
        return (F.when(j.isNull(), F.lit(0.0)).when(j >= steps, F.lit(1.0))
                .otherwise((j + F.lit(0.5)) / F.lit(float(steps))))

    # Both the gaps and the number of classes present come from the one
    # sketch aggregation, so the table is scanned once.
    classes = F.size(F.collect_set("cls").over(Window.partitionBy("fi")))
    gaps = points.select("fi", F.abs(cdf(0) - cdf(1)).alias("gap"), classes.alias("classes"))
    per_feature = (gaps.groupBy("fi").agg(F.max("gap").alias("gap"), F.max("classes").alias("classes"))
                   .select("fi", F.when(F.col("classes") == 2, F.col("gap")).alias("ks")))
    return _ks_output(cols, per_feature, min_ks)
