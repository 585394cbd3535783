"""Histograms and kernel density estimates per class.

The per-group ranges, bandwidths and grids are tiny (one row per feature and
class, or 200 grid points each) and are written once before they are joined, so
Spark knows their size and need not shuffle the large side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import usable
from rarewatch.operators.small import settled

SQRT_2PI = math.sqrt(2.0 * math.pi)
#: With these, a series is within 1e-12 of the kernel's peak at any distance.
CELLS_PER_BANDWIDTH, SERIES_TERMS = 2, 16
#: Bandwidths beyond which a kernel, below 1e-31 of its peak, counts as zero.
KERNEL_REACH = 12.0


def _class_values(df: DataFrame, value_col: str, label: str) -> DataFrame:
    return (df.where(F.col(label).isNotNull() & usable(value_col))
            .select(F.col(label).alias(label), F.col(value_col).cast("double").alias("v")))


def class_histogram(df: DataFrame, value_col: str, label: str, bins: int = 50) -> DataFrame:
    """Equal-width bin counts per class: ``(label, bin, bin_lo, bin_hi, n)``.

    Each class gets its own edges, from its own minimum to its own maximum; the
    maximum falls in the last bin. A class holding a single value uses the range
    ``value - 0.5`` to ``value + 0.5``. Empty bins appear with ``n = 0``.
    """
    values = _class_values(df, value_col, label)
    ranges = values.groupBy(label).agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                       F.count(F.lit(1)).alias("class_n"))
    flat = F.col("lo") == F.col("hi")
    ranges = ranges.select(
        label, "class_n",
        F.when(flat, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(flat, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    ranges = settled(ranges)
    b = F.lit(bins)
    binned = values.join(ranges, on=label).select(
        label, F.least(F.floor((F.col("v") - F.col("lo")) * b / (F.col("hi") - F.col("lo"))),
                       F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(label, "lo", "hi", "class_n",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / b
    return (grid.join(counts, on=[label, "bin"], how="left")
            .select(label, F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.col("class_n"), width.alias("width")))


def class_density_histogram(df: DataFrame, value_col: str, label: str,
                            bins: int = 50) -> DataFrame:
    """:func:`class_histogram` scaled to area one within each class (adds ``density``)."""
    h = class_histogram(df, value_col, label, bins)
    return h.select(label, "bin", "bin_lo", "bin_hi", "n",
                    F.try_divide(F.col("n").cast("double"),
                                 F.col("class_n") * F.col("width")).alias("density"))


def _long_cells(df: DataFrame, features: dict, label: str) -> DataFrame:
    """(feature, label, v) over usable values of rows with a label."""
    rows = df.where(F.col(label).isNotNull())
    cells = rows.select(F.col(label).alias(label), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("double").alias("v"))
        for name, expr in features.items()])).alias("cell"))
    cells = cells.select("cell.feature", label, "cell.v")
    return cells.where(usable("v"))


def _bandwidths(cells: DataFrame, label: str, bw_adjust: float, cut: float) -> DataFrame:
    stats = cells.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    h = F.lit(bw_adjust) * F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", h)
    return stats.select("feature", label, "n", "h",
                        (F.col("vmin") - F.lit(cut) * F.col("h")).alias("a"),
                        (F.col("vmax") + F.lit(cut) * F.col("h")).alias("b"))


def _grid(stats: DataFrame, label: str, points: int) -> DataFrame:
    step = (F.col("b") - F.col("a")) / F.lit(points - 1)
    g = stats.select("feature", label, "n", "h", "a", "b",
                     F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    return g.withColumn("x", F.col("a") + F.col("grid_index") * step)


def _cell_terms(cells: DataFrame, stats: DataFrame, label: str) -> DataFrame:
    """Series terms of all values of a cell together: ``(feature, label, cell, m_0, m_1, ...)``.

    With a value ``u`` bandwidths from its cell's centre and a point ``y`` from
    it, the kernel is ``exp(-y*y/2) * sum(y**k * exp(-u*u/2) * u**k / k!)``.
    The terms in ``u`` don't depend on the point, so they add up over a cell.
    """
    t = (F.col("v") - F.col("a")) / F.col("h") * F.lit(CELLS_PER_BANDWIDTH)
    placed = (cells.join(stats.select("feature", label, "a", "h"), on=["feature", label])
              .select("feature", label, t.alias("t"))
              .select("feature", label, F.floor("t").alias("cell"),
                      ((F.col("t") - F.floor("t") - 0.5) / F.lit(CELLS_PER_BANDWIDTH)).alias("u")))
    term, terms = F.exp(F.lit(-0.5) * F.col("u") * F.col("u")), []
    for k in range(SERIES_TERMS):
        terms.append(F.sum(term).alias(f"m_{k}"))
        term = term * F.col("u") / F.lit(float(k + 1))
    return placed.groupBy("feature", label, "cell").agg(*terms)


def feature_densities(df: DataFrame, features: dict, label: str, bw_adjust: float = 0.5,
                      cut: float = 3.0, points: int = 200) -> DataFrame:
    """Gaussian kernel density per feature and class on an even grid, exact to nine digits of its peak.

    ``features`` maps output names to column expressions. Bandwidth is
    ``bw_adjust * s * n ** (-1/5)`` (Scott's rule); the grid runs from
    ``min - cut * h`` to ``max + cut * h``. Groups with fewer than two values
    or no spread give no rows. Returns ``(feature, label, grid_index, x, density)``.

    This is a fast Gauss transform: values are summed into cells of half a
    bandwidth, a few series terms for each, while they are scanned. Only these
    sums are shuffled and meet the grid, so neither step grows with the rows.
    """
    cells = _long_cells(df, features, label)
    stats = settled(_bandwidths(cells, label, bw_adjust, cut))
    terms = settled(_cell_terms(cells, stats, label))
    grid = _grid(stats, label, points)
    centre = F.col("a") + (F.col("cell") + 0.5) * F.col("h") / F.lit(CELLS_PER_BANDWIDTH)
    series = F.col(f"m_{SERIES_TERMS - 1}")
    for k in reversed(range(SERIES_TERMS - 1)):
        series = series * F.col("y") + F.col(f"m_{k}")
    kernel = F.when(F.abs("y") <= KERNEL_REACH, F.exp(F.lit(-0.5) * F.col("y") * F.col("y")) * series).otherwise(0.0)
    return (terms.join(grid, on=["feature", label])
            .withColumn("y", (F.col("x") - centre) / F.col("h"))
            .groupBy("feature", label, "grid_index", "x", "n", "h").agg(F.sum(kernel).alias("k"))
            .select("feature", label, F.col("grid_index").cast("int").alias("grid_index"), "x",
                    (F.col("k") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density")))


def feature_densities_binned(df: DataFrame, features: dict, label: str,
                             bw_adjust: float = 0.5, cut: float = 3.0, points: int = 200,
                             nodes_per_bandwidth: int = 50, reach: float = 8.0) -> DataFrame:
    """Approximate :func:`feature_densities` whose cost after one scan is data-size free.

    Values are linearly binned (each value splits its weight between the two
    nearest nodes of a mesh ``h / nodes_per_bandwidth`` apart), so the kernel
    sums run over mesh nodes instead of rows. Each node only feeds grid points
    within ``reach * h``, where the kernel is above ``exp(-reach**2 / 2)``.
    The relative error of linear binning is of order
    ``(1 / nodes_per_bandwidth) ** 2``. Grid ``x`` values are exact.
    """
    cells = _long_cells(df, features, label)
    stats = settled(_bandwidths(cells, label, bw_adjust, cut))
    stats = stats.withColumns({
        "delta": F.col("h") / F.lit(float(nodes_per_bandwidth)),
        "origin": F.col("a") + F.lit(cut) * F.col("h")})
    t = (F.col("v") - F.col("origin")) / F.col("delta")
    placed = cells.join(stats.select("feature", label, "delta", "origin"), on=["feature", label])
    placed = placed.select("feature", label, t.alias("t")).select(
        "feature", label, F.floor("t").cast("long").alias("j"),
        (F.col("t") - F.floor("t")).alias("frac"))
    spread = placed.select("feature", label, F.explode(F.array(
        F.struct(F.col("j").alias("node"), (F.lit(1.0) - F.col("frac")).alias("w")),
        F.struct((F.col("j") + 1).alias("node"), F.col("frac").alias("w")))).alias("m"))
    nodes = (spread.select("feature", label, "m.node", "m.w")
             .groupBy("feature", label, "node").agg(F.sum("w").alias("w"))
             .where(F.col("w") > 0))
    step = (F.col("b") - F.col("a")) / F.lit(points - 1)
    reach_c = F.lit(reach) * F.col("h")
    centre = F.col("origin") + F.col("node") * F.col("delta")
    near = nodes.join(stats, on=["feature", label]).select(
        "feature", label, "w", "h", "a", centre.alias("c"),
        F.greatest(F.lit(0), F.ceil((centre - reach_c - F.col("a")) / step)).cast("int").alias("i0"),
        F.least(F.lit(points - 1), F.floor((centre + reach_c - F.col("a")) / step)).cast("int").alias("i1"),
        step.alias("step"))
    pairs = near.where(F.col("i0") <= F.col("i1")).select(
        "feature", label, "w", "h", "a", "c", "step",
        F.explode(F.sequence("i0", "i1")).alias("grid_index"))
    z = (F.col("a") + F.col("grid_index") * F.col("step") - F.col("c")) / F.col("h")
    sums = pairs.groupBy("feature", label, "grid_index").agg(
        F.sum(F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("k"))
    grid = _grid(stats.select("feature", label, "n", "h", "a", "b"), label, points)
    return (grid.join(sums, on=["feature", label, "grid_index"], how="left")
            .select("feature", label, F.col("grid_index").cast("int").alias("grid_index"), "x",
                    (F.coalesce(F.col("k"), F.lit(0.0))
                     / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density")))


def class_density_curve(df: DataFrame, value_col: str, label: str, bw_adjust: float = 1.0,
                        points: int = 200) -> DataFrame:
    """Kernel density of one column per class over the data's own range (no cut).

    Returns ``(label, grid_index, x, density)``.
    """
    d = feature_densities(df, {value_col: F.col(value_col)}, label, bw_adjust=bw_adjust,
                          cut=0.0, points=points)
    return d.select(label, "grid_index", "x", "density")
