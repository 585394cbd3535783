"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least c lie within ``eps = sqrt(2 - 2c)`` of
each other. They are projected on their leading principal directions, which
never lengthens a distance, and sorted by the cells of a grid of width ``eps``
there: the epsilon grid order of Boehm et al. (2001). The order is cut into
sequences of bounded length. Two sequences are joined only where their boxes
come within ``eps``; inside, both are halved again and again, and halves that
are provably too far apart are skipped. What is left is compared in double
precision.

Equal vectors are joined once, as one point with a count. A sequence join
returns how many vectors each point is linked with and just enough links to
tie the found components together, so its output never exceeds its input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored
from rarewatch.operators.components import connected_components

LEADING = 6
#: Points in one sequence of the order.
SEQUENCE_POINTS = 2048
#: Sequences at most this long are compared without halving them again.
LEAF_POINTS = 128
#: Guards the skipping of blocks, never the comparison itself, against rounding.
_SLACK = 1e-6
#: Vectors that the principal directions are taken from; any directions give the same links.
AXES_ROWS = 20000


def principal_directions(sample: np.ndarray, count: int = LEADING) -> np.ndarray:
    """Orthonormal columns along which the sample spreads most."""
    centred = sample - sample.mean(axis=0)
    _, vectors = np.linalg.eigh(centred.T @ centred)
    return vectors[:, ::-1][:, :count]


def _axes(rows: pd.DataFrame) -> pd.DataFrame:
    """The principal directions of sampled vectors of one length, as one row."""
    sample = np.stack(rows["embedding"].to_numpy())
    sample = sample / np.abs(sample).max(axis=1, keepdims=True)
    directions = principal_directions(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    return pd.DataFrame({"dimensions": rows["dimensions"].iloc[:1], "axes": [directions.ravel()]})


def _far(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether the boxes round two sets of projected points are more than ``eps`` apart."""
    gap = np.maximum(np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)), 0)
    return float(gap @ gap) > (eps + _SLACK) ** 2


class _SequenceJoin:
    """Joins intervals of two sequences, or of one with itself, and gathers counts and links."""

    def __init__(self, left: pd.DataFrame, right: pd.DataFrame, same: bool, cosine: float) -> None:
        self.cosine, self.eps, self.same = cosine, float(np.sqrt(max(2 - 2 * cosine, 0))), same
        self.sides = [(np.stack(x["unit"].to_numpy()), np.stack(x["lead"].to_numpy()), x["copies"].to_numpy())
                      for x in (left, right)]
        self.found = [np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)]
        self.root = list(range(len(left) + (0 if same else len(right))))
        self.shift = 0 if same else len(left)
        self.links: list[tuple[int, int]] = []

    def _find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = self.root[self.root[x]]
            x = self.root[x]
        return x

    def join(self, a: slice, b: slice) -> None:
        (_, lead_a, _), (_, lead_b, _) = self.sides
        size_a, size_b = a.stop - a.start, b.stop - b.start
        if not size_a or not size_b or _far(lead_a[a], lead_b[b], self.eps):
            return
        if max(size_a, size_b) <= LEAF_POINTS:
            self._compare(a, b)
            return
        halves = lambda s: [slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
        if self.same and a == b:
            first, second = halves(a)
            for pair in ((first, first), (first, second), (second, second)):
                self.join(*pair)
            return
        for x in halves(a) if size_a > LEAF_POINTS else [a]:
            for y in halves(b) if size_b > LEAF_POINTS else [b]:
                self.join(x, y)

    def _compare(self, a: slice, b: slice) -> None:
        (unit_a, _, copies_a), (unit_b, _, copies_b) = self.sides
        near = unit_a[a] @ unit_b[b].T >= self.cosine
        itself = self.same and a == b
        if itself:
            np.fill_diagonal(near, False)
        self.found[0][a] += near @ copies_b[b]
        if not itself:
            self.found[1][b] += copies_a[a] @ near
        for i, j in np.argwhere(np.triu(near) if itself else near).tolist():
            x, y = self._find(a.start + i), self._find(self.shift + b.start + j)
            if x != y:
                self.root[max(x, y)] = min(x, y)
                self.links.append((a.start + i, b.start + j))


def _joined(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.stack(rows["cells"].to_numpy())
        rows = rows.iloc[np.lexsort((rows["point"], *cells.T[::-1]))]
        left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
        same = not len(right)
        if same:
            right = left
        join = _SequenceJoin(left, right, same, cosine)
        join.join(slice(0, len(left)), slice(0, len(right)))
        ids = [left["point"].to_numpy(), right["point"].to_numpy()]
        counts = [join.found[0] + join.found[1]] if same else join.found
        out = [pd.DataFrame({"point": i, "links": c, "other": None})[c > 0] for i, c in zip(ids, counts)]
        ties = np.array(join.links, np.int64).reshape(-1, 2)
        out.append(pd.DataFrame({"point": ids[0][ties[:, 0]], "links": 0, "other": ids[1][ties[:, 1]]}))
        return pd.concat(out, ignore_index=True).astype({"other": "Int64"})

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links and classes of vectors of the same label whose cosine is at least ``cosine`` (above 0).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable, the own included) and ``kept``.

    Rows without a label, and vectors that are NULL, empty, zero or hold NULL,
    NaN or infinite parts, are linked with nothing. Vectors of different
    lengths are never linked. Repeated rows count as separate vectors and are
    linked with each other. Rows without an id count as links of others but get
    a NULL class. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = ["label", "embedding"]
    rows = vectors.where(usable)
    points = stored(rows.groupBy(*key).agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                    .withColumn("dimensions", F.size("embedding"))
                    .withColumn("point", F.monotonically_increasing_id()), "points")

    sample = points.select("dimensions", "embedding").orderBy(F.xxhash64("embedding")).limit(AXES_ROWS)
    fitted = sample.groupBy("dimensions").applyInPandas(_axes, "dimensions int, axes array<double>").collect()
    axes = {r["dimensions"]: np.array(r["axes"]).reshape(r["dimensions"], -1) for r in fitted}
    eps = float(np.sqrt(max(2 - 2 * cosine, 1e-12)))
    shared = vectors.sparkSession.sparkContext.broadcast(axes)

    @F.pandas_udf("unit array<double>, lead array<double>, cells array<long>")
    def placed(embedding):
        out = []
        for x in embedding:
            x = x / np.abs(x).max()
            x = x / np.sqrt(x @ x)
            lead = x @ shared.value.get(len(x), np.eye(len(x), LEADING))
            out.append((x, lead, np.floor(lead / eps).astype(np.int64)))
        return pd.DataFrame(out, columns=["unit", "lead", "cells"])

    placed_points = stored(points.select("label", "dimensions", "copies", "point", placed("embedding").alias("at"))
                           .select("label", "dimensions", "copies", "point", "at.*"), "grid")
    sequences = _sequences(placed_points)
    pairs = _near_sequences(sequences, eps)
    group = ["label", "dimensions", "first", "second"]
    sides = pairs.select(*group, F.explode(F.when(
        F.col("first") == F.col("second"), F.array(F.struct(F.lit(0).alias("side"), F.col("first").alias("sequence"))))
        .otherwise(F.array(F.struct(F.lit(0).alias("side"), F.col("first").alias("sequence")),
                           F.struct(F.lit(1).alias("side"), F.col("second").alias("sequence"))))).alias("s"))
    found = stored(sides.select(*group, "s.*").join(sequences, ["label", "dimensions", "sequence"])
                   .select(*group, "side", "point", "copies", "unit", "lead", "cells")
                   .groupBy(*group)
                   .applyInPandas(_joined(cosine), "point long, links long, other long"), "near")

    ties = found.where("other is not null").select("point", "other")
    roots = connected_components(ties)
    counts = found.groupBy("point").agg(F.sum("links").alias("links"))
    points = (points.join(counts, "point", "left")
              .join(roots.withColumnRenamed("node", "point"), "point", "left")
              .withColumn("root", F.coalesce("component", "point")))
    first = points.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = points.join(first, "root").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (vectors.withColumn("usable", usable).join(classes.withColumn("usable", F.lit(True)), [*key, "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _sequences(points: DataFrame) -> DataFrame:
    """Number the points' sequences: runs of the grid order.

    Cells are dealt into sequences by range. A cell that holds more points than
    a sequence is spread over several by the hash of the point. A number can
    cover several labels and lengths, so only all three together name a sequence.
    """
    total = points.count()
    count = -(-total // SEQUENCE_POINTS) or 1
    order = ["label", "dimensions", "cells"]
    ranged = (points.repartitionByRange(count, *order, F.xxhash64("point"))
              .withColumn("sequence", F.spark_partition_id().cast("long")))
    return stored(ranged, "sequences")


def _near_sequences(sequences: DataFrame, eps: float) -> DataFrame:
    """Pairs of sequences of one label and length, each with itself included, whose boxes come within ``eps``.

    Sequences meet through the cells of the first direction that both touch or
    border on, so only neighbours are looked at.
    """
    lead = lambda i: F.get("lead", F.lit(i))
    boxes = sequences.groupBy("label", "dimensions", "sequence").agg(
        *(f(lead(i)).alias(f"{n}{i}") for i in range(LEADING) for n, f in (("low", F.min), ("high", F.max))))
    cell = lambda c: F.floor(F.col(c) / eps)
    boxes = stored(boxes, "boxes")
    left = boxes.withColumn("cell", F.explode(F.sequence(cell("low0"), cell("high0")))).alias("a")
    right = boxes.withColumn("cell", F.explode(F.sequence(cell("low0") - 1, cell("high0") + 1))).alias("b")
    gap = sum((F.greatest(F.col(f"a.low{i}") - F.col(f"b.high{i}"), F.col(f"b.low{i}") - F.col(f"a.high{i}"),
                          F.lit(0.0)) ** 2 for i in range(1, LEADING)),
              F.greatest(F.col("a.low0") - F.col("b.high0"), F.col("b.low0") - F.col("a.high0"), F.lit(0.0)) ** 2)
    near = (F.coalesce(gap, F.lit(0.0)) <= (eps + _SLACK) ** 2) & (F.col("a.sequence") <= F.col("b.sequence"))
    return (left.join(right, ["label", "dimensions", "cell"]).where(near)
            .select("label", "dimensions", F.col("a.sequence").alias("first"), F.col("b.sequence").alias("second"))
            .distinct())
