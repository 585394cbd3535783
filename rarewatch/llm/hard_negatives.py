"""Hard negatives for anchor vectors, found in packed R-trees.

A hard negative has another label than the anchor and scores almost as high as
one of its positives. Vectors are dealt into tiles of a bounded size by their
first two coordinates, and each tile becomes an R-tree packed by the
sort-tile-recursive rule (Leutenegger et al., 1997). A box of the tree gives an
interval for the inner product of its vectors with an anchor, coordinate by
coordinate. Boxes are opened in the order of their upper ends; those outside the
wanted scores, or strictly below the last place already taken, stay closed.

Anchors meet tiles in blocks, so that no task holds more than one block of
either. The results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored

#: Vectors in one tile and anchors in one block: a few megabytes each.
TILE_VECTORS, BLOCK_ANCHORS = 1 << 12, 1 << 10
#: Vectors in a leaf of a tree, and children of a box.
LEAF_VECTORS, CHILDREN = 128, 8
#: Components are multiplied by this and rounded down before they are compared.
SCALE = 256

_EVERYTHING = (-math.inf, math.inf)


def _packed_order(vectors: np.ndarray, leaves: int, axis: int = 0) -> np.ndarray:
    """Rows in an order whose stretches of LEAF_VECTORS lie close together.

    Rows are sorted by one coordinate and cut into slabs, each of which is
    sorted and cut by the next coordinate, until a slab is one leaf.
    """
    if leaves <= 1 or axis >= vectors.shape[1]:
        return np.arange(len(vectors))
    order = np.argsort(vectors[:, axis], kind="stable")
    slabs = max(2, math.ceil(leaves ** (1 / (vectors.shape[1] - axis))))
    size = math.ceil(leaves / slabs) * LEAF_VECTORS
    parts = [order[at:at + size] for at in range(0, len(order), size)]
    return np.concatenate([p[_packed_order(vectors[p], math.ceil(len(p) / LEAF_VECTORS), axis + 1)] for p in parts])


class BoxTree:
    """An R-tree over whole-numbered vectors; the last level holds one box for everything."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = _packed_order(vectors, math.ceil(len(ids) / LEAF_VECTORS))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF_VECTORS)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), CHILDREN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def best(self, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
             count: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the ``count`` best allowed rows, as pairs (-score, id) in order."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        least = [low for low, _ in windows]
        most = max((high for _, high in windows), default=_EVERYTHING[0])
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        top = len(self.levels) - 1
        queue: list[tuple[float, int, int]] = [(-math.inf, top, 0)] if windows else []
        while queue:
            bound, level, box = heappop(queue)
            if -bound < min(least):
                break
            if level:
                part = slice(box * CHILDREN, (box + 1) * CHILDREN)
                low, high = (side[part] for side in self.levels[level - 1])
                upper, lower = high @ up + low @ down, low @ up + high @ down
                for i in np.flatnonzero((upper >= min(least)) & (lower <= most)):
                    heappush(queue, (-upper[i], level - 1, part.start + int(i)))
                continue
            part = slice(box * LEAF_VECTORS, (box + 1) * LEAF_VECTORS)
            scores = self.vectors[part] @ query
            near = np.flatnonzero(allowed[part] & (scores >= min(least)) & (scores <= most))
            if not len(near):
                continue
            rows = list(zip((-scores[near]).astype(np.int64).tolist(), self.ids[part][near].tolist()))
            for w, (_, high) in enumerate(windows):
                new = [row for row in rows if least[w] <= -row[0] <= high]
                if new:
                    found[w] = sorted(found[w] + new)[:count]
                    if len(found[w]) == count:
                        least[w] = max(least[w], -found[w][-1][0])
        return found


def _whole_numbers(table: pa.Table, name: str) -> np.ndarray:
    """A column of equally long vectors as a matrix of scaled whole numbers, held as doubles."""
    flat = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(table.num_rows, -1)


def _tile_search(percent: int | None, count: int):
    """Each anchor's best rows of one tile.

    Without ``percent``, those of its own label; otherwise those of other
    labels, for each of its positives, that reach this share of its score.
    """
    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                        ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(tile: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if tile.num_rows and anchors.num_rows:
            tree = BoxTree(tile.column("vec_id").to_numpy(), tile.column("label").to_numpy(),
                           _whole_numbers(tile, "embedding"))
            columns = (anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives"))
            for anchor, label, positives, query in zip(*columns, _whole_numbers(anchors, "embedding")):
                if percent is None:
                    allowed, windows = (tree.labels == label) & (tree.ids != anchor), [_EVERYTHING]
                else:
                    # The least whole score that is percent % of the positive's or more, and that score itself.
                    allowed = tree.labels != label
                    windows = [(-(-percent * p["score"] // 100), p["score"]) for p in positives]
                for p, best in zip(positives, tree.best(query, allowed, windows, count)):
                    rows += [(anchor, p["vec_id"], p["score"], i, -minus) for minus, i in best]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema)],
                                    schema=schema)

    return run


def _slabs(points: DataFrame, by: list[str], axis: int, count: int, out: str) -> DataFrame:
    """Number ``count`` slabs of about equal size by one coordinate, within the groups of ``by``."""
    value = F.get("embedding", F.lit(axis))
    shares = [i / count for i in range(1, count)] or [0.0]
    cuts = stored(points.groupBy(*by).agg(F.percentile_approx(value, shares, F.lit(10_000)).alias("cuts")), "cuts")
    slab = F.coalesce(F.size(F.filter("cuts", lambda c: c < value)), F.lit(0))
    return points.join(cuts, by).withColumn(out, slab).drop("cuts")


def _tiled(points: DataFrame) -> DataFrame:
    """Vectors with the tile they belong to; equal vectors that overfill a cell are dealt over several tiles."""
    side = math.ceil(math.sqrt(points.count() / TILE_VECTORS)) or 1
    cells = _slabs(points, ["dims"], 0, side, "slab")
    cells = stored(_slabs(cells, ["dims", "slab"], 1, side, "cell"), "cells")
    cell = ["dims", "slab", "cell"]
    sizes = stored(cells.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_VECTORS).alias("parts")), "cell-sizes")
    return (cells.join(sizes, cell).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
            .select("dims", F.struct("slab", "cell", "part").alias("tile"), "vec_id", "label", "embedding"))


def _search(tiled: DataFrame, tiles: DataFrame, anchors: DataFrame, percent: int | None, count: int) -> DataFrame:
    """The ``count`` best rows for each of an anchor's ``positives``, over all tiles, with their rank."""
    blocks = 1 + anchors.count() // BLOCK_ANCHORS
    asked = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .join(tiles, "dims"))
    rows = tiled.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["dims", "tile", "block"]
    # A search takes far longer than the bytes of a tile suggest: a fixed count keeps tiles from being merged into one task.
    tasks = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (rows.repartition(tasks, *keys).groupBy(*keys).cogroup(asked.repartition(tasks, *keys).groupBy(*keys))
             .applyInArrow(_tile_search(percent, count), "anchor_id long, positive_id long, positive_score long, "
                                                            "vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "found")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Hard negatives for every anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. The score of a row is its inner product with the anchor, after
    every component became ``floor(SCALE * x)``; higher scores come first, then
    smaller ids. An anchor's positives are its ``positives`` best other rows of
    the same label. Their negatives are the ``negatives`` best rows of other
    labels that score at least ``percent`` % of the positive and no more than it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Anchors without a positive, and
    positives without such a negative, give no rows. Rows with a NULL id, label
    or vector, or with a component that is NULL or not finite, take no part;
    vectors of different lengths are not compared. Scores are exact up to 2^53.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
              .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                      F.size("embedding").alias("dims"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    points = stored(points, "points")
    anchors = points.where("is_anchor").drop("is_anchor")
    tiled = stored(_tiled(points.drop("is_anchor")), "tiles")
    tiles = stored(tiled.select("dims", "tile").distinct(), "tile-names")

    unknown = F.array(F.struct(F.lit(None).cast("long").alias("vec_id"), F.lit(None).cast("long").alias("score")))
    nearest = _search(tiled, tiles, anchors.withColumn("positives", unknown), None, positives)
    nearest = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id"), "score")).alias("positives"))
    found = _search(tiled, tiles, anchors.join(nearest, "vec_id"), percent, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
