"""Near-duplicate documents by circulant MinHash, banding and exact verification.

The signature follows C-MinHash (Li and Li, 2022): a first permutation
scatters the shingles over a ring of 2^32 places, and a second one, shifted
round the ring by one more step each time, gives all coordinates. Bands of
coordinates name buckets; documents that share a bucket are candidates, and
only pairs whose full shingle sets agree are linked.

Buckets are never expanded into all pairs. Documents with equal sets are one
node from the start. Every member of a bucket is first compared with one pivot,
its smallest id, which ties most copies together. Buckets that still hold
several components are then settled in blocks: only members outside a group's
main component are compared, each with a whole block of the group at once, and
one link for each component it meets is returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored
from rarewatch.llm.text import mix, shingles
from rarewatch.operators.components import connected_components

BAND_ROWS = 7
#: Chance that a pair exactly at the threshold shares no bucket.
MISS_CHANCE = 1e-5
#: Shingles on either side of a block that one task compares: tens of megabytes.
BLOCK_SHINGLES = 1 << 20
#: Size of the filter that precedes a join of texts with ids: at most 131,072 broadcast rows.
FILTER_BITS = 1 << 23
#: Signature bits that two documents at the threshold may differ in: five standard deviations.
SKETCH_BITS, SKETCH_DEVIATIONS = 128, 5.0

_STEP, _A, _B = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def band_count(similarity: float) -> int:
    """Bands needed so that pairs at ``similarity`` meet in a bucket almost surely."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - min(similarity, 0.999) ** BAND_ROWS))


def signature(shingle_set: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a non-empty set of shingle hashes."""
    places = (mix(shingle_set) >> np.uint64(32)).astype(np.uint32)
    shifts = (np.arange(size, dtype=np.uint32) * _STEP)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), 256):
        x = (places[at:at + 256] + shifts) * _A
        x ^= x >> np.uint32(15)
        x *= _B
        np.minimum(least, x.min(axis=1), out=least)
    return least ^ (least >> np.uint32(16))


def _sketches(bands: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bits_a", pa.int64()), ("bits_b", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])
    width = max(bands * BAND_ROWS, SKETCH_BITS)
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed = np.zeros((5, batch.num_rows), np.int64)
            keys, sizes = [], np.zeros(batch.num_rows + 1, np.int32)
            for i, text in enumerate(batch.column("text")):
                found = shingles(text.as_py())
                if not len(found):
                    continue
                sig = signature(found, width)
                key = salt
                for column in sig[:bands * BAND_ROWS].reshape(bands, BAND_ROWS).T:
                    key = mix(key + column)
                keys.append(key.view(np.int64))
                sizes[i + 1] = bands
                bits = np.packbits((sig[:SKETCH_BITS] & 1).astype(np.uint8)).view(np.int64)
                whole = np.array([found.sum(), mix(found + np.uint64(1)).sum()], np.uint64)
                fixed[:, i] = len(found), *whole.view(np.int64), *bits
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, fixed), lists], schema=schema)

    return run


def _verified(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (text_a, text_b) in enumerate(zip(batch.column("text_a"), batch.column("text_b"))):
                text_b = text_b.as_py()
                if text_b != last:
                    last, last_set = text_b, shingles(text_b)
                one = shingles(text_a.as_py())
                both = len(np.intersect1d(one, last_set, assume_unique=True))
                keep[i] = both and 100 * both >= percent * (len(one) + len(last_set) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], schema=schema).filter(pa.array(keep))

    return run


def _confirm(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    side = lambda c: nodes.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                  F.col("bits_a").alias(f"{c}_0"), F.col("bits_b").alias(f"{c}_1"))
    share = percent / 100
    expected = SKETCH_BITS * (1 - share) / 2
    allowed = expected + SKETCH_DEVIATIONS * math.sqrt(expected * (1 + share) / 2)
    differ = sum(F.bit_count(F.col(f"a_{i}").bitwiseXOR(F.col(f"b_{i}"))) for i in (0, 1))
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                   & (differ <= allowed)).select("a", "b").distinct())
    near = stored(near, "candidates")
    text = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    # The few pairs go to the texts. Each text then moves once for each pivot it is compared with, and
    # a pivot's text once, whatever the number of its pairs.
    pivots = text("b").join(near.select("b").distinct(), "b", "left_semi")
    joined = text("a").join(near, "a").join(pivots, "b").select("a", "b", "text_a", "text_b")
    return stored(joined.mapInArrow(_verified(percent), "a long, b long"), "links")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of the ``ids``.

    While the ids are few enough for a bitmap of fixed size, one bit per hash of
    an id drops nearly all other texts where they are read, and nothing is
    shuffled; the few that stay by chance meet no pair. More ids are joined.
    """
    if ids.count() > FILTER_BITS // 16:
        return docs.join(ids, "doc_id", "left_semi")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    bitmap = (ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
              .agg(F.bit_or(bit).alias("bits")))
    return (docs.withColumn("slot", slot).withColumn("word", F.expr("slot div 64"))
            .join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
            .select(*docs.columns))


def _block_links(percent: int):
    """Links of the probes of a block to its targets, one for each component that a probe meets."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(t) for t in rows["text"]]
        ids, roots = rows["doc_id"].to_numpy(), rows["root"].to_numpy()
        probes, targets = (np.flatnonzero(rows["is_probe"] == side) for side in (True, False))
        if not len(probes) or not len(targets):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = np.array([len(sets[t]) for t in targets])
        starts = np.cumsum(sizes) - sizes
        known, places = np.unique(np.concatenate([sets[t] for t in targets]), return_inverse=True)
        marked, found = np.zeros(len(known), np.int64), []
        for p in probes:
            at = np.minimum(np.searchsorted(known, sets[p]), len(known) - 1)
            at = at[known[at] == sets[p]]
            marked[at] = 1
            both = np.add.reduceat(marked[places], starts)
            marked[at] = 0
            near = targets[(100 * both >= percent * (len(sets[p]) + sizes - both)) & (roots[targets] != roots[p])]
            _, first = np.unique(roots[near], return_index=True)
            found += [(ids[p], ids[t]) for t in near[first]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _settle(open_rows: DataFrame, roots: DataFrame, nodes: DataFrame, texts: DataFrame,
            percent: int) -> DataFrame:
    """The links still missing between components that share a bucket.

    Buckets with the same pivot form one group. Where a group holds several
    components, the members outside its largest one are its probes.
    """
    sizes = nodes.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    members = stored(open_rows.select("pivot", "doc_id").distinct()
                     .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(sizes, "doc_id")
                     .select("pivot", "doc_id", "n", F.coalesce("component", "doc_id").alias("root")), "groups")
    parts = members.groupBy("pivot", "root").agg(F.sum("n").alias("n"))
    groups = parts.groupBy("pivot").agg(F.sum("n").alias("all"), F.max("n").alias("most"),
                                        F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
    groups = groups.where("roots > 1").select(
        "pivot", "main", F.ceil(F.col("all") / BLOCK_SHINGLES).alias("target_blocks"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK_SHINGLES).alias("probe_blocks"))
    members = members.join(groups, "pivot")
    block = lambda seed, count: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    probes = members.where("root != main").select(
        "pivot", "doc_id", "root", F.lit(True).alias("is_probe"), block(1, "probe_blocks").alias("probe_block"),
        every("target_blocks").alias("target_block"))
    targets = members.select(
        "pivot", "doc_id", "root", F.lit(False).alias("is_probe"), every("probe_blocks").alias("probe_block"),
        block(2, "target_blocks").alias("target_block"))
    # Comparing takes far longer than the few bytes suggest: a fixed count keeps the blocks from being merged into one task.
    keys = ["pivot", "probe_block", "target_block"]
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(probes.unionByName(targets).join(texts, "doc_id").repartition(tasks, *keys).groupBy(*keys)
                  .applyInPandas(_block_links(percent), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The class of near duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of distinct five-word shingles
    share at least ``percent`` % of their union. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, the document's own included) and ``kept`` (it is that one).

    NULL and wordless texts have no shingles and no links. Rows that repeat an
    id are one document with several texts and share a component. Rows without
    an id are linked with nothing and get a NULL component and ``kept`` true.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(
        _sketches(band_count(percent / 100)),
        "doc_id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, bands array<long>"),
        "sketches")
    filled = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))

    same = ["set_a", "set_b", "n_shingles"]
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    is_first = F.col("doc_id") == F.col("first_id")
    marked = stored(filled.join(first, same).withColumn("bands", F.when(is_first, F.col("bands"))), "nodes")
    links = marked.where(~is_first).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    nodes = marked.where(is_first)

    members = nodes.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("doc_id").alias("pivot"),
                                            F.max("doc_id").alias("last")).where("pivot < last")
    open_rows = stored(members.join(crowded.drop("last"), "bucket"), "buckets")
    texts = stored(_texts_of(docs, open_rows.select("doc_id").distinct()), "texts")
    pairs = (open_rows.where("doc_id != pivot")
             .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())
    links = links.unionByName(_confirm(pairs, nodes, texts, percent))
    roots = connected_components(links)
    links = links.unionByName(_settle(open_rows.where("size > 2"), roots, nodes, texts, percent))
    roots = connected_components(links)

    return (sketches.select("doc_id", "n_shingles")
            .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept")))
