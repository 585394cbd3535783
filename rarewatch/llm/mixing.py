"""Mixing sources to target weights with exact quotas.

Each source is cut into blocks by a hash of its documents. A splitting tree
deals every source's blocks out among the output shards: at each fork the
number of blocks that go left is drawn from the multivariate hypergeometric
distribution, as if all blocks had been shuffled together, so each shard gets
a random yet exact share of each source and no block goes to two shards. Which
blocks a shard gets follows from a random order of each source's blocks, and
rows are shuffled inside their shard.

A document is taken as often as shards draw its block: every block as many whole
times as the source's target asks for, and those at the front of the order once
more. In the last block drawn, only the documents up to the one that comes
nearest to the target count. That point is found by sums over ever smaller parts
of the block, so no source is ever sorted or gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored
from rarewatch.llm.text import WORD

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words that the mix takes, as a share of all words.
TOTAL_SHARE = 1.5
#: No source or document is taken more often than this.
MOST_REPEATS = 2
#: Blocks that each source is cut into; also the parts looked at in each step of the search.
BLOCKS = 1024
#: Words of the mix in one shard: tens of megabytes of text.
SHARD_WORDS = 1 << 23
_LEVELS = 6
OUTPUT = ("mix_size", "mix_source_size", "mix_target", "mix_repeats", "mix_shards")


def source_targets(sizes: list[int], weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> list[float]:
    """Words to take of each source.

    The total is shared by weight. A source stops at ``most`` times its size,
    and what it leaves is shared again among the rest until none is above.
    """
    weight = np.resize(np.array(weights, float), len(sizes))
    limit = most * np.array(sizes, float)
    target, left = np.zeros(len(sizes)), total_share * sum(sizes)
    open_ = limit > 0
    while open_.any():
        share = left * weight / weight[open_].sum()
        over = open_ & (share >= limit)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = limit[over]
        left -= limit[over].sum()
        open_ &= ~over
    return target.tolist()


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), drawn down a binary tree."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards)
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(blocks - drawn, shards - left, rng)])


def _part(level: int, place: str = "place"):
    """Which of the parts of its place's range a document falls in, at one level of the search."""
    return F.shiftrightunsigned(place, 64 - 10 * (level + 1)).bitwiseAND(F.lit(BLOCKS - 1))


def _cuts(rows: DataFrame, cut: DataFrame) -> DataFrame:
    """Where the last block that is drawn of each source is cut: the rows before ``cut_at`` hold the words wanted.

    ``cut`` names that block as ``prefix`` of its ``cut_source``, with the words
    ``wanted`` of it. ``cut_in`` says whether rows right at that place still belong.
    """
    for level in range(1, _LEVELS):
        range_start = F.shiftrightunsigned("place", 64 - 10 * level)
        parts = (rows.join(F.broadcast(cut.drop("words")), F.col("source").eqNullSafe(F.col("cut_source"))
                           & (range_start == F.col("prefix")))
                 .groupBy("cut_source", "prefix", "wanted", _part(level).alias("part"))
                 .agg(F.sum("size").alias("words")))
        of_source = Window.partitionBy("cut_source")
        before = F.sum("words").over(of_source.orderBy("part")) - F.col("words")
        cut = stored(parts.withColumn("before", before).where("before <= wanted")
                     .withColumn("last", F.max("part").over(of_source)).where("part = last")
                     .select("cut_source", (F.col("prefix") * BLOCKS + F.col("part")).alias("prefix"),
                             (F.col("wanted") - F.col("before")).alias("wanted"), "words"), "cut")
    return cut.select("cut_source", F.col("prefix").alias("cut_at"),
                      (2 * F.col("wanted") >= F.col("words")).alias("cut_in"))


def _draws(blocks: DataFrame, seed: int, shard_words: int) -> DataFrame:
    """Which shards draw each block of each source.

    A source's target becomes a number of draws: all its blocks as often as it
    fits in whole, then blocks in a random order until the words are reached.
    The tree splits these quotas over the shards, and every shard takes its
    quota from the order where the shard before it stopped.
    """
    spark = blocks.sparkSession
    totals = blocks.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    words = [r["words"] for r in totals]
    targets = source_targets(words)
    whole = [min(int(t // w), MOST_REPEATS) if w else 0 for t, w in zip(targets, words)]
    sources = spark.createDataFrame(
        [(r["source"], r["words"], t, k, r["n"], t - k * r["words"]) for r, t, k in zip(totals, targets, whole)],
        "of string, source_size long, target double, whole int, n long, wanted double")

    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    ranked = (blocks.withColumn("at", F.row_number().over(order) - 1)
              .withColumn("before", F.sum("words").over(order) - F.col("words"))
              .join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("once_more", (F.col("whole") < MOST_REPEATS) & (F.col("before") < F.col("wanted"))))
    ranked = stored(ranked.withColumn("rest", F.when(F.col("once_more") & (F.col("before") + F.col("words") > F.col("wanted")),
                                                     F.col("wanted") - F.col("before"))), "block-order")
    more = {r["source"]: r["more"] for r in
            ranked.groupBy("source").agg(F.count_if("once_more").alias("more")).collect()}
    quota = np.array([k * r["n"] + more[r["source"]] for r, k in zip(totals, whole)], np.int64)
    shards = 1 + int(sum(targets)) // shard_words
    drawn = split_quotas(quota, shards, np.random.default_rng(seed)) if totals else np.zeros((shards, 0), np.int64)
    ends = spark.createDataFrame([(r["source"], column.tolist()) for r, column in zip(totals, drawn.cumsum(axis=0).T)],
                                 "of string, ends array<long>")
    # The draws of a block, by their number in the source's order; draws beyond the last shard's quota do not exist.
    numbers = F.transform(F.sequence(F.lit(0), F.col("whole")), lambda copy: copy * F.col("n") + F.col("at"))
    numbers = F.slice(numbers, 1, F.col("whole") + F.col("once_more").cast("int"))
    shard_of = lambda number: F.size(F.filter("ends", lambda end: end <= number))
    return stored(ranked.join(ends, F.col("source").eqNullSafe(F.col("of")))
                  .select("source", "block", "source_size", "target", "rest",
                          F.filter(F.transform(numbers, shard_of), lambda s: s < shards).alias("shards")), "draws")


def mix_sources(docs: DataFrame, seed: int = 9, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Decide how often each document is taken and which shards it goes to.

    Returns every input row and column with ``mix_size`` (words of the text),
    ``mix_source_size``, ``mix_target`` (words to take of its source),
    ``mix_repeats`` (0 to 2) and ``mix_shards``, the shard of each repeat. Input
    columns of these names are replaced; all other names are free to use.

    Documents without a source form a source of their own, the last in order.
    NULL and wordless texts have size 0; they are taken like their neighbours
    in the order. Rows that repeat exactly are taken together or not at all.
    Very long texts are only counted here. Equal seeds give equal mixes. The
    driver holds one row for each source, and a number for each of its shards.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("source", size.alias("size"), place.alias("place")), "sizes")
    draws = _draws(rows.groupBy("source", _part(0).alias("block")).agg(F.sum("size").alias("words")), seed, shard_words)
    cuts = _cuts(rows, draws.where("rest is not null").select(
        F.col("source").alias("cut_source"), F.col("block").alias("prefix"), F.col("rest").alias("wanted")))

    kept = [c for c in docs.columns if c not in OUTPUT]
    row = docs.select(F.struct(*kept).alias("row"), place.alias("place"), size.alias("mix_size"))
    at = F.shiftrightunsigned("place", 64 - 10 * _LEVELS)
    left_out = F.col("rest").isNotNull() & ~((at < F.col("cut_at")) | ((at == F.col("cut_at")) & F.col("cut_in")))
    taken = F.slice("shards", 1, F.size("shards") - F.coalesce(left_out, F.lit(False)).cast("int"))
    return (row.join(draws, F.col("row.source").eqNullSafe(F.col("source")) & (_part(0) == F.col("block")))
            .join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("row.*", "mix_size", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
                    F.size(taken).alias("mix_repeats"), taken.alias("mix_shards")))
