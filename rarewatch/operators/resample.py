"""Synthetic minority oversampling (SMOTE, Chawla et al. 2002).

Nearest neighbours are found exactly without comparing all pairs of minority
rows. Every row is projected onto one unit direction ``t = x . w``; because the
projection never lengthens a distance, any row within distance ``d`` of ``x``
has ``|t_x - t_y| <= d``. So:

1. rows are ranked along ``t`` and cut into buckets of equal size; each row
   compares itself with its own and the two adjacent buckets, which gives an
   upper bound ``d_k`` on its k-th neighbour distance at a bounded cost;
2. each row then compares itself with exactly the rows whose ``t`` lies within
   ``d_k`` (a band join on bucket ranges) and keeps the k nearest, ties broken
   by the smaller key.

Synthetic rows are ``x + u * (nb - x)``; the neighbour and ``u`` come from a
hash of the source key and copy number, so the output does not depend on
partitioning. Each minority row sources the same number of copies, give or
take one, with the rank of its key (a distributed prefix count) deciding who
takes the remainder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.operators.order_stats import running_totals
from rarewatch.session import reliable_checkpoint

_TWO_53 = float(2 ** 53)


def _unit_hash(*cols) -> F.Column:
    """A number in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def _band_neighbours(probes: DataFrame, targets: DataFrame, key: str, k: int,
                     rows_per_bucket: int) -> DataFrame:
    """Exact k nearest ``targets`` of each ``probes`` row, by band joins on a projection."""
    dims = targets.select(F.size("v")).first()
    if dims is None:
        return None
    d = dims[0]
    stats = targets.agg(*[F.stddev_pop(F.element_at("v", i + 1)).alias(f"s{i}") for i in range(d)],
                        F.count(F.lit(1)).alias("n")).first()
    spread = [float(stats[f"s{i}"] or 0.0) for i in range(d)]
    norm = math.sqrt(sum(s * s for s in spread)) or 1.0
    w = [s / norm for s in spread] if any(spread) else [1.0 / math.sqrt(d)] * d
    proj = F.aggregate(F.zip_with(F.col("v"), F.array(*[F.lit(x) for x in w]), lambda a, b: a * b),
                       F.lit(0.0), lambda acc, z: acc + z)
    tg = targets.withColumn("t", proj)
    pr = probes.withColumn("t", proj)
    bounds = tg.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / max(1.0, stats["n"] / rows_per_bucket) or 1.0
    last_bucket = int(math.floor((hi - lo) / width))

    def bucket_of(t):
        return F.least(F.lit(last_bucket), F.greatest(
            F.lit(0), F.floor((t - F.lit(lo)) / F.lit(width)).cast("long")))

    def dist(a, b):
        return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                                  F.lit(0.0), lambda acc, z: acc + z))

    other = tg.select(F.col(key).alias("nb_key"), F.col("v").alias("nb_v"),
                      F.col("t").alias("nb_t"), bucket_of(F.col("t")).alias("nb_bucket"))
    order = Window.partitionBy(key).orderBy("dist", "nb_key")
    # Pass 1: targets ranked along the projection (a distributed prefix count)
    # fall into buckets of exactly ``rows_per_bucket``; each probe compares
    # itself with its own and the two adjacent rank buckets, which bounds its
    # k-th distance from above at a cost of at most 3 * rows_per_bucket
    # distances, however dense the data is. Every probe is also a target.
    size = max(rows_per_bucket, k + 1)
    ranked = running_totals(tg.select("t", key, F.lit(1).alias("c")), [], "t", ["c"])
    rank_bucket = ranked.select(key, F.floor((F.col("cum_c") - 1) / F.lit(size)).cast("long").alias("rb"))
    ranked_targets = tg.join(rank_bucket, on=key)
    near = (pr.join(rank_bucket, on=key)
            .select(key, "v", F.explode(F.sequence(F.col("rb") - 1, F.col("rb") + 1)).alias("rb")))
    cand = (near.join(ranked_targets.select(F.col(key).alias("nb_key"), F.col("v").alias("nb_v"), "rb"),
                      on="rb")
            .where(F.col(key) != F.col("nb_key"))
            .select(key, dist(F.col("v"), F.col("nb_v")).alias("dist"), "nb_key"))
    kth = (cand.withColumn("r", F.row_number().over(order)).where(F.col("r") == k)
           .select(key, F.col("dist").alias("dk")))
    banded = (pr.join(kth, on=key, how="left")
              .withColumn("dk", F.coalesce(F.col("dk"), F.lit(float("inf")))))
    # Pass 2: every target whose projection lies within the bound, and only those.
    finite = F.col("dk") < F.lit(float("inf"))
    reach_lo = F.when(finite, bucket_of(F.col("t") - F.col("dk"))).otherwise(F.lit(0))
    reach_hi = F.when(finite, bucket_of(F.col("t") + F.col("dk"))).otherwise(F.lit(last_bucket))
    probe = banded.select(key, "v", "t", "dk",
                          F.explode(F.sequence(reach_lo.cast("long"), reach_hi.cast("long"))).alias("nb_bucket"))
    pairs = (probe.join(other, on="nb_bucket")
             .where((F.col(key) != F.col("nb_key")) & (F.abs(F.col("t") - F.col("nb_t")) <= F.col("dk")))
             .select(key, "nb_key", dist(F.col("v"), F.col("nb_v")).alias("dist")))
    ranked = pairs.withColumn("nb_rank", F.row_number().over(order))
    return ranked.where(F.col("nb_rank") <= k).select(key, "nb_key", "dist", F.col("nb_rank").cast("int"))


def nearest_neighbours(points: DataFrame, key: str, k: int, rows_per_bucket: int = 32) -> DataFrame:
    """Exact k nearest neighbours among ``points(key, v array<double>)``.

    Returns ``(key, nb_key, dist, nb_rank)`` with ``nb_rank`` 1..k (fewer when
    there are fewer other points). Distances are Euclidean; ties go to the
    smaller neighbour key.

    Rows with equal vectors form a group. A member of a group of more than
    ``k`` rows has its ``k`` neighbours inside the group at distance 0: the
    smallest other keys, read from the group's key ranks (a distributed prefix
    count, so a huge group is never sorted in one task). Every other row is
    searched by band joins, against targets reduced to the ``k`` smallest keys
    of each group -- the only members that can ever win a tie -- so repeated
    vectors never multiply the pairs compared.
    """
    if points.limit(1).count() == 0:
        return None
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors always hash alike.
    points = points.withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
    sized = points.withColumn("gid", F.xxhash64(F.col("v")))
    ranks = running_totals(sized.select("gid", key, F.lit(1).alias("c")), ["gid"], key, ["c"])
    ranks = ranks.select("gid", key, F.col("cum_c").alias("grank"))
    sizes = ranks.groupBy("gid").agg(F.max("grank").alias("gsize"))
    ranked = sized.join(ranks, on=["gid", key]).join(sizes, on="gid")
    # Members of large groups: the k + 1 smallest keys of their group, minus themselves.
    heads = ranked.where(F.col("grank") <= k + 1).select(
        "gid", F.col(key).alias("nb_key"), F.col("grank").alias("head_rank"))
    big = ranked.where(F.col("gsize") > k).select("gid", key, "grank")
    own = (big.join(heads, on="gid").where(F.col(key) != F.col("nb_key"))
           .select(key, "nb_key", F.lit(0.0).alias("dist"), "head_rank"))
    own = own.withColumn("nb_rank", F.row_number().over(
        Window.partitionBy(key).orderBy("head_rank"))).where(F.col("nb_rank") <= k)
    own = own.select(key, "nb_key", "dist", F.col("nb_rank").cast("int"))
    # Everyone else: band search over the groups' k smallest keys.
    probes = ranked.where(F.col("gsize") <= k).select(key, "v")
    targets = ranked.where(F.col("grank") <= k).select(key, "v")
    found = _band_neighbours(probes, targets, key, k, rows_per_bucket)
    return own if found is None else own.unionByName(found)


def oversample_minority(df: DataFrame, cols: Sequence[str], label: str, key: str, k: int = 5,
                        minority=1, majority=0) -> DataFrame:
    """All rows plus ``majority rows - minority rows`` synthetic minority rows.

    Returns ``(key, source_<key>, neighbour_<key>, is_synthetic, label, cols...)``;
    original rows have ``is_synthetic`` false, their own key as source and no
    neighbour; synthetic rows have a NULL key.
    """
    cols = list(cols)
    src, nbc = f"source_{key}", f"neighbour_{key}"
    originals = df.select(F.col(key), F.col(key).alias(src), F.lit(None).cast("long").alias(nbc),
                          F.lit(False).alias("is_synthetic"), F.col(label).cast("int").alias(label),
                          *[F.col(c).cast("double").alias(c) for c in cols])
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n_min, n_maj = counts.get(minority, 0), counts.get(majority, 0)
    need = n_maj - n_min
    if need <= 0 or n_min < 2:
        return originals
    minority_rows = df.where(F.col(label) == minority).select(
        key, F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))
    minority_rows = reliable_checkpoint(minority_rows)
    nbs = nearest_neighbours(minority_rows, key, k)
    if nbs is None:
        return originals
    n_nb = nbs.groupBy(key).agg(F.max("nb_rank").alias("n_nb"))
    base, extra = divmod(need, n_min)
    ranks = running_totals(minority_rows.select(key, F.lit(1).alias("c")), [], key, ["c"])
    copies = ranks.select(key, (F.lit(base) + F.when(F.col("cum_c") <= extra, 1).otherwise(0)).alias("copies"))
    plan = (copies.where(F.col("copies") > 0).join(n_nb, on=key)
            .select(key, "n_nb", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy_no")))
    plan = plan.select(
        key, "copy_no",
        (F.pmod(F.xxhash64(F.col(key), F.col("copy_no"), F.lit("neighbour")), F.col("n_nb")) + 1)
        .cast("int").alias("nb_rank"),
        _unit_hash(F.col(key), F.col("copy_no"), F.lit("gap")).alias("u"))
    chosen = plan.join(nbs.select(key, "nb_rank", "nb_key"), on=[key, "nb_rank"])
    x = minority_rows.select(key, F.col("v").alias("x"))
    y = minority_rows.select(F.col(key).alias("nb_key"), F.col("v").alias("y"))
    synth = chosen.join(x, on=key).join(y, on="nb_key").select(
        F.lit(None).cast("long").alias(key), F.col(key).alias(src), F.col("nb_key").alias(nbc),
        F.lit(True).alias("is_synthetic"), F.lit(minority).cast("int").alias(label),
        F.zip_with("x", "y", lambda a, b: a + F.col("u") * (b - a)).alias("z"))
    synth = synth.select(key, src, nbc, "is_synthetic", label,
                         *[F.element_at("z", i + 1).alias(c) for i, c in enumerate(cols)])
    return originals.unionByName(synth)
