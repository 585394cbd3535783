"""Document fingerprints by consistent weighted sampling.

Every word of a text is a term, weighted by how often it occurs. For each of
SAMPLES samples a term draws two gamma variates and an offset from the hash of
the word and the sample's number (Ioffe, 2010), and the term with the smallest
resulting value is the sample, together with the quantised weight at which it
was drawn. Two texts agree in a sample with a chance equal to the generalised
Jaccard similarity of their weights: the sum of the smaller weights over the
sum of the larger ones.

Everything is DataFrame functions: the draws run as compiled expressions and no
Python runs on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SAMPLES = 32
#: Gamma variates come from a table of this many bits.
GAMMA_BITS = 10
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
#: Documents in one run of the id order, in which each finds the next.
RUN_ROWS = 500
#: The runs' first ids travel with the plan, so there are never more than this.
MOST_RUNS = 1 << 16


def gamma_quantiles(count: int = 1 << GAMMA_BITS) -> np.ndarray:
    """Equally likely values of a gamma variate of shape 2: where 1 - (1 + x) exp(-x) takes even steps."""
    share = (np.arange(count) + 0.5) / count
    low, high = np.zeros(count), np.full(count, 50.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


def _constants(values: list) -> Column:
    """An array of numbers as one constant, however many there are."""
    return F.split(F.lit(",".join(map(repr, values))), ",")


def _draw() -> Column:
    """What the row's ``term`` draws for the row's ``sample``, as a number whose order is that of the values.

    The upper half holds the value, the lower half what identifies the term
    and its quantised weight.
    """
    gamma = gamma_quantiles()
    r_table, c_table = (_constants(v.tolist()).cast("array<double>") for v in (gamma, np.log(gamma)))
    bits = F.xxhash64("term", "sample")
    pick = lambda table, at: F.get(table, F.shiftright(bits, at).bitwiseAND(F.lit((1 << GAMMA_BITS) - 1)).cast("int"))
    offset = bits.bitwiseAND(F.lit((1 << 24) - 1)) / float(1 << 24)
    r = pick(r_table, 24)
    step = F.floor(F.col("log_weight") / r + offset)
    value = pick(c_table, 24 + GAMMA_BITS) - r * (step - offset + 1)
    return (F.shiftleft(((value + 512) * float(1 << 21)).cast("long"), 32)
            + F.xxhash64("term", step).bitwiseAND(F.lit(0xFFFFFFFF)))


def fingerprints(texts: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``fingerprint``, an array of SAMPLES numbers, for every key of ``texts``.

    ``texts`` has the key's columns and ``text``; keys are unique and not NULL.
    Texts without words, NULL among them, get an array of zeros. Each term
    becomes one row per sample, so the draw is one small compiled expression,
    and the smallest draws are found before anything is shuffled.
    """
    words = texts.select(*key, F.explode(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS)).alias("word"))
    terms = (words.select(*key, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
             .groupBy(*key, "term").agg(F.log(F.count("*").cast("double")).alias("log_weight")))
    drawn = (terms.withColumn("sample", F.explode(F.array(*map(F.lit, range(SAMPLES)))))
             .groupBy(*key, "sample").agg(F.min(F.when(F.col("term").isNotNull(), _draw())).alias("least")))
    samples = F.sort_array(F.collect_list(F.struct(
        "sample", F.coalesce(F.col("least").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0)).alias("drawn"))))
    return drawn.groupBy(*key).agg(samples["drawn"].alias("fingerprint"))


def likeness(one: Column, two: Column) -> Column:
    """Share of samples in which two fingerprints agree: the estimated similarity."""
    same = F.aggregate(F.zip_with(one, two, lambda a, b: (a == b).cast("int")), F.lit(0), lambda s, x: s + x)
    return same / float(SAMPLES)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of 8 hexadecimal digits for each sample."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def _runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``run``, their run of the id order, and ``guest``.

    A run starts at an id that exists. The rows of that id also go to the run
    before, as guests, so that its last document finds the next one there.
    """
    count = min(-(-docs.count() // RUN_ROWS), MOST_RUNS) or 1
    shares = [i / count for i in range(count)]
    bounds = sorted({*(docs.agg(F.percentile_approx("doc_id", shares, 10 * count)).first()[0] or [0])})
    coarse = bounds[::64]
    below = lambda ids, x: F.size(F.filter(ids, lambda b: b <= x))
    bounds_column, coarse_column = (_constants(x).cast("array<long>") for x in (bounds, coarse))
    first = F.greatest(below(coarse_column, F.col("doc_id")) - 1, F.lit(0)) * 64
    run = F.greatest(first + below(F.slice(bounds_column, first + 1, 64), F.col("doc_id")) - 1, F.lit(0))
    starts = (F.get(bounds_column, F.col("run")) == F.col("doc_id"))
    places = F.when(starts, F.array(F.struct("run", F.lit(False).alias("guest")), F.struct(
        F.pmod(F.col("run") - 1, F.lit(len(bounds))).alias("run"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct("run", F.lit(False).alias("guest"))))
    return docs.withColumn("run", run).withColumn("place", F.explode(places)).select("doc_id", "text", "place.*")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of edited texts, and how alike they are.

    The edited text has its last half replaced by as many characters from the
    start of the next document in id order; the first follows the last. Returns
    per row ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    NULL texts count as empty. Rows that share an id follow one another in the
    order of their texts. Rows without an id are left out, as they have no
    place in the order.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    in_run = Window.partitionBy("run")
    order = in_run.orderBy("guest", "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    rows = (_runs(docs).withColumn("at", F.row_number().over(order)).withColumn("next", F.lead("text").over(order))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                           F.substring(F.coalesce("next", "text"), F.lit(1), half))))
    facts = rows.select("run", "at", "doc_id", "guest", F.length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    both = rows.select("run", "at", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), "text"), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text"))))
        .alias("one")).select("run", "at", "one.*")
    found = fingerprints(both, ["run", "at", "side"])
    side = lambda i: F.first(F.when(F.col("side") == i, F.col("fingerprint")), ignorenulls=True)
    found = found.groupBy("run", "at").agg(side(0).alias("own"), side(1).alias("edited"))
    return (facts.join(found, ["run", "at"])
            .withColumn("next", F.coalesce(F.lead("own").over(in_run.orderBy("at")), "own")).where("not guest")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("edited")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))
