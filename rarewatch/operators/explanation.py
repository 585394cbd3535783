"""Which features raised a row's score, for models that are linear before the last step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import usable
from rarewatch.operators.order_stats import exact_quantiles


def typical_values(df: DataFrame, numeric: Sequence[str], categories: Sequence[str]) -> dict[str, float | str | None]:
    """The median of each number and the most frequent text (ties: the smaller); None without any value."""
    numbers = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric])).alias("v"))
    texts = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in categories])).alias("v"))
    medians = exact_quantiles(numbers.select("v.*").where(usable("value")), ["feature"], "value", [0.5])
    common = (texts.select("v.*").where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("n"))
              .groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("order"), "value"))["value"].alias("value")))
    # One row a feature.
    found = dict(medians.select("feature", "q_0").collect()) | dict(common.collect())
    return {c: found.get(c) for c in [*numeric, *categories]}


def _probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def explained(df: DataFrame, model: PipelineModel, typical: dict, reasons: int = 3) -> DataFrame:
    """Score rows with a fitted logistic pipeline and name the features that raised each score most.

    A feature's effect is the score minus what it would be with only that
    feature at its ``typical`` value. The pipeline must assemble columns named
    ``<feature>__<part>`` into the classifier's vector. A changed feature then
    shifts the model's linear term by a known amount, so every row is scored
    once and never copied. Adds ``probability`` and, largest first, ``reason_i``
    and ``effect_i``, NULL where fewer effects are positive.
    """
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    inputs, assembled, weights = assembler.getInputCols(), assembler.getOutputCol(), model.stages[-1].coefficients
    schema = ", ".join(f"`{c}` {'string' if dict(df.dtypes)[c] == 'string' else 'double'}" for c in typical)
    usual = model.transform(df.sparkSession.createDataFrame([tuple(typical.values())], schema)).first()

    spans, start = {c: [] for c in typical}, 0
    for name in inputs:
        width = len(usual[name]) if isinstance(usual[name], Vector) else 1
        spans[name.rsplit("__", 1)[0]].append((start, width))
        start += width

    moved = F.zip_with(F.zip_with(vector_to_array(assembled), F.lit(usual[assembled].toArray().tolist()),
                                  lambda x, y: x - y), F.lit(weights.toArray().tolist()), lambda x, w: x * w)
    scored = model.transform(df).select(*df.columns, vector_to_array("probability")[1].alias("probability"),
                                        vector_to_array("rawPrediction")[1].alias("_margin"), moved.alias("_moved"))

    def effect(feature: str) -> Column:
        shift = F.lit(0.0)
        for start, width in spans[feature]:
            shift += F.aggregate(F.slice("_moved", start + 1, width), F.lit(0.0), lambda a, b: a + b)
        return _probability(F.col("_margin")) - _probability(F.col("_margin") - shift)

    effects = F.array(*[F.struct(effect(c).alias("effect"), F.lit(c).alias("feature")) for c in typical])
    ranked = scored.withColumn("_why", F.sort_array(F.filter(effects, lambda e: e["effect"] > 0), asc=False))
    return ranked.select(*df.columns, "probability", *[
        F.get("_why", F.lit(i))[part].alias(f"{name}_{i + 1}")
        for i in range(reasons) for name, part in (("reason", "feature"), ("effect", "effect"))])
