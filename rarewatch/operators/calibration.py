"""The share of positives that stands behind a score."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.small import settled
from rarewatch.operators.training import in_parallel


def calibrate(scores: DataFrame, model: str, score: str, label: str) -> DataFrame:
    """Per ``model`` and distinct ``score``: rows, positives and the ``calibrated`` share of positives.

    ``calibrated`` is the isotonic fit: it never falls as the score rises and is
    otherwise as close to the labels as possible. Scores are first folded to one
    weighted row for each distinct value. The fitted steps of a model go through
    the driver; there are far fewer of them than scores, since every step must
    have a higher share of positives than the last. ``label`` is 0 or 1, and no
    column may be NULL or NaN.
    """
    counts = settled(scores.groupBy(model, F.col(score).cast("double").alias(score)).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("n_fraud")))
    # One row a model version: a handful.
    versions = [r[0] for r in counts.select(model).distinct().collect()]

    def fitted(version) -> DataFrame:
        rows = counts.where(F.col(model).eqNullSafe(F.lit(version))).withColumns(
            {"share": F.col("n_fraud") / F.col("n"), "weight": F.col("n").cast("double")})
        steps = IsotonicRegression(featuresCol=score, labelCol="share", weightCol="weight",
                                   predictionCol="calibrated").fit(rows)
        return steps.transform(rows).select(model, score, "n", "n_fraud", "calibrated")

    if not versions:
        return counts.withColumn("calibrated", F.lit(None).cast("double"))
    return reduce(DataFrame.unionByName, in_parallel(counts, fitted, versions))
