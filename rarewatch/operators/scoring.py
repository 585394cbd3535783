"""Scoring rows with a fitted model, keeping every input column on the row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import DEFAULT_THRESHOLD, flag_expr, usable
from rarewatch.operators.scores import stamp_run
from rarewatch.operators.training import require_columns


class FeatureList(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """First stage of a saved model: names the columns it was fitted on and fails when one is missing."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        return dataset


def score_table(df: DataFrame, model: PipelineModel, features: Sequence[str],
                out: str = "probability") -> DataFrame:
    """Add the probability of class 1 to every row; the input columns stay as they are.

    The model runs inside the executors' JVM (no rows go to the driver or to
    Python). A feature missing from the input is an error.
    """
    require_columns(df, features)
    scored = model.transform(df)
    return scored.select(*df.columns, vector_to_array(F.col("probability"))[1].alias(out))


def score_complete_rows(df: DataFrame, model: PipelineModel, features: Sequence[str] | None = None,
                        out: str = "probability") -> DataFrame:
    """Like :func:`score_table`, with a NULL probability where a numeric feature is NULL or NaN.

    The features are those that a saved model lists, unless they are given.
    Works on streams as on tables.
    """
    features = features or model_features(model)
    require_columns(df, features)
    complete = F.lit(True)
    for c in features:
        complete = complete & usable(F.col(c).cast("double"))
    scored = model.transform(df.withColumn("_complete", complete))
    return scored.select(*df.columns, F.when(F.col("_complete"), vector_to_array(F.col("probability"))[1]).alias(out))


def save_model(model: PipelineModel, path: str, features: Sequence[str]) -> str:
    """Save a fitted model with the list of the columns it reads; returns ``path``."""
    PipelineModel([FeatureList(inputCols=list(features)), *model.stages]).write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_features(model: PipelineModel) -> list[str]:
    """The columns that a saved model lists as its features."""
    first = model.stages[0]
    if not isinstance(first, FeatureList):
        raise ValueError("this model was saved without its feature list")
    return first.getInputCols()


def score_with_saved_model(df: DataFrame, model_path: str,
                           run_ts: dt.datetime, score_col: str = "probabilidade",
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The daily scoring step: dedupe, score with a saved model, flag and stamp.

    Whole-row duplicates are removed before scoring; the keys stay on every
    scored row; the decision is 1 at or above the threshold.
    """
    model = load_model(model_path)
    scored = score_table(df.distinct(), model, model_features(model), out=score_col)
    flagged = scored.withColumn("flag", flag_expr(score_col, threshold))
    return stamp_run(flagged, run_ts)
