"""Which saved model is in production.

Marks are only ever added, and the latest counts. A failed run therefore leaves
the former model in place, and the table tells which one was used when.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rarewatch.operators.scoring import load_model
from rarewatch.session import fresh_location

MARKS_TABLE = "production_models"


def mark_production(spark: SparkSession, use: str, model_path: str, table: str = MARKS_TABLE) -> None:
    """From now on, the model saved at ``model_path`` serves ``use``."""
    mark = spark.range(1).select(F.lit(use).alias("use"), F.lit(model_path).alias("model_path"),
                                 F.current_timestamp().alias("marked_at"))
    if spark.catalog.tableExists(table):
        mark.write.insertInto(table)
    else:
        mark.write.option("path", fresh_location(spark, table)).saveAsTable(table)


def production_path(spark: SparkSession, use: str, table: str = MARKS_TABLE) -> str:
    """Where the model that serves ``use`` is saved."""
    path = (spark.read.table(table).where(F.col("use") == use).agg(F.max_by("model_path", "marked_at")).first()[0]
            if spark.catalog.tableExists(table) else None)
    if path is None:
        raise LookupError(f"no model is marked for {use!r}")
    return path


def production_model(spark: SparkSession, use: str, table: str = MARKS_TABLE) -> PipelineModel:
    """The model that serves ``use``."""
    return load_model(production_path(spark, use, table))
