"""Intermediate statistics that are joined back onto the table they come from.

Per-group statistics (one row per class, per feature, per day, ...) are written
once to the shared folder and read back. They are then not computed again for
every use, and Spark knows their true size, so it broadcasts them or joins by
shuffle as that size suggests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rarewatch.session import fresh_location


def settled(df: DataFrame) -> DataFrame:
    """``df`` as written to and read back from the shared folder."""
    path = fresh_location(df.sparkSession, "statistics")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
