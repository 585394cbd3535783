"""Column expressions used across operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions compile into whole-stage generated code; none of them runs Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Decision threshold on the probability of fraud used by the daily scoring job.
DEFAULT_THRESHOLD = 0.90


def col_type(df: DataFrame, name: str):
    """Data type of a column, looked up without regard to case."""
    for field in df.schema.fields:
        if field.name.lower() == name.lower():
            return field.dataType
    raise KeyError(f"column {name!r} not found; have {df.columns}")


def is_float_type(data_type) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into NULL; other values pass through unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def usable(c: Column | str) -> Column:
    """True when a float value is present: neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for float columns only (``isnan`` is not valid on other types)."""
    c = F.col(name)
    if is_float_type(col_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def hour_bucket_expr(c: Column | str, seconds: int = 3600) -> Column:
    """Whole hours elapsed: ``floor(c / seconds)`` as an int, NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(float(seconds))).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL (never an error) when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """Percentage rounded half away from zero, NULL when ``den`` is 0."""
    return F.round(ratio(num, den) * F.lit(100.0), places)


def band_expr(score: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """'high' above the threshold, 'low' at or below it, NULL for NULL or NaN."""
    s = nan_to_null(score)
    return (F.when(s > F.lit(threshold), F.lit("high"))
            .when(s <= F.lit(threshold), F.lit("low")))


def flag_expr(score: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 at or above the threshold, 0 below, NULL for NULL or NaN."""
    s = nan_to_null(score)
    return (F.when(s >= F.lit(threshold), F.lit(1))
            .when(s < F.lit(threshold), F.lit(0))).cast("int")


def digits_only(c: Column | str) -> Column:
    """Keep only the digits of a text value, e.g. a formatted taxpayer number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"[^0-9]", "")
