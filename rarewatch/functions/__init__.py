"""Column expressions shared by the operators; all built-in Spark functions."""

from rarewatch.functions.columns import (
    band_expr,
    digits_only,
    flag_expr,
    hour_bucket_expr,
    is_missing,
    nan_to_null,
    pct,
    ratio,
    usable,
)

__all__ = ["band_expr", "digits_only", "flag_expr", "hour_bucket_expr", "is_missing",
           "nan_to_null", "pct", "ratio", "usable"]
