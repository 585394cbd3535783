"""Table sources and sinks.

Writes go through Spark's file commit protocol, so a failed task or a lost
executor never leaves half-written files visible. Daily tables are partitioned
by their run date, and a rerun replaces only its own partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ingest_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header row.

    With ``schema`` the types are fixed up front and the files are read once;
    without it Spark infers them, which costs an extra pass over the data.
    A path that matches no file is an error.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.read.table(name)


def query_tables(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run parameterised SQL over catalog tables and views."""
    return spark.sql(sql, args=args or None)


def quote_name(name: str) -> str:
    """Quote each part of a possibly qualified table name."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet",
                    path: str | None = None) -> None:
    """Create a table or replace all its rows with ``df``.

    ``path`` makes a new table an external one at that location. A table that
    has ``df``'s columns already is overwritten where it lies, so that no old
    copy of its rows stays behind. Write errors raise.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.read.table(name).dtypes == df.dtypes:
        df.write.insertInto(name, overwrite=True)
        return
    writer = df.write.format(fmt).mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def recreate_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None,
                   fmt: str = "parquet", path: str | None = None) -> None:
    """Drop a table and rebuild it from ``df`` with ``df``'s schema."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def _date_literal(day: dt.date | str) -> str:
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return day.isoformat()


def replace_day(df: DataFrame, name: str, run_date: dt.date | str,
                date_col: str = "run_date") -> None:
    """Replace the rows of one day's partition and leave every other day alone.

    A static ``INSERT OVERWRITE ... PARTITION`` touches only that partition, so
    rerunning a day is idempotent. Columns are matched by position, so ``df`` is
    projected onto the table's column order first.
    """
    spark = df.sparkSession
    table_cols = [c for c in spark.read.table(name).columns if c != date_col]
    view = f"_replace_day_{abs(hash((name, str(run_date))))}"
    df.select(*table_cols).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE {quote_name(name)} "
            f"PARTITION ({date_col} = DATE'{_date_literal(run_date)}') "
            f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def publish_daily(df: DataFrame, name: str, run_date: dt.date | str, date_col: str = "run_date",
                  path: str | None = None, source: DataFrame | None = None) -> int:
    """Publish one day's rows into a table partitioned by ``date_col``.

    Empty input writes nothing and returns 0. When the table is missing it is
    created, partitioned by the run date; otherwise only the run date's
    partition is replaced. Returns the number of rows the day now holds.
    ``df`` must not carry ``date_col``; it is set from ``run_date``. Where ``df``
    has a row exactly when ``source`` has one, passing ``source`` answers
    whether the input is empty without computing ``df`` twice.
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    if (df if source is None else source).isEmpty():
        return 0
    day = _date_literal(run_date)
    if spark.catalog.tableExists(name):
        replace_day(df, name, day, date_col)
    else:
        recreate_table(df.withColumn(date_col, F.lit(day).cast("date")), name,
                       partition_by=[date_col], path=path)
    return (spark.read.table(name)
            .where(F.col(date_col) == F.lit(day).cast("date")).count())


def publish_latest_per_day(df: DataFrame, name: str, date_col: str = "run_date",
                           path: str | None = None) -> None:
    """Publish rows of many days at once, replacing only the days present.

    Equivalent to calling :func:`publish_daily` per day: Spark's dynamic
    partition overwrite rewrites exactly the partitions that ``df`` holds. The
    mode is set for the duration of this write and then restored.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        recreate_table(df, name, partition_by=[date_col], path=path)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        table_cols = spark.read.table(name).columns
        df.select(*table_cols).write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def preview(df: DataFrame, n: int = 5, order_by: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    With an order Spark plans a distributed top-k (``TakeOrderedAndProject``):
    each task keeps its own ``n`` best rows, so only ``n`` rows per task move.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
