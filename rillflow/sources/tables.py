"""Table loading: each table is one parquet folder or file named after the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, projecting ``columns`` so the scan reads only what is used.

    The jobs define text times and window bounds in UTC, so the session's time zone is
    set to UTC here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def register_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> None:
    """Expose tables as temporary views under their own names, for SQL jobs."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
