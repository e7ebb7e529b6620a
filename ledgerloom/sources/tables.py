"""Reading the stored tables of one deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``.

    Parquet keeps filters and column selections of later steps at the scan,
    so callers select only what they need and Spark reads only that.
    """
    return spark.read.parquet(table_path(base_dir, name))
