"""High-water marks for appending to staging incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.sizing import bounded_broadcast


def staging_high_water(staging: DataFrame) -> DataFrame:
    """Greatest staged time per account: the account's high-water mark."""
    return staging.groupBy("account_id").agg(F.max("trn_unix").alias("high_water"))


def newer_than_staged(raw: DataFrame, marks: DataFrame) -> DataFrame:
    """Raw rows strictly later than their account's mark; all rows of unmarked accounts.

    Marks hold one row per account.  They are broadcast when within the bound,
    so raw is filtered where it is read and a hot account never gathers in one
    shuffle partition; beyond the bound the join shuffles and adaptive
    execution splits skewed partitions.
    """
    m = bounded_broadcast(marks.select(F.col("account_id").alias("_m_account"), "high_water"))
    joined = raw.join(m, raw["account_id"] == m["_m_account"], "left")
    keep = F.col("high_water").isNull() | (F.col("time") > F.col("high_water"))
    return joined.where(keep).select(*raw.columns)


def staged_until(spark: SparkSession, path: str) -> DataFrame:
    """(staged_until, rows) of the Parquet table at ``path``, read from its footers alone.

    Parquet keeps the greatest value of every column beside the data.  Spark's newer file
    reader answers such aggregates from there, so no row is read however large staging is.
    """
    settings = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = spark.read.parquet(path).agg(F.max("trn_unix").alias("staged_until"), F.count("*").alias("rows"))
        return spark.createDataFrame(found.collect(), "staged_until bigint, rows bigint")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
