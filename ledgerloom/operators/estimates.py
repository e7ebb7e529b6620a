"""Cheap estimates at scale: quantiles, distinct merchants and frequent merchants.

Each estimate is a mergeable sketch that Spark builds per partition and
merges after the shuffle, so memory per group stays bounded however large
the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.reports import merchant_rows

# Rank accuracy of the quantile sketch: ranks are within n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Size of a distinct-count sketch: exact below 2^13 keys, then with an error of about 1.1%.
DISTINCT_LOG_ENTRIES = 13
# Items the frequent-items sketch tracks; count errors stay below 3.5 / this share of N.
TOP_ITEMS_TRACKED = 16_384


def spend_quantiles(spend_rows: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of spending per category.

    ``spend_rows`` holds (category, value).  The quantiles are values that
    occur in the category, with ranks off by at most n / QUANTILE_ACCURACY.
    """
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = spend_rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("category", "n", *[F.col("_q")[i].cast("decimal(19,2)").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])])


def distinct_merchants(raw: DataFrame) -> DataFrame:
    """Distinct merchant keys per account, from one theta sketch each.

    The sketch keeps up to ``2 ** DISTINCT_LOG_ENTRIES`` hashed keys.  Accounts with fewer
    merchants are counted exactly, larger ones estimated, in the same single pass.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(merchant, {DISTINCT_LOG_ENTRIES}))")
    return merchant_rows(raw).groupBy("account_id").agg(sketch.cast("bigint").alias("merchants"))


def top_merchants_overall(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` merchants with most payments, from a frequent-items sketch."""
    rows = merchant_rows(ledger).select("merchant")
    top = rows.agg(F.expr(f"approx_top_k(merchant, {int(k)}, {TOP_ITEMS_TRACKED})").alias("_top"))
    items = top.select(F.explode("_top").alias("t")).select(
        F.col("t.item").alias("merchant"), F.col("t.count").cast("bigint").alias("payments"))
    rank = Window.orderBy(F.col("payments").desc(), F.col("merchant"))
    return items.withColumn("rank", F.row_number().over(rank).cast("int"))


def audit_sample(population: DataFrame, k: int, seed: int | None = None) -> DataFrame:
    """Up to ``k`` rows per category, drawn uniformly without replacement.

    Every row gets a random sort key and each category keeps its ``k``
    smallest; with a rank limit, Spark trims each partition to ``k`` rows per
    category before the shuffle, so a large category never moves whole.
    """
    keyed = population.withColumn("_r", F.rand(seed) if seed is not None else F.rand())
    w = Window.partitionBy("category").orderBy("_r", "account_id", "trn_id")
    return keyed.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= k) \
        .drop("_r", "_i")
