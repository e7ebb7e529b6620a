"""Order-dependent operators that stay parallel when one key is hot.

A window partitioned only by account sends an account's whole history to one
task.  The helpers here partition by (keys, time bucket) instead: the heavy
per-row work runs per bucket, and only one summary row per bucket crosses
bucket boundaries.  A key holding a third of all rows is thus spread over as
many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket, in seconds, when splitting a key's rows by time.
DAY_SECONDS = 86_400

_LAST_BUCKET = 2**62


def time_bucket(seconds: Column | str, width: int = DAY_SECONDS) -> Column:
    """Bucket number of epoch seconds; NULL times fall in a bucket after all others."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.coalesce(F.floor(s / F.lit(width)), F.lit(_LAST_BUCKET)).cast("bigint")


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def first_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the first row in ``order``.

    ``order`` holds plain ascending sort expressions; use
    :func:`ledgerloom.functions.expressions.nulls_last_key` for NULL-last
    parts.  This is a min over a struct, so it aggregates partially before the
    shuffle and a hot key costs no more than any other.
    """
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(p).alias(p) for p in payload])
    picked = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{p}").alias(p) for p in payload])


def number_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    bucket: Column, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each key in ``order``, without gaps.

    ``bucket`` must be a non-decreasing function of ``order`` (for example a
    day number of the leading time column).  Rows are numbered within
    (key, bucket); each bucket then adds the row count of the key's earlier
    buckets, taken from a window over one summary row per bucket.
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    local = Window.partitionBy(*keys, b).orderBy(*order)
    numbered = with_bucket.withColumn("_local", F.row_number().over(local))
    sizes = numbered.groupBy(*keys, b).agg(F.max("_local").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, b, F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                           .alias("_before"))
    o = offsets.alias("o")
    joined = numbered.alias("n").join(
        o, _same_keys(numbered.alias("n"), o, keys) & (F.col(f"n.{b}") == F.col(f"o.{b}")))
    return joined.select(*[F.col(f"n.{c}") for c in df.columns],
                         (F.col("o._before") + F.col("n._local")).cast("bigint").alias(name))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  bucket: Column, carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``carry`` columns within each key, in ``order``.

    ``order`` names columns whose ascending order is the row order (unique per
    key); ``bucket`` is a non-decreasing function of them.  A row's
    predecessor comes from its own bucket when it is not the bucket's first
    row, else it is the last row of the key's nearest earlier non-empty
    bucket.  ``{prefix}found`` tells rows with a predecessor from first rows.
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    ordering = [F.col(c) for c in order]
    local = Window.partitionBy(*keys, b).orderBy(*ordering)
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    lagged = with_bucket.withColumn("_prev_local", F.lag(carried).over(local)) \
        .withColumn("_has_local", F.lag(F.lit(True)).over(local)) \
        .withColumn("_rank", F.row_number().over(local))
    # The bucket's last row is taken by its window rank, so the summary shares
    # the windowed subtree (and its shuffle) instead of re-reading the input.
    lasts = lagged.groupBy(*keys, b).agg(F.max_by(carried, F.col("_rank")).alias("_last"))
    prior = Window.partitionBy(*keys).orderBy(b)
    boundary = lasts.select(*keys, b, F.lag("_last").over(prior).alias("_prev_bucket"),
                            F.lag(F.lit(True)).over(prior).alias("_has_bucket"))
    bnd = boundary.alias("bd")
    joined = lagged.alias("lg").join(
        bnd, _same_keys(lagged.alias("lg"), bnd, keys) & (F.col(f"lg.{b}") == F.col(f"bd.{b}")),
        "left")
    found = F.coalesce(F.col("lg._has_local"), F.col("bd._has_bucket"), F.lit(False))
    prev = F.when(F.col("lg._has_local"), F.col("lg._prev_local")).otherwise(F.col("bd._prev_bucket"))
    out = joined.select(*[F.col(f"lg.{c}") for c in df.columns],
                        found.alias(f"{prefix}found"), prev.alias("_prev"))
    return out.select(*df.columns, f"{prefix}found",
                      *[F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in carry])
