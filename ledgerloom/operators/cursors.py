"""Per-account ingest cursors and the request ranges they imply.

A cursor is the first epoch second an account has not loaded yet; 0 means
the account was never loaded.  The cursor log keeps every stored value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import month_start

# Length of one statement request range: 30 days, in seconds.
RANGE_SECONDS = 30 * 86_400


def current_cursors(log: DataFrame) -> DataFrame:
    """The cursor in force per account: latest set_at, ties to the greatest cursor.

    ``updates`` counts the distinct (cursor, set_at) pairs of the account, so
    repeated log rows count once.
    """
    return log.groupBy("account_id").agg(
        F.max_by(F.struct("cursor", "set_at"), F.struct("set_at", "cursor")).alias("_c"),
        F.count_distinct("cursor", "set_at").alias("updates"),
    ).select("account_id", F.col("_c.cursor").alias("cursor"),
             F.col("_c.set_at").alias("set_at"), "updates")


def start_of(cursor: Column, as_of: int) -> Column:
    """A cursor, with 0 replaced by midnight UTC on day 1 of the month of ``as_of - 1``."""
    return F.when(cursor > 0, cursor).otherwise(month_start(F.lit(as_of)))


def initial_cursors(current: DataFrame, as_of: int) -> DataFrame:
    """Cursors with never-set ones replaced by the start of the fetch month."""
    return current.select("account_id", "cursor",
                          start_of(F.col("cursor"), as_of).alias("start"))


def known_accounts(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Accounts that have a cursor row or loaded transactions."""
    return log.select("account_id").union(raw.select("account_id")).distinct()


def cursors_of_accounts(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Every known account with its cursor in force, 0 when it has none."""
    cur = current_cursors(log).select("account_id", "cursor")
    return known_accounts(log, raw).join(cur, "account_id", "left") \
        .select("account_id", F.coalesce("cursor", F.lit(0)).cast("bigint").alias("cursor"))


def request_ranges(cursors: DataFrame, as_of: int, step: int = RANGE_SECONDS) -> DataFrame:
    """Cut each account's span from its start to ``as_of`` into ranges of ``step``.

    Neighbours share an endpoint and the last range is not clipped.  An
    account whose start is at or after ``as_of`` gets no range.
    """
    starts = cursors.select("account_id", start_of(F.col("cursor"), as_of).alias("_start"))
    open_ = starts.where(F.col("_start") < F.lit(as_of))
    ranges = open_.select("account_id", F.explode(
        F.sequence(F.col("_start"), F.lit(as_of - 1), F.lit(step))).alias("range_from"))
    return ranges.select("account_id", "range_from",
                         (F.col("range_from") + F.lit(step)).alias("range_to"))


def cursor_lag(log: DataFrame, raw: DataFrame, as_of: int) -> DataFrame:
    """How far each account has loaded and whether its cursor lags loaded data."""
    cur = cursors_of_accounts(log, raw)
    last = raw.groupBy("account_id").agg(F.max("time").alias("last_loaded"))
    rows = cur.join(last, "account_id", "left")
    state = (F.when(F.col("cursor") == 0, F.lit("never"))
             .when(F.col("last_loaded") >= F.col("cursor"), F.lit("behind"))
             .otherwise(F.lit("ok")))
    return rows.select("account_id", "cursor", "last_loaded", state.alias("state"),
                       F.when(F.col("cursor") != 0, F.lit(as_of) - F.col("cursor")).alias("age"))


def advance_cursors(old: DataFrame, appended: DataFrame) -> DataFrame:
    """New cursor per account: the greater of the old one and the latest appended time + 1.

    ``old`` holds (account_id, cursor) with 0 for never-set accounts.  The
    result never moves backwards, and ``changed`` marks accounts to store.
    """
    grown = appended.groupBy("account_id").agg((F.max("time") + 1).alias("_next"))
    rows = old.join(grown, "account_id", "full")
    old_c = F.coalesce(F.col("cursor"), F.lit(0)).cast("bigint")
    new_c = F.greatest(old_c, F.coalesce(F.col("_next"), old_c))
    return rows.select("account_id", old_c.alias("old_cursor"), new_c.alias("cursor"),
                       (new_c != old_c).alias("changed"))
