"""The ledger: each account's transaction once, and checks on the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import minor_to_major
from ledgerloom.operators.ordering import time_bucket, with_previous

PAIR = ["account_id", "id"]


def compact_ledger(raw: DataFrame) -> DataFrame:
    """Each (account_id, id) once, preferring its settled version.

    Among a pair's rows the first wins in this order: hold false, then true,
    then NULL; then every other column in table order, ascending, NULL last.
    The choice is a min over one struct per row, so it aggregates partially on
    every partition and does not depend on the order rows arrive in.
    """
    others = [c for c in raw.columns if c not in PAIR and c != "hold"]
    hold_rank = (F.when(F.col("hold") == F.lit(False), 0)
                 .when(F.col("hold") == F.lit(True), 1).otherwise(2))
    parts = [hold_rank.alias("_hold_rank")]
    for c in others:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    parts.append(F.col("hold").alias("hold"))
    best = raw.groupBy(*PAIR).agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select(*[F.col(c) if c in PAIR else F.col(f"_best.{c}").alias(c)
                         for c in raw.columns])


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Pairs stored more than once: copies, distinct versions, held-then-settled."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(*PAIR).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        (F.max(F.col("hold") == F.lit(True)) & F.max(F.col("hold") == F.lit(False)))
        .alias("_settled"),
    ).where(F.col("copies") >= 2).select(
        *PAIR, F.col("copies").cast("bigint").alias("copies"), "versions",
        F.coalesce(F.col("_settled"), F.lit(False)).alias("settled"))


def balance_gaps(ledger: DataFrame) -> DataFrame:
    """Rows whose balance is not the predecessor's balance + amount - commission.

    The predecessor is the previous row of the account by time, then id.  It
    is found per day bucket, so a hot account is spread over its days.
    """
    rows = ledger.select("account_id", "id", "time", "amount", "commissionRate", "balance")
    linked = with_previous(rows, ["account_id"], ["time", "id"], time_bucket("time"),
                           ["id", "balance"])
    expected = (F.col("prev_balance") + F.col("amount")
                - F.coalesce(F.col("commissionRate"), F.lit(0)))
    out = linked.where("prev_found").select(
        "account_id", "id", "time", F.col("prev_id").alias("previous_id"),
        expected.alias("expected"), "balance")
    return out.where(~F.col("balance").eqNullSafe(F.col("expected"))
                     | F.col("balance").isNull()) \
        .withColumn("gap", F.col("balance") - F.col("expected"))


def stale_holds(raw: DataFrame, as_of: int, age: int) -> DataFrame:
    """Transactions only ever seen held, whose latest time is older than ``as_of - age``."""
    per_pair = raw.groupBy(*PAIR).agg(
        F.min(F.coalesce(F.col("hold") == F.lit(True), F.lit(False))).alias("_all_held"),
        F.max("time").alias("time"),
        F.min("amount").alias("_amount"),
    )
    return per_pair.where(F.col("_all_held") & (F.col("time") < F.lit(as_of - age))).select(
        *PAIR, "time", minor_to_major("_amount").alias("amount"),
        (F.lit(as_of) - F.col("time")).alias("held_for"))
