"""Comparing loaded history with a full refetch of some accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.pages import page_chains
from ledgerloom.operators.sizing import bounded_broadcast

PAIR = ["account_id", "id"]
CHAIN = ["fetch_id", "range_from"]

# A stored transaction was changed when the refetch differs in one of these.
COMPARED = ["hold", "amount", "commissionRate", "cashbackAmount", "balance"]


def refetched_ranges(pages: DataFrame) -> DataFrame:
    """One row per refetched request range: its account, bounds and whether it was read to its end."""
    ends = pages.groupBy(*CHAIN).agg(F.max("range_to").alias("range_to"))
    return page_chains(pages).join(ends, CHAIN) \
        .select(*CHAIN, "account_id", "range_to", "complete")


def reconcile(ledger: DataFrame, refetched: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ledger merged with refetched transactions, each row marked with its repair.

    ``action`` is 'add' for a transaction only the refetch has, 'change' when both have it
    but differ, 'remove' when only the ledger has it although ranges that were all read to
    their end cover its time, and 'keep' otherwise.  Added and changed rows carry the
    refetched values.  Both sides are hashed by (account_id, id), as the ledger already is.
    An account's ranges travel as one array, so no row is repeated per range.
    """
    spans = bounded_broadcast(ranges.groupBy("account_id").agg(
        F.collect_list(F.struct("range_from", "range_to", "complete")).alias("_spans")))
    columns = [*ledger.columns, *[c for c in refetched.columns if c not in ledger.columns]]
    old = ledger.select(*PAIR, F.struct(*[c for c in ledger.columns if c not in PAIR]).alias("_old"))
    new = refetched.select(*PAIR, F.struct(*[c for c in refetched.columns if c not in PAIR]).alias("_new"))
    rows = old.join(new, PAIR, "full").join(spans, "account_id", "left")

    def covers(span):
        return F.col("_old.time").between(span["range_from"], span["range_to"])

    gone = (F.exists("_spans", covers)
            & ~F.exists("_spans", lambda span: covers(span) & ~span["complete"]))
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    action = (F.when(F.col("_old").isNull(), "add")
              .when(F.col("_new").isNull(), F.when(gone, "remove").otherwise("keep"))
              .when(~same, "change").otherwise("keep"))

    def value(c):
        stored = F.col(f"_old.{c}") if c in ledger.columns else F.lit(None)
        fetched = F.col(f"_new.{c}") if c in refetched.columns else F.lit(None)
        return F.when(F.col("action").isin("add", "change"), fetched).otherwise(stored).alias(c)

    return rows.withColumn("action", action).select(
        *[F.col(c) if c in PAIR else value(c) for c in columns], "action",
        F.col("_old.amount").alias("old_amount"), F.col("_new.amount").alias("new_amount"))
