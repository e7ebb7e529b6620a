"""Category rules over time: what changed between deliveries, and what reviewers suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ledger import compact_ledger
from ledgerloom.operators.review import canonical_decisions
from ledgerloom.operators.sizing import bounded_broadcast

RULE_FIELDS = ["mcc", "category", "comment", "handle_marker"]


def changed_codes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Codes whose parsed rules differ between two rule tables, repeated rules counted.

    Old rules count +1 and new ones -1; a code is unchanged when all its rules cancel.
    """
    counted = old.select(*RULE_FIELDS, F.lit(1).alias("_n")) \
        .unionByName(new.select(*RULE_FIELDS, F.lit(-1).alias("_n")))
    return counted.groupBy(*RULE_FIELDS).agg(F.sum("_n").alias("_n")) \
        .where(F.col("_n") != 0).select("mcc").distinct()


def propose_rules(raw: DataFrame, decisions: DataFrame, rules: DataFrame,
                  waiting: DataFrame) -> DataFrame:
    """Per code, the category that reviewers chose most often.

    Spellings that differ only in case or outer white space count as one category, and
    ties go to the smallest text.  ``agreeing`` of ``decided`` transactions have that
    category, ``rules`` rules match the code today, and ``pending`` transactions of
    ``waiting`` (staging rows awaiting review) carry it.  Only raw rows that a decision
    names are compacted into ledger rows.
    """
    labels = canonical_decisions(decisions).select(
        "account_id", F.col("trn_id").alias("id"), F.col("canonical").alias("category"))
    decided = compact_ledger(raw.join(labels, ["account_id", "id"], "left_semi")) \
        .where(F.col("originalMcc").isNotNull()).select("account_id", "id", "originalMcc")
    votes = decided.join(labels, ["account_id", "id"]) \
        .groupBy("originalMcc", "category").agg(F.count(F.lit(1)).alias("_n"))
    winners = votes.groupBy("originalMcc").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("category"))).alias("_top"),
        F.sum("_n").alias("decided"))
    matching = rules.groupBy(F.col("mcc").alias("originalMcc")).agg(F.count(F.lit(1)).alias("rules"))
    queued = waiting.select(F.col("mcc").alias("originalMcc"), "account_id", "trn_id").distinct() \
        .groupBy("originalMcc").agg(F.count(F.lit(1)).alias("pending"))
    return winners.join(matching, "originalMcc", "left").join(queued, "originalMcc", "left").select(
        "originalMcc", F.col("_top.category").alias("category"),
        (-F.col("_top.n")).alias("agreeing"), "decided",
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"))


def rows_of_codes(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Raw rows whose original code is in ``codes``, picked where raw is read."""
    wanted = bounded_broadcast(codes.select(F.col("mcc").alias("originalMcc")))
    return raw.join(wanted, "originalMcc", "left_semi").select(*raw.columns)
