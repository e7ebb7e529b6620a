"""Enriching raw transactions into the categorised staging table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    DEFAULT_CATEGORY, DEFAULT_COMMENT, DEFAULT_HANDLE_MARKER,
    local_timestamp, mcc_as_text, minor_to_major,
)
from ledgerloom.operators.sizing import MAX_BROADCAST_ROWS, bounded_broadcast, proven_small


def join_dictionary(raw: DataFrame, dictionary: DataFrame, checked: bool = False) -> DataFrame:
    """Left-join a flat dictionary on the code written as unpadded decimal text.

    A code 742 does not meet a key '0742', nor '5411 '; a NULL code meets
    nothing; repeated dictionary keys repeat the transaction.
    """
    d = dictionary.select(
        F.col("mcc").alias("_dict_mcc"),
        F.col("group_description").alias("mcc_group_description"),
        F.col("short_description").alias("mcc_short_description"),
    )
    d = F.broadcast(d) if checked else bounded_broadcast(d)
    return raw.join(d, mcc_as_text(raw["originalMcc"]) == d["_dict_mcc"], "left") \
        .drop("_dict_mcc")


def join_rules(raw: DataFrame, rules: DataFrame, checked: bool = False) -> DataFrame:
    """Left-join the parsed rules on the numeric code; repeated rules repeat rows.

    When both sides have a ``delivery``, a row only meets rules of its own delivery.
    """
    by_delivery = "delivery" in raw.columns and "delivery" in rules.columns
    r = rules.select(
        *([F.col("delivery").alias("_rule_delivery")] if by_delivery else []),
        F.col("mcc").alias("_rule_mcc"),
        F.col("category").alias("_rule_category"),
        F.col("comment").alias("_rule_comment"),
        F.col("handle_marker").alias("_rule_marker"),
    )
    r = F.broadcast(r) if checked else bounded_broadcast(r)
    same = raw["originalMcc"] == r["_rule_mcc"]
    if by_delivery:
        same = same & (raw["delivery"] == r["_rule_delivery"])
    return raw.join(r, same, "left").drop("_rule_mcc", "_rule_delivery")


def with_delivery(raw: DataFrame, moments: list[int]) -> DataFrame:
    """Add ``delivery``: the number of the rule delivery in force at the row's time.

    Delivery 0 holds from the beginning and delivery ``k`` from the k-th of the ascending
    ``moments``.  The number is found from the row alone, so the rules then meet it by
    equality instead of a range join.
    """
    passed = [F.when(F.col("time") >= F.lit(m), 1).otherwise(0) for m in moments]
    return raw.withColumn("delivery", reduce(lambda a, b: a + b, passed, F.lit(0)))


def enrich_transactions(raw: DataFrame, dictionary: DataFrame, rules: DataFrame,
                        checked: bool = False) -> DataFrame:
    """Raw transactions, one dictionary and the rules to the staging columns.

    Both dimensions are small and broadcast, so the enrichment is a map-only
    stage over the raw table: no shuffle, whatever the raw table's size.
    ``checked`` says the caller already proved both dimensions small (see
    :func:`dimensions_checked`), so no row count runs again.
    """
    joined = join_rules(join_dictionary(raw, dictionary, checked), rules, checked)
    return joined.select(
        F.col("account_id"),
        F.col("id").alias("trn_id"),
        F.col("time").alias("trn_unix"),
        local_timestamp("time").alias("ts"),
        F.col("description").alias("bank_description"),
        F.col("originalMcc").alias("mcc"),
        F.col("mcc_group_description"),
        F.col("mcc_short_description"),
        F.coalesce(F.col("_rule_category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        F.coalesce(F.col("_rule_comment"), F.lit(DEFAULT_COMMENT)).alias("comment"),
        F.coalesce(F.col("_rule_marker"), F.lit(DEFAULT_HANDLE_MARKER)).alias("handle_marker"),
        minor_to_major("amount").alias("amount"),
        minor_to_major("cashbackAmount").alias("cashback_amount"),
        minor_to_major("balance").alias("rest_balance"),
    )


def dimensions_checked(dictionary: DataFrame, rules: DataFrame) -> bool:
    """Whether both dimensions are within the broadcast bound (two small counts)."""
    return (proven_small(dictionary, MAX_BROADCAST_ROWS) and proven_small(rules, MAX_BROADCAST_ROWS))


def rule_change_impact(raw: DataFrame, dictionary: DataFrame, rules: DataFrame,
                       new_rules) -> DataFrame:
    """How a rewritten rule set would recategorise staged transactions, per code.

    ``new_rules`` maps a rule's (category, handle_marker, mcc) columns to the
    new rule's (category, handle_marker); rows without a rule see NULLs and
    keep the defaults.  Old and new rule rows are the
    same rows, so each staged row is paired with its counterpart in one pass
    over raw, with no second build and no join between the two.
    """
    joined = join_rules(join_dictionary(raw, dictionary), rules) \
        .withColumn("_rule_mcc_kept", F.col("originalMcc"))
    new_category, new_marker = new_rules(F.col("_rule_category"), F.col("_rule_marker"),
                                         F.col("_rule_mcc_kept"))
    old_c = F.coalesce(F.col("_rule_category"), F.lit(DEFAULT_CATEGORY))
    new_c = F.coalesce(new_category, F.lit(DEFAULT_CATEGORY))
    old_m = F.coalesce(F.col("_rule_marker"), F.lit(DEFAULT_HANDLE_MARKER))
    new_m = F.coalesce(new_marker, F.lit(DEFAULT_HANDLE_MARKER))
    pairs = joined.select(F.col("originalMcc").alias("mcc"), old_c.alias("old_category"),
                          new_c.alias("new_category"),
                          (old_c != new_c).alias("_cat"), (old_m != new_m).alias("_flag"))
    changed = pairs.where(F.col("_cat") | F.col("_flag"))
    return changed.groupBy("mcc", "old_category", "new_category").agg(
        F.count(F.when(F.col("_cat"), F.lit(1))).alias("transactions"),
        F.count(F.when(F.col("_flag"), F.lit(1))).alias("flag_changes"))
