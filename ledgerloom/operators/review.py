"""The review loop: decisions, the current staging table and the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    format_minute, format_month, label_key, nulls_last_key, review_notice, trimmed_label,
    utc_timestamp_ntz,
)
from ledgerloom.operators.ordering import first_in_order, number_in_order, time_bucket
from ledgerloom.operators.sizing import bounded_broadcast, split_by_key

PAIR = ["account_id", "trn_id"]

# Columns a reviewer sees for one transaction.
REVIEW_COLUMNS = ["trn_id", "dt", "amount", "bank_description",
                  "mcc_group_description", "mcc_short_description"]


def effective_decisions(decisions: DataFrame) -> DataFrame:
    """One decision in force per (account_id, trn_id): the one with the highest seq.

    Repeated deliveries of a decision share its seq and all values, so they
    count once.  A NULL comment reads as an empty one.  ``versions`` counts the
    distinct seq values of the pair.
    """
    picked = decisions.groupBy(*PAIR).agg(
        F.max_by(F.struct("seq", "category", "comment", "decided_at"), "seq").alias("d"),
        F.count_distinct("seq").alias("versions"),
    )
    return picked.select(
        *PAIR,
        F.col("d.seq").alias("seq"),
        F.col("d.category").alias("category"),
        F.coalesce(F.col("d.comment"), F.lit("")).alias("comment"),
        F.col("d.decided_at").alias("decided_at"),
        F.col("versions"),
    )


def apply_decisions(staging: DataFrame, effective: DataFrame) -> DataFrame:
    """Staging rows with the decision in force applied.

    A matched row takes the decision's category exactly as given, its comment
    ('' when NULL) and a cleared review flag; other rows stay as they are.
    Decisions naming no staged transaction change nothing.  Only rows that some
    decision may name are shuffled, on the full (account_id, trn_id) pair, which
    spreads a hot account evenly.
    """
    d = effective.select(
        *PAIR,
        F.col("category").alias("_d_category"),
        F.col("comment").alias("_d_comment"),
        F.lit(True).alias("_d_found"),
    )
    named, others = split_by_key(staging, effective, PAIR)
    found = F.col("_d_found").isNotNull()
    return named.join(d, PAIR, "left").select(*[
        F.when(found, F.col("_d_category")).otherwise(F.col("category")).alias("category")
        if c == "category" else
        F.when(found, F.col("_d_comment")).otherwise(F.col("comment")).alias("comment")
        if c == "comment" else
        F.when(found, F.lit(False)).otherwise(F.col("handle_marker")).alias("handle_marker")
        if c == "handle_marker" else F.col(c)
        for c in staging.columns
    ]).unionByName(others)


def pending(current: DataFrame) -> DataFrame:
    """Rows waiting for review: the flag is true (false and NULL are not pending)."""
    return current.where(F.col("handle_marker") == F.lit(True))


def awaiting_review(staging: DataFrame, decisions: DataFrame) -> DataFrame:
    """Staging rows flagged for review that no decision names.

    A decision only ever clears the flag, so flagged rows are picked before the join.
    """
    return pending(staging).join(decisions.select(*PAIR), PAIR, "left_anti")


def review_projection(df: DataFrame, *extra: str) -> DataFrame:
    """The reviewer's columns: id, minute-precision time, amount and descriptions."""
    return df.select(*extra, "trn_id", format_minute("ts").alias("dt"), "amount",
                     "bank_description", "mcc_group_description", "mcc_short_description")


def _queue_order(with_account: bool):
    order = [*nulls_last_key("trn_unix"), F.col("trn_id")]
    if with_account:
        order.append(F.col("account_id"))
    order += [*nulls_last_key("mcc_group_description"), *nulls_last_key("mcc_short_description")]
    return order


def oldest_pending(current: DataFrame) -> DataFrame:
    """The single oldest pending transaction across all accounts (no row if none).

    Sorting with a limit of one plans as a per-partition top-1 and a merge of
    those, so no partition is ever sorted in full.
    """
    head = pending(current).orderBy(*_queue_order(with_account=True)).limit(1)
    return review_projection(head)


def oldest_pending_per_account(current: DataFrame) -> DataFrame:
    """The head of every account's review queue, as a min over a struct per account."""
    keep = ["trn_id", "ts", "amount", "bank_description",
            "mcc_group_description", "mcc_short_description"]
    heads = first_in_order(pending(current), ["account_id"], _queue_order(False), keep)
    return review_projection(heads, "account_id")


def queue_positions(current: DataFrame) -> DataFrame:
    """Every pending row numbered by its place in its account's queue."""
    rows = pending(current).select("account_id", "trn_id", "trn_unix",
                                   "mcc_group_description", "mcc_short_description")
    numbered = number_in_order(rows, ["account_id"], _queue_order(False),
                               time_bucket("trn_unix"))
    return numbered.select("account_id", "trn_id", "trn_unix", "position")


def backlog_by_account(current: DataFrame) -> DataFrame:
    """Per account with pending rows: how many, since when, how much, and what share."""
    flag = F.col("handle_marker") == F.lit(True)
    per_account = current.groupBy("account_id").agg(
        F.count(F.when(flag, F.lit(1))).alias("pending"),
        F.min(F.when(flag, F.col("ts"))).alias("oldest_ts"),
        F.max(F.when(flag, F.col("ts"))).alias("newest_ts"),
        F.sum(F.when(flag, F.col("amount"))).alias("pending_amount"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per_account.where(F.col("pending") > 0).select(
        "account_id", "pending", "oldest_ts", "newest_ts",
        F.col("pending_amount").cast("decimal(29,2)").alias("pending_amount"),
        (F.col("pending") / F.col("_rows")).cast("double").alias("share"),
    )


def categories_by_frequency(current: DataFrame) -> DataFrame:
    """Distinct categories, most used first, with their use counts and rank.

    Counting aggregates partially on every partition first, so the dominant
    'Other' category costs nothing extra.  The ranking window sees one row
    per distinct category, a set bounded by the reviewers' vocabulary.
    """
    counts = current.groupBy("category").agg(F.count(F.lit(1)).alias("uses"))
    rank = Window.orderBy(F.col("uses").desc(), F.col("category").asc_nulls_last())
    return counts.select("category", "uses",
                         F.row_number().over(rank).cast("int").alias("position"))


def decision_conflicts(decisions: DataFrame) -> DataFrame:
    """Transactions decided more than once: first and final category."""
    per_pair = decisions.groupBy(*PAIR).agg(
        F.count_distinct("seq").alias("versions"),
        F.min_by("category", "seq").alias("first_category"),
        F.max_by("category", "seq").alias("final_category"),
    )
    changed = label_key("first_category") != label_key("final_category")
    return per_pair.where(F.col("versions") >= 2).select(
        *PAIR, "versions", "first_category", "final_category",
        F.coalesce(changed, F.lit(False)).alias("changed"))


def orphan_decisions(decisions: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct decision rows naming no loaded transaction of their account."""
    distinct = decisions.select(*PAIR, "seq", "category", "decided_at").dropDuplicates()
    # Only raw rows whose id some decision names can matter.
    named = bounded_broadcast(distinct.select("trn_id").distinct())
    raw = raw.select("account_id", "id").join(named, F.col("id") == F.col("trn_id"), "left_semi")
    loaded_pairs = raw.select(F.col("account_id").alias("_a"), F.col("id").alias("trn_id")) \
        .dropDuplicates()
    loaded_ids = raw.select(F.col("id").alias("trn_id")).distinct()
    orphans = distinct.join(
        loaded_pairs, (distinct["account_id"] == loaded_pairs["_a"])
        & (distinct["trn_id"] == loaded_pairs["trn_id"]), "left_anti")
    elsewhere = loaded_ids.select("trn_id", F.lit(True).alias("_elsewhere"))
    return orphans.join(elsewhere, "trn_id", "left").select(
        *PAIR, "seq", "category", "decided_at",
        F.when(F.col("_elsewhere"), F.lit("other account"))
        .otherwise(F.lit("unknown transaction")).alias("reason"))


def label_cleanup(decisions: DataFrame) -> DataFrame:
    """Map every category spelling to one canonical spelling.

    Spellings that agree after trimming outer white space and lower-casing
    form a group; its canonical spelling is the most used trimmed spelling,
    ties to the smallest text.
    """
    labels = decisions.groupBy("category").agg(F.count(F.lit(1)).alias("uses"))
    keyed = labels.select("category", "uses", label_key("category").alias("_key"),
                          trimmed_label("category").alias("_trim"))
    trims = keyed.groupBy("_key", "_trim").agg(F.sum("uses").alias("_n"))
    canon = trims.groupBy("_key").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("_trim").alias("t"))).alias("_c"))
    return keyed.join(canon, "_key").select(
        F.col("category").alias("label"), F.col("_c.t").alias("canonical"), "uses")


def canonical_decisions(decisions: DataFrame) -> DataFrame:
    """Effective decisions with their category mapped to its canonical spelling."""
    mapping = label_cleanup(decisions).select(F.col("label").alias("category"), "canonical")
    return effective_decisions(decisions).join(bounded_broadcast(mapping), "category", "left")


def queue_notices(staging: DataFrame, decisions: DataFrame) -> DataFrame:
    """Pending rows without any decision, with the reviewer's one-line notice."""
    decided = decisions.select(*PAIR).dropDuplicates()
    waiting = pending(staging).join(decided, PAIR, "left_anti")
    shown = review_projection(waiting, "account_id")
    return shown.withColumn("notice", review_notice(
        "dt", "amount", "bank_description", "mcc_group_description", "mcc_short_description"))


def review_throughput(decisions: DataFrame, raw: DataFrame) -> DataFrame:
    """Reviewer activity per UTC month of ``decided_at``.

    Repeated deliveries of a decision count once.  ``decisions`` counts
    decision rows, ``transactions`` the distinct (account_id, trn_id) decided,
    ``revisions`` decisions that replace an earlier one (seq above the pair's
    lowest), and ``orphans`` decisions naming no loaded transaction.
    """
    distinct = decisions.select(*PAIR, "seq", "decided_at").dropDuplicates(["account_id", "trn_id", "seq"])
    first = distinct.groupBy(*PAIR).agg(F.min("seq").alias("_first_seq"))
    loaded = raw.select("account_id", F.col("id").alias("trn_id")).dropDuplicates() \
        .withColumn("_loaded", F.lit(True))
    rows = distinct.join(first, PAIR).join(loaded, PAIR, "left")
    month = format_month(utc_timestamp_ntz(F.unix_seconds("decided_at")))
    return rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_distinct(*PAIR).alias("transactions"),
        F.count(F.when(F.col("seq") > F.col("_first_seq"), F.lit(1))).alias("revisions"),
        F.count(F.when(F.col("_loaded").isNull(), F.lit(1))).alias("orphans"),
    )
