from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.enrich import enrich_transactions
from ledgerloom.operators.sizing import split_by_key
from ledgerloom.operators.review import (
    apply_decisions, effective_decisions, oldest_pending, oldest_pending_per_account, queue_positions,
)
from ledgerloom.operators.incremental import newer_than_staged
from ledgerloom.sources.dictionary import parse_rule_cells, valid_rules
from tests.rows import DECISIONS, dictionary, raw_rows, rule_cells


def test_rule_cells_parse_and_bad_rows_are_marked(spark):
    cells = rule_cells(spark, [("0742", "Pets", "", "False"), ("n/a", "Fees", "", "False"),
                               ("5411 ", "Food", "NA", " TRUE "), ("8000", "Cash", "x", "yes"),
                               ("900", "", "", "")])
    got = {r.raw_mcc: r for r in parse_rule_cells(cells).collect()}
    assert (got["0742"].mcc, got["0742"].category, got["0742"].comment, got["0742"].handle_marker,
            got["0742"].valid) == (742, "Pets", None, False, True)
    assert not got["n/a"].valid and got["n/a"].mcc is None
    assert (got["5411 "].mcc, got["5411 "].comment, got["5411 "].handle_marker) == (5411, "NA", True)
    assert not got["8000"].valid
    assert got["900"].valid and got["900"].category is None and got["900"].handle_marker is None


def test_codes_join_as_unpadded_text_and_rules_as_numbers(spark):
    raw = raw_rows(spark, [
        dict(account_id="a", id="t1", time=1, originalMcc=742, amount=-100, balance=0),
        dict(account_id="a", id="t2", time=2, originalMcc=None, amount=-100, balance=0),
        dict(account_id="a", id="t3", time=3, originalMcc=5411, amount=-100, balance=0),
    ])
    d = dictionary(spark, [("0742", "g", "Vets", "Vet", "Vet full"), ("5411", "g", "Food", "Shop", None)])
    rules = valid_rules(rule_cells(spark, [("742", "Pets", "", ""), ("5411", "Food", "a", "False"),
                                           ("5411", "Groceries", "b", "True")]))
    staged = enrich_transactions(raw, d, rules)
    rows = sorted(tuple(r) for r in staged.select(
        "trn_id", "mcc_group_description", "category", "comment", "handle_marker").collect())
    assert rows == [("t1", None, "Pets", "Other", True),
                    ("t2", None, "Other", "Other", True),
                    ("t3", "Food", "Food", "a", False),
                    ("t3", "Food", "Groceries", "b", True)]


def _staged(spark, rows):
    schema = ("account_id string, trn_id string, trn_unix bigint, ts timestamp_ntz, "
              "bank_description string, mcc bigint, mcc_group_description string, "
              "mcc_short_description string, category string, comment string, handle_marker boolean, "
              "amount decimal(19,2), cashback_amount decimal(19,2), rest_balance decimal(19,2)")
    full = [(a, t, u, None, "d", 1, g, None, "Other", "Other", h, Decimal("1.00"), None, None)
            for a, t, u, g, h in rows]
    return spark.createDataFrame(full, schema)


def test_latest_decision_wins_and_clears_the_flag(spark):
    staged = _staged(spark, [("a", "t1", 10, None, True), ("a", "t2", 11, None, True)])
    decisions = spark.createDataFrame([
        ("a", "t1", "Food", None, 1, None), ("a", "t1", "Cafe", None, 2, None),
        ("a", "t1", "Cafe", None, 2, None), ("b", "t2", "Other account", None, 1, None),
        ("a", "zz", "Unknown", "x", 1, None)], DECISIONS)
    current = apply_decisions(staged, effective_decisions(decisions))
    got = sorted(tuple(r) for r in current.select("trn_id", "category", "comment", "handle_marker").collect())
    assert got == [("t1", "Cafe", "", False), ("t2", "Other", "Other", True)]


def test_queue_order_ties_nulls_and_empty(spark):
    staged = _staged(spark, [("a", "t2", 5, None, True), ("a", "t1", 5, None, True),
                             ("a", "t0", None, None, True), ("a", "t9", 1, None, False),
                             ("b", "x", 7, None, None)])
    assert oldest_pending(staged).first().trn_id == "t1"
    heads = {r.account_id: r.trn_id for r in oldest_pending_per_account(staged).collect()}
    assert heads == {"a": "t1"}
    positions = sorted((r.trn_id, r.position) for r in queue_positions(staged).collect())
    assert positions == [("t0", 3), ("t1", 1), ("t2", 2)]
    nothing = staged.where(F.col("handle_marker") == F.lit(False))
    assert oldest_pending(nothing).count() == 0


def test_only_rows_above_the_mark_are_new(spark):
    raw = raw_rows(spark, [dict(account_id="a", id=f"t{t}", time=t) for t in (99, 100, 101)]
                   + [dict(account_id="b", id="u", time=1)])
    marks = spark.createDataFrame([("a", 100)], "account_id string, high_water bigint")
    got = sorted(r.id for r in newer_than_staged(raw, marks).collect())
    assert got == ["t101", "u"]


def test_rows_that_no_decision_names_are_not_shuffled(spark):
    rows = spark.createDataFrame([(a, f"t{k}") for a in ("a", "b", None) for k in range(50)] + [("a", None)],
                                 "account_id string, trn_id string")
    keys = spark.createDataFrame([("a", "t3"), ("b", "t4"), ("b", "t4"), ("c", "t3")], rows.schema)
    named, others = split_by_key(rows, keys, ["account_id", "trn_id"])
    assert {("a", "t3"), ("b", "t4")} <= {tuple(r) for r in named.collect()}
    assert named.count() < 10 and named.count() + others.count() == rows.count()
    plan = others._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
