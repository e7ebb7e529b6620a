"""File sources and the paged statement fetch."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.ingest import combined_transactions
from ledgerloom.sources.dictionary import flatten_dictionary, parse_rule_cells, read_dictionary_json, read_rules_csv
from ledgerloom.sources.statement_fetch import (
    FetchFailed, FetchPolicy, fetch_statements, read_range, request_report,
)
from ledgerloom.sources.warehouse import Warehouse


def test_dictionary_file_flattens(spark):
    folder = tempfile.mkdtemp(prefix="dict-")
    path = os.path.join(folder, "en.json")
    with open(path, "w") as f:
        json.dump([{"mcc": "0742", "group": {"type": "AS", "description": "Agricultural"},
                    "shortDescription": "Vets", "fullDescription": "Veterinary services"},
                   {"mcc": "5411", "shortDescription": "Groceries"}], f)
    rows = {r.mcc: r for r in flatten_dictionary(read_dictionary_json(spark, path, "en")).collect()}
    assert rows["0742"].group_description == "Agricultural" and rows["0742"].lang == "en"
    assert rows["5411"].group_type is None and rows["5411"].full_description is None


def test_rule_file_keeps_na_and_reads_empty_cells_as_empty(spark):
    folder = tempfile.mkdtemp(prefix="rules-")
    path = os.path.join(folder, "rules.csv")
    with open(path, "w") as f:
        f.write("mcc;category;comment;handle_marker\n0742;Pets;;False\n5411;Food;NA;\n")
    got = {r.raw_mcc: r for r in parse_rule_cells(read_rules_csv(spark, path)).collect()}
    assert (got["0742"].mcc, got["0742"].comment, got["0742"].handle_marker) == (742, None, False)
    assert (got["5411"].comment, got["5411"].handle_marker, got["5411"].valid) == ("NA", None, True)


# A made-up bank: each account holds items at the given times, newest first,
# returned for inclusive bounds [lo, hi], at most `size` per answer.
def fake_bank(times_by_account, size, failures=None):
    failures = dict(failures or {})

    def fetch(account, lo, hi):
        if failures.get(account, 0) > 0:
            failures[account] -= 1
            raise ConnectionError("made-up outage")
        items = [{"id": f"{account}-{i}", "time": t, "amount": -1, "balance": 0}
                 for i, t in enumerate(times_by_account[account]) if lo <= t <= hi]
        return sorted(items, key=lambda x: -x["time"])[:size]
    return fetch


def test_every_item_arrives_once_after_combining(spark):
    counts = {"a": 499, "b": 500, "c": 1200, "d": 0}
    bank = fake_bank({k: list(range(1000, 1000 + n)) for k, n in counts.items()}, size=500)
    ranges = spark.createDataFrame([(k, 0, 10_000) for k in counts],
                                   "account_id string, range_from bigint, range_to bigint")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="fetch-"))
    pages = fetch_statements(ranges, bank, warehouse, run=3)
    got = combined_transactions(pages).groupBy("account_id").agg(F.count_distinct("id"), F.count("id"))
    assert {tuple(r) for r in got.collect()} == {(k, n, n) for k, n in counts.items() if n}
    report = {(r.account_id, r.page_no): (r.range_to, r["items"], r.oldest, r.stalled)
              for r in request_report(pages).collect()}
    assert report["c", 1] == (1700, 500, 1201, False) and report["d", 0] == (10_000, 0, None, False)
    assert report["b", 1] == (1000, 1, 1000, False) and len(report) == 1 + 2 + 3 + 1
    assert pages.select("page_id").distinct().count() == pages.count()


def test_a_full_page_in_one_second_stalls():
    bank = fake_bank({"a": [7] * 500}, size=500)
    pages = list(read_range(bank, "a", 0, 100))
    assert [(upper, number, stalled) for upper, number, _, stalled in pages] == [(100, 0, False), (7, 1, True)]


def test_one_failure_is_retried_and_two_fail():
    slept = []
    ok = fake_bank({"a": [5]}, size=500, failures={"a": 1})
    assert len(list(read_range(ok, "a", 0, 10, FetchPolicy(delay=61, sleep=slept.append)))) == 1
    assert slept == [61]
    bad = fake_bank({"a": [5]}, size=500, failures={"a": 2})
    with pytest.raises(FetchFailed):
        list(read_range(bad, "a", 0, 10, FetchPolicy(sleep=lambda s: None)))


def test_export_rerun_replaces_the_months(spark, tiny):
    from ledgerloom.plans.review import review_decisions_apply
    from ledgerloom.plans.staging import export_by_month
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="export-"))
    current = review_decisions_apply(spark, tiny)
    export_by_month(current, warehouse, "by_month")
    export_by_month(current, warehouse, "by_month")
    back = warehouse.read("by_month")
    assert back.count() == current.count()
    assert back.select("month").distinct().count() == current.select(
        F.substring(F.col("ts").cast("string"), 1, 7)).distinct().count()


def test_accounts_are_fetched_side_by_side(spark):
    """Ranges that a grouping by account brings are still dealt over all partitions."""
    parts = 2 * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        accounts = spark.range(500).select(F.col("id").cast("string").alias("account_id")).distinct()
        warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="fetch-test-"))
        pages = fetch_statements(accounts.selectExpr("account_id", "0L range_from", "9L range_to"),
                                 lambda account, lo, hi: [], warehouse)
        assert pages.count() == 500
        assert warehouse.read("request_ranges/batch-00000000").select("_metadata.file_path").distinct().count() == parts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_neighbouring_accounts_are_fetched_one_after_another(spark):
    ranges = spark.range(2000).selectExpr("lpad(id, 4, '0') account_id", "0L range_from", "9L range_to")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="fetch-test-"))
    pages = fetch_statements(ranges.repartition(7), lambda account, lo, hi: [], warehouse)
    tasks = pages.groupBy(F.shiftright("page_id", 24).alias("task")).agg(
        F.min("account_id").alias("first"), F.max("account_id").alias("last"),
        F.min_by("account_id", "page_id").alias("asked_first")).orderBy("first").collect()
    assert len(tasks) > 1 and all(a["last"] < b["first"] for a, b in zip(tasks, tasks[1:]))
    assert all(task.asked_first == task.first for task in tasks)
