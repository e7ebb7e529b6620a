"""Streams that follow transactions across restarts, repaired staging, and files with odd text."""

import json
import tempfile
from datetime import datetime, timezone

from ledgerloom.operators.enrich import enrich_transactions
from ledgerloom.operators.ledger import compact_ledger
from ledgerloom.operators.review import categories_by_frequency, effective_decisions
from ledgerloom.plans.dimensions import load_dictionary_files, stored_dictionary, stored_dimensions
from ledgerloom.plans.staging import refreshed_warehouse, restore_staging
from ledgerloom.sources.statements import field_profile
from ledgerloom.sources.warehouse import Warehouse
from tests.rows import raw_rows, rule_cells

DAY = 86_400
START = 1_704_067_200


def test_staging_takes_the_rules_of_its_own_time(spark, tiny):
    warehouse = refreshed_warehouse(spark, tiny, "rules-test")
    raw = raw_rows(spark, [dict(account_id="a", id=f"t{t}", time=t, originalMcc=5411, amount=-1, balance=0)
                           for t in (5, 9, 10, 19, 20, 30)])
    deliveries = [(20, rule_cells(spark, [("742", "Pets", "", "")])),
                  (0, rule_cells(spark, [("5411", "First", "", ""), ("5411", "Twice", "", "")])),
                  (10, rule_cells(spark, [("5411", "Second", "", "")]))]
    restore_staging(raw, deliveries, warehouse)
    got = sorted((r.trn_unix, r.category) for r in warehouse.read("stg_transactions")
                 .select("trn_unix", "category").distinct().collect())
    assert got == [(5, "First"), (5, "Twice"), (9, "First"), (9, "Twice"), (10, "Second"), (19, "Second"),
                   (20, "Other"), (30, "Other")]


def test_delivered_files_keep_odd_text(spark):
    """Files made up for this test, with quotes, separators and line breaks in their texts."""
    folder = tempfile.mkdtemp(prefix="delivery-")
    odd = ' "Café"; a\nb\tПривіт\\ '
    for lang in ("en", "uk"):
        with open(f"{folder}/{lang}.json", "w") as f:
            json.dump([{"mcc": "0742", "group": None, "shortDescription": odd + lang, "fullDescription": None}], f)
    with open(f"{folder}/rules.csv", "w") as f:
        quoted = odd.replace('"', '""')
        f.write(f'mcc;category;comment;handle_marker\n0742;"{quoted}";NA;True\nn/a;Lost;;\n')
    warehouse = Warehouse(spark, f"{folder}/tables")
    written = load_dictionary_files(spark, {k: f"{folder}/{k}.json" for k in ("en", "uk")},
                                    f"{folder}/rules.csv", warehouse)
    assert written == {"mcc_en": 1, "mcc_ua": 1, "mcc_handling": 1}
    got = {r.table_name: r for r in stored_dimensions(warehouse).collect()}
    assert got["mcc_en"].short_description == odd + "en" and got["mcc_ua"].short_description == odd + "uk"
    assert (got["mcc_handling"].mcc, got["mcc_handling"].category, got["mcc_handling"].comment) == ("742", odd, "NA")


def test_field_profile_tells_types_apart(spark):
    """Bodies made up for this test."""
    pages = spark.createDataFrame([
        ("a", datetime(2025, 1, 2), '[{"id": "x", "Id": 1, "v": null}, 5, {"v": [1]}]'),
        ("b", datetime(2025, 1, 1), '[{"id": "y", "v": 1.5}, {"id": true, "v": {"k": 1}, "a b": ""}]'),
        ("b", datetime(2025, 1, 1), '{"errorDescription": "made up"}'), ("b", datetime(2025, 1, 1), '[{"id'),
    ], "account_id string, fetched_at timestamp, body string")
    got = {(r.field, r.type): (r["items"], r.accounts, r.first_fetched_at.day, r.in_raw)
           for r in field_profile(pages, ["id", "v"]).collect()}
    assert got == {("id", "string"): (2, 2, 1, True), ("id", "boolean"): (1, 1, 1, True),
                   ("Id", "number"): (1, 1, 2, False), ("v", "null"): (1, 1, 2, True),
                   ("v", "array"): (1, 1, 2, True), ("v", "number"): (1, 1, 1, True),
                   ("v", "object"): (1, 1, 1, True), ("a b", "string"): (1, 1, 1, False)}
