"""Loads, rule deliveries and history repairs on tables that last between runs."""

import json
from collections import Counter, defaultdict

import pytest

from ledgerloom.operators.ledger import compact_ledger
from ledgerloom.plans import  rules
from ledgerloom.plans.staging import refreshed_warehouse, staging_rows
from ledgerloom.sources.dictionary import parse_rule_cells, read_rules_csv
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse
from tests.rows import rule_cells


def multiset(df):
    return Counter(map(tuple, df.collect()))


def test_restaging_leaves_staging_as_built_with_the_new_rules(spark, tiny):
    warehouse = refreshed_warehouse(spark, tiny, "restage")
    raw = read_table(spark, tiny, "raw_transactions")
    decisions = read_table(spark, tiny, "review_decisions").limit(0)
    rules.write_by_code(staging_rows(spark, tiny), warehouse)
    cells = read_table(spark, tiny, "mcc_rules_next")
    assert rules.restage_changed_rules(raw, decisions, cells, warehouse).count() > 0
    full = rules.enrich_transactions(raw, rules.stored_dictionary(warehouse), rules.valid_rules(cells))
    assert multiset(rules.staging_by_code(warehouse)) == multiset(full)
    assert rules.restage_changed_rules(raw, decisions, cells, warehouse).count() == 0


def test_proposed_rules_file_reads_back_as_rules(spark):
    warehouse = Warehouse.fresh(spark, "proposals")
    proposals = spark.createDataFrame(
        [(742, 'Pets; "vets"', 2, 3, 0, 1), (5411, "Їжа", 1, 1, 1, 0)],
        "originalMcc bigint, category string, agreeing bigint, decided bigint, rules bigint, pending bigint")
    rules.store_proposals(proposals, warehouse)
    parsed = parse_rule_cells(read_rules_csv(spark, warehouse.path(rules.PROPOSALS_FILE)))
    assert multiset(parsed) == {("742", 742, 'Pets; "vets"', None, False, True): 1,
                                ("5411", 5411, "Їжа", None, False, True): 1}


def test_reordered_and_respelled_rules_are_no_change(spark):
    old = rule_cells(spark, [("0742", "Pets", "", "True"), ("5411", "Food", "", ""), ("5411", "Food", "", "")])
    new = rule_cells(spark, [("5411", "Food", "", ""), ("742 ", "Pets", "", "TRUE"), ("9999", "New", "", "")])
    changed = rules.changed_codes(rules.valid_rules(old), rules.valid_rules(new))
    assert {r.mcc for r in changed.collect()} == {5411, 9999}


def body_items(body):
    try:
        items = json.loads(body)
    except ValueError:
        return None
    return items if isinstance(items, list) else None


def expected_repairs(ledger, pages):
    """Repairs found one transaction and one range at a time."""
    fetched, chains = {}, defaultdict(dict)
    ends, owner = defaultdict(int), {}
    for p in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
        chain = (p.fetch_id, p.range_from)
        ends[chain], owner[chain] = max(ends[chain], p.range_to), p.account_id
        items = body_items(p.body)
        if items is None:
            continue
        chains[chain][p.page_no] = (p.range_to, items)
        for item in reversed(items):
            fetched[p.account_id, item["id"]] = item
    spans = defaultdict(list)
    for chain, end in ends.items():
        number, wanted, complete = 0, None, False
        while number in chains[chain]:
            range_to, items = chains[chain][number]
            if wanted is not None and range_to != wanted:
                break
            if len(items) < 500:
                complete = True
                break
            number, wanted = number + 1, items[-1]["time"]
        spans[owner[chain]].append((chain[1], end, complete))
    stored = {(r.account_id, r.id): r for r in ledger}
    repairs = set()
    for key, item in fetched.items():
        old = stored.get(key)
        if old is None:
            repairs.add((*key, "add", item["time"], None, item["amount"]))
        elif any(old[c] != item.get(c) for c in
                 ("hold", "amount", "commissionRate", "cashbackAmount", "balance")):
            repairs.add((*key, "change", item["time"], old.amount, item["amount"]))
    for key, old in stored.items():
        covering = [done for start, end, done in spans[key[0]] if start <= old.time <= end]
        if key not in fetched and covering and all(covering):
            repairs.add((*key, "remove", old.time, old.amount, None))
    return repairs
