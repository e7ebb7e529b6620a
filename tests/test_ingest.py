"""Loading statement pages: quarantine, replays, schema widening and page chains."""

import datetime as dt
import json
import tempfile

import pytest
from ledgerloom.plans.ingest import combined_transactions
from ledgerloom.sources.statements import (
    extra_item_fields, item_schema, quarantined_pages, statement_items,
)

PAGES_DDL = ("page_id bigint, fetch_id bigint, account_id string, range_from bigint, range_to bigint, "
             "page_no int, fetched_at timestamp, body string")


def item(i, t, **extra):
    return {"id": f"t{i}", "time": t, "amount": -100, "balance": 1000, **extra}


def page(pid, body, fetch=1, account="a", rfrom=0, rto=10_000, no=0, minute=0):
    text = body if isinstance(body, str) else json.dumps(body)
    return (pid, fetch, account, rfrom, rto, no, dt.datetime(2025, 1, 1, 0, minute), text)


def test_quarantine_reasons_and_retries(spark):
    # Made-up pages: an error answer, a valid page, a body cut off on purpose, an empty page.
    pages = spark.createDataFrame([
        page(1, '{"errorDescription": "Too many requests"}', minute=1),
        page(2, [item(1, 5)], minute=2),
        page(3, '[{"id": "t9", "time"', no=1, minute=3),
        page(4, [], no=2, minute=4),
    ], PAGES_DDL)
    got = {r.page_id: (r.reason, r.message, r.retried) for r in quarantined_pages(pages).collect()}
    assert got == {1: ("error", "Too many requests", True), 3: ("unparseable", None, False)}


def test_repeated_items_take_the_latest_page_then_first_position(spark):
    pages = spark.createDataFrame([
        page(1, [item(1, 5, hold=True), item(1, 4)], minute=1),
        page(2, [item(1, 5, hold=False)], minute=2),
        page(3, [item(2, 7, description="first"), item(2, 7, description="second")], minute=3),
    ], PAGES_DDL)
    got = {r.id: (r.time, r.hold, r.description) for r in combined_transactions(pages).collect()}
    assert got == {"t1": (5, False, None), "t2": (7, None, "first")}


def _full(i0, n, t0):
    return [item(i0 + k, t0 - k) for k in range(n)]


def test_odd_elements_cost_no_other_item(spark):
    # Bodies made up for this test: arrays that hold more than objects.
    pages = spark.createDataFrame(
        [(1, "a", '[{"id": "x", "time": 5}, 5, null]'), (2, "a", '["t", {"id": "y"}]')],
        "page_id long, account_id string, body string")
    assert sorted((r.page_id, r.item_pos, r.id) for r in statement_items(pages).collect()) == [
        (1, 0, "x"), (2, 1, "y")]


def test_item_fields_with_taken_names_are_renamed(spark):
    pages = spark.createDataFrame(
        [(1, "a", '[{"id": "x", "account_id": "other", "Amount": "7", "amount": 3, "note": "n"}]')],
        "page_id long, account_id string, body string")
    schema = item_schema(extra_item_fields(pages))
    row = statement_items(pages, schema).first()
    assert (row.account_id, row.item_account_id, row.item_Amount, row.amount, row.note) == (
        "a", "other", "7", 3, "n")
