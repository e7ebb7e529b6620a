"""Edit requests give what applying them one by one gives."""

from decimal import Decimal

from ledgerloom.operators.updates import _with_routed, apply_requests, matched_counts, request_report

STAGING_DDL = ("account_id string, trn_id string, trn_unix bigint, ts timestamp_ntz, "
               "bank_description string, mcc bigint, mcc_group_description string, "
               "mcc_short_description string, category string, comment string, handle_marker boolean, "
               "amount decimal(19,2), cashback_amount decimal(19,2), rest_balance decimal(19,2)")
REQ_DDL = ("request_id bigint, received_at timestamp, "
           "set_values array<struct<name:string,value:string>>, "
           "where_values array<struct<name:string,value:string>>")

TRUE = {"true", "t", "yes", "y", "1"}
FALSE = {"false", "f", "no", "n", "0"}
TYPES = {"account_id": "s", "trn_id": "s", "category": "s", "comment": "s", "handle_marker": "b",
         "amount": "d", "mcc": "i", "trn_unix": "i", "bank_description": "s"}


def convert(name, value):
    """Python statement of the conversion rules; raises on a bad value."""
    if value is None:
        return None
    t = TYPES[name]
    if t == "s":
        return value
    v = value.strip()
    if t == "b":
        if v.lower() in TRUE:
            return True
        if v.lower() in FALSE:
            return False
        raise ValueError(value)
    if t == "i":
        return int(v)
    return Decimal(v).quantize(Decimal("0.01"))


def brute_force(rows, requests):
    rows = [dict(r) for r in rows]
    report = {}
    for rid, _, sets, wheres in sorted(requests, key=lambda q: (q[1], q[0])):
        names = [n for n, _ in sets] + [n for n, _ in wheres]
        if not sets:
            report[rid] = (False, "empty set", 0)
            continue
        if any(n not in TYPES for n in names):
            report[rid] = (False, "unknown column", 0)
            continue
        try:
            sv = [(n, convert(n, v)) for n, v in sets]
            wv = [(n, convert(n, v)) for n, v in wheres]
        except (ValueError, ArithmeticError):
            report[rid] = (False, "bad value", 0)
            continue
        hit = 0
        for r in rows:
            if all(v is not None and r[n] == v for n, v in wv):
                hit += 1
                for n, v in sv:
                    r[n] = v
        report[rid] = (True, None, hit)
    return rows, report


def test_requests_apply_in_order_like_one_by_one(spark):
    # Made-up staging rows and edit requests, including invalid and unrouted ones.
    base = [("a", f"t{i}", i, None, "d", 5411, None, None, "Other", "Other", True,
             Decimal("-1.00"), None, None) for i in range(6)] + \
           [("a", "t1", 1, None, "d", 5411, None, None, "Other", "Other", True,
             Decimal("-1.00"), None, None)]
    staging = spark.createDataFrame(base, STAGING_DDL)
    reqs = [
        (1, "2024-01-01 00:00:00", [("category", "Food"), ("handle_marker", "off")], [("trn_id", "t1")]),
        (2, "2024-01-01 00:00:00", [("category", "Food"), ("handle_marker", " No ")], [("trn_id", "t1")]),
        (3, "2024-01-02 00:00:00", [("comment", "it's fine")], [("category", "Food")]),
        (4, "2024-01-03 00:00:00", [], [("trn_id", "t2")]),
        (5, "2024-01-04 00:00:00", [("categroy", "X")], [("trn_id", "t2")]),
        (6, "2024-01-05 00:00:00", [("amount", "12.50")], [("trn_id", "t2"), ("account_id", "a")]),
        (7, "2024-01-06 00:00:00", [("category", None)], [("trn_id", "t3")]),
        (8, "2024-01-07 00:00:00", [("category", "Never")], [("trn_id", None)]),
        (9, "2024-01-08 00:00:00", [("handle_marker", "1")], [("comment", "it's fine")]),
        (10, "2024-01-09 00:00:00", [("category", "Gone")], [("trn_id", "nope")]),
        (0, "2024-01-09 00:00:00", [("amount", "1.2.3")], [("trn_id", "t4")]),
    ]
    import datetime as dt
    rows = [(rid, dt.datetime.fromisoformat(ts), [{"name": n, "value": v} for n, v in s],
             [{"name": n, "value": v} for n, v in w]) for rid, ts, s, w in reqs]
    requests = spark.createDataFrame(rows, REQ_DDL)
    cols = STAGING_DDL.split(", ")
    names = [c.split(" ")[0] for c in cols]
    want_rows, want_report = brute_force([dict(zip(names, r)) for r in base],
                                         [(rid, ts, s, w) for rid, ts, s, w in reqs])
    for slice_size in (10_000, 1):
        applied = apply_requests(staging, requests, max_unrouted=slice_size).persist()
        got = sorted(tuple(r[n] for n in names) for r in applied.drop("_hits").collect())
        assert got == sorted(tuple(r[n] for n in names) for r in want_rows)
        report = {r.request_id: (r.accepted, r.reason, r.matched)
                  for r in request_report(requests, matched_counts(applied)).collect()}
        assert report == want_report


def test_stored_requests_match_a_one_by_one_replay(spark, sf001):
    from ledgerloom.plans.staging import staging_rows
    from ledgerloom.plans.updates import update_request_validation, update_requests_apply
    from ledgerloom.sources.tables import read_table
    staged = staging_rows(spark, sf001)
    names = staged.columns
    base = [r.asDict() for r in staged.collect()]
    requests = [(r.request_id, r.received_at, [(e.name, e.value) for e in r.set_values],
                 [(e.name, e.value) for e in r.where_values])
                for r in read_table(spark, sf001, "update_requests").collect()]
    want_rows, want_report = brute_force(base, requests)
    got_report = {r.request_id: (r.accepted, r.reason, r.matched)
                  for r in update_request_validation(spark, sf001).collect()}
    assert got_report == want_report
    got_rows = sorted(tuple(r[n] for n in names) for r in update_requests_apply(spark, sf001).collect())
    assert got_rows == sorted(tuple(r[n] for n in names) for r in want_rows)


def test_rows_that_no_request_names_are_not_shuffled(spark):
    """The staging rows reach their requests through hashes of the named transactions."""
    rows = spark.createDataFrame([("a", f"t{k}") for k in range(9)] + [("a", None)], "account_id string, trn_id string")
    named = spark.createDataFrame([("t3", [1]), ("elsewhere", [2])], "_route string, _routed array<int>")
    joined = _with_routed(rows, named)
    assert "LeftAnti, BuildRight" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((str(r.trn_id), r._routed) for r in joined.collect() if r._routed) == [("t3", [1])]
    assert joined.count() == 10


def test_a_table_edited_by_files_is_stored_without_a_shuffle(spark, tiny, tmp_path, monkeypatch):
    """Raw rows in as many files as there are cores are staged where they are read."""
    from ledgerloom.plans import updates
    from ledgerloom.sources.file_table import FileTable
    from ledgerloom.sources.tables import read_table
    for name in ("raw_transactions", "mcc_codes", "mcc_rules", "update_requests"):
        files = 16 if name == "raw_transactions" else 1
        read_table(spark, tiny, name).repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")
    plans, create = [], FileTable.create

    def observed(table, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        create(table, rows)

    monkeypatch.setattr(FileTable, "create", observed)
    edited = updates.update_files(spark, str(tmp_path))
    assert "Repartition" not in plans[0] and "Sort" not in plans[0]
    assert sorted(map(str, edited.collect())) == sorted(map(str, updates.update_requests_apply(spark, tiny).collect()))
