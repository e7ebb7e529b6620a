"""Stored tables that spare work: files left alone, joins without a shuffle, answers from footers."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from ledgerloom.operators.review import effective_decisions
from ledgerloom.plans.staging import staging_rows
from ledgerloom.plans.updates import edit_files, update_files, update_requests_apply
from ledgerloom.sources.file_table import FileTable
from ledgerloom.sources.warehouse import Warehouse
from tests.test_update_requests import REQ_DDL


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_edit_replaces_one_file(spark, tiny):
    table = FileTable(Warehouse(spark, tempfile.mkdtemp(prefix="files-")), "staging")
    staged = staging_rows(spark, tiny)
    table.create(staged.repartitionByRange(6, "trn_id"))
    before, first = table.files(), staged.orderBy("trn_id").first()
    request = [(1, datetime(2025, 1, 1), [("category", "Edited")], [("trn_id", first.trn_id)]),
               (2, datetime(2025, 1, 1), [("category", "Nobody")], [("trn_id", "unknown")])]
    assert edit_files(table, spark.createDataFrame(request, REQ_DDL)) == 1
    after = table.files()
    assert len(before) == 6 and len(set(before) & set(after)) == 5
    assert {r.trn_id for r in table.read().where("category = 'Edited'").collect()} == {first.trn_id}
    assert table.read().count() == staged.count()
    assert edit_files(table, spark.createDataFrame(request[1:], REQ_DDL)) == 0 and table.files() == after


def test_edits_by_file_equal_edits_of_the_whole_table(spark, tiny):
    got, want = (sorted(map(str, job(spark, tiny).collect())) for job in (update_files, update_requests_apply))
    assert got == want


def test_staging_progress_reads_no_rows(spark, tiny, monkeypatch):
    from ledgerloom.operators.incremental import staged_until
    path = Warehouse(spark, tempfile.mkdtemp(prefix="footer-")).path("staging")
    staging_rows(spark, tiny).write.parquet(path)
    frame = type(spark.range(1))
    plans, collect = [], frame.collect

    def seen(df):
        plans.append(plan_of(df))
        return collect(df)

    monkeypatch.setattr(frame, "collect", seen)
    found = staged_until(spark, path)
    monkeypatch.undo()
    assert "PushedAggregation: [MAX(trn_unix), COUNT(*)]" in plans[0]
    assert tuple(found.first()) == tuple(spark.read.parquet(path).agg(F.max("trn_unix"), F.count("*")).first())
