"""Results do not depend on the session time zone."""

import pytest

from ledgerloom.plans import ingest, reports, review, staging


@pytest.mark.parametrize("job", [
    staging.staging_backfill_monthly, reports.account_monthly_summary, reports.rolling_30d_spend,
    review.oldest_pending_per_account, review.review_throughput, ingest.statement_windows,
    ingest.initial_cursor,
], ids=lambda f: f.__name__)
def test_same_rows_in_another_zone(spark, tiny, job):
    utc = sorted(map(tuple, job(spark, tiny).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, job(spark, tiny).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
