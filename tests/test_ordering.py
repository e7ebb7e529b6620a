"""The bucketed ordering helpers give what a plain per-key window gives."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import first_in_order, number_in_order, time_bucket, with_previous


def _rows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rnd.randrange(20)}"
        t = rnd.randrange(0, 50) if i % 17 else None
        rows.append((key, f"id{i:05d}", t, rnd.choice(["x", "y", None])))
    return spark.createDataFrame(rows, "k string, id string, t bigint, g string")


def test_numbering_matches_a_plain_window(spark):
    df = _rows(spark)
    order = [F.col("t").isNull(), F.col("t"), F.col("id")]
    got = {(r.k, r.id): r.position for r in
           number_in_order(df, ["k"], order, time_bucket("t", 7)).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {(r.k, r.id): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want


def test_previous_row_matches_lag(spark):
    df = _rows(spark).where(F.col("t").isNotNull())
    got = {(r.k, r.id): (r.prev_found, r.prev_id) for r in
           with_previous(df, ["k"], ["t", "id"], time_bucket("t", 5), ["id"]).collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {(r.k, r.id): (r.p is not None, r.p)
            for r in df.withColumn("p", F.lag("id").over(w)).collect()}
    assert got == want


def test_first_in_order_takes_the_minimum_row(spark):
    df = _rows(spark)
    got = {r.k: r.id for r in first_in_order(
        df, ["k"], [F.col("t").isNull(), F.col("t"), F.col("id")], ["id"]).collect()}
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    want = {r.k: r.id for r in df.withColumn("n", F.row_number().over(w)).where("n = 1").collect()}
    assert got == want
