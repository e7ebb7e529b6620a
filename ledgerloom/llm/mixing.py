"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in random order.  A document's virtual
finish time is the number of its source's words up to its end, divided by the
source's target; the mix takes documents in order of finish time until the total
budget is used up.  A source whose target exceeds its size is queued again from its
start, at most ``most`` times in all.

Everything is built from DataFrame functions.  A source may hold any share of the
rows: running totals are taken within slices of a source, and the slices' sums are
added up in a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2

# Slices of each source (a power of two), and of the virtual time until every target is met.
SLICE_BITS = 12
TIME_STEPS = 8192


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST) -> DataFrame:
    """Words to take from each source: (queue, source_size) gains ``target``.

    Sources in order of ``queue`` have the given weights, repeating.  They share
    ``share`` times all words by weight, but none gets more than ``most`` times its
    size; what it leaves is shared by the others.  In the end every source below its
    limit gets the same number of words per unit of weight.  With the sources in
    order of limit per weight, those that reach their limit come first.
    """
    table = Window.partitionBy()
    by_limit = Window.orderBy("full_at", "queue")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(Window.orderBy("queue")) - 1) % len(weights) + 1)
    limit = most * F.col("source_size")
    ahead = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(table)
                    - F.coalesce(F.sum(limit).over(ahead), F.lit(0)))
        .withColumn("unit", F.col("left") / (
            F.sum("weight").over(table) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))))
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("unit"), F.col("unit")))
                    .over(table))
        .select("queue", "source_size",
                F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit))
                .alias("target"))
    )


def mix_sources(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                seed: int = 7, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST) -> DataFrame:
    """Return (document, size, source_size, target, copies) for every row of ``docs``.

    ``document`` is the whole input row as a struct, so its columns may have any names.
    ``copies`` says how often the mix takes the document, from 0 to ``most``.  A null
    source is a source of its own and comes last.  The order of documents hangs on
    ``key`` and ``seed`` alone, so reruns agree; rows with equal keys queue by size.
    Rows of size 0, and tables without words, are taken 0 times.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    rows = docs.select(
        F.struct("*").alias("document"), size.alias("size"), draw.alias("draw"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("?")).alias("queue"),
        F.shiftrightunsigned(draw, 64 - SLICE_BITS).alias("slice"),
    )
    slices = rows.groupBy("queue", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("queue").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, most)
    before = F.sum("slice_size").over(Window.partitionBy("queue").orderBy("slice"))
    offsets = slices.select("queue", "slice", (before - F.col("slice_size")).alias("offset"))
    queued = Window.partitionBy("queue", "slice").orderBy("draw", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    timed = (
        rows.join(offsets.join(targets, "queue"), ["queue", "slice"])
        .withColumn("done", F.col("offset") + F.sum("size").over(queued))
        .withColumn("passes", F.when(F.col("size") > 0, F.transform(
            F.sequence(F.lit(0), F.lit(most - 1)),
            lambda k: F.struct(((F.col("done") + k * F.col("source_size")) / F.col("target"))
                               .alias("finish"), F.col("draw").alias("draw"), k.alias("pass")))))
    )
    end = _budget_end(timed, targets)
    step, place = _time_step(F.col("p.finish")), F.col("p")
    taken = F.size(F.filter("passes", lambda p: (_time_step(p["finish"]) < F.col("last_step"))
                            | ((_time_step(p["finish"]) == F.col("last_step"))
                               & F.coalesce(p <= F.col("last"), F.lit(False)))))
    return timed.crossJoin(F.broadcast(end)).select(
        "document", "size", "source_size", "target",
        F.when(F.col("size") > 0, taken).otherwise(0).alias("copies"))


def _time_step(finish: Column) -> Column:
    return F.least(F.floor(finish * TIME_STEPS), F.lit(2 * TIME_STEPS)).cast("long")


def _budget_end(timed: DataFrame, targets: DataFrame) -> DataFrame:
    """One row: the time step in which the budget runs out, and the last pass taken in it.

    Sums per step, a table of bounded size, find the step; only its rows are sorted.
    """
    queue = timed.select("size", F.explode("passes").alias("p")).withColumn(
        "step", _time_step(F.col("p.finish")))
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("budget"))
    steps = (
        queue.groupBy("step").agg(F.sum("size").alias("words"))
        .withColumn("until", F.sum("words").over(Window.orderBy("step")))
        .crossJoin(F.broadcast(budget)).where("until > budget")
        .agg(F.min(F.struct("step", (F.col("budget") - F.col("until") + F.col("words"))
                            .alias("room"))).alias("s"))
        .select(F.coalesce("s.step", F.lit(2 * TIME_STEPS + 1)).alias("last_step"), "s.room")
    )
    running = F.sum("size").over(Window.orderBy("p").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    last = (
        queue.join(F.broadcast(steps), F.col("step") == F.col("last_step"))
        .withColumn("running", running).where("running <= room").agg(F.max("p").alias("last"))
    )
    return steps.select("last_step").crossJoin(last)
