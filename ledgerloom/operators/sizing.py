"""Broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a job ships whole to every executor.  The code
# dictionaries and rule sets hold a few hundred rows; this bound keeps a
# malformed or unexpectedly grown input from being broadcast.
MAX_BROADCAST_ROWS = 200_000

# Bits that tell which keys occur, see split_by_key.
KEY_MARKS = 1 << 27


def proven_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counted anew each time."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  A larger side is returned unmarked, and the planner
    falls back to a shuffled join.
    """
    if proven_small(df, max_rows):
        return F.broadcast(df)
    return df


def split_by_key(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of ``keys`` in their columns ``on``, and those that surely have none.

    Few rows of a large table usually have such a key, so only those need a shuffle to meet
    what belongs to it.  Each key marks one of ``KEY_MARKS`` bits by its hash, and the marks are
    shipped to the rows: at most two million numbers, however many keys there are.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(KEY_MARKS))
    word, bit = F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")
    marks = keys.select(word.alias("_word"), bit.alias("_bit")) \
        .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    marked = rows.join(F.broadcast(marks), word == F.col("_word"), "left")
    has = F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False))
    return marked.where(has).select(*rows.columns), marked.where(~has).select(*rows.columns)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread CPU-heavy input over the cluster when its scan has too few splits.

    A large table arrives in many file splits and is returned unchanged.  A
    table stored as a few large row groups would put all its rows into a few
    tasks; it is then dealt round-robin over ``min_partitions`` partitions
    (default: the session's parallelism) before the costly work.

    Call it on scans: asking a plan with shuffles for its partition count
    would run those shuffles early under adaptive execution.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
