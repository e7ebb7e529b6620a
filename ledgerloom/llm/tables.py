"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.sizing import bounded_broadcast
from ledgerloom.workspace import run_folder

# Bytes of text that a task turns into word arrays at once.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# Bytes of text that documents grouped for one call may hold on average.
GROUP_BYTES = 64 << 20


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from a table in the cluster's shared folder.

    Later steps read the stored rows, also after an executor is lost, and plan from
    them alone.  The table stays below ``spark.checkpoint.dir`` until that is cleared.
    """
    path = run_folder(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_groups(docs: DataFrame) -> int:
    """Into how many groups to deal ``docs`` so that a group's texts fit a task's memory.

    Grows with the texts, and is at least the session's number of shuffle partitions.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(docs), -(-size // GROUP_BYTES))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``slice_bytes`` of text, at most 4096 rows.

    Yields the rows, the UTF-8 bytes of all their texts one after another, and the
    positions at which each text starts and the last one ends.  Null texts are empty.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1
        stop = min(max(stop, start + 1), start + SLICE_ROWS, len(texts))
        part = offsets[start:stop + 1]
        yield batch.slice(start, stop - start), data[part[0]:part[-1]], part - part[0]
        start = stop


def join_split(left: DataFrame, right: DataFrame, key: str, spread_by: str,
               rows_per_part: int = 512, how: str = "inner") -> DataFrame:
    """Join on ``key`` where a few keys may hold any share of ``left``'s rows.

    ``right`` has one row per key.  Keys with more than ``rows_per_part`` rows are dealt
    over several parts by the value of ``spread_by``; only their right rows are repeated,
    once per part, so the copies never outnumber ``left``'s rows.
    """
    hot = (left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
           .where("_parts > 1"))
    hot = settled(hot)
    if hot.isEmpty():
        return left.join(right, key, how)
    hot = bounded_broadcast(hot)
    dealt = left.join(hot, key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(spread_by), F.coalesce("_parts", F.lit(1))))
    copied = right.join(hot, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [key, "_part"], how).drop("_part")


def bounded_sample(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, spread evenly by the hash of ``keys``.

    Only rows below a hash limit leave their tasks, so no task sends more than its share.
    When copies share so few hashes that none lies below the limit, any rows will do.
    """
    share = min(1.0, 0.97 * rows / max(df.count(), 1))
    limit = min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)
    sample = df.where(F.xxhash64(*keys) <= F.lit(limit).cast("long")).limit(rows)
    return df.limit(rows) if share < 1 and sample.isEmpty() else sample
