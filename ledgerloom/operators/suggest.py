"""Suggesting categories for pending transactions from earlier decisions.

The model is a table of the most frequent label per feature value, learned
with grouped aggregations: per merchant category code, and overall.  A
transaction takes the label of its first level whose key was seen in
training, with that key's share of the label as the confidence.

On held-out decisions, words of the merchant's name, amount, hour, weekday and account
added nothing to the code in a naive Bayes model, so they are not features.  Fitting and
predicting are joins and aggregations; nothing per-row runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Levels in the order they are tried, and the labelled rows a key needs to be
# used.  The overall level has one key, the empty string, shared by all rows.
LEVELS = [("mcc", 1), ("overall", 1)]


def features(df: DataFrame, mcc: str = "originalMcc") -> DataFrame:
    """Add the feature keys of every level."""
    return df.withColumn("f_mcc", F.col(mcc).cast("string")).withColumn("f_overall", F.lit(""))


def fit(labelled: DataFrame) -> DataFrame:
    """Learn (level, key, label, confidence, support) from rows with features and ``label``.

    Per key the most frequent label wins, ties to the smallest label.
    """
    parts = []
    for level, _ in LEVELS:
        counts = labelled.where(F.col(f"f_{level}").isNotNull()).groupBy(
            F.col(f"f_{level}").alias("key"), "label").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.withColumn("level", F.lit(level)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    best = counts.groupBy("level", "key").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("label").alias("label"))).alias("_b"),
        F.sum("n").alias("support"))
    return best.select("level", "key", F.col("_b.label").alias("label"),
                       (-F.col("_b.neg") / F.col("support")).cast("double").alias("confidence"),
                       F.col("support").cast("bigint").alias("support"))


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggestion`` and ``confidence`` to rows carrying the feature keys."""
    out = rows
    picks = []
    for level, min_support in LEVELS:
        m = model.where((F.col("level") == level) & (F.col("support") >= min_support)).select(
            F.col("key").alias(f"_k_{level}"),
            F.struct("label", "confidence").alias(f"_p_{level}"))
        out = out.join(m, out[f"f_{level}"] == m[f"_k_{level}"], "left").drop(f"_k_{level}")
        picks.append(F.col(f"_p_{level}"))
    pick = F.coalesce(*picks)
    return out.withColumn("suggestion", pick["label"]).withColumn("confidence", pick["confidence"]) \
        .drop(*[f"_p_{lv}" for lv, _ in LEVELS])


def accuracy(predicted: DataFrame) -> DataFrame:
    """Share of rows whose suggestion equals their label."""
    return predicted.agg(F.avg((F.col("suggestion") == F.col("label")).cast("double"))
                         .alias("accuracy"), F.count(F.lit(1)).alias("rows"))
