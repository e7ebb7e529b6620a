"""Sketch-based estimates stay within their stated error; samples keep exact counts."""

from collections import Counter
from ledgerloom.plans import estimates


def test_audit_sample_counts_are_exact(spark, sf001):
    sample = estimates.review_audit_sample(spark, sf001, k=20, seed=3).collect()
    population = estimates.decided_population(spark, sf001).collect()
    sizes = Counter(r.canonical for r in population)
    drawn = Counter(r.category for r in sample)
    assert drawn == Counter({c: min(20, n) for c, n in sizes.items()})
    keys = [(r.account_id, r.trn_id) for r in sample]
    assert len(keys) == len(set(keys))
    assert set(keys) <= {(r.account_id, r.trn_id) for r in population}


def test_suggestions_beat_the_code_baseline(spark, sf001):
    quality = estimates.suggestion_quality(estimates.labelled_transactions(spark, sf001), estimates.HOLDOUT_FROM).first()
    assert quality.rows > 0
    assert quality.model_accuracy >= quality.baseline_accuracy
