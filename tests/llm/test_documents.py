"""Document operators against plain Python versions, on small tables with odd rows."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (
    fingerprints, mixing, near_duplicates, personal_data, quality, repeats, tables, tokenizer,
)

SCHEMA = "doc_id long, text string, source string, size string, bands string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for this test; two columns have names that operators use themselves."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choice(vocabulary, n)) for n in (60, 80, 300, 40)]
    shared = " ".join(rng.choice(vocabulary, 30))
    texts = [None, "", " \n\t ", "one", "One", *base]
    for text in base:
        words = text.split()
        words[5] = "changed"
        texts += [text.upper(), " ".join(words), text[:100] + " " + shared, shared + " " + text[-80:]]
    texts += ["word " * 30_000, "x" * 70_000]
    rows = [(k, t, [None, "b", "a", "é"][k % 4], "s", "t") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_tokens_are_those_of_the_whole_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        encoding = tokenizer.load_encoding(lines.read())
    texts = texts_of(docs)
    for row in tokenizer.decode_documents(tokenizer.encode_documents(docs, path), path).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_text_parts_join_to_the_text():
    text = "ab  c\n\n d'll " * 50 + "x" * 90
    parts = list(tokenizer.text_parts(text, 20))
    assert len(parts) > 5 and "".join(parts) == text


def test_removed_words_are_those_an_earlier_document_has(docs):
    texts, seen = texts_of(docs), {}
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t) for k, t in texts.items()}
    for k in sorted(words):
        for a in range(len(words[k]) - 12):
            seen.setdefault(tuple(words[k][a:a + 13]), k)
    for row in repeats.remove_repeats(docs).collect():
        own = words[row.doc_id]
        gone = {b for a in range(len(own) - 12) if seen[tuple(own[a:a + 13])] < row.doc_id
                for b in range(a, a + 13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = {}
    for k, text in texts_of(docs).items():
        words = text.lower().split()
        sets[k] = {*zip(words, words[1:])} or {tuple(words)} - {()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_fingerprints_recover_differences(docs):
    texts = texts_of(docs)
    ids = sorted(texts)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert sorted(rows) == ids
    for k, following in zip(ids, ids[1:] + ids[:1]):
        edited = fingerprints.edited_text(texts[k], texts[following])
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, other = (set(s.tolist()) for s in fingerprints.paragraph_digests(
            [texts[k], edited, texts[following]]))
        for near, x in ((rows[k].near_edited, changed), (rows[k].near_next, other)):
            assert near == pytest.approx(len(own & x) / len(own | x) if own | x else 1.0)


def test_fingerprints_follow_the_order_of_ids_and_texts(spark, monkeypatch):
    # Made-up rows: many share an id or have none, so they end one range and open the next.
    rows = [(k // 7 if k % 5 else None, f"text {k} " + "word " * (k % 11)) for k in range(120)]
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 4)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    key = lambda row: (row[0] is not None, row[0] or 0, row[1])
    ordered = sorted(rows, key=key)
    expected = sorted(hashlib.sha256(fingerprints.edited_text(t, f).encode()).hexdigest()
                      for (_, t), (_, f) in zip(ordered, ordered[1:] + ordered[:1]))
    assert sorted(r.edited_sha256 for r in fingerprints.fingerprint_documents(docs).collect()) == expected


def test_repeats_among_shared_and_missing_ids(spark, monkeypatch):
    # Made-up rows: one passage in documents that share ids or have none, over many small groups.
    monkeypatch.setattr(tables, "GROUP_BYTES", 200)
    passage = " ".join(f"p{k}" for k in range(20))
    rows = [(3, passage), (3, "own " + passage), (None, passage + " end"), (5, passage), (1, "first"),
            (2, None), (7, passage + " " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in repeats.remove_repeats(docs).collect()), key=str)
    assert got == sorted([(3, 20, 0), (3, 21, 0), (None, 21, 20), (5, 20, 20), (1, 1, 0), (2, 0, 0),
                          (7, 40, 40)], key=str)


def test_mix_meets_targets(docs):
    size = mixing.word_count(F.col("text"))
    rows = mixing.mix_sources(docs, size).select("document.doc_id", "document.source", "size",
                                                 "source_size", "target", "copies").collect()
    texts = texts_of(docs)
    assert {r.doc_id: r.size for r in rows} == {k: len(t.split()) for k, t in texts.items()}
    total, sources = sum(r.size for r in rows), ["a", "b", "é", None]
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in sources}
    weights, targets, open_sources = dict(zip(sources, (5, 2, 1, 5))), {}, list(sources)
    while True:
        left = 1.5 * total - sum(targets.values())
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] > 2 * sizes[s]]
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        open_sources = [s for s in open_sources if s not in full]
    targets |= {s: unit * weights[s] for s in open_sources}
    for r in rows:
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 2
    longest = max(r.size for r in rows)
    for s in sources:
        assert abs(sum(r.size * r.copies for r in rows if r.source == s) - targets[s]) <= longest


def test_patterns_and_their_extension():
    # Personal data made up for this test.
    text = "mail a.b@c.example, host 10.0.0.256 or 10.0.0.7, card 4111 1111 1111 1111, +1 (555) 010-9999"
    kinds = [(personal_data.KINDS[k], text[a:b]) for a, b, k in personal_data.find_patterns(text)]
    assert kinds == [("email", "a.b@c.example"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    training = [f"call +1 ({200 + k}) 555-{1000 + k} now or take {k} of {k * 7}" for k in range(200)]
    field = personal_data.fit_field(training)
    short = "reach us at (321) 555-1234 today, room 12"
    assert [(short[a:b], exact) for a, b, _, exact in personal_data.find_spans([short], field)[0]] == [
        ("321) 555-1234", False)] or "555-1234" in str(
            [short[a:b] for a, b, *_ in personal_data.find_spans([short], field)[0]])
    assert personal_data.find_spans(["", "nothing here"], field) == [[], []]


def test_quality_agrees_with_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(docs))
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "truth")
    right = scored.join(labels, "doc_id").select(
        F.avg(((F.col("quality") >= quality.KEEP_FROM) == (F.col("truth") == 1)).cast("int"))).first()[0]
    assert right >= 0.95


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for result in (
        tokenizer.encode_documents(none, path), repeats.remove_repeats(none),
        near_duplicates.near_duplicate_groups(none), fingerprints.fingerprint_documents(none),
        mixing.mix_sources(none, F.lit(1)), quality.score_quality(none, quality.fit_quality(none)),
        none.select(personal_data.personal_spans(F.col("text"), personal_data.fit_personal_data(none))),
    ):
        assert result.count() == 0
