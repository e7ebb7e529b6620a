"""Packing, ranked search and source comparison against plain Python versions.

All texts are made up for these tests.
"""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import packing, ranked_search, source_divergence, terms

SCHEMA = "doc_id long, text string, lang string, source string, term string, m string, token_ids string"


def made_up_docs(spark, seed=5, copies=60):
    """Prose of few words with copies, odd rows, and columns named like the operators' own."""
    rng = np.random.default_rng(seed)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(150)] + ["Été", "ПРИВЕТ", "x1", "42"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(150)]
    texts += [texts[0]] * copies + [texts[1].upper()] * 3
    texts += [None, "", " \n", "--", "long " * 4000, "naïve.Été,x1;42 wAA"]
    langs, sources = ["en", "de", None, ""], ["a", "b", "c", "é", None]
    rows = [(k, t, langs[k * k % 4], sources[k % 5], "t", "m", "i") for k, t in enumerate(texts)]
    rows += [rows[3], (None, texts[2], "en", "a", "t", "m", "i"), (999, None, "xx", "only", "t", "m", "i")]
    return spark.createDataFrame(rows, SCHEMA)


def expected_ranking(docs, items, k):
    pattern = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def split(text):
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in pattern.findall(text or "")]

    bags = [(r.doc_id, Counter(split(r.text))) for r in docs.collect()]
    n_docs = sum(1 for _, bag in bags if bag)
    length = sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    result = []
    for item in items.collect():
        scored = []
        for doc_id, bag in bags:
            if not bag or doc_id is None:
                continue
            m = 75 + 25 * sum(bag.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in split(item.text) if t in bag)
            if score > 0:
                scored.append((-score, doc_id))
        result += [(item.item_id, rank, doc, -low) for rank, (low, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("terms_per_pass", [500_000, 40])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, terms_per_pass):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", terms_per_pass)
    docs = made_up_docs(spark)
    texts = [r.text for r in docs.limit(8).collect()]
    items = spark.createDataFrame(
        [(k, t) for k, t in enumerate(texts)] + [(20, "Été été x1"), (21, "unseen words"), (22, None), (23, "")],
        "item_id long, text string")
    found = ranked_search.rank_documents(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected_ranking(docs, items, 20)


def test_ranking_of_empty_tables(spark):
    docs, none = made_up_docs(spark), spark.createDataFrame([], "item_id long, text string")
    items = spark.createDataFrame([(1, "waa wba")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, none).collect() == []
    assert ranked_search.rank_documents(docs.where("false"), items).collect() == []


def expected_differences(docs, min_documents):
    uses, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for r in docs.collect():
        lang, source = r.lang or "", r.source or ""
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")
        found = [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in found]
        groups.add((lang, source))
        uses[lang, source].update(found)
        seen[lang].update(set(found))
    result = []
    for lang, source in groups:
        kept = [t for t, n in seen[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        mine = shares(uses[lang, source])
        usual = shares(sum((uses[g] for g in groups if g[0] == lang), Counter()))
        pairs = []
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                theirs = shares(uses[lang, other])
                pairs.append((-sum(abs(mine[t] - theirs[t]) for t in kept), other.encode()))
        over = [(usual[t] - mine[t], t.encode()) for t in kept
                if uses[lang, source][t] and mine[t] > usual[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(over)[:50])):
            result += [(lang, source, part, item.decode(), -low, rank)
                       for rank, (low, item) in enumerate(values, 1)]
    return sorted(result)


@pytest.mark.parametrize("counters, cells", [(400_000, 4_000_000), (50, 3)])
def test_source_differences_equal_counting_in_one_place(spark, monkeypatch, counters, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTERS", counters)
    monkeypatch.setattr(source_divergence, "PAIR_CELLS", cells)
    docs = made_up_docs(spark)
    found = source_divergence.compare_sources(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = expected_differences(docs, 30)
    assert {row[2] for row in expected} == {"pair", "term"}
    assert sorted(map(tuple, found.collect())) == expected


def test_source_differences_of_an_empty_table(spark):
    assert source_divergence.compare_sources(made_up_docs(spark).where("false")).collect() == []


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("shard", [4096, 20])
def test_every_token_is_packed_once_and_nothing_is_padded(spark, monkeypatch, shard):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", shard)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = made_up_docs(spark).dropDuplicates(["doc_id"])
    expected = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    packed, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, rank_file()).collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.length == len(ids) > 0 and r.doc_tokens == len(expected[r.doc_id])
        packed[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in expected.items():
        pieces = sorted(packed[doc_id])
        assert [i for _, part in pieces for i in part] == ids
        assert [start for start, _ in pieces] == [sum(len(p) for _, p in pieces[:k]) for k in range(len(pieces))]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0
    assert packing.pack_documents(docs.where("false"), rank_file()).collect() == []


def test_windows_hold_documents_of_one_topic():
    rng = np.random.default_rng(1)
    topics = [rng.integers(k * 1000, k * 1000 + 300, (40, 100)).astype("<u4") for k in range(5)]
    shard = [(t, 0, topics[t][k], 100) for k in range(40) for t in range(5)]
    out = packing._Sequences(0)
    assert len(list(packing.fill_windows(shard, out, 1000))) == 20
    windows = defaultdict(set)
    for doc_id, *_, sequence, _, _ in out.rows:
        windows[sequence].add(doc_id)
    assert sum(len(w) == 1 for w in windows.values()) == 20


def test_terms_are_lower_cased_in_ascii_only():
    found = [t.decode() for t in terms.split_terms("AB-c1 ÉT_é\x7fZ".encode())]
    assert found == ["ab", "c1", "Ét", "é", "z"]
