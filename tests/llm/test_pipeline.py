"""Every stage of the corpus pipeline, and operators on rows that once stopped them.

All texts and all personal data in them are made up for these tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import personal_data, quality, tokenizer, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def prose(seed, words=80):
    rng = np.random.default_rng(seed)
    vocabulary = ["the", "of", "and", "to", "in", *(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200))]
    picked = rng.choice(vocabulary, words)
    return ". ".join(" ".join(picked[k:k + 9]).capitalize() for k in range(0, words, 9)) + "."


def documents(spark, texts):
    rows = [(doc_id, text, "en", ["a", "b", None][k % 3], len(text or ""), "kept") for k, (doc_id, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicate_stage_tells_rows_apart_that_share_an_id(spark):
    base, other = prose(1), prose(2)
    docs = documents(spark, [(1, base), (2, base + " More."), (2, other), (3, prose(3)), (3, prose(3)),
                             (None, prose(4)), (None, prose(4)), (5, None), (6, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(texts, key=str) == sorted([base, other, prose(3), prose(4), None, ""], key=str)


def test_quality_stage_drops_junk_only(spark):
    good = [(k, prose(k)) for k in range(60)]
    junk = [(100 + k, "$$ ## 00 !! " * (20 + k)) for k in range(20)] + [(200, None), (201, "")]
    kept = corpus_pipeline.keep_good_documents(spark, documents(spark, good + junk), "")
    assert {r.doc_id for r in kept.collect()} == set(range(60)) and "extra" in kept.columns


def test_masking_stage_replaces_personal_data(spark):
    docs = documents(spark, [(1, "Write to ann@example.com or +1 (555) 010-9999 now"), (2, None), (3, "clean text")])
    rows = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert rows[1].text == "Write to <email> or <phone> now" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text is None and rows[3].text == "clean text" and rows[3].extra == "kept"


def test_mixing_and_tokenizing_stages(spark):
    docs = documents(spark, [(k, prose(k)) for k in range(40)] + [(50, None)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    ids = [r.doc_id for r in mixed.collect()]
    assert mixed.columns == docs.columns and 50 not in ids and max(map(ids.count, ids)) <= 2
    tokens = corpus_pipeline.tokenize(spark, mixed, "")
    assert sorted(r.doc_id for r in tokens.collect()) == sorted(ids)


def test_pipeline_runs_over_stored_documents(spark, tmp_path):
    documents(spark, [(k, prose(k)) for k in range(50)]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 40


def test_models_are_fitted_without_ids_and_to_long_texts(spark):
    copies = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(prose(1)).alias("text"))
    assert np.isfinite(quality.fit_quality(copies, training_rows=50)).all()
    long = (prose(1, 4000) + " mail ann@example.com ") * 2
    fitted = personal_data.fit_personal_data(documents(spark, [(k, f"{k} {long}") for k in range(30)]))
    assert fitted is not None


@pytest.mark.parametrize("text", [" " * 150_000, "a" + " " * 150_000 + "b", "a\n" + " \t" * 80_000 + "\n b  c", "　" * 110_000 + "x"])
def test_long_white_space_encodes_like_the_whole_text(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        encoding = tokenizer.load_encoding(lines.read())
    assert tokenizer.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_white_space_of_any_length_encodes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        encoding = tokenizer.load_encoding(lines.read())
    text = "a" + " " * 3_000_000 + "b"
    assert encoding.decode_bytes(tokenizer.encode_text(encoding, text).tolist()).decode() == text


def test_no_pages_give_no_records(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>x")], "page_id long, url string, html string")
    assert warc.archive_round_trip(pages.where("page_id > 1")).collect() == []
