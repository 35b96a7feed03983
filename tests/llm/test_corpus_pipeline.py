"""Stages from documents to training sequences on small rows.  The texts and the credential are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm.mixing import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def _text(words, seed, count=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(count))


ENGLISH = "the of and that with from have this which would there their about when".split()
GERMAN = "der die und nicht auch einen werden sich über schon können zwischen wurde".split()


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(_text(ENGLISH, i), "en") for i in range(60)] + [(_text(GERMAN, i), "de") for i in range(60)]
    rows = [(i, t, lang, "ab"[i % 2], len(t), "x") for i, (t, lang) in enumerate(texts)]
    rows += [rows[3], (200, rows[4][1], None, None, None, None)]  # a repeated row and an exact copy
    rows += [(None, _text(ENGLISH, 900), "en", None, 1, None), (201, None, "en", "a", None, "x"), (202, "", "en", "a", 0, "x")]
    rows.append((203, _text(ENGLISH, 901) + " password: abcdefgh12345 end", "en", "a", 9, "x"))
    return spark.createDataFrame(rows, SCHEMA)


def test_languages_keep_clean_documents(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(120), 200, 203, None}


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and set(ids) == {*range(120), 201, 203, None}


def test_secrets_are_replaced_and_documents_stay(spark, docs):
    clean = corpus_pipeline.without_secrets(spark, docs, "")
    assert clean.columns == docs.columns and clean.count() == docs.count()
    changed = clean.where("doc_id = 203").first()
    assert "abcdefgh12345" not in changed.text and changed.text.endswith("[secret] end") and changed.n_chars == len(changed.text)


def test_mix_takes_rows_without_id_too(spark, docs):
    mixed = corpus_pipeline.weighted_mix(spark, docs, "")
    words = mixed.where("source is null").select(F.sum(word_count(F.col("text")))).first()[0]
    assert mixed.columns == docs.columns and words > 0
    assert mixed.where("doc_id is null").count() > 0


def test_all_stages_in_order_and_without_rows(spark, docs):
    for rows, filled in ((docs, True), (docs.limit(0), False)):
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, "")
        assert "sequence_id" in rows.columns and (rows.count() > 0) == filled
