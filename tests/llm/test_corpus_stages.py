"""Stages of the corpus pipeline keep all columns of their documents, whatever these are called."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickline.llm import decontaminate, simhash, source_mix

CLASHING = ("row", "name", "content", "nth", "key", "draw", "copies", "copy", "same_key", "masked", "spans", "words", "root", "size")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts; the token was never issued by anyone.
    texts = ["one two three four five six seven eight nine ten eleven", "a short text", 'the token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here', None, ""]
    rows = spark.createDataFrame([(n, t, "en", None if n == 4 else "web", len(t or "")) for n, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return rows.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in CLASHING})


def _unharmed(found, docs):
    assert found.columns == docs.columns
    for r in found.collect():
        assert all(r[name] == f"{name} of {r.doc_id}" for name in CLASHING)


def test_near_duplicates_mix_and_benchmark_keep_clashing_columns(spark, docs):
    items = spark.createDataFrame([("b1", "two three four five six seven eight nine ten eleven")], "item_id string, text string")
    clean = decontaminate.drop_contaminated(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 4]
    for found in (clean, simhash.drop_near_duplicates(docs), source_mix.mix_sources(docs)):
        _unharmed(found, docs)


def test_masking_changes_only_texts_with_secrets(spark, docs):
    found = corpus_pipeline.mask_secrets(spark, docs, "")
    _unharmed(found, docs)
    before, after = ({r.doc_id: (r.text, r.n_chars) for r in rows.collect()} for rows in (docs, found))
    assert after.pop(2) == ('the token = "[SECRET]" here', 27)
    assert after == {n: before[n] for n in after}
