"""Each stage of the corpus pipeline on its own input, and all in a row. Texts and credentials are made up for the test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
KEY = "AKIA" + "Q7Z2" * 4  # made up
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")


def table(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), "ab"[i % 2] if i % 5 else None, len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(draw, n=40, words="the and with from house river stone light"):
    return " ".join(draw.choice(words.split()) + draw.choice("abcdefgh") for _ in range(n))


def stage(spark, name, docs):
    return dict(pipeline.STAGES)[name](spark, docs, "")


def test_documents_without_letters_and_in_unknown_languages_go(spark):
    draw = random.Random(1)
    texts = [(i, sentence(draw)) for i in range(20)] + [(20, None), (21, ""), (22, "12 + 3"), (23, "привет как твои дела сегодня " * 9)]
    kept = stage(spark, "language identification", table(spark, texts, {i: "en" for i in range(20)}))
    assert kept.columns == table(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(2)
    first, second = sentence(draw, 80), sentence(draw, 80)
    texts = [(3, first), (5, first + " more"), (9, first), (4, second), (7, None), (8, ""), (4, sentence(draw, 80)), (4, second)]
    docs = table(spark, texts).unionByName(spark.createDataFrame([(None, first, None, None, 1)] * 2, SCHEMA))
    kept = [r.doc_id for r in stage(spark, "near-duplicate removal", docs).collect()]
    # different texts under one id stay, and so do rows without an id
    assert sorted(kept, key=str) == [3, 4, 4, 7, 8, None, None]


def test_secrets_are_masked_and_every_document_stays(spark):
    docs = table(spark, [(1, f"key {KEY} end"), (2, None), (3, "nothing here")])
    got = {r.doc_id: (r.text, r.n_chars) for r in stage(spark, "secret masking", docs).collect()}
    assert got == {1: ("key [secret] end", 16), 2: (None, None), 3: ("nothing here", 12)}


def test_mixing_repeats_whole_documents(spark):
    draw = random.Random(3)
    docs = table(spark, [(i, sentence(draw, 10)) for i in range(60)])
    mixed, given = stage(spark, "source mixing", docs), {tuple(r) for r in docs.collect()}
    rows = [tuple(r) for r in mixed.collect()]
    assert mixed.columns == docs.columns and set(rows) <= given
    assert all(rows.count(r) <= 3 for r in set(rows)) and 50 <= len(rows) <= 70


@needs_tokenizer
def test_all_stages_in_a_row(spark):
    draw, folder = random.Random(4), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [(i, sentence(draw, 60)) for i in range(40)] + [(40, None), (41, "1 2 3")]
    table(spark, [*texts, (42, texts[0][1])], {i: "en" for i in range(40)}).write.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder).collect()
    assert pieces and {r.doc_id for r in pieces} <= set(range(40))
    assert all(len(r.ids) == 4 * r.length for r in pieces)


@needs_tokenizer
def test_an_empty_table_stays_empty(spark):
    docs = table(spark, [(1, "a")]).where("false")
    for name, function in pipeline.STAGES:
        assert function(spark, docs, "").count() == 0, name
