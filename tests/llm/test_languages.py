"""Language identification on sentences built from each language's words."""

import random

import numpy as np

from rigwatch.llm import languages
from rigwatch.llm.languages import identify_languages, train_filters, with_known_language

WORDS = {
    "en": "the house is on a hill and we walked there with our friends before night because this was the shortest way through",
    "de": "das haus steht auf einem hügel und wir gingen mit unseren freunden dorthin bevor es nacht wurde weil dies der kürzeste weg war",
    "fr": "la maison est sur une colline et nous y sommes allés avec nos amis avant la nuit parce que c'était le chemin le plus court",
}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(8, 60))), lang, 1) for i, lang in enumerate(list(WORDS) * 60)]
    labelled = spark.createDataFrame([*rows[:120], (900, None, "en", 1), (901, "x", None, 1)], "doc_id long, text string, lang string, score int")
    filters = train_filters(labelled)
    assert filters.names == ["de", "en", "fr"]
    held_out = spark.createDataFrame([*rows[120:], (901, None, "und", 1), (902, "12 + ?!", "und", 1), (903, "", "und", 1)], labelled.schema)
    got = identify_languages(held_out, filters).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got) and {r.lang_pred for r in got if r.doc_id > 900} == {"und"}
    known = with_known_language(held_out, filters)
    assert known.columns == held_out.columns and known.count() == 60
    assert {r.lang_pred for r in identify_languages(held_out, train_filters(labelled.limit(0))).collect()} == {"und"}


def test_texts_in_other_languages_go_unless_nothing_was_learned(spark):
    other = "дом стоит на холме и мы шли туда с нашими друзьями до наступления ночи потому что это был самый короткий путь"
    labelled = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(WORDS.items())], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, other, None), (2, WORDS["de"], None), (3, "ok", None), (4, "1 2", None)], labelled.schema)
    kept = lambda filters: sorted(r.doc_id for r in with_known_language(docs, filters).collect())
    assert kept(train_filters(labelled)) == [2, 3]
    assert kept(train_filters(docs)) == [1, 2, 3]


def test_more_than_64_languages(spark):
    rng = random.Random(9)
    words = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)] for i in range(70)}  # made up for the test
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(list(words) * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = train_filters(docs)
    assert filters.names == list(words)
    assert all(r.lang_pred == r.lang for r in identify_languages(docs, filters).collect())


def test_slices_of_a_long_text_give_the_n_grams_of_the_whole(monkeypatch):
    data = np.frombuffer("Über  den 12 Wolken, muss die Freiheit...  wohl grenzenlos sein!!".encode(), np.uint8)
    whole = np.concatenate(list(languages._grams(data)))
    for size in (1, 2, 3, 7, 16):
        monkeypatch.setattr(languages, "SLICE_BYTES", size)
        assert np.concatenate(list(languages._grams(data))).tolist() == whole.tolist()
