"""Spelling variants, compared with all pairs of words."""

import random
import re
from collections import Counter

from rigwatch.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, times):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= times * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}


def made_words(rng, n):
    words = {"a" * 30: 2, "a" * 31: 900, "x": 7, "é": 50, "xy": 400, "word" * 300: 1, "word" * 300 + "s": 5}
    while len(words) < n:
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(1, 9)))
        words[word] = rng.choice([1, 1, 2, 5, 5, 10, 30, 200, 5000])
    return words


def test_forms_equal_those_of_all_pairs(spark):
    words = made_words(random.Random(4), 900)
    table = spark.createDataFrame([*words.items(), (None, 3), ("", 3)], "word string, n long").repartition(5)
    expected = brute_force(words, 5)
    for block in (2048, 100):  # 100: halves that many words share are dealt to several blocks
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(table, block=block).collect()}
        assert got == expected
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 7)
    texts = [None, "", "1 2", "Straße STRASSE strasse ÀÉÎ àéî", "ab×cd÷ef ABCDEF_abcdef", "long" * 40 + " " + "long" * 40]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    assert {r.word: r.n for r in spelling.count_words(docs, least_letters=3).collect()} == Counter(lower(r) for r in runs if len(r) >= 3)
