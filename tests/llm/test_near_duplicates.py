"""Near-duplicate groups, compared with the similarity of all pairs."""

import random

from rigwatch.llm import near_duplicates as module
from rigwatch.llm.components import connected_components
from rigwatch.llm.near_duplicates import near_duplicates


def shingles(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(texts, n, percent):
    sets, label = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def made_texts(rng):
    word = lambda: "".join(rng.choice("abcdeéÉ") for _ in range(rng.randint(2, 7)))
    texts = [None, "", " \n", "One", "one", "one two", "one two three four five", "one two three four five six", "x " * 3000]
    for size in (6, 20, 80, 400):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6, 8, 12):
            copy = list(base)
            for _ in range(edits * size // 80 or min(edits, 1)):
                copy[rng.randrange(size)] = word()
            texts.append("  ".join(copy).title() if edits == 1 else "\n".join(copy))
    passage = [word() for _ in range(60)]  # one passage in otherwise different texts
    return texts + [" ".join([*passage, *(word() for _ in range(40))]) for _ in range(15)]


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    texts = made_texts(random.Random(3))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=4).collect()}
    assert got == brute_force(texts, 4, 80)
    monkeypatch.setattr(module, "BLOCK", 3)  # groups that are compared in several blocks
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=4).collect()}
    assert got == brute_force(texts, 4, 80)


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    text = "the same few words in every row of the table"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (8, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicates(docs).collect()))
    assert got == [(-1, None, True), (7, 7, True), (7, 7, True), (8, 7, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = random.Random(5)
    first, second = ([str(rng.random()) for _ in range(200)] for _ in range(2))
    texts = [(7, first), (5, [*first[1:], "x"]), (7, second), (6, [*second[1:], "x"]), (4, first[:99] + second[:99])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(4, 4), (5, 5), (6, 5), (7, 5), (7, 5)]


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {5: 3}
