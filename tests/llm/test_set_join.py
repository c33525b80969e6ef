"""Connected documents of a Jaccard join, compared with the similarity of all pairs."""

import random

from rigwatch.llm.set_join import join_similar


def shingles(text, n=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows):
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = [min((r[0] for r, x in zip(rows, label) if x == own and r[0] is not None), default=None) for own in label]
    return sorted((-1 if r[0] is None else r[0], len(s), -1 if c is None else c) for r, s, c in zip(rows, sets, least))


def result(frame):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in frame.collect())


def made_rows(rng):
    word = lambda: "".join(rng.choice("abcdeéÉ") for _ in range(rng.randint(2, 7)))
    texts = [None, "", " \n", "One", "one", "one two", "x " * 3000]
    for size in (7, 30, 90, 400):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 8):
            copy = list(base)
            for _ in range(edits * size // 90 or min(edits, 1)):
                copy[rng.randrange(size)] = word()
            texts.append("  ".join(copy).upper() if edits == 1 else "\n".join(copy))
    passage = [word() for _ in range(60)]  # one passage in otherwise different texts
    texts += [" ".join([*passage, *(word() for _ in range(40))]) for _ in range(15)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + [(None, texts[3]), rows[4], (5, texts[40]), (5, texts[41]), (1000, texts[5])]  # no id, a repeated row, other texts under one id


def test_components_equal_those_of_all_pairs(spark):
    rows = made_rows(random.Random(8))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int").repartition(4)
    expected = brute_force(rows)
    assert result(join_similar(docs)) == expected
    assert result(join_similar(docs, tokens=300)) == expected  # regions that are dealt to several blocks
    assert join_similar(docs.limit(0)).count() == 0
