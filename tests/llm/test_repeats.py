"""Removal of repeated byte strings, compared with a search over all windows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rigwatch.llm.repeats import SuffixLevels, _index_task, crowded_anchors, remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append(bytes(b for b, g in zip(r, gone) if not g))
    return out


def check(spark, texts, length=200, **options):
    rows = [(i, t, "an older column") for i, t in enumerate(texts)]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length, **options).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


def test_copies_edits_periodic_and_odd_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeñü") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(300), prose(60)
    texts = [None, "", "short", base, base, prose(200) + passage + prose(100), passage + prose(50), prose(80) + passage]
    for _ in range(12):  # copies with single changed characters
        chars = list(base)
        for _ in range(6):
            chars[rng.randrange(len(chars))] = rng.choice("xyz")
        texts.append("".join(chars))
    texts += ["ab" * 400, "a" * 199, "a" * 200, "b" * 201, prose(30) + "abc" * 100 + prose(30), prose(120) + base[100:299], base[100:300] + "!"]
    check(spark, texts)


def test_a_footer_in_many_texts_is_spread(spark):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefgh ü") for _ in range(n))
    footer = prose(500)
    texts = [prose(300) + footer + prose(rng.choice([0, 150])) for _ in range(90)] + [prose(400)] * 3
    check(spark, texts, crowd=20)

    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "ref_a long, ref_b long, text string").repartition(3)
    crowded = crowded_anchors(docs, 200, 20)
    columns = "anchor long, block long, ref_a long, ref_b long, start long, windows int, settled boolean, alone boolean"
    met = docs.mapInArrow(_index_task(200, crowded), columns).where("alone").groupBy("anchor").agg(F.count_distinct("block").alias("n"))
    assert len(crowded) and met.agg(F.max("n")).first()[0] < 40  # a task compares few surroundings of one fingerprint


def test_equal_rows_and_an_empty_table(spark):
    rows = [(1, "x" * 3 + "long text " * 3 + "q" * 250, None)] * 2
    assert {bytes(r.kept) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()} == {b""}
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_levels_merge_geometrically():
    import numpy as np

    family, rng = SuffixLevels(), np.random.default_rng(1)
    values = rng.integers(0, 3000, 6400)
    again = sum(len(family.add({"block": values[i : i + 100]})["block"]) for i in range(0, 6400, 100))
    stored = np.concatenate([level["block"] for level in family.levels])
    assert sorted(stored) == sorted(set(values)) and again == 6400 - len(stored)
    assert len(family.levels) <= 12
