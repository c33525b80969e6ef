"""Source targets by repeated sharing, and the words a mix takes."""

import math
import random
import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from rigwatch.llm.mixing import emit_copies, mix_sources


def shared_out(sizes, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, total = {}, set(names), sum(sizes.values())
    while left:
        unit = (total - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * unit > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in left}
        target |= {s: 3 * sizes[s] for s in full}
        left -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    names = ["a", "Z", "é", "b", None, "", "tiny"]
    rows = [(i, " x\t" * rng.choice([0, 1, 5, 5, 5, 30, 200]), names[min(6, int(rng.expovariate(0.6)))], 1.5) for i in range(3000)]
    rows += [(None, None, "a", 0.0), (5, "  \x0b", "no words", 0.0), (5, "x " * 20000, "a", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    got = mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    targets = shared_out(sizes)
    longest = {s: max(r["size"] for r in got if r.source == s) for s in sizes}
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 2 * longest[s] + 0.02 * targets[s]
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((str(r.doc_id), r["size"], r.copies) for r in again) == sorted((str(r.doc_id), r["size"], r.copies) for r in got)


def test_emitted_copies_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7), (2, None, None, 8), (3, "a", "t", 9)], "doc_id long, text string, source string, size int")
    copies = emit_copies(docs)
    assert copies.columns == docs.columns and {r["size"] for r in copies.collect()} <= {7, 8, 9}
    assert emit_copies(docs.limit(0)).count() == 0


def test_every_document_has_its_chance(spark):
    rows = [(i, "a b c", "large") for i in range(90)] + [(i, "a b c", "small") for i in range(90, 100)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, source string, step int, before int")
    drawn = [mix_sources(docs, seed=s).select("doc_id", "copies", "source_size", "target", "step", "before") for s in range(24)]
    taken = {}
    for r in reduce(DataFrame.unionByName, drawn).collect():
        expected = r.target / r.source_size
        assert math.floor(expected) <= r.copies <= math.ceil(expected)
        taken.setdefault(r.doc_id, []).append((r.copies, expected))
    # of 24 draws, each within five standard deviations of what is expected
    assert all(abs(sum(c - e for c, e in draws)) <= 5 * math.sqrt(24) / 2 for draws in taken.values())
