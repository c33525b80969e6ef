"""Near-duplicate documents: word-shingle sets of high Jaccard similarity.

One hash function serves all documents. The smallest hashes of a document's
shingles, spread over residue classes, are its sketch. Inverted lists of the
retained values of a class bring similar documents together: two sets of
similarity 0.8 share none of their 32 lists in one of twenty million cases.
Every list sends its members to the group of its smallest member, so a
document travels to few groups, however many lists it shares. Inside a group,
postings of the retained values count overlaps, the sketch of each union
estimates the similarity, and what comes near the threshold is confirmed on
the full sets. Only links that join two components leave a group, so the links
never outnumber its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rigwatch.llm.components import connected_components
from rigwatch.llm.hashing import mix, text_slices, word_shingles
from rigwatch.session import materialize

CLASSES = 32
RETAINED = 4
#: Values in the sketches that estimate a similarity, and how far an estimate may fall short of it: six standard deviations.
SKETCH = 256
MARGIN = 0.15
#: Members of a group that are compared in one place; larger groups are compared in pairs of such blocks.
BLOCK = 2000


def _list_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each residue class: the hash of its smallest values."""
    order = np.argsort(shingles & np.uint64(CLASSES - 1), kind="stable")
    of_class = (shingles[order] & np.uint64(CLASSES - 1)).astype(np.int64)
    rank = np.arange(len(order)) - np.searchsorted(of_class, np.arange(CLASSES))[of_class]
    keep = rank < RETAINED
    keys = np.zeros(CLASSES, np.uint64)
    np.add.at(keys, of_class[keep], mix(shingles[order][keep] + np.uint64(7)))
    return keys[np.bincount(of_class, minlength=CLASSES) > 0].view(np.int64)


def _sketch_task(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                sizes, prints, keys = [], ([], []), []
                for shingles in word_shingles(piece, words):
                    sizes.append(len(shingles))
                    prints[0].append(int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1))).view(np.int64)) if len(shingles) else None)
                    prints[1].append(int(mix(shingles + np.uint64(2)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None)
                    keys.append(_list_keys(shingles))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(piece.first, piece.last - piece.first),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints[0], pa.int64()),
                        pa.array(prints[1], pa.int64()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "print_a", "print_b", "keys"],
                )

    return run


def links_within(ids: list[int], sets: list[np.ndarray], threshold: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by a similarity of ``threshold`` percent or more."""
    above = list(range(len(sets)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    sizes = np.array([len(s) for s in sets])
    sketches = [s[:SKETCH] for s in sets]
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
    values = np.concatenate(sketches)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    bound = threshold / 100 - MARGIN
    for i, own in enumerate(sketches[:-1]):
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        spans = high - low
        at = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        # a union's sketch reaches as far as the shorter of both; at least a share of it must be common
        near = np.flatnonzero((shared >= bound * np.minimum(len(own), np.minimum(sizes, SKETCH))) & (100 * np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i])))
        for j in near[near > i].tolist():
            if (a := top(i)) == (b := top(j)):
                continue
            end = min(own[-1], sketches[j][-1])
            union = np.searchsorted(own, end, "right") + np.searchsorted(sketches[j], end, "right") - shared[j]
            if shared[j] < bound * union:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= threshold * (sizes[i] + sizes[j] - common):
                above[max(a, b)] = min(a, b)
                yield ids[i], ids[j]


def _link_task(words: int, threshold: int):
    def out(keyed: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        found = list(links_within([id for id, _ in keyed], list(keyed.values()), threshold)) if len(keyed) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, {}
        for batch in batches:
            names = list(zip(*(batch.column(k).to_pylist() for k in ("leader", "block"))))
            ids = batch.column("id").to_pylist()
            for piece in text_slices(batch.column("text")):
                for row, shingles in enumerate(word_shingles(piece, words), piece.first):
                    if names[row] != group:
                        if len(members) > 1:
                            yield out(members)
                        group, members = names[row], {}
                    members[ids[row], int(shingles.sum(dtype=np.uint64))] = shingles  # an id may have several texts
        if len(members) > 1:
            yield out(members)

    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Words are runs of characters other than ASCII white space, with A to Z
    lower-cased; a text of fewer than ``words`` words has one shingle, all of
    them. Documents are linked if 100 * common shingles >= ``percent`` * all
    shingles of both. Returns for each row ``id``, ``n_shingles``,
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether
    that is the row's own id). Null and empty texts have no shingle and stay
    alone; so do rows without an id, whose component is null. Rows that repeat
    an id are versions of one document.
    """
    work = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketched = materialize(work.mapInArrow(_sketch_task(words), "id long, n_shingles long, print_a long, print_b long, keys array<long>"))
    prints = ["print_a", "print_b"]

    # equal sets are one node, named by its smallest id
    classes = sketched.where("id is not null and n_shingles > 0").groupBy(*prints).agg(F.min("id").alias("node"))
    heads = sketched.join(classes.select(F.col("node").alias("id"), *prints), ["id", *prints], "leftsemi").dropDuplicates(["id", *prints])
    listed = heads.select("id", F.explode("keys").alias("key"))
    leaders = listed.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader != last")
    members = materialize(listed.join(leaders, "key").select("leader", "id").distinct())
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    placed = (
        members.join(blocks, "leader")
        .select("leader", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("leader", "id", F.struct(F.least("own", other).alias("a"), F.greatest("own", other).alias("b")).cast("string").alias("block"))
    )
    links = (
        # the copies grow with the documents, so they are never broadcast; the plan is the same at any size
        work.join(placed.hint("merge"), "id")
        .repartition("leader", "block")
        .sortWithinPartitions("leader", "block")
        .mapInArrow(_link_task(words, percent), "a long, b long")
    )
    reached = connected_components(links)

    named = classes.join(reached, "node", "left").select(*prints, F.coalesce("component", "node").alias("component_id"))
    found = sketched.drop("keys").join(named, prints, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
