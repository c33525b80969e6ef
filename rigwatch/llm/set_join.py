"""Jaccard join of documents with a token-group matrix.

The tokens of a document are the hashes of its word shingles. Spark first
brings together what may be alike: a document is listed under 32 keys, each
made of the four smallest tokens of one residue class, and every list sends its
members to the region of its smallest member. Two sets of similarity 0.8 share no
list in one of twenty million cases, and a document reaches few regions, however
many lists it shares.

Inside a region, similar documents form groups, and a matrix stores the union of
each group's tokens. No member of a group can share more tokens with a query than this
union does, so a query opens only the groups whose bound reaches the threshold,
and counts common tokens with their members exactly.

A region of very many documents is dealt to blocks, each with the region's first
document. Most copies are linked to it. Only those that are not go on to the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rigwatch.llm.components import connected_components
from rigwatch.llm.hashing import mix, text_slices, word_shingles
from rigwatch.session import materialize

LISTS = 32
SMALLEST = 4
#: Tokens that a block holds, eight bytes each.
BLOCK = 1_000_000


def list_keys(tokens: np.ndarray) -> np.ndarray:
    """For each residue class, a hash of its smallest tokens."""
    by_class = tokens[np.argsort(tokens % np.uint64(LISTS), kind="stable")]  # ascending in each class
    of = by_class % np.uint64(LISTS)
    starts = np.flatnonzero(np.r_[len(of) > 0, of[1:] != of[:-1]])
    keys = np.zeros(len(starts), np.uint64)
    ends = np.r_[starts[1:], len(of)]
    for k in range(SMALLEST):
        there = starts + k < ends
        keys[there] = mix(keys[there] ^ by_class[starts[there] + k])
    return keys.view(np.int64)


def fingerprint(tokens: np.ndarray, seed: int = 1) -> int:
    """Half of what tells a set from all others."""
    return int(mix(tokens ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64))


def _describe(words: int):
    """Size, fingerprints and list keys of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                rows = []
                for tokens in word_shingles(piece, words):
                    rows.append((len(tokens), fingerprint(tokens), fingerprint(tokens, 2), list_keys(tokens)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(piece.first, len(rows)), *columns], ["id", "n_shingles", "print_a", "print_b", "keys"])

    return run


class TokenGroups:
    """The sets of a block in groups of similar ones, with the token union of each group."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        nearest: dict[int, list[int]] = {}
        for i, tokens in enumerate(sets):
            nearest.setdefault(int(tokens[0]), []).append(i)  # similar sets mostly have the same smallest token
        self.groups, unions = [], []
        for members in nearest.values():
            values, owners = np.concatenate([sets[i] for i in members]), np.repeat(members, self.sizes[members])
            order = np.argsort(values, kind="stable")
            self.groups.append((np.array(members), values[order], owners[order]))
            unions.append(np.unique(values))
        self._tokens, self._groups = np.concatenate(unions), np.repeat(np.arange(len(unions)), [len(u) for u in unions])
        order = np.argsort(self._tokens, kind="stable")
        self._tokens, self._groups = self._tokens[order], self._groups[order]

    @staticmethod
    def _shared(tokens: np.ndarray, values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
        """How many tokens each of ``n`` owners of sorted values has in common with a set."""
        low = np.searchsorted(values, tokens, "left")
        spans = np.searchsorted(values, tokens, "right") - low
        at = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        return np.bincount(owners[at], minlength=n)

    def bounds(self, tokens: np.ndarray) -> np.ndarray:
        """The most tokens that a member of each group can share with the set."""
        return self._shared(tokens, self._tokens, self._groups, len(self.groups))

    def links(self, tokens: np.ndarray, group: int, percent: int) -> np.ndarray:
        """The members of a group whose similarity with the set reaches the threshold."""
        members, values, owners = self.groups[group]
        common = self._shared(tokens, values, owners, len(self.sizes))[members]
        return members[100 * common >= percent * (len(tokens) + self.sizes[members] - common)]


def join_block(ids: list[int], joined: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets of a block which are connected by ``percent`` or more.

    ``joined`` has a label for each set; sets of one label are known to be connected.
    """
    label = np.unique(joined, return_inverse=True)[1]
    matrix = TokenGroups(sets)
    for i, tokens in enumerate(sets):
        for g in np.flatnonzero(100 * matrix.bounds(tokens) >= percent * len(tokens)).tolist():
            if (label[matrix.groups[g][0]] == label[i]).all():
                continue  # opening it could only repeat what is known
            for j in matrix.links(tokens, g, percent).tolist():
                if label[i] != label[j]:
                    label[label == label[j]] = label[i]
                    yield ids[i], ids[j]


def _join_task(words: int, percent: int):
    def out(members: list[tuple]) -> pa.RecordBatch:
        found = list(join_block(*zip(*members), percent=percent)) if len(members) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, []
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("region", "part", "guests", "node", "joined", "print_a"))))
            for piece in text_slices(batch.column("text")):
                for (*place, node, joined, own), tokens in zip(rows[piece.first : piece.last], word_shingles(piece, words)):
                    if place != block:
                        yield out(members)
                        block, members = place, []
                    # an id that repeats brings all its texts, and a row that repeats its text
                    if fingerprint(tokens) == own and not (members and members[-1][0] == node):
                        members.append((node, joined, tokens))
        yield out(members)

    return run


def _deal(members: DataFrame, tokens: int) -> DataFrame:
    """How many blocks of a bounded number of tokens the members of each region fill."""
    return members.groupBy("region").agg(F.ceil(F.sum("n_shingles") / tokens).cast("int").alias("blocks"))


def _links(members: DataFrame, texts: DataFrame, words: int, percent: int, tokens: int) -> DataFrame:
    """Links between nodes that connect all similar members of each region."""

    def compare(placed: DataFrame) -> DataFrame:
        blocks = placed.join(texts, "node").repartition("region", "part", "guests").sortWithinPartitions("region", "part", "guests", "node")
        return materialize(blocks.mapInArrow(_join_task(words, percent), "a long, b long"))

    def every(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = members.join(_deal(members, tokens).withColumnRenamed("blocks", "parts"), "region").withColumn("own", own)
    parts = F.when(F.col("node") == F.col("region"), every("parts")).otherwise(F.array("own"))
    found = compare(members.select("region", "node", F.col("node").alias("joined"), F.explode(parts).alias("part"), F.lit(0).alias("guests")))
    large = members.where("parts > 1")
    if large.isEmpty():
        return found

    # who is not connected to the region's first document visits the other blocks
    known = large.join(connected_components(found), "node", "left").withColumn("joined", F.coalesce("component", "node"))
    first = known.where("node = region").select("region", F.col("joined").alias("home"))
    strays = materialize(known.join(first, "region").where("joined != home").select(*known.columns))
    groups = _deal(strays, tokens)
    columns = ["region", "node", "joined", "part", "guests"]
    hosts = known.join(groups, "region").withColumn("guests", F.explode(every("blocks"))).withColumn("part", F.col("own"))
    visitors = strays.join(groups, "region").withColumn("guests", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("part", F.explode(every("parts")))
    return found.unionByName(compare(hosts.select(*columns).unionByName(visitors.select(*columns)).distinct()))


def join_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, tokens: int = BLOCK) -> DataFrame:
    """Find the documents that links of similarity ``percent`` or more connect.

    Words are runs of characters other than ASCII white space, with A to Z
    lower-cased. A document's set holds its shingles of ``words`` words; a text of fewer words has
    one shingle, all of them. Documents are linked if 100 * common shingles >=
    ``percent`` * all shingles of both. Returns for each row ``id``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach. Null
    and empty texts have no shingle and stay alone; rows without an id link
    nothing and have no component. Rows that repeat an id are each judged by their
    own text. ``tokens`` bounds what a task compares at once.
    """
    work = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    described = materialize(work.mapInArrow(_describe(words), "id long, n_shingles long, print_a long, print_b long, keys array<long>"))
    prints = ["print_a", "print_b"]

    # equal sets are one node
    sets = described.where("id is not null and n_shingles > 0").groupBy(*prints).agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.any_value("keys").alias("keys"))
    nodes = materialize(sets.withColumn("node", F.monotonically_increasing_id()))
    listed = nodes.select("node", F.explode("keys").alias("key"))
    lists = listed.groupBy("key").agg(F.min("node").alias("region"), F.max("node").alias("last")).where("region != last")
    members = listed.join(lists, "key").select("region", "node").distinct()
    members = materialize(members.join(nodes.select("node", "n_shingles"), "node"))

    wanted = materialize(nodes.join(members, "node", "leftsemi").select("node", "id", "print_a"))
    # the copies grow with the documents, so they are never broadcast; the plan is the same at any size
    texts = materialize(work.join(wanted.hint("merge"), "id").select("node", "print_a", "text"))
    reached = connected_components(_links(members, texts, words, percent, tokens))

    named = nodes.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")).select("component", "id", *prints)
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = described.drop("keys").join(named.join(least, "component").select("component_id", *prints), prints, "left")
    return found.select(F.col("id").alias(id), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
