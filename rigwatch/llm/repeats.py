"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same text or another, is removed. The result is exact.

The index is a *sparse suffix array*: of each window of ``length`` bytes, only
the suffix at its smallest 64-byte fingerprint is indexed, so equal windows
always meet at equal suffixes, at about one seventieth of the positions. Each
scan task keeps its suffixes in a logarithmic family of sorted arrays
(:class:`SuffixLevels`): a new batch is sorted, merge-scanned against the
levels for repeats, and merged with levels of its own size. What a task has
seen twice is settled there and leaves the task once, so that a passage shared
by a third of all documents reaches the shuffle once per task. The shuffle by
fingerprint then finds repeats across tasks. Where the surroundings of a
fingerprint differ (the edges of a copied passage), the bytes themselves are
compared, window by window. Fingerprints with very many different surroundings,
such as the edges of a common footer, are found beforehand in a sample. Their
windows are indexed one by one under their own hashes, so that they spread over
all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from rigwatch.llm.hashing import RangeHashes, text_slices
from rigwatch.session import materialize

#: Bytes of the fingerprints that windows are anchored at.
ANCHOR_BYTES = 64
#: Windows handled at once; longer texts are read in overlapping parts.
PART = 1 << 20
#: Different surroundings of one fingerprint that are compared in one task, about; and how many of them the sample should show.
CROWD = 10_000
SEEN = 600
#: Suffixes that a scan task keeps before it starts a new family, at about 50 bytes each.
FAMILY = 2_000_000

_COLUMNS = ("anchor", "block", "ref_a", "ref_b", "start", "windows")
_TYPES = (np.int64, np.int64, np.int64, np.int64, np.int64, np.int32)


class SuffixLevels:
    """Sorted arrays of suffixes whose sizes grow geometrically.

    A suffix stands for a run of neighbouring windows; ``block`` is the hash of
    all bytes they cover. Equal blocks are stored once, marked as repeated.
    """

    def __init__(self) -> None:
        self.levels: list[dict[str, np.ndarray]] = []

    def add(self, batch: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Index a batch and return those of its suffixes that were there before."""
        order = np.argsort(batch["block"], kind="stable")
        batch = {k: v[order] for k, v in batch.items()}
        blocks = batch["block"]
        first = np.ones(len(blocks), bool)
        first[1:] = blocks[1:] != blocks[:-1]
        heads = np.flatnonzero(first)
        repeated = np.diff(np.append(heads, len(blocks))) > 1
        known = np.zeros(len(heads), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["block"], blocks[heads]), len(level["block"]) - 1)
            hit = level["block"][at] == blocks[heads]
            level["repeated"][at[hit]] = True
            known |= hit
        again = ~first
        again[heads[known]] = True
        fresh = heads[~known]
        if len(fresh):
            self._push({k: v[fresh] for k, v in batch.items()} | {"repeated": repeated[~known]})
        return {k: v[again] for k, v in batch.items()}

    def _push(self, level: dict[str, np.ndarray]) -> None:
        while self.levels and len(self.levels[-1]["block"]) <= 2 * len(level["block"]):
            older = self.levels.pop()
            order = np.argsort(np.concatenate([older["block"], level["block"]]), kind="stable")
            level = {k: np.concatenate([older[k], level[k]])[order] for k in level}
        self.levels.append(level)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _anchored(data: np.ndarray, length: int, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of windows with one anchor: anchor fingerprint, hash of the run's bytes, first window, number of windows.

    Windows at ``crowded`` anchors are runs of their own, anchored at their own hash.
    """
    hashes = RangeHashes(data)
    prints = hashes.windows(min(ANCHOR_BYTES, length))
    width = length - min(ANCHOR_BYTES, length) + 1
    low = np.uint64((1 << 21) - 1)
    least = (prints & ~low) | np.arange(len(prints), dtype=np.uint64)  # of equal fingerprints, the leftmost
    n, reach = len(prints) - width + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach : width - reach + n])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.append(start[1:], n)
    anchor = prints[(least[start] & low).astype(np.int64)].view(np.int64)
    alone = _among(anchor, crowded)
    if alone.any():
        size = np.where(alone, end - start, 1)
        anchor, alone = np.repeat(anchor, size), np.repeat(alone, size)
        start = np.repeat(start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        end = np.append(start[1:], n)
    block = hashes(start, end - 1 + length).view(np.int64)
    return np.where(alone, block, anchor), block, start, end - start


def _suffixes(batch: pa.RecordBatch, length: int, crowded: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """The indexed suffixes of the texts of a batch, some texts at a time."""
    refs = [batch.column(k).to_numpy() for k in ("ref_a", "ref_b")]
    for piece in text_slices(batch.column("text")):
        found: list[tuple[np.ndarray, ...]] = []
        for row in range(piece.last - piece.first):
            a, b = int(piece.bounds[row]), int(piece.bounds[row + 1])
            for at in range(a, b - length + 1, PART):
                anchor, block, start, windows = _anchored(piece.data[at : min(b, at + PART + length - 1)], length, crowded)
                same = np.ones(len(anchor), np.int64)
                found.append((anchor, block, same * refs[0][piece.first + row], same * refs[1][piece.first + row], start + at - a, windows))
        if found:
            yield {k: np.concatenate(v).astype(t) for k, t, v in zip(_COLUMNS, _TYPES, zip(*found))}


def _joined(part: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Make one run of those that follow each other in a text. Anchors and blocks no longer count."""
    order = np.lexsort((part["start"], part["ref_b"], part["ref_a"]))
    part = {k: v[order] for k, v in part.items()}
    a, b, start, windows = (part[k] for k in ("ref_a", "ref_b", "start", "windows"))
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (start[1:] != start[:-1] + windows[:-1])])
    first = np.flatnonzero(new)
    return {k: v[first] for k, v in part.items()} | {"windows": np.add.reduceat(windows, first).astype(np.int32)}


def _crowd_task(length: int):
    """How many more blocks than one each anchor has in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels()
        for batch in batches:
            for part in _suffixes(batch, length, np.zeros(0, np.int64)):
                family.add({k: part[k] for k in ("anchor", "block")})
        if family.levels:
            anchor, n = np.unique(np.concatenate([level["anchor"] for level in family.levels]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": anchor[n > 1], "more": n[n > 1] - 1})

    return run


def crowded_anchors(texts: DataFrame, length: int, crowd: int = CROWD) -> np.ndarray:
    """The anchors with about ``crowd`` different surroundings or more, sorted. They are at most one in ``crowd`` of all suffixes."""
    share = max(1, crowd // SEEN)
    sample = texts.where(F.pmod(F.xxhash64("ref_a"), F.lit(share)) == 0)
    counted = sample.mapInArrow(_crowd_task(length), "anchor long, more long").groupBy("anchor").agg(F.sum("more").alias("more"))
    return np.sort(counted.where(F.col("more") >= crowd // share).select("anchor").toPandas()["anchor"].to_numpy(np.int64))


def _index_task(length: int, crowded: np.ndarray):
    def rows(part: dict[str, np.ndarray], settled: np.ndarray, alone: np.ndarray) -> pa.RecordBatch:
        # what is settled and need not meet others keeps no anchor: it goes anywhere
        return pa.RecordBatch.from_pydict({k: part[k] for k in _COLUMNS} | {"settled": settled, "alone": alone})

    def kept(family: SuffixLevels) -> Iterator[pa.RecordBatch]:
        for level in family.levels:
            for at in range(0, len(level["block"]), 100_000):
                cut = {k: v[at : at + 100_000] for k, v in level.items()}
                yield rows(cut, cut["repeated"], np.ones(len(cut["block"]), bool))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels()
        for batch in batches:
            for part in _suffixes(batch, length, crowded):
                again = family.add(part)
                if len(again["block"]):
                    again = _joined(again)
                    n = len(again["block"])
                    yield rows(again, np.ones(n, bool), np.zeros(n, bool))
                if sum(len(level["block"]) for level in family.levels) > FAMILY:
                    yield from kept(family)
                    family = SuffixLevels()
        yield from kept(family)

    return run


def _version_task(length: int):
    """Cut the bytes around the wanted anchors out of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs = [batch.column(k).to_numpy() for k in ("ref_a", "ref_b")]
            wanted = batch.column("wanted")
            for piece in text_slices(batch.column("text")):
                out: dict[str, list] = {k: [] for k in ("anchor", "ref_a", "ref_b", "start", "bytes")}
                for row in range(piece.first, piece.last):
                    a = int(piece.bounds[row - piece.first])
                    for w in wanted[row].as_py():
                        out["anchor"].append(w["anchor"])
                        out["ref_a"].append(refs[0][row])
                        out["ref_b"].append(refs[1][row])
                        out["start"].append(w["start"])
                        out["bytes"].append(piece.data[a + w["start"] : a + w["start"] + w["windows"] - 1 + length].tobytes())
                yield pa.RecordBatch.from_pydict(out, schema=_VERSIONS)

    return run


_VERSIONS = pa.schema([("anchor", pa.int64()), ("ref_a", pa.int64()), ("ref_b", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())])


def _compare_task(length: int):
    """Find the repeated windows among rows that are sorted by anchor."""

    def out(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        group = pa.Table.from_batches(parts)
        hashes = [RangeHashes(np.frombuffer(v, np.uint8)).windows(length) for v in group.column("bytes").to_pylist()]
        _, back, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        sizes = np.array([len(h) for h in hashes])
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        twice = count[back] > 1
        on = np.concatenate([[False], twice, [False]])
        new_row = np.concatenate([[True], row[1:] != row[:-1], [True]])
        first = np.flatnonzero(twice & (~on[:-2] | new_row[:-1]))
        last = np.flatnonzero(twice & (~on[2:] | new_row[1:]))
        ref_a, ref_b, start = (group.column(k).to_numpy()[row[first]] for k in ("ref_a", "ref_b", "start"))
        return pa.RecordBatch.from_pydict({"ref_a": ref_a, "ref_b": ref_b, "start": start + place[first], "end": start + place[last] + length})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 5_000):
                part = batch.slice(at, 5_000)
                anchors = part.column("anchor").to_numpy()
                cut = int(np.argmax(anchors == anchors[-1]))  # the last anchor may go on in the next part
                if cut:
                    yield out([*held, part.slice(0, cut)])
                    held = []
                elif held and held[-1].column("anchor")[0].as_py() != anchors[0]:
                    yield out(held)
                    held = []
                held.append(part.slice(cut))
        if held:
            yield out(held)

    return run


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Join the spans of each text that touch, and return them with the bytes outside of them."""
    rows = []
    for text, start, end in zip(texts, starts, ends):
        if text is None or start is None:
            rows.append((text, [], []))
            continue
        order = np.argsort(start, kind="stable")
        start, far = np.asarray(start)[order], np.maximum.accumulate(np.asarray(end)[order])
        new = np.concatenate([[True], start[1:] > far[:-1]])
        start, end = start[new], far[np.append(np.flatnonzero(new)[1:] - 1, len(far) - 1)]
        kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)]))
        rows.append((kept, start.tolist(), end.tolist()))
    return pd.DataFrame(rows, columns=["kept", "starts", "ends"])


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Add to each row what is left of its text without strings that occur elsewhere too.

    Added columns: ``kept`` (binary: the remaining UTF-8 bytes; a cut may fall
    inside a character), ``removed_starts`` and ``removed_ends`` (array<bigint>:
    the maximal removed byte runs, ends exclusive). Existing columns of these
    names are replaced. A null text counts as empty; texts shorter than
    ``length`` stay whole; of equal rows, all lose what they share. An empty
    table gives an empty table. ``crowd`` changes how the work is spread, not the result.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rest = [F.col(c) for c, kind in docs.dtypes if c != text]
    plain = [F.col(c) for c, kind in docs.dtypes if c != text and not re.search("map<|variant", kind)]
    work = docs.select(
        F.struct(F.lit(0).alias("_"), *rest).alias("rest"),
        F.col(text).alias("text"),
        F.xxhash64(*plain, body).alias("ref_a"),
        F.xxhash64(body, *plain).alias("ref_b"),
    )
    long = work.where(F.octet_length("text") >= length).select("ref_a", "ref_b", "text")

    suffixes = long.mapInArrow(_index_task(length, crowded_anchors(long, length, crowd)), "anchor long, block long, ref_a long, ref_b long, start long, windows int, settled boolean, alone boolean")
    # what its task has settled meets nothing: its anchor gives way to its own place
    suffixes = suffixes.withColumn("anchor", F.when(F.col("alone"), F.col("anchor")).otherwise(F.xxhash64("ref_a", "start")))
    by_anchor = Window.partitionBy("anchor", "alone")
    by_block = Window.partitionBy("anchor", "alone", "block")
    met = (
        suffixes.repartition("anchor")
        .withColumn("nth", F.row_number().over(by_block.orderBy("start")))
        .withColumn("repeated", F.col("settled") | (F.count("*").over(by_block) > 1))
        .withColumn("compare", F.col("alone") & (F.col("nth") == 1) & (F.min("block").over(by_anchor) != F.max("block").over(by_anchor)))
        .where("repeated or compare")
        .select("anchor", "ref_a", "ref_b", "start", "windows", "repeated", "compare")
    )
    met = materialize(met)

    wanted = met.where("compare").groupBy("ref_a", "ref_b").agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("wanted"))
    versions = long.join(wanted, ["ref_a", "ref_b"]).mapInArrow(_version_task(length), "anchor long, ref_a long, ref_b long, start long, bytes binary")
    edges = versions.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare_task(length), "ref_a long, ref_b long, start long, end long")

    whole = met.where("repeated").select("ref_a", "ref_b", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))
    spans = whole.unionByName(edges).groupBy("ref_a", "ref_b").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = F.pandas_udf(_cut, "kept binary, starts array<long>, ends array<long>")
    some = F.col("spans").isNotNull()
    joined = work.join(spans, ["ref_a", "ref_b"], "left").withColumn(
        "cut", cut(F.when(some, F.col("text").cast("binary")), F.col("spans.start"), F.col("spans.end"))
    )
    none = F.array().cast("array<long>")
    return joined.select(
        *[(F.col("text") if c == text else F.col("rest")[c]).alias(c) for c in docs.columns if c not in ("kept", "removed_starts", "removed_ends")],
        F.when(some, F.col("cut.kept")).otherwise(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("kept"),
        F.when(some, F.col("cut.starts")).otherwise(none).alias("removed_starts"),
        F.when(some, F.col("cut.ends")).otherwise(none).alias("removed_ends"),
    )
