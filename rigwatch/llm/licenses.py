"""License notices in texts, located by fingerprints and measured by alignment.

The templates' word runs are winnowed: of each few neighbouring runs the one
with the smallest hash is kept, in an inverted index from hash to template and
position. Where a text has an indexed run, the template is aligned with the
words around it, in a band about the diagonal the run names. The alignment
tells how much of the template is there and where it starts and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rigwatch.llm.hashing import RangeHashes, mix, text_slices, word_bounds
from rigwatch.llm.license_texts import SHORT, TEXTS

#: Words in a fingerprint, and neighbouring fingerprints of which one is kept.
RUN = 3
WINNOW = 2
#: Words that may be missing or added on the way through a template.
BAND = 4
#: Words above which a template is long: one more word in six may be missing or added, and one fingerprint alone does not start an alignment.
LONG = 20
#: Weight of a word that names a license: more than all words of a template.
NAMED = 10_000

#: Notices that mark the license of a text.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "proprietary": "All rights reserved.",
}
#: Words that tell licenses and versions apart. A notice is found only if all that its template has are in place.
NAMING = re.compile(
    rb"v?[0-9]+([.][0-9]+)*|mit|isc|apache|mozilla|eclipse|boost|gnu|a?gpl|lgpl|general|lesser|library|affero|documentation|cc|by(-(nc|nd|sa))+"
    rb"|attribution(-[a-z-]+)?|sharealike|noncommercial|noderivatives|endorse"
)
_EDGE = re.compile(rb"^[^0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+$")


def _words(text: bytes) -> list[bytes]:
    """Words in lower case without punctuation at their ends."""
    return [_EDGE.sub(b"", w).lower() for w in text.split()]


def _run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, of which punctuation at the end does not count."""
    last = data[end - 1]
    bare = end - ((last == 46) | (last == 44) | (last == 59)) * (end - start > 1)
    words = RangeHashes(data, fold_case=True)(start, bare)
    n = max(0, len(words) - RUN + 1)
    run = np.zeros(n, np.uint64)
    for k in range(RUN):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(run)


def fingerprints(text: str) -> dict[int, int]:
    """The winnowed fingerprints of a template: hash to position of the first word."""
    data = np.frombuffer(text.encode(), np.uint8)
    hashes = _run_hashes(data, *word_bounds(data, np.array([0, len(data)]))).tolist()
    windows = [range(i, min(i + WINNOW, len(hashes))) for i in range(max(1, len(hashes) - WINNOW + 1))]
    return {hashes[at]: at for at in {min(w, key=hashes.__getitem__) for w in windows if len(w)}}


def align(template: list[bytes], words: list[bytes], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The longest common subsequence within ``band`` of the diagonal word = template position + ``shift``.

    Returns the number of matched words and the first and last of them in ``words``;
    0 words if one is missing that names the license or its version.
    """
    weights = [1 + NAMED * bool(NAMING.fullmatch(w)) for w in template]  # naming words are matched before all others
    best: dict[int, tuple[int, int, int]] = {}  # by column: matched words, first, -last; ties to the shortest span
    for i, wanted in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            here = max(best.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0)))
            if words[j] == wanted:
                n, first, _ = best.get(j - 1, (0, 0, 0))
                here = max(here, (n + weights[i], first if n else j, -j))
            row[j] = here
        best = {**{j: v for j, v in best.items() if j >= i + shift - band}, **row}
    n, first, last = max(best.values(), default=(0, 0, 0))
    return (n % NAMED if n // NAMED == sum(weights) // NAMED else 0), first, -last


def _diagonals(hits: list[tuple[int, int]], length: int, band: int) -> list[int]:
    """Where a template may start, from (first word, position) of its fingerprints in a text."""
    starts = sorted({(word - at, at) for word, at in hits})
    if length <= LONG:
        return sorted({start for start, _ in starts})
    groups: list[list[tuple[int, int]]] = []
    for start in starts:
        if groups and start[0] - groups[-1][0][0] <= band:
            groups[-1].append(start)
        else:
            groups.append([start])
    # with four words in five in place, far more fingerprints than one in forty words are whole
    return [group[len(group) // 2][0] for group in groups if len({at for _, at in group}) >= length // 40]


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each license notice in a text.

    Returns ``id``, ``license``, ``coverage`` (matched part of the notice's words,
    ``least`` or more), ``start`` and ``end`` (code points, end exclusive). Case
    and punctuation at word ends do not count. Without ``notices``, short notices,
    file headers and full texts of common licenses are searched for. Notices shorter than three words
    are not searched for. Of overlapping notices the one with more matched words
    is reported, then the better covered. Null and empty texts have no row; rows
    with null or repeated ids are searched like others.
    """
    bodies = sorted(notices.items()) if notices else sorted([*NOTICES.items(), *((name, body) for known in (TEXTS, SHORT) for name, texts in known.items() for body in texts)])
    templates = [(name, _words(body.encode())) for name, body in bodies]
    index: dict[int, list[tuple[int, int]]] = {}
    for t, (_, body) in enumerate(bodies):
        for value, at in fingerprints(body).items():
            index.setdefault(value, []).append((t, at))
    known = np.array(sorted(index), np.uint64)

    def notices_in(data: np.ndarray, start: np.ndarray, end: np.ndarray, hits: list[tuple[int, int]]) -> list[tuple]:
        found, of_template = set(), {}
        for word, value in hits:
            for t, at in index[value]:
                of_template.setdefault(t, []).append((word, at))
        for t, places in of_template.items():
            name, template = templates[t]
            band = BAND + (len(template) // 6 if len(template) > LONG else 0)
            for begin in _diagonals(places, len(template), band):
                low = max(0, begin - band)
                high = min(len(start), begin + len(template) + band)
                words = _words(b" ".join(data[a:b].tobytes() for a, b in zip(start[low:high], end[low:high])))
                n, first, last = align(template, words, begin - low, band)
                if n and n >= least * len(template):
                    found.add((-n, -n / len(template), low + first, low + last, name))
        chosen: list[tuple] = []
        for n, covered, first, last, name in sorted(found):
            if all(last < c[0] or c[1] < first for c in chosen):
                chosen.append((first, last, name, -covered))
        return sorted(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("id"), []
            for piece in text_slices(batch.column("text")):
                start, end = word_bounds(piece.data, piece.bounds)
                hashes = _run_hashes(piece.data, start, end)
                at = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes) if len(known) else np.zeros(0, np.int64)
                of_row = np.searchsorted(piece.bounds, start[at], "right") - 1
                for row in np.unique(of_row).tolist():
                    a = piece.bounds[row]
                    low, high = np.searchsorted(start, piece.bounds[row : row + 2])
                    hits = [(int(w - low), int(hashes[w])) for w in at[of_row == row] if w + RUN <= high]
                    for first, last, name, covered in notices_in(piece.data, start[low:high], end[low:high], hits):
                        before = piece.data[a : start[low + first]]
                        inside = piece.data[start[low + first] : end[low + last]]
                        begin = int(np.count_nonzero((before & 0xC0) != 0x80))  # code points
                        rows.append((ids[piece.first + row].as_py(), name, covered, begin, begin + int(np.count_nonzero((inside & 0xC0) != 0x80))))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["id", "license", "coverage", "start", "end"]), schema=schema, preserve_index=False)

    schema = pa.schema([("id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    work = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return work.mapInArrow(run, "id long, license string, coverage double, start long, end long").withColumnRenamed("id", id)
