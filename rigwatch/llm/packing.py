"""Packing of documents into training sequences of a fixed number of tokens.

Documents are tokenized and cut where they fill whole sequences. What is left
of each, shorter than a sequence, is packed by the histogram of lengths:
lengths are placed longest first, each into the packing pattern with the most
room (shortest pack first), and patterns only carry a count of how many packs
follow them. Where no pack has room, new packs take as many pieces of the
length as fit. The histogram has at most one entry for each length, whatever
the size of the corpus, and the patterns are few. Pieces then find their place
by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import struct
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from rigwatch.session import materialize

#: Words whose ids a Python worker remembers, at about 200 bytes each. The first it meets are the frequent ones, so they stay.
REMEMBERED = 200_000
_PIECES = "part int, nth long, doc_id long, start long, length long, ids binary, doc_tokens long"


def _raw(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that never join characters across a space.

    The ids of a text are then those of its space-separated words, and each
    word is encoded once. ``plain`` says that a word of letters goes to the
    model in lower case as one piece, which saves most of the work.
    """

    def __init__(self, definition: str, plain: bool = True):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._plain = plain
        self._letters: dict[int, str] = {}
        self._known: dict[str, bytes] = {}

    def _letter_map(self, word: str) -> dict[int, str]:
        """How the model spells letters."""
        for c in set(word):
            if ord(c) not in self._letters:
                self._letters[ord(c)] = self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
        return self._letters

    def _word(self, word: str) -> bytes:
        if self._plain and word and max(word) < "\u0100":  # these letters have one form and one lower case
            if word[-1] in ".," and word[:-1].isalpha():
                return self._get(word[:-1].lower()) + self._get(word[-1])
            if word.isalpha():
                lower = word.lower()
                if lower != word:
                    return self._get(lower)
                spelled = word if word.isascii() else word.translate(self._letter_map(word))
                return _raw([t.id for t in self._model.tokenize(spelled)])
        return _raw(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _get(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            ids = self._word(word)
            if len(self._known) < REMEMBERED:
                self._known[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        known = self._known
        return b"".join([known[w] if w in known else self._get(w) for w in text.replace("\n", " ").split(" ")])


_tokenizers: dict[int, WordTokenizer] = {}


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each document, followed by ``end_id``, in pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file on the driver. Returns
    ``doc_id``, ``start``, ``length``, ``ids`` (binary, little-endian unsigned
    32-bit), ``doc_tokens``, and ``part`` and ``nth``, which number the pieces of
    each length.
    A null or empty text has only the ``end_id``; null ids and repeated rows
    are documents like others.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ending = np.array([end_id], "<u4").tobytes()
    most = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), Counter()
        key = hash(definition.value)  # workers are used again, with the words they know
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition.value)
        encode = _tokenizers[key].ids
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc, value in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    ids = (encode(value) if value else b"") + ending
                    for cut in range(0, len(ids), most):
                        piece = ids[cut : cut + most]
                        length = len(piece) // 4
                        rows.append((part, seen[length], doc, cut // 4, length, piece, len(ids) // 4))
                        seen[length] += 1
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "nth", "doc_id", "start", "length", "ids", "doc_tokens"])
        pa.default_memory_pool().release_unused()  # the worker lives on

    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, _PIECES)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many packs follow each pattern, as (count, lengths)."""
    open_packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # by room: (-room, order, count, lengths)
    full: list[tuple[int, tuple[int, ...]]] = []
    order = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and -open_packs[0][0] >= length:
                room, _, count, lengths = heapq.heappop(open_packs)
                room, each = -room, 1
                if count > left:
                    heapq.heappush(open_packs, (-room, order, count - left, lengths))
                    order += 1
                    count = left
            else:
                each = min(left, capacity // length)  # a new pack has room for more pieces of this length
                room, count, lengths = capacity, left // each, ()
            left -= count * each
            room, lengths = room - each * length, (*lengths, *[length] * each)
            if room == 0:
                full.append((count, lengths))
            else:
                heapq.heappush(open_packs, (-room, order, count, lengths))
                order += 1
    return full + [(count, lengths) for _, _, count, lengths in open_packs]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with ``part``, ``nth`` and ``length``.

    The table is read more than once and must not change between reads. No
    sequence holds more than ``capacity`` tokens and none has a gap.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    per_part = per_part.withColumn("before", before)
    histogram = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows

    slots, ranked, sequences = [], dict.fromkeys(histogram, 0), 0
    for count, lengths in packing_patterns(histogram, capacity):
        offset = 0
        for length, group in groupby(lengths):
            each = len(list(group))
            slots.append((length, ranked[length], ranked[length] + count * each, sequences, offset, each))
            ranked[length] += count * each
            offset += length * each
        sequences += count
    places = spark.createDataFrame(slots, "length long, first long, until long, base long, offset long, each long")
    places = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "until", "base", "offset", "each"))).alias("places"))

    rank = F.col("before") + F.col("nth")
    placed = pieces.join(per_part.drop("n"), ["length", "part"]).withColumn("rank", rank).join(F.broadcast(places), "length")
    place = F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["until"]))[0]
    nth = F.col("rank") - F.col("place.first")
    return placed.withColumn("place", place).select(
        *[c for c in pieces.columns if c not in ("part", "nth")],
        (F.col("place.base") + F.floor(nth / F.col("place.each"))).alias("sequence_id"),
        (F.col("place.offset") + nth % F.col("place.each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenize documents and pack them: one row for each piece, with its ids and place."""
    return pack_pieces(materialize(tokenize_pieces(docs, tokenizer, end_id, capacity)), capacity)
