"""Spelling variants: rare words that differ by one character from a frequent one.

The vocabulary is matched in blocks with a bit-sliced index: for each position
and letter, one bit per word says whether the word has that letter there. A
query letter then advances all words of a block at once, 64 to a machine word.
Four sets of words are tracked together: those without an error so far, and
those with one replaced, one additional or one missing character, which look
their letters up at the same, the next or the previous position.

Words that are one error apart share their first or their last half, so only
words with an equal half need to meet in a block. A half that very many words
share is dealt to several blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rigwatch.session import materialize

#: A word is a run of these letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Characters that are searched at once, and different words that a task counts before it passes them on.
SLICE = 1 << 20
COUNTED = 200_000
#: Words that are matched with each other at once.
BLOCK = 2048

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def letter_runs(text: str) -> Iterator[list[str]]:
    """The maximal runs of letters, in lists of a bounded stretch of the text each."""
    at = 0
    while at < len(text):
        end = at + SLICE
        crossing = LETTERS.match(text, end)
        end = crossing.end() if crossing else end
        yield LETTERS.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, A to Z lower-cased.

    Shorter words are left out. Null and empty texts have no words; each of
    several equal rows counts.
    """

    def counted(words: Counter) -> pa.RecordBatch:
        lower = [w.translate(_LOWER) for w in words]
        return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for found in letter_runs(value.as_py() or ""):
                    words.update([w for w in found if len(w) >= least_letters])
                    if len(words) > COUNTED:
                        yield counted(words)
                        words.clear()
        yield counted(words)

    parts = docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all ordered pairs of words that are one inserted, deleted or replaced character apart."""
    lengths = np.array([len(w) for w in words])
    alphabet, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    letters = np.zeros((len(words), lengths.max() + 2), np.int32)  # 0: behind the end
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = codes + 1
    padding = np.zeros(-len(words) % 64, bool)

    def bits(sets: np.ndarray) -> np.ndarray:
        return np.packbits(np.hstack([sets, np.broadcast_to(padding, (len(sets), len(padding)))]), axis=1).view(np.uint64)

    def position(i: int) -> np.ndarray:
        """For each letter, the words that have it at this position."""
        return bits(letters[:, i] == np.arange(len(alphabet) + 1)[:, None])

    found = []
    for length in np.unique(lengths).tolist():
        asked = np.flatnonzero(lengths == length)
        exact = np.full((len(asked), (len(words) + len(padding)) // 64), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
        before, here, after = np.zeros_like(position(0)), position(0), position(1)
        for i in range(length):
            letter = letters[asked, i]
            same = here[letter]
            shorter = shorter & before[letter] | exact
            longer = (longer | exact) & after[letter]
            replaced = replaced & same | exact & ~same
            exact &= same
            if i + 1 < length:
                before, here, after = here, after, position(i + 2)
        of_length = bits(lengths == np.array([[length - 1], [length], [length + 1]]))
        near = shorter & of_length[0] | replaced & of_length[1] | (longer | exact) & of_length[2]
        query, word = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=len(words)))
        found.append((asked[query], word))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _match_task(block: int):
    def matched(held: dict[str, int]) -> pa.RecordBatch:
        words = list(held)
        of, near = near_pairs(words)
        names, counts = pa.array(words, pa.string()), pa.array(held.values(), pa.int64())
        return pa.RecordBatch.from_arrays([names.take(pa.array(of)), names.take(pa.array(near)), counts.take(pa.array(near))], ["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = {}, None
        for batch in batches:
            for *of, word, n in zip(*(batch.column(c).to_pylist() for c in ("half", "tile", "word", "n"))):
                if of != group:
                    # whole groups fill a block; what else is near in it is found more than once
                    if len(held) >= block:
                        yield matched(held)
                        held = {}
                    group = of
                held[word] = n
        if held:
            yield matched(held)

    return run


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of near words, from a table of different words and ``n``."""
    length = F.char_length("word")
    halves = []
    for shorter in (length - 1, length):  # of both words of a pair
        half = F.floor(shorter / 2).cast("int")
        halves += [F.struct(shorter.alias("shorter"), F.xxhash64(F.lit(side), shorter, cut).alias("half")) for side, cut in (("first", F.left("word", half)), ("last", F.right("word", half)))]
    listed = words.select("word", "n", F.inline(F.array(*halves)))
    crowded = listed.groupBy("half").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")).where("parts > 1")
    own, other = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = listed.join(crowded, "half", "left").withColumns({"own": own, "other": other})
    tile = F.coalesce(F.least("own", "other") * F.col("parts").cast("long") + F.greatest("own", "other"), F.lit(0))
    blocks = placed.select("shorter", "half", tile.alias("tile"), "word", "n").repartition("half", "tile")
    # words of like length lie together, which keeps blocks narrow
    return blocks.sortWithinPartitions("shorter", "half", "tile").mapInArrow(_match_task(block), "word string, near string, near_n long").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the end, doubling the steps in each pass."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = materialize(reached.join(beyond, "root", "left"))
        reached = further.select("word", F.coalesce("beyond", "root").alias("root"))
        if further.where("beyond is not null").isEmpty():
            return reached


def group_spellings(words: DataFrame, times: int = 5, block: int = BLOCK) -> DataFrame:
    """The usual form of each word of a vocabulary.

    ``words`` has a ``word``, different in each row, and its number of
    occurrences ``n``. Two words are near if one inserted, deleted or replaced
    character turns one into the other. A word's ``form`` is its most frequent
    near word (of equally frequent ones the first in code-point order) if that
    occurs at least ``times`` as often, else null. ``root`` is where forms lead
    in the end, or the word itself. Also returns ``n``, ``n_near`` (number of near words)
    and ``form_n``. Null and empty words are left out. ``block`` words are matched
    at once.
    """
    words = materialize(words.select("word", F.col("n").cast("long").alias("n")).where("word != ''"))
    best = near_words(words, block).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    rated = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")
        )
    )
    roots = _last_forms(rated.where("form is not null"))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
