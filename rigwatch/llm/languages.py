"""Language identification with Bloom filters that hold one bit for each language.

Training keeps, for each language, the letter n-grams that are typical of it. A
bit-sliced Bloom filter stores them: each slot is a mask with one bit for each
language, and the masks at an n-gram's slots, combined with AND, name all
languages that contain it. A text belongs to the language that contains most
of its n-grams, after subtracting what full slots give to each language by
chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from rigwatch.llm.columns import apart
from rigwatch.llm.hashing import SLICE_BYTES, RangeHashes, text_slices

#: Bytes in an n-gram. They may span a space, so that word starts and ends count.
GRAM = 5
#: Labelled documents of each language that training reads, about.
TRAINING_DOCS = 4_000
#: The most frequent n-grams of each language that the filters keep.
GRAMS_KEPT = 20_000
#: Slots of the filter (a power of two) and slots of each n-gram.
SLOTS = 1 << 20
PROBES = 2
#: Different n-grams below which a text is too short to say that it is in none of the languages.
FEW = 50
UNKNOWN = "und"

_SPACES = np.full(256, 32, np.uint8)
_SPACES[65:91] = np.arange(97, 123)
_SPACES[97:123] = np.arange(97, 123)
_SPACES[128:] = np.arange(128, 256)


class LanguageFilters(NamedTuple):
    """The trained model: language names, their bits in each slot, and their chance hits."""

    names: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def counts(self, slices: Iterable[np.ndarray]) -> tuple[np.ndarray, int]:
        """How many of the n-grams each language contains beyond chance, and how many were looked up."""
        hits, n = np.zeros(len(self.names)), 0
        for grams in slices:
            found = self.masks[_slots(grams, 0)]
            for probe in range(1, PROBES):
                found = found & self.masks[_slots(grams, probe)]
            hits += [np.count_nonzero(found[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.names))]
            n += len(grams)
        return np.clip((hits - n * self.chance) / (1 - self.chance), 0, None), n

    def beyond_chance(self, slices: Iterable[np.ndarray]) -> bool:
        """Whether some language has more of the different n-grams than full slots explain, or there are too few to tell."""
        counts, n = self.counts([reduce(np.union1d, slices)])
        return n < FEW or bool(np.any(counts * (1 - self.chance) > 1 + 4 * np.sqrt(n * self.chance * (1 - self.chance))))


def _slots(grams: np.ndarray, probe: int) -> np.ndarray:
    return ((grams >> np.uint64(24 * probe)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text, slice by slice, with everything but letters read as one space."""
    space = np.full(1, 32, np.uint8)
    carried = space
    for at in range(0, max(1, len(data)), SLICE_BYTES):
        end = at + SLICE_BYTES
        letters = np.concatenate([carried, _SPACES[data[at:end]], space[: end >= len(data)]])
        gap = letters == 32
        letters = letters[np.concatenate([[True], ~(gap[1:] & gap[:-1])])]
        yield RangeHashes(letters).windows(GRAM)
        carried = letters[1 - GRAM :]


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        parts: dict[str, list[np.ndarray]] = {}
        for piece in text_slices(batch.column("text")):
            for row, (a, b) in enumerate(zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist()), piece.first):
                parts.setdefault(langs[row], []).extend(_grams(piece.data[a:b]))
        for lang, grams in parts.items():
            value, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(value), pa.string()), "gram": value.view(np.int64), "n": n})


def train_filters(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Learn the filters from about ``TRAINING_DOCS`` documents of each language, chosen by the hash of their id.

    Rows without text or language are passed over.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < TRAINING_DOCS)
    counted = sample.select("lang", "text").mapInArrow(_count_task, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    # typical of a language: at least half as frequent as in the language that uses it most
    typical = counted.withColumn("share", share).withColumn("top", F.max("share").over(Window.partitionBy("gram"))).where("share >= top / 2")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = typical.withColumn("rank", rank).where(F.col("rank") <= GRAMS_KEPT).select("lang", "gram").toPandas()

    names = sorted(kept["lang"].unique())
    masks = np.zeros((SLOTS, -(-len(names) // 64)), np.uint64)  # as many words as the languages need
    for i, name in enumerate(names):
        grams = kept["gram"][kept["lang"] == name].to_numpy().view(np.uint64)
        for probe in range(PROBES):
            masks[_slots(grams, probe), i // 64] |= np.uint64(1 << i % 64)
    filled = np.array([np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) / SLOTS for i in range(len(names))])
    return LanguageFilters(names, masks, filled**PROBES)


def _with_found(docs: DataFrame, filters: LanguageFilters, text: str) -> DataFrame:
    """Add ``_found``: the predicted language, its score, and whether the text may be in a learned language."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for column in columns:
            names, scores, known = [], [], []
            for value in column:
                letters = bool(value) and any(map(str.isalpha, value))
                if not letters or not model.names:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    known.append(letters)
                    continue
                data = np.frombuffer(value.encode(), np.uint8)
                counts, n = model.counts(_grams(data))
                best = int(np.argmax(counts))
                names.append(model.names[best])
                scores.append(float(counts[best] / counts.sum()) if counts[best] else 0.0)
                known.append(bool(counts[best] > n / 4) or model.beyond_chance(_grams(data)))
            yield pd.DataFrame({"lang_pred": names, "score": scores, "known": known})

    return docs.withColumn("_found", F.pandas_udf(predict, "lang_pred string, score double, known boolean")(F.col(text).cast("string")))


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row.

    ``score`` is the language's part of the hits of all languages, between 0 and
    1. A null text and one without a letter get ``und`` and 0; so does every text
    if nothing was learned. Equal counts go to the language that sorts first.
    Columns of the added names are replaced.
    """
    found = _with_found(docs.drop("lang_pred", "score"), filters, text)
    return found.select(*[c for c in found.columns if c != "_found"], "_found.lang_pred", "_found.score")


def with_known_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """The rows whose text may be in a learned language, with the columns they had.

    Texts without a letter go, and those of ``FEW`` n-grams or more with no more
    hits than chance in any language. If nothing was learned, all texts with
    letters stay.
    """
    numbered, name = apart(docs)
    return _with_found(numbered, filters, name[text]).where("_found.known").select(*name.values()).toDF(*docs.columns)
