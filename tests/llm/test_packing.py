"""Packed sequences give back every document's token ids."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from rigwatch.llm.packing import pack_documents, packing_patterns

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")


@needs_tokenizer
def test_round_trip(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeñü'.,!1É") for _ in range(rng.randint(1, 9)))
    texts = [None, "", " ", "<|endoftext|> a<|startoftext|>b", "J̌ İx İ Ñandú. À́ µ ª º x., it's l'eau ΑΣ", "a\x1c!\x1c!\tb c"]
    texts += [" ".join(word() for _ in range(rng.choice([3, 3, 3, 20, 70, 400]))) for _ in range(60)] + ["same words"] * 40
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    got = pack_documents(docs, FILE, 2, capacity=64).collect()

    plain = Tokenizer.from_file(FILE)
    expected = sorted([*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None:
            pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    for doc, parts in pieces.items():
        ids = [i for _, part, _ in sorted(parts) for i in part]
        assert ids == [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 2] and {n for *_, n in parts} == {len(ids)}
    assert sum(r.length for r in got) == sum(map(len, expected))
    assert sum(r.length for r in got) > 0.95 * 64 * (len(sequences) - 1)
    assert pack_documents(docs.limit(0), FILE, 2, 64).count() == 0


def test_patterns_place_every_length(spark):
    rng = random.Random(4)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 512)}
    placed = defaultdict(int)
    patterns = packing_patterns(histogram, 512)
    for count, lengths in patterns:
        assert sum(lengths) <= 512
        for length in lengths:
            placed[length] += count
    assert placed == histogram and len(patterns) < 5000


@needs_tokenizer
def test_pieces_of_one_length_share_packs(spark):
    assert sum(count for count, _ in packing_patterns({300: 1000}, 4096)) == 77  # 13 in each
    docs = spark.createDataFrame([(i, "same words") for i in range(100)], "doc_id long, text string").repartition(3)
    got = pack_documents(docs, FILE, 2, capacity=64).collect()
    length = got[0].length
    offsets = defaultdict(list)
    for r in got:
        offsets[r.sequence_id].append(r.offset)
    each = 64 // length
    assert sorted(map(len, offsets.values())) == sorted([each] * (100 // each) + [100 % each])
    assert all(sorted(at) == [i * length for i in range(len(at))] for at in offsets.values())
