"""The corpus queries on a small folder of tables, against plain Python. All texts and credentials are made up for the test."""

import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest

from rigwatch.llm import queries as q

WORDS = r"[^\x20\x09-\x0D]+"
KINDS = {
    "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def made_up_documents():
    draw = random.Random(11)
    vocabulary = {"en": "the and with from house river stone light", "de": "der und mit von haus fluss stein licht"}

    def text(lang, n):
        return " ".join(draw.choice(vocabulary[lang].split()) + draw.choice(["", "", "s", "er"]) + draw.choice("abcdefgh") for _ in range(n))

    texts = [(text(lang, 60), lang) for lang in ("en", "de") * 15]
    base = texts[0][0]
    texts += [(base, "en"), (base.upper(), "en"), (base + " one more", None), (" ".join(base.split()[:30]), "en")]
    texts += [(None, None), ("", "en"), ("12 34 !", None), ("Two words", "en"), ("two\nWORDS", None)]
    texts += [(f"{texts[1][0]} password = 'hunter22' token:short AKIA{'Q7Z2' * 4} {'0f3a9c' * 5}", "de")]
    sources = ("web", "web", "web", "books", None, "code")
    return [(i, t, lang, sources[i % 6], len(t or "")) for i, (t, lang) in enumerate(texts, start=1)]


DOCS = made_up_documents()
TEXTS = {row[0]: row[1] or "" for row in DOCS}


@pytest.fixture(scope="module")
def folder(spark):
    root, draw = tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(5)
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    vectors = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    vectors += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, vectors[20][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


def groups(size):
    """Smallest id that each text is connected with, and its number of shingles."""
    sets = {}
    for i, text in TEXTS.items():
        words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m.group().lower(), text))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest ids travel along the links
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_copies_are_grouped_as_by_comparing_all_pairs(spark, folder):
    near = {r.doc_id: (r.n_shingles, r.component_id) for r in q.near_duplicate_documents(spark, folder).collect()}
    joined = {r.doc_id: (r.n_shingles, r.component_id) for r in q.similar_documents(spark, folder).collect()}
    assert near == groups(4) and joined == groups(5)
    assert len({root for _, root in near.values()}) < len(near)


def test_secrets_have_the_listed_places_and_digest(spark, folder):
    rows = {r.doc_id: r for r in q.document_secrets(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        found = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}", kind)
            for order, (kind, pattern) in enumerate(KINDS.items())
            for m in re.finditer(pattern, text)
            if len(m.group(1)) >= LEAST[kind]
        ]
        spans = [f[2] for f in sorted(found)]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [rows[i][f"n_{kind}"] for kind in KINDS] == [sum(f[3] == kind for f in found) for kind in KINDS]
        assert set(spans) <= set(rows[i].spans.split(","))
    assert rows[len(DOCS)].n_assign == rows[len(DOCS)].n_access == rows[len(DOCS)].n_hex == 1


def test_repeated_strings_are_removed_as_by_trying_each(spark, folder):
    raw = {i: t.encode() for i, t in TEXTS.items()}
    seen = {}
    for i, data in raw.items():
        for at in range(len(data) - 199):
            seen.setdefault(data[at : at + 200], []).append((i, at))
    covered = {i: bytearray(len(data)) for i, data in raw.items()}
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            covered[i][at : at + 200] = b"\x01" * 200
    for r in q.documents_without_repeats(spark, folder).collect():
        mask = bytes(covered.pop(r.doc_id))
        kept = bytes(b for b, gone in zip(raw[r.doc_id], mask) if not gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(mask), sum(mask), len(re.findall(b"\x01+", mask)))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert not covered


def test_held_out_documents_and_their_languages(spark, folder):
    rows = {r.doc_id: r for r in q.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in TEXTS}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {i for i, t in TEXTS.items() if not any(c.isalpha() for c in t)}
    assert all(rows[i].lang_pred == lang for i, t, lang, *_ in DOCS[:30]) and all(0 <= r.score <= 1 for r in rows.values())


def test_mix_counts_words_and_bounds_copies(spark, folder):
    rows = q.source_mix(spark, folder).collect()
    sizes, source = {i: len(re.findall(WORDS, t)) for i, t in TEXTS.items()}, {row[0]: row[3] for row in DOCS}
    assert {r.doc_id: r.size for r in rows} == sizes
    for r in rows:
        assert r.source_size == sum(n for i, n in sizes.items() if source[i] == source[r.doc_id])
        assert r.target <= 3 * r.source_size and r.taken <= 3 * r.size
    # all sources together keep their size
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(sum(sizes.values()))


def test_vector_searches_against_all_products(spark, folder):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and all(x is not None and x == x for x in r.embedding)}
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors.items()}

    def best(table, i, k):
        scores = sorted((-sum(a * b for a, b in zip(table[i], v)), j) for j, v in table.items() if j != i)
        return [(j, -score) for score, j in scores[:k]]

    exact = {}
    for r in q.top_embedding_products(spark, folder).orderBy("query_id", "rank").collect():
        exact.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert exact == {i: best(whole, i, 10) for i in vectors if i % 100 == 0}
    near = q.nearest_embeddings(spark, folder).collect()
    wanted = {(i, j) for i in vectors if i % 20 == 0 for j, _ in best(vectors, i, 20)}
    assert len(near) == len(wanted) and len({(r.query_id, r.vec_id) for r in near} & wanted) >= 0.9 * len(wanted)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_packed_pieces_have_the_checksums_of_their_ids(spark, folder):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], q.TOKENIZER))
    ids = {i: [*plain.encode(t, add_special_tokens=False).ids, 2] for i, t in TEXTS.items()}
    rows, ends = q.packed_documents(spark, folder).orderBy("sequence_id", "offset").collect(), {}
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in piece)) and r.doc_tokens == len(ids[r.doc_id])
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) and max(ends.values()) <= 4096
