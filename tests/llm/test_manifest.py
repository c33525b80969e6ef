"""The Merkle tree of a table, compared with one that is built node by node."""

from hashlib import sha256

import pytest

from rigwatch.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root, and for each leaf its steps as (digests before, digests after)."""
    steps = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    steps[leaf].append(("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])))
        nodes, under = [digest(*nodes[r.start : r.stop]) for r in runs], [[leaf for i in r for leaf in under[i]] for r in runs]
    return nodes[0], steps


def expected(rows):
    order = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[0] is not None, r[0] or 0, digest(*map(field, r[:3]))) for r in rows if r[1] == s) for s in order}
    tops = {s: tree([d for *_, d in leaves[s]]) for s in order}
    root, upper = tree([tops[s][0] for s in order])
    return sorted(
        (leaf, tops[s][0], root, " ".join(".".join(step) for step in own + above))
        for s, above in zip(order, upper)
        for (*_, leaf), own in zip(leaves[s], tops[s][1])
    )


@pytest.mark.parametrize("large", [0, 6600])  # 6600: more than one superblock
def test_every_row_has_the_proof_of_the_plain_tree(spark, large):
    sources = [(None, 4), ("", 1), ("a", 10), ("b", 3), ("é", 28), ("z", 1), ("Z", 82)] + [("large", large)] * bool(large)
    rows = [(i * 100 + k, source, None if i == 3 else f"text\n{i}") for k, (source, n) in enumerate(sources) for i in range(n)]
    rows += [rows[0], (None, "a", "x")]
    rows = [(*r, r[2].replace("\n", "") if r[0] and r[0] % 2 and r[2] else r[2]) for r in rows]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, arrived string").repartition(4)
    got = manifest.prove_rows(docs, ["doc_id", "source", "text"], {"text": "arrived"}).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    received = {digest(*map(field, r[:3])): digest(*map(field, (r[0], r[1], r[3]))) for r in rows}
    for r in got:
        assert r.folded_root == manifest.fold(received[r.leaf], r.proof)
        assert r.verified == (received[r.leaf] == r.leaf) == (r.folded_root == r.root)


def test_one_row_is_its_own_root_and_no_row_gives_none(spark):
    docs = spark.createDataFrame([(1, None, 5)], "doc_id long, source string, size int")
    row = manifest.prove_rows(docs, ["doc_id"]).first()
    assert row.root == row.subroot == row.leaf == digest("1:1") and row.proof == "" and row.verified
    assert manifest.prove_rows(docs.limit(0), ["doc_id"]).count() == 0
