"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tripstack.llm import merkle_manifest, queries
from tripstack.llm.merkle_manifest import folded, merkle_proofs, proof_digest, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root of some leaves, and each leaf's siblings: one list of (left, right) per level."""
    nodes, at, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = i - i % 3
            proof.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def plain(rows):
    """``{(id, leaf): (subroot, root, proof digest)}`` from ``(id, source, leaf)`` rows."""
    groups = {}
    for i, source, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append((i, leaf))
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in groups[s]]) for s in ordered}
    root, above = tree([trees[s][0] for s in ordered])
    out = {}
    for s, upper in zip(ordered, above):
        for row, proof in zip(groups[s], trees[s][1]):
            out[row] = (trees[s][0], root, digest(*(left + right for left, right in proof + upper)))
    return out


def check(spark, rows):
    leaves = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, leaf string, root string, place long")
    proofs = merkle_proofs(leaves)
    assert proofs.columns == ["doc_id", "source", "leaf", "place", "subroot", "root", "proof"]
    got = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), folded(F.col("leaf"), F.col("proof"))).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    for i, leaf, subroot, root, proof, top in got:
        assert (subroot, root, proof) == want[i, leaf] and top == root


@pytest.mark.parametrize("sizes", [[1], [2], [3], [4], [1, 1], [1, 1, 1, 30], [9, 10, 1, 700], [1] * 40 + [28]])
def test_proofs_match_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle_manifest, "LEVELS", 2)
    random.seed(1)
    names = [None, "", "b", "a", "é", "ａ", "𝄞"] + [f"s{i}" for i in range(40)]
    rows = [(len(sizes) * k + s, names[s], digest(f"{s}:{k}")) for s, n in enumerate(sizes) for k in range(n)]
    random.shuffle(rows)
    check(spark, rows)


def test_ways_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LARGE_GROUPS", 0)
    check(spark, [(i, f"s{i % 7 % 3}", digest(str(i))) for i in range(900)])


def test_repeated_and_missing_ids(spark):
    rows = [(i, "a", digest(str(k))) for k, i in enumerate([5, 5, 5, None, None, 2, 7])]
    check(spark, rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle_proofs(empty).collect() == []


def test_record_digest_tells_values_apart(spark):
    values = [("a", None), (None, "a"), ("", "a"), ("a:1", ""), ("é", "a" * 70_000), ("-", "")]
    df = spark.createDataFrame(values, "a string, b string")
    got = [r[0] for r in df.select(record_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [record(*v) for v in values] and len(set(got)) == len(values)


def test_job_finds_the_damaged_documents(spark, data_root):
    data = str(data_root / "odd")
    docs = [tuple(r) for r in queries.table(spark, data, "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    want = plain([(d[0], d[1], record(*d)) for d in docs])
    damaged = {d[0] for d in docs if zlib.crc32(str(d[0]).encode()) % 2 == 0 and "\n" in (d[4] or "")}
    got = queries.document_proofs(spark, data).collect()
    assert len(got) == len(docs) and 0 < len(damaged) < len(docs)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256) == want[r.doc_id, r.leaf]
        assert r.verified == (r.folded_root == r.root) == (r.doc_id not in damaged)
