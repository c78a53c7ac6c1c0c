"""Passages that repeat across documents, against a plain version that compares all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripstack.llm import components, queries, repeated_passages
from tripstack.llm.repeated_passages import without_repeated_passages


def plain(docs, size):
    """``{id: (n_words, kept text)}`` from ``[(id, text)]``."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (i, _), ws in zip(docs, words):
        for p in range(len(ws) - size + 1):
            window = tuple(ws[p : p + size])
            first[window] = min(first.get(window, i), i)
    out = []
    for (i, _), ws in zip(docs, words):
        gone = {q for p in range(len(ws) - size + 1) if first[tuple(ws[p : p + size])] < i for q in range(p, p + size)}
        out.append((i, len(ws), len(gone), " ".join(w for q, w in enumerate(ws) if q not in gone)))
    return sorted(out, key=str)


def texts_with_shared_passages():
    random.seed(5)
    word = lambda: random.choice("abcdefgh")
    shared = [[word() for _ in range(n)] for n in (12, 15, 40, 300)]
    texts = [None, "", " \n ", "x " * 11, "x " * 500, "x\t" * 700, "é ü " * 30, " a \u001cb " * 30]
    for _ in range(60):
        parts = []
        for _ in range(random.randrange(5)):
            parts += random.choice(shared) if random.random() < 0.5 else [word() for _ in range(random.randrange(40))]
        texts.append(random.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[20:24]


@pytest.mark.parametrize("size", [1, 12, 30])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_removed_words_match_a_plain_version(make_docs, monkeypatch, size, limit):
    monkeypatch.setattr(repeated_passages, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(components, "LARGE_GROUPS", 3 if limit else 10_000)
    monkeypatch.setattr(repeated_passages, "BATCH_WINDOWS", 50)
    texts = texts_with_shared_passages()
    got = without_repeated_passages(make_docs(texts), size).collect()
    gone = lambda r: sum(i.stop - i.start for i in r.removed or [])
    assert sorted(((r.doc_id, r.n_words, gone(r), r.text) for r in got), key=str) == plain(list(enumerate(texts)), size)
    for r in got:
        assert all(a.stop < b.start for a, b in zip(r.removed or [], (r.removed or [])[1:])), "intervals are maximal"


def test_rows_that_share_an_id_or_have_none(make_docs):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = make_docs([passage, passage, passage + " end", passage, "start " + passage])
    ids = F.element_at(F.array(*map(F.lit, [4, 4, 9, None, 7])), (F.col("doc_id") + 1).cast("int"))
    got = without_repeated_passages(docs.withColumn("doc_id", ids.cast("long")), 10).collect()
    want = [(4, passage), (4, passage), (7, "start"), (9, "end"), (None, passage)]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == want


def test_no_documents(make_docs):
    assert without_repeated_passages(make_docs(["a"]).where("false")).collect() == []


def test_job_returns_digests_of_whole_documents(spark, data_root):
    data = str(data_root / "odd")
    docs = [(r.doc_id, r.text) for r in queries.table(spark, data, "documents").select("doc_id", "text").collect()]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain(docs, 50)]
    got = queries.documents_without_repeats(spark, data).collect()
    assert sorted(map(tuple, got), key=str) == want
    assert sum(r.n_removed for r in got) > 1000
