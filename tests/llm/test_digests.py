"""The digests that the corpus jobs return, against plain Python over the same rows, nulls and repeated rows included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tripstack.llm import queries
from tripstack.llm.byte_bpe import SPLIT_PATTERN, ByteBpe

FOLDER = Path(os.environ["TOKENIZER_DIR"])
SPACE = "[\x20\x09-\x0D]"


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def docs(spark, data):
    return [(r.doc_id, r.text or "") for r in queries.table(spark, data, "documents").select("doc_id", "text").collect()]


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def components(nodes, linked):
    """The smallest id that each node reaches; ``linked`` yields pairs of positions."""
    group = list(range(len(nodes)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in linked:
        group[top(a)] = top(b)
    least = {}
    for i, node in enumerate(nodes):
        least[top(i)] = min(least.get(top(i), node), node)
    return [least[top(i)] for i in range(len(nodes))]


def test_byte_bpe_digests(spark, data, docs):
    ranks = ByteBpe((FOLDER / "byte_bpe_50k.tiktoken").read_text()).ranks
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text in docs:
        ids = library.encode_ordinary(text)
        expected[doc_id, len(ids), sha256(packed(ids)).hexdigest(), sha256(text.encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in queries.document_tokens(spark, data).collect()) == expected


def test_checksums_of_packed_pieces(spark, data, docs):
    library = Tokenizer.from_file(str(FOLDER / "word_bpe_49k.json"))
    ids = defaultdict(list)
    for doc_id, text in docs:
        ids[doc_id].append([*library.encode(text, add_special_tokens=False).ids, 1])
    pieces = queries.packed_sequences(spark, data).collect()
    for p in pieces:
        ways = [x for x in ids[p.doc_id] if len(x) == p.doc_tokens]
        assert p.ids_crc32 in {zlib.crc32(packed(x[p.start : p.start + p.length])) for x in ways}
    assert sum(p.length for p in pieces) == sum(len(x) for rows in ids.values() for x in rows)


def test_digests_and_choice_of_exact_copies(spark, data, docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(SPACE, "", text)].append((-len(text), doc_id))
    expected = Counter((i, min(rows)[1], len(rows), sha256(key.encode()).hexdigest()) for key, rows in groups.items() for _, i in rows)
    found = queries.exact_duplicate_documents(spark, data).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected


def test_fingerprints_and_groups_of_near_copies(spark, data, docs):
    prints = []
    for _, text in docs:
        words = [w for w in re.split(SPACE + "+", re.sub("[A-Z]+", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
        ones = [(hashes >> np.uint64(bit) & np.uint64(1)).sum() * 2 > len(hashes) for bit in range(64)]
        prints.append(sum(1 << bit for bit, one in enumerate(ones) if one))
    values = np.array(prints, dtype=np.uint64)
    near = ((i, j) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= 4).tolist())
    expected = Counter(zip((i for i, _ in docs), (f"{p:016x}" for p in prints), components([i for i, _ in docs], near)))
    found = queries.near_duplicate_documents(spark, data).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_links_of_embeddings(spark, data):
    rows = queries.table(spark, data, "embeddings").select("vec_id", "embedding").collect()
    usable = lambda v: v is not None and None not in v and np.isfinite(v).all() and any(v)
    size = max(len(v) for _, v in rows if v)
    vectors = np.array([v if usable(v) else [0.0] * size for _, v in rows], dtype=np.float64)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    linked = vectors @ vectors.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in rows]
    expected = Counter(zip(ids, linked.sum(axis=1).tolist(), components(ids, zip(*(x.tolist() for x in linked.nonzero())))))
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in queries.linked_vectors(spark, data).collect()) == expected
