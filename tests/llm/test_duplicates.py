"""Exact and near duplicates against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from tripstack.llm.components import connected_components, hashed_sample, join_groups
from tripstack.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tripstack.llm.simhash import drop_near_duplicates, simhash_groups, text_fingerprint

TEXTS = [
    "one two three", "one  two\nthree ", None, "", " \t", "One two three", "é x", "éx", "onetwothree", "w " * 60_000,
    "w" * 60_000, "a" * 300 + "b", "a" * 300 + "c", "one two three",
]


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_exact_duplicates_match_a_plain_version(make_docs):
    got = {r.doc_id: r for r in exact_duplicates(make_docs(TEXTS), all_digests=True).collect()}
    bodies = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    for i, body in enumerate(bodies):
        group = [j for j, other in enumerate(bodies) if other == body]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(group), keep == i)
        assert got[i].text_sha256 == hashlib.sha256(body.encode()).hexdigest()


def test_only_texts_that_may_have_copies_are_hashed(make_docs):
    got = {r.doc_id: r.text_sha256 for r in exact_duplicates(make_docs(["aaa", "a a a", "bbbb", "cc"])).collect()}
    assert got[0] == got[1] is not None and got[2] is None and got[3] is None


def test_exact_duplicates_of_an_empty_table(make_docs):
    docs = make_docs(TEXTS).where("false")
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).columns == docs.columns


def test_fingerprints_match_a_plain_version():
    for text in ["", None, "A b", "the Cat sat on the mat", "É È x y Z a b c", "a b c d " * 30]:
        assert text_fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_near_duplicates_match_all_pairs(make_docs, monkeypatch):
    random.seed(3)
    base = [" ".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=200)) for _ in range(4)]
    texts = [None, "", "  "]
    for text in base:
        words = text.split()
        for _ in range(12):
            words[random.randrange(200)] = "changed"
            texts.append(" ".join(words))
    texts += texts[3:6]
    prints = [plain_fingerprint(t) for t in texts]
    want = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert 5 < len(set(want.values())) < len(texts)
    docs = make_docs(texts)
    assert {r.doc_id: r.component_id for r in simhash_groups(docs).collect()} == want
    monkeypatch.setattr("tripstack.llm.simhash.GROUP_ROWS", 3)  # every shared key is split into parts
    assert {r.doc_id: r.component_id for r in simhash_groups(docs).collect()} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_one_row_of_each_group_stays_when_ids_repeat(make_docs):
    long = " ".join(f"word{i}" for i in range(300))
    other = " ".join(f"other{i}" for i in range(300))
    docs = make_docs([long, long, other, long, None, None, "alone"])
    ids = F.element_at(F.array(*map(F.lit, [1, 1, 5, 5, 7, 7, 5])), (F.col("doc_id") + 1).cast("int"))
    docs = docs.withColumn("doc_id", ids.cast("long"))
    want = sorted([(1, long), (5, other), (5, "alone"), (7, "")])
    for kept in (drop_exact_duplicates(docs), drop_near_duplicates(docs)):
        assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == want
    assert sum(r.kept for r in exact_duplicates(docs).collect()) == len(want)


def test_near_duplicates_of_an_empty_table(make_docs):
    assert simhash_groups(make_docs(["a"]).where("false")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3), (8, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_a_sample_holds_the_smallest_hashes_once(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 > 0, F.col("id") % 2500).alias("key"))
    plain = rows.dropna().distinct().orderBy(F.xxhash64("key"), "key").limit(100)
    assert {r.key for r in hashed_sample(rows, "key", 100).collect()} == {r.key for r in plain.collect()}
    assert hashed_sample(rows, "key", 10_000).count() == rows.dropna().distinct().count()
    assert hashed_sample(rows.where("false"), "key", 10).count() == 0


def test_large_and_small_groups_are_joined_alike(spark, monkeypatch):
    monkeypatch.setattr("tripstack.llm.components.LARGE_GROUPS", 10)
    rows = spark.range(1000).select("id", F.when(F.col("id") < 400, F.lit(0)).otherwise(F.col("id") % 90).alias("key"))
    groups = rows.where("key != 7").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    found = {(r.id, r["first"]) for r in join_groups(rows, groups, "key").collect()}
    assert found == {(r.id, r["first"]) for r in rows.join(groups, "key").collect()}
