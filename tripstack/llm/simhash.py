"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits.

Fingerprints are cut into ``max_bits + SPARE_BLOCKS`` blocks. Two that differ in at most ``max_bits``
bits agree on at least ``SPARE_BLOCKS`` whole blocks, so they meet under the key made of those
blocks, and the Hamming distance of everything that meets is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.components import connected_components, join_groups, local_roots, row_text, without_rows

#: Blocks that a key joins: two keep keys selective (about 21 of 64 bits) and few (15 for 4 bits).
SPARE_BLOCKS = 2
#: Fingerprints compared in one group; larger groups are split into parts, and all parts are paired.
GROUP_ROWS = 1024
_SLICE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text over its word shingles, each hashed by XXH64 with seed 42.

    ASCII letters are lower-cased and words split at ASCII white space. A text of fewer words is one
    shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    tails = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[a : b - 1], 42) for a, b in zip(starts, tails)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return hashed(text)


def _block_keys(value: Column, max_bits: int) -> Column:
    """One key for each choice of ``SPARE_BLOCKS`` blocks: the fingerprint with the other blocks blanked."""
    blocks = max_bits + SPARE_BLOCKS
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, SPARE_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(signed))))
    return F.explode(F.array(*keys))


def _verified_links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links that connect what lies within ``max_bits`` inside each group, as stars instead of all pairs."""
    for batch in batches:
        sizes = batch["prints"].map(len).to_numpy()
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        signed = np.concatenate([*batch["prints"].iloc[order], np.empty(0, np.int64)]).astype(np.int64)
        prints = signed.view(np.uint64)
        nodes, at = np.unique(signed, return_inverse=True)
        group = np.repeat(np.arange(len(sizes)), sizes)
        root = np.arange(len(nodes))
        reach = np.concatenate([[0], np.cumsum(sizes)])
        for step in range(1, int(sizes.max(initial=0))):
            n = reach[np.searchsorted(-sizes, -step, side="left")]  # groups larger than the step come first
            a, b = slice(0, n - step), slice(step, n)
            near = (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits) & (group[a] == group[b])
            i, j = root[at[a][near]], root[at[b][near]]
            if (i != j).any():
                root = local_roots(len(nodes), i, j)[root]
        tied = root != np.arange(len(nodes))
        yield pd.DataFrame({"a": nodes[tied], "b": nodes[root[tied]]})


def _grouped_rows(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id``, ``row_text``, ``print``, ``component_id`` and ``kept`` of every row; one row of each group is kept."""
    prints = docs.select(
        F.col(id_col).alias("id"),
        row_text(F.col(text_col)).alias("row_text"),
        fingerprint(F.col(text_col), shingle_words).alias("print"),
    )
    prints = prints.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    unique = prints.groupBy("print").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("n")).checkpoint()
    keyed = unique.select("print", _block_keys(F.col("print"), max_bits).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
    large = large.select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print", F.lit(1)), "parts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    groups = (
        keyed.join(large, "key", "left")
        .select("key", "print", F.coalesce("parts", F.lit(1)).alias("parts"))
        .select("key", "print", part.alias("part"), other.alias("other"))
        .groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )
    links = groups.mapInPandas(lambda batches: _verified_links(batches, max_bits), "a long, b long")
    tied = unique.join(connected_components(links), F.col("print") == F.col("node"), "left")
    tied = tied.select("print", "first", "n", F.coalesce("component", "print").alias("root")).checkpoint()
    firsts = tied.groupBy("root").agg(F.min("first").alias("first"), F.count("*").alias("n")).checkpoint()
    roots = join_groups(tied.select("print", "root", F.col("n").alias("copies")), firsts, "root")
    roots = roots.select("print", "first", F.col("copies").alias("n")).checkpoint()
    return join_groups(prints, roots, "print").select(
        "id", "row_text", "print", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over links. Equal fingerprints count as one until
    the end, so thousands of copies cost no more than one; a key that very many fingerprints share is
    compared part by part in many tasks. Texts that are null, empty or blank share fingerprint 0 and
    are linked to each other. Different texts under one id are not linked by that. Other columns are
    ignored, and an empty table gives an empty result.
    """
    found = _grouped_rows(docs, id_col, text_col, shingle_words, max_bits)
    return found.select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each SimHash group: the one with the smallest id, also where ids repeat. Columns stay."""
    found = _grouped_rows(docs, id_col, text_col, shingle_words, max_bits).checkpoint()
    return without_rows(docs, found, id_col, text_col)
