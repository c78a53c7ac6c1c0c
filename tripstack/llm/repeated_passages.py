"""Removal of passages that occur in several documents, down to the word.

Every window of ``size`` consecutive words has a Rabin-Karp hash. Spark counts the hashes, and a window that
also starts in a document with a smaller id is removed; overlapping windows merge into maximal intervals.

Most windows occur once, so they are told apart before they are counted. The smallest hash of the short runs
of words inside a window is its anchor. Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so that one row stands for about fifteen windows. Only where an anchor occurs in several documents are
the windows themselves sent to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.llm.components import join_groups, row_text, stored

#: Words in the short runs whose smallest hash is the anchor of a window (or the whole window if it is shorter).
ANCHOR_WORDS = 20
#: An odd multiplier, so that it has an inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
#: A Python worker hands over about so many windows at a time.
BATCH_WINDOWS = 200_000
#: Intervals of up to so many bytes are sent to every executor; more are joined to the texts by a shuffle.
BROADCAST_BYTES = 64 << 20

_KEYS = ["id", "row_text"]
_INTERVALS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: what ASCII white space separates."""
    return (text or "").encode().split()


class RollingHash:
    """Rabin-Karp hashes of all runs of some length in a sequence of words, modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            steps = np.full((2, 2 * n), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 2**64)
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)

    def sums(self, words: list[bytes]) -> np.ndarray:
        """Running sums from which ``runs`` gets the hash of any run."""
        n = len(words)
        self._powers(n + 1)
        values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.down[:n], out=sums[1:])
        return sums

    def runs(self, sums: np.ndarray, size: int) -> np.ndarray:
        """The hash of each run of ``size`` words, by the position of its first word."""
        return (sums[size:] - sums[: len(sums) - size]) * self.up[: len(sums) - size]


def _anchors(size: int):
    """A function over Arrow batches: a row for each run of windows ``start`` to ``stop`` with the same anchor."""
    short = min(ANCHOR_WORDS, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            rows, anchors, starts, stops = [], [], [], []
            for row, text in enumerate(batch["text"]):
                words = words_of(text.as_py())
                if len(words) < size:
                    continue
                inner = rolling.runs(rolling.sums(words), short)
                anchor = np.lib.stride_tricks.sliding_window_view(inner, size - short + 1).min(axis=1)
                start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                rows.append(np.full(len(start), row))
                anchors.append(anchor[start])
                starts.append(start)
                stops.append(np.append(start[1:], len(anchor)))
            if rows:
                yield _batch(batch, rows, hash=(anchors, np.int64), start=(starts, np.int32), stop=(stops, np.int32))

    return run


def _windows(size: int):
    """A function over Arrow batches: the hash of every window that starts in one of its text's ``intervals``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            rows, hashes, starts, n = [], [], [], 0
            for row, (text, intervals) in enumerate(zip(batch["text"], batch["intervals"])):
                found = rolling.runs(rolling.sums(words_of(text.as_py())), size)
                start = np.concatenate([np.arange(i["start"], i["stop"]) for i in intervals.as_py()])
                rows.append(np.full(len(start), row))
                hashes.append(found[start])
                starts.append(start)
                n += len(start)
                if n > BATCH_WINDOWS:
                    yield _batch(batch, rows, hash=(hashes, np.int64), start=(starts, np.int32))
                    rows, hashes, starts, n = [], [], [], 0
            if rows:
                yield _batch(batch, rows, hash=(hashes, np.int64), start=(starts, np.int32))

    return run


def _batch(source: pa.RecordBatch, rows: list[np.ndarray], **columns: tuple[list[np.ndarray], type]) -> pa.RecordBatch:
    """The keys of the given ``rows`` of a batch beside new columns."""
    keys = source.select(_KEYS).take(pa.array(np.concatenate(rows)))
    new = [pa.array(np.concatenate(parts).astype(kind)) for parts, kind in columns.values()]
    return pa.RecordBatch.from_arrays([*keys.columns, *new], names=[*_KEYS, *columns])


def _removed():
    """A function over Arrow batches: each text without the words in its ``intervals``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, kept = [], []
            for text, intervals in zip(batch["text"], batch["intervals"]):
                words, left, at = words_of(text.as_py()), [], 0
                for i in intervals.as_py() or []:
                    left += words[at : i["start"]]
                    at = i["stop"]
                totals.append(len(words))
                kept.append(b" ".join(left + words[at:]).decode())
            columns = [batch["id"], pa.array(totals, pa.int64()), batch["intervals"], pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "removed", "text"])

    return run


@F.pandas_udf(_INTERVALS)
def _merged(intervals):
    """Overlapping and touching intervals, sorted by start, as maximal ones."""

    def merge(sorted_intervals):
        out = []
        for i in sorted_intervals:
            if out and i["start"] <= out[-1]["stop"]:
                out[-1]["stop"] = max(out[-1]["stop"], i["stop"])
            else:
                out.append({"start": i["start"], "stop": i["stop"]})
        return out

    return intervals.map(merge)


def _in_several(hashes: DataFrame) -> DataFrame:
    """Each hash that occurs in several documents: the ``first`` id that has it, and its number of rows."""
    seen = hashes.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    return stored(seen.where("first < last").drop("last"), "repeats")


def _per_document(spans: DataFrame) -> DataFrame:
    """All ``start`` to ``stop`` of a document as its maximal intervals."""
    listed = spans.groupBy(*_KEYS).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("intervals"))
    return stored(listed.withColumn("intervals", _merged("intervals")), "intervals")


def _with_intervals(texts: DataFrame, intervals: DataFrame, how: str) -> DataFrame:
    size = intervals.agg(F.sum(F.size("intervals") * 16 + 100)).first()[0] or 0
    return texts.join(F.broadcast(intervals) if size <= BROADCAST_BYTES else intervals, _KEYS, how)


def without_repeated_passages(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, the intervals of words ``removed``, and the ``text`` that is left.

    A window of ``size`` words is removed where the same words also start in a document with a smaller id, so the
    first document keeps them, and so do repeats inside one document. All windows are judged on the input. Words
    are what ASCII white space separates; what is left is joined by single blanks. Null, empty and shorter texts
    lose nothing and come back without their extra white space; ``removed`` is null where nothing is. Rows that
    share an id count as one document; a row without an id neither loses words nor takes them from others. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), row_text(F.col(text_col)).alias("row_text"), F.col(text_col).alias("text"))
    keys = [T.StructField("id", docs.schema[id_col].dataType), T.StructField("row_text", T.LongType())]
    found = lambda *ints: T.StructType([*keys, T.StructField("hash", T.LongType()), *(T.StructField(c, T.IntegerType()) for c in ints)])
    with_id = texts.where("id is not null")

    anchors = stored(with_id.mapInArrow(_anchors(size), found("start", "stop")), "anchors")
    suspects = _per_document(join_groups(anchors, _in_several(anchors), "hash"))
    doubtful = _with_intervals(with_id, suspects, "inner")
    windows = stored(doubtful.mapInArrow(_windows(size), found("start")), "windows")
    repeated = join_groups(windows, _in_several(windows), "hash").where("first < id")
    removed = _per_document(repeated.withColumn("stop", F.col("start") + size))
    schema = T.StructType([keys[0]]).add("n_words", "long").add("removed", _INTERVALS).add("text", "string")
    return _with_intervals(texts, removed, "left").mapInArrow(_removed(), schema).withColumnRenamed("id", id_col)
