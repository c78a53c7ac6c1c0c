"""Byte-level BPE: encode texts to token ids by merge rank, and decode ids to text.

Short pre-tokens, which are nearly all, merge side by side as the rows of an array: each step merges one pair in
every row. The pairs of a long pre-token that can merge wait in buckets, one for each rank, and a bitmap over the
ranks, with a summary bitmap above it, shows the lowest bucket in use. Taking the next merge is finding a first
set bit, whatever the length, so one pre-token of a million characters is no worse than a million short ones.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split into pre-tokens, which are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text may be cut before every space that has other text after it, as a pre-token always starts there.
_STRETCHES = re.compile(r"(?= \S)")
#: New stretches after which a task forgets those that it has not met since the last time, and the longest that it remembers.
REMEMBERED, LONGEST = 200_000, 64
#: Pre-tokens merged together, and the most bytes of one that merges as a row of an array.
TOGETHER, ROW_BYTES = 10_000, 48
#: Stands for the rank of a pair that can't merge.
_NONE = np.iinfo(np.int32).max


class ByteBpe(dict):
    """Encoder for one vocabulary; as a mapping, it holds the ids of stretches of text seen before, as bytes.

    ``split_pattern`` must start a pre-token at every space that has other text after it.
    """

    def __init__(self, vocabulary: str, split_pattern: str = SPLIT_PATTERN):
        super().__init__()
        self._older: dict[str, bytes] = {}
        pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._split = regex.compile(split_pattern)
        pairs = [self.ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)]
        self._pairs = np.array(pairs).reshape(256, 256)
        self._bytes = np.array([self.ranks[bytes((a,))] for a in range(256)])

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all pairs of tokens that make a token, and its rank; the last key is above all others."""
        find = self.ranks.get
        found = {
            left << 32 | right: rank
            for token, rank in self.ranks.items()
            for at in range(1, len(token))
            if (left := find(token[:at])) is not None and (right := find(token[at:])) is not None
        }
        keys = np.array([*found, np.iinfo(np.int64).max])
        order = np.argsort(keys)
        return keys[order], np.array([*found.values(), _NONE], dtype=np.int32)[order]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens makes, or ``_NONE``; -1 stands for no token."""
        keys, ranks = self._merges
        pairs = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.searchsorted(keys, pairs)
        return np.where(keys[at] == pairs, ranks[at], _NONE)

    def merge(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token: always merge its leftmost pair of the lowest rank."""
        out = [b""] * len(pre_tokens)
        order = sorted(range(len(pre_tokens)), key=lambda i: len(pre_tokens[i]))
        short = bisect_right(order, ROW_BYTES, key=lambda i: len(pre_tokens[i]))
        groups = [(self._merge_rows, order[at : min(at + TOGETHER, short)]) for at in range(0, short, TOGETHER)]
        groups += [(self._merge_queue, order[at : at + TOGETHER]) for at in range(short, len(order), TOGETHER)]
        for merged, places in groups:
            for i, ids in zip(places, merged([pre_tokens[i] for i in places])):
                out[i] = ids
        return out

    def _merge_rows(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Merge one pair of every pre-token at a time, so that all rows shrink alike."""
        out = [b""] * len(pre_tokens)
        width = max(map(len, pre_tokens)) + 1
        values = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in pre_tokens), dtype=np.uint8).reshape(-1, width)
        inside = np.arange(width) < np.array([len(word) for word in pre_tokens])[:, None]
        ids = np.where(inside, self._bytes[values], -1).astype("<i4")
        ranks = np.full(ids.shape, _NONE, dtype=np.int32)  # of the token here with the next one
        ranks[:, :-1] = np.where(inside[:, 1:], self._pairs[values[:, :-1], values[:, 1:]], -1)
        ranks[ranks < 0] = _NONE
        rows = np.arange(len(ids))
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            done = lowest == _NONE
            if done.any():
                ready = ids[done]
                stops = np.cumsum((ready >= 0).sum(axis=1) * 4).tolist()
                packed = ready[ready >= 0].tobytes()
                for row, a, b in zip(rows[done].tolist(), [0, *stops], stops):
                    out[row] = packed[a:b]
                rows, ids, ranks, at, lowest = (x[~done] for x in (rows, ids, ranks, at, lowest))
            every = np.arange(len(rows))
            ids[every, at] = lowest
            kept = np.ones(ids.shape, dtype=bool)
            kept[every, at + 1] = False
            ids, ranks = (x[kept].reshape(len(rows), x.shape[1] - 1) for x in (ids, ranks))
            ranks[every, at] = self._ranks_of(lowest, ids[every, at + 1])
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self._ranks_of(ids[inner, before], lowest[inner])
        return out

    def _merge_queue(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Merge pre-tokens of any length: all lie in one linked list, which no merge crosses, so they share the queue."""
        find, data = self.ranks.get, b"".join(pre_tokens)
        size, values = len(data), np.frombuffer(data, dtype=np.uint8)
        ends = np.cumsum([len(word) for word in pre_tokens])
        begins = bytearray(size + 1)  # marks where a pre-token begins
        for end in (0, *ends.tolist()):
            begins[end] = 1
        after = list(range(1, size + 2))  # where the token that starts here ends
        before = list(range(-1, size))
        ids = self._bytes[values].tolist()  # the token that starts here, -1 inside a token
        ranks = np.append(self._pairs[values[:-1], values[1:]], -1)  # of the token here with the next one
        ranks[ends - 1] = -1
        rank_at = ranks.tolist()
        order = np.argsort(ranks, kind="stable")
        found, starts = np.unique(ranks[order], return_index=True)
        places, bounds = order.tolist(), [*starts.tolist(), size]
        buckets: dict[int, list[int]] = defaultdict(list)
        buckets.update((rank, places[a:b]) for rank, a, b in zip(found.tolist(), bounds, bounds[1:]) if rank >= 0)
        words: dict[int, int] = defaultdict(int)
        summary = 0
        for rank in buckets:
            words[rank >> 6] |= 1 << (rank & 63)
            summary |= 1 << (rank >> 6)
        while summary:
            word = (summary & -summary).bit_length() - 1
            lowest = word << 6 | (words[word] & -words[word]).bit_length() - 1
            words[word] &= words[word] - 1
            if not words[word]:
                summary &= summary - 1
            bucket, lower = buckets.pop(lowest), False
            bucket.sort(reverse=True)
            while bucket and not lower:
                at = bucket.pop()
                if rank_at[at] != lowest:  # stale: one of its tokens has merged with another
                    continue
                middle = after[at]
                after[at] = end = after[middle]
                rank_at[middle] = ids[middle] = -1
                ids[at] = lowest
                if end < size:
                    before[end] = at
                for start in (at,) if begins[at] else (at, before[at]):  # pairs that this token starts and ends
                    middle = after[start]
                    rank_at[start] = rank = -1 if begins[middle] else find(data[start : after[middle]], -1)
                    if rank >= 0:
                        waiting = buckets[rank]
                        if not waiting:
                            words[rank >> 6] |= 1 << (rank & 63)
                            summary |= 1 << (rank >> 6)
                            lower = lower or rank < lowest
                        waiting.append(start)
            if bucket:  # a lower rank goes first
                buckets[lowest] = bucket
                words[word] |= 1 << (lowest & 63)
                summary |= 1 << word
        merged = np.array(ids, dtype="<i4")
        stops = (np.cumsum(merged >= 0)[ends - 1] * 4).tolist()
        packed = merged[merged >= 0].tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers; each new stretch between spaces is encoded once."""
        for at in range(0, len(texts), 128):
            split = [_STRETCHES.split(text) for text in texts[at : at + 128]]
            if len(self) > REMEMBERED:
                self._older = dict(self)
                self.clear()
            new = set().union(*split) - self.keys()
            again = new & self._older.keys()
            self.update((stretch, self._older[stretch]) for stretch in again)
            new = list(new - again)
            parts = [self._split.findall(stretch) for stretch in new]
            ids = self._ids_of(set().union(*parts))
            self.update((stretch, b"".join([ids[word] for word in words])) for stretch, words in zip(new, parts))
            for stretches in split:
                yield b"".join(map(self.__getitem__, stretches))
            for stretch in new:
                if len(stretch) > LONGEST:
                    del self[stretch]

    def _ids_of(self, pre_tokens: set[str]) -> dict[str, bytes]:
        """Packed token ids of each pre-token."""
        found = {word: self.ranks.get(word.encode()) for word in pre_tokens}
        ids = {word: rank.to_bytes(4, "little") for word, rank in found.items() if rank is not None}
        parted = [word for word, rank in found.items() if rank is None]
        ids.update(zip(parted, self.merge([word.encode() for word in parted])))
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        tokens = self._tokens.take(pa.array(np.frombuffer(ids, dtype="<u4")))
        return pc.binary_join(pa.LargeListArray.from_arrays([0, len(tokens)], tokens), b"")[0].as_py()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> ByteBpe:
    """The encoder, kept with its pre-tokens for the next task of this worker."""
    return ByteBpe(vocabulary)


def encode_text(text: Column, vocabulary: str) -> Column:
    """Token ids of each whole text as packed little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a rank file: a base64 token and its rank on each line. Null stays
    null, an empty text has no ids, and no special tokens are recognised or added.
    """

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary)
        for batch in texts:
            known = batch.notna()
            out = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            out[known] = list(encoder.encode(batch[known].tolist()))
            yield out

    return encoded(text)


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The UTF-8 bytes of token ids packed like those of :func:`encode_text`; null stays null."""

    @F.pandas_udf("binary")
    def decoded(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary)
        for batch in packed:
            yield batch.map(encoder.decode, na_action="ignore")

    return decoded(ids)
