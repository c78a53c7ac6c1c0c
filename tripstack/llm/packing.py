"""Pack tokenised documents into training sequences without changing their order.

Each partition's documents form one stream of token ids. Dynamic programming picks the cuts: at ends
of documents for free, at ends of sentences for a small penalty, inside a long stretch without any for a
larger one. The cheapest way to reach a cut comes from the best earlier cut within one window, which a
monotone queue holds, so the work is linear in the number of cuts and nothing is shuffled.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Penalties in tokens of padding: a cut after a sentence, a cut elsewhere, a sequence shorter than the window.
SENTENCE_CUT, OTHER_CUT, SHORT_SEQUENCE = 2, 8, 24
#: Besides the ends of documents and sentences, one place in so many tokens is a possible cut where no sentence ends.
STRETCH = 24
#: Cuts are chosen over so many tokens at a time; the last, unfinished sequence moves on to the next.
HORIZON = 1 << 18
#: New words after which a task forgets those that it has not met since the last time, and the longest that it remembers.
REMEMBERED, LONGEST = 200_000, 64
#: The one letter whose lower case is two characters; words with it are left to the tokenizer.
_DOTTED = "\u0130"
#: Sequence numbers that each partition has for its own.
_SEQUENCES = 1 << 40


class _Letters(dict):
    """How the tokenizer's model spells each letter, by code point."""

    def __init__(self, pre_tokenize: Callable[[str], list]):
        super().__init__()
        self._pre_tokenize = pre_tokenize

    def __missing__(self, letter: int) -> str:
        found = self[letter] = "".join(part for part, _ in self._pre_tokenize(chr(letter)))
        return found


class WordTokenizer(dict):
    """Ids of whole texts by a tokenizer that ignores case and treats white space only as a separator.

    As a mapping, it holds the ids of words seen before, as bytes; each new word is encoded once. A word of letters
    alone goes straight to the tokenizer's model, and marks at its end are encoded on their own, as such a tokenizer
    does. That gives the same ids as encoding the text. When the memory is full, only words met since the last time
    stay.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._parts = self._tokenizer.model.tokenize
        self._letters = _Letters(self._tokenizer.pre_tokenizer.pre_tokenize_str)
        self._older: dict[str, bytes] = {}
        self.ends_sentence = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        for word, n in self._tokenizer.get_vocab().items():
            self.ends_sentence[n] = word.removesuffix("</w>").endswith((".", "!", "?"))

    def __missing__(self, word: str) -> bytes:
        found = self._older.get(word)
        if found is None:
            stem = word.rstrip(punctuation)
            if not stem.isalpha() or not stem.isascii() and (_DOTTED in stem or not is_normalized("NFC", stem)):
                found = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            elif len(stem) < len(word):
                found = self[stem] + self[word[len(stem) :]]
            else:
                found = array("I", [part.id for part in self._parts(word.translate(self._letters))]).tobytes()
        if len(word) <= LONGEST:
            self[word] = found
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        for text in texts:
            if len(self) > REMEMBERED:
                self._older = dict(self)
                self.clear()
            # a capital sigma is the one letter whose lower case would depend on its place in a word
            words = text.replace("\u03a3", "\u03c3").replace("\n", " ")
            if _DOTTED in text:
                words = [word if _DOTTED in word else word.lower() for word in words.split(" ")]
            else:
                words = words.lower().split(" ")
            yield np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u4")


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer, kept with its words for the next task of this worker."""
    return WordTokenizer(definition)


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Which of the sorted ``places`` to cut at, from the first to the last, for the least total cost.

    A sequence between two cuts costs its padding up to the window, none if its length is a power of
    two, and the penalty of the cut that ends it. No two neighbouring places lie over a window apart.
    """
    place = places.tolist()
    # sequences of a shorter power of two, by their last place
    number = np.full(places[-1] - places[0] + 1, -1, dtype=np.int32)
    number[places - places[0]] = np.arange(len(places))
    starts, ends = [], []
    for size in (1 << k for k in range(window.bit_length()) if 1 << k < window):
        first = int(np.searchsorted(places, places[0] + size))
        start = number[places[first:] - places[0] - size]
        (found,) = (start >= 0).nonzero()
        starts.append(start[found])
        ends.append(found + first)
    by_end = np.argsort(np.concatenate(ends), kind="stable")
    short_starts, short_ends = np.concatenate(starts)[by_end].tolist(), [*np.concatenate(ends)[by_end].tolist(), -1]
    short = 0
    cost, back = [0.0] * len(place), [0] * len(place)
    queue = deque([(place[0], 0, place[0])])  # cost so far plus place: what a cut offers to all later ones
    for i, (here, penalty) in enumerate(zip(place[1:], penalties[1:].tolist()), 1):
        while queue[0][2] < here - window:
            queue.popleft()
        offer, start, _ = queue[0]
        best = offer + window - here
        while short_ends[short] == i:
            earlier = short_starts[short]
            short += 1
            if cost[earlier] + SHORT_SEQUENCE < best:
                best, start = cost[earlier] + SHORT_SEQUENCE, earlier
        cost[i], back[i] = best + penalty, start
        offer = cost[i] + here
        while queue and queue[-1][0] >= offer:
            queue.pop()
        queue.append((offer, i, here))
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [place[i] for i in reversed(cuts)]


def _possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a stream where it may be cut, and the penalty of each."""
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    without = np.ones(len(ids) // STRETCH + 1, dtype=bool)
    without[sentence // STRETCH] = False
    penalty = np.full(len(ids) + 1, -1)  # -1 where no cut is possible
    penalty[np.flatnonzero(without) * STRETCH] = penalty[0] = OTHER_CUT
    penalty[sentence] = SENTENCE_CUT
    penalty[doc_ends] = 0
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


class _Packer:
    """The open end of one partition's stream: documents not yet wholly packed."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_sequence: int):
        self.window, self.ends_sentence, self.sequence = window, ends_sentence, first_sequence
        self.docs: list[tuple[object, int, np.ndarray, int]] = []  # id, ids packed before, remaining ids, all ids
        self.waiting = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, ids, len(ids)))
        self.waiting += len(ids)

    def pieces(self, final: bool) -> Iterator[tuple]:
        """Pack what waits; the last sequence stays open unless the stream ends here."""
        if not self.docs:
            return
        ids = np.concatenate([d[2] for d in self.docs])
        doc_ends = np.cumsum([len(d[2]) for d in self.docs])
        cuts = best_cuts(*_possible_cuts(ids, doc_ends, self.ends_sentence), self.window)
        if not final:
            cuts.pop()
        starts, rest = [0, *doc_ends.tolist()], []
        doc = 0
        for begin, end in zip(cuts, cuts[1:]):
            at = begin
            while at < end:
                while starts[doc + 1] <= at:
                    doc += 1
                doc_id, before, own, total = self.docs[doc]
                stop, base = min(end, starts[doc + 1]), starts[doc]
                piece = own[at - base : stop - base]
                yield doc_id, before + at - base, len(piece), total, self.sequence, at - begin, piece.tobytes()
                at = stop
            self.sequence += 1
        last = cuts[-1]
        for (doc_id, before, own, total), base, stop in zip(self.docs, starts, starts[1:]):
            if stop > last:
                skip = max(0, last - base)
                rest.append((doc_id, before + skip, own[skip:], total))
        self.docs, self.waiting = rest, len(ids) - last


def pack_documents(
    docs: DataFrame, definition: str, end_id: int, window: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document is the ids of its text by the tokenizer that ``definition`` describes (the content of
    its JSON file), then ``end_id``; a null or empty text has that id alone. Columns: the document's id,
    ``start`` and ``length`` of the piece, ``doc_tokens``, the ``sequence_id``, the piece's ``offset``
    there, and its ``ids`` as little-endian unsigned 32-bit integers. Sequences hold at most ``window``
    ids; they follow the order of the rows in each partition and never span two partitions. Other
    columns are ignored, and repeated rows are packed as often as they occur.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition)
        packer = _Packer(window, tokenizer.ends_sentence, TaskContext.get().partitionId() * _SEQUENCES)
        columns = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        table: Callable = lambda final: pd.DataFrame(packer.pieces(final), columns=columns)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for doc_id, ids in zip(batch["id"], tokenizer.encode(batch["text"].tolist())):
                packer.add(doc_id, np.concatenate([ids, end]))
                if packer.waiting >= HORIZON:
                    yield table(False)
        yield table(True)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(
        pack,
        f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
