"""Text quality by the perplexity of a modified Kneser-Ney model of trusted text.

The model counts runs of up to three words of every trusted text, for each language. What a run adds to the
log-probability of a text that holds it, beyond what its shorter runs add, is one number for each run; runs that no
trusted text has add nothing. So a text is scored by looking up its runs, and a sum.

Runs meet at their middle word: there, a run of three words, the two runs of two words in it and the word itself can all
be counted and looked up, so every word of a text is sent once, with its neighbours. Words travel packed in arrays, one
row for each portion of texts and group of middle words. Frequent words are dealt to several groups by the word before.

Texts are parted in two halves by their hash, and each half is scored with the trusted texts of the other one. A
trusted text so never meets its own counts, and its perplexity can be compared with that of new texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.workspace import passing_tables

#: Parts in which the texts of each half are scored, one after the other, to take less disk.
PARTS = 4
#: Shares of trusted texts of a language whose perplexity is taken as too low (repetitive) and too high (garbled).
REPETITIVE, GARBLED = 0.002, 0.995
#: Least number of groups of middle words for each model, and the characters of all texts for each further one.
GROUPS, GROUP_CHARS = 32, 20_000_000
#: Texts and characters that are packed together at most (but for a single longer text).
PORTION_TEXTS, PORTION_CHARS = 5000, 4_000_000
#: Texts in which frequent words are looked for, about. They only even out the groups.
LOOKED_AT = 500
#: Log-probabilities are added up as whole numbers of this unit, so that their order doesn't matter.
_UNIT = 1e-6
_START, _END = 1, 2
_LOW = np.uint64(0xFFFFFFFF)
#: What a packed row holds: counted pairs, runs of trusted texts, runs of texts to score, hashes of these texts, or totals.
_PAIRS, _TRUSTED, _TEXT, _BODIES, _TOTALS = range(5)
_PACKED = "part long, kind int, portion long, first binary, middle binary, last binary, extra binary"
_NAMES = [field.split()[0] for field in _PACKED.split(", ")]
#: What runs add to the texts of a portion; the text's hash is in one row only, and 0 in the others.
_SCORES = "portion long, text int, body long, total long, words long"
#: Characters of scripts written without spaces; each is a word.
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Base of the words' hashes, which are polynomials of their characters, and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Characters:
    """Tells white space (1), marks (2), letters and digits (3) and characters that are words (4) apart."""

    def __init__(self) -> None:
        self.kinds = np.zeros(0x110000, dtype=np.uint8)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.kinds[codes]
        if not kinds.all():
            for code in np.unique(codes[kinds == 0]).tolist():
                char = chr(code)
                self.kinds[code] = 4 if _UNSPACED.match(char) else 3 if char.isalnum() or char == "_" else 1 if char.isspace() else 2
            kinds = self.kinds[codes]
        return kinds


def _word_hashes(texts: list[str], kinds_of: _Characters) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, and the number of words of each text.

    A word is a run of letters and digits, or of marks; in scripts written without spaces, each character.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = kinds_of(codes)
    starts = np.flatnonzero((kinds != 1) & ((np.diff(kinds, prepend=np.uint8(1)) != 0) | (kinds == 4)))
    ends = np.cumsum([len(text) + 1 for text in texts])
    sizes = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), sizes
    power = lambda base: np.multiply.accumulate(np.full(len(codes), base, dtype=np.uint64))
    values = _mixed(codes + np.uint64(1 << 40)) * power(_BASE)
    values[kinds == 1] = 0
    return np.add.reduceat(values, starts) * power(_INVERSE)[starts], sizes


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each portion of texts: the words with a 0 around each text, their text's place and model, and the texts' hashes.

    Words are 32-bit numbers, other ones for each model, and each text has a word for its start and one for its end.
    Two words with the same number, which is rare, count as one.
    """
    kinds_of = _Characters()
    texts, models, bodies, chars = [], [], [], 0

    def portion() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        # a few texts at a time, as arrays that fit the processor's cache are faster
        hashes, sizes = map(np.concatenate, zip(*(_word_hashes(texts[i : i + 50], kinds_of) for i in range(0, len(texts), 50))))
        stops = np.cumsum(sizes + 4)
        text = np.repeat(np.arange(len(texts)), sizes + 4)
        model = np.array(models, dtype=np.uint64)[text]
        ids = np.zeros(len(text), dtype=np.uint64)
        ids[stops - sizes - 3], ids[stops - 2] = _START, _END
        ids[np.arange(len(hashes)) + np.repeat(4 * np.arange(len(texts)) + 2, sizes)] = hashes
        numbers = np.maximum(_mixed(ids + (model + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD)) >> np.uint64(32), np.uint64(1))
        numbers[stops - 1] = numbers[stops - sizes - 4] = 0
        return numbers, text, model, np.array(bodies)

    for batch in batches:
        for text, model, body in zip(*(batch[name].to_pylist() for name in ("text", "model", "body"))):
            if len(texts) == PORTION_TEXTS or (texts and chars + len(text) > PORTION_CHARS):
                yield portion()
                texts, models, bodies, chars = [], [], [], 0
            texts.append(text)
            models.append(model)
            bodies.append(body)
            chars += len(text)
    if texts:
        yield portion()


def _packed(kind: int, part: np.ndarray, columns: list[np.ndarray], portion: int = 0) -> pa.RecordBatch:
    """One row for each part, with its values of the four columns; the second column is in order."""
    order = np.argsort((part << np.uint64(32)) | columns[1])
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=~part[:1]))
    cuts = list(pairwise([*starts.tolist(), len(part)]))
    cells = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (x[order] for x in columns)]
    same = [pa.array(np.full(len(cuts), kind, dtype=np.int32)), pa.array(np.full(len(cuts), portion, dtype=np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(part[starts].view(np.int64)), *same, *cells], _NAMES)


def _single(kind: int, part: int, extra: np.ndarray, portion: int = 0) -> pa.RecordBatch:
    """A packed row that has only an extra column."""
    types = [pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 4]
    row = [part, kind, portion, b"", b"", b"", extra.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], of) for x, of in zip(row, types)], _NAMES)


def _unpacked(rows: pa.Table, kind: int) -> list[np.ndarray]:
    """The first three columns of all rows of a kind."""
    rows = rows.filter(pc.equal(rows["kind"], kind))
    return [np.frombuffer(b"".join(rows[name].to_pylist()), dtype=np.uint32).astype(np.uint64) for name in _NAMES[3:6]]


class _Groups:
    """Which part holds what is known of a middle word; frequent words have several, told apart by the word before."""

    def __init__(self, number: int, frequent: dict[int, int]) -> None:
        self.number = np.uint64(number)
        self.words = np.array(sorted(frequent), dtype=np.uint64)
        self.shares = np.array([*(frequent[int(word)] for word in self.words), 1], dtype=np.uint64)

    def shares_of(self, middle: np.ndarray) -> np.ndarray:
        return self.shares[_places(self.words, middle)]

    def part(self, model: np.ndarray, middle: np.ndarray, share: np.ndarray) -> np.ndarray:
        return model * self.number + _mixed(middle | (share << np.uint64(32))) % self.number

    def runs(self, kind: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Packs every word of texts with its two neighbours."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i, (words, text, model, bodies) in enumerate(_portions(batches)):
                portion = (TaskContext.get().partitionId() << 32) + i
                # after the word for the end there is nothing to learn
                at = np.flatnonzero((words[1:-1] != 0) & ((words[2:] != 0) | (kind == _TEXT))) + 1
                first, middle, last = words[at - 1], words[at], words[at + 1]
                part = self.part(model[at], middle, _mixed(first) % self.shares_of(middle))
                place = text[at].astype(np.uint16) if kind == _TEXT else np.empty((len(at), 0), dtype=np.uint8)
                yield _packed(kind, part, [first.astype(np.uint32), middle.astype(np.uint32), last.astype(np.uint32), place], portion)
                if kind == _TEXT:
                    yield _single(_BODIES, int(part[0]), bodies, portion)

        return pack


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands among sorted keys; their count if it doesn't."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, np.uint64(0))[at] == wanted, at, len(keys))


def _totals(n: np.ndarray) -> list[int]:
    """How many runs were seen once, twice, three and four times, how many there are, and how often they were seen in all."""
    return [*(int((n == k).sum()) for k in (1, 2, 3, 4)), len(n), int(n.sum())]


def _pairs_of_runs(groups: _Groups) -> Callable[[pa.Table], pa.Table]:
    """Counts the different words before each run of two words (at the start of a text: how often it is there)."""

    def count(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        first, middle, last = _unpacked(rows, _TRUSTED)
        pairs, tail = np.unique((middle << np.uint64(32)) | last, return_inverse=True)
        runs, n = np.unique((first << np.uint64(32)) | tail.astype(np.uint64), return_counts=True)
        starts = runs <= _LOW
        found = np.bincount((runs & _LOW).astype(np.int64), np.where(starts, n, 1), len(pairs)).astype(np.uint32)
        last = pairs & _LOW
        to = np.uint64(part) // groups.number * groups.number + _mixed(last) % groups.number
        columns = [found, (pairs >> np.uint64(32)).astype(np.uint32), last.astype(np.uint32), np.empty((len(pairs), 0), dtype=np.uint8)]
        seen = np.array([[0] * 6, [0] * 6, _totals(n[~starts])])
        return pa.Table.from_batches([_packed(_PAIRS, to, columns), _single(_TOTALS, part, seen)])

    return count


def _pairs_with_words(groups: _Groups) -> Callable[[pa.Table], pa.Table]:
    """Adds up the counts of pairs, and adds to each how many different words stand before its last word.

    The words themselves are added as pairs that end in 0. All go where their first word is the middle of runs.
    """

    def count(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        n, middle, last = _unpacked(rows, _PAIRS)
        pairs, at = np.unique((middle << np.uint64(32)) | last, return_inverse=True)
        n = np.bincount(at, n, len(pairs)).astype(np.uint32)
        words, at, before = np.unique(pairs & _LOW, return_inverse=True, return_counts=True)
        seen = [np.frombuffer(x, dtype=np.int64).reshape(3, 6) for x in rows.filter(pc.equal(rows["kind"], _TOTALS))["extra"].to_pylist()]
        seen = sum(seen, np.array([_totals(before), _totals(n), [0] * 6]))
        none = np.zeros(len(words), dtype=np.uint64)
        middle, last = np.append(pairs >> np.uint64(32), words), np.append(pairs & _LOW, none)
        columns = [np.append(n, none), middle, last, np.append(before[at], before)]
        shares = groups.shares_of(middle).astype(np.int64)
        copies = np.repeat(np.arange(len(middle)), shares)
        share = np.arange(len(copies)) - np.repeat(np.cumsum(shares) - shares, shares)
        to = groups.part(np.uint64(part) // groups.number, middle[copies], share.astype(np.uint64))
        return pa.Table.from_batches([_packed(_PAIRS, to, [x[copies].astype(np.uint32) for x in columns]), _single(_TOTALS, part, seen)])

    return count


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off the counts of runs seen never, once, twice and more often."""
    once, twice, thrice, more = np.maximum(1, seen[:4])
    ratio = once / (once + 2 * twice)
    steps = [1 - 2 * ratio * twice / once, 2 - 3 * ratio * thrice / twice, 3 - 4 * ratio * more / thrice]
    return np.append(0, np.clip(steps, 0.1, [0.9, 1.8, 2.7]))


def _least(seen: np.ndarray) -> float:
    """The chance of an unknown word."""
    once, twice, _, _, kinds, total = seen[0]
    return float(_discounts(seen[0])[1:] @ [once, twice, kinds - once - twice] / total / (kinds + 1))


def _weight(x: np.ndarray) -> np.ndarray:
    """Log-probabilities in whole units, and a 0 at the end for what isn't known."""
    return np.append(np.rint(np.log(x) / _UNIT), 0)


def _scores(groups: _Groups, seen: dict[int, np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Adds up, for each text, what the runs around the middle words of one part add to its log-probability.

    Three discounts, for runs seen once, twice and more often, are estimated from the counts; what they free goes to
    the shorter run, which counts as often as it has different words before it.
    """

    def score(rows: pa.Table) -> pa.Table:
        high = np.uint64(32)
        texts = rows.filter(pc.equal(rows["kind"], _TEXT))
        first, middle, last = _unpacked(texts, _TEXT)
        weight = np.zeros(len(first))
        model = rows["part"][0].as_py() // int(groups.number)
        if model in seen and len(first):
            known, least = seen[model], _least(seen[model])
            taken = [_discounts(x) for x in known]
            off = lambda size, n: taken[size - 1][np.minimum(n, 3).astype(np.int64)]
            n, head, tail = _unpacked(rows, _PAIRS)
            extra = rows.filter(pc.equal(rows["kind"], _PAIRS))["extra"].to_pylist()
            before = np.frombuffer(b"".join(extra), dtype=np.uint32).astype(np.int64)
            _, order = np.unique((head << high) | tail, return_index=True)  # several shares of a word may meet here
            n, head, tail, before = (x[order] for x in (n, head, tail, before))
            chance = (before - off(1, before)) / known[0][5] + least
            word, n, before_pair = tail == 0, n[tail != 0], chance[tail != 0]
            weight += _weight(chance[word] / least)[_places(head[word], middle)]

            pairs = (head << high | tail)[~word]
            heads, at = np.unique(pairs >> high, return_inverse=True)
            total, free = np.bincount(at, n, len(heads)), np.bincount(at, off(2, n), len(heads))
            base = (free / total)[at] * before_pair
            chance = (n - off(2, n)) / total[at] + base
            place = _places(pairs, (middle << high) | last)
            weight += _weight(free / total)[_places(heads, middle)] + _weight(chance / base)[place]

            a, b, c = _unpacked(rows, _TRUSTED)
            a, b, c = (x[a != 0] for x in (a, b, c))
            runs, one, n = np.unique((a << high) | _places(pairs, (b << high) | c).astype(np.uint64), return_index=True, return_counts=True)
            heads, at = np.unique((a << high | b)[one], return_inverse=True)
            total, free = np.bincount(at, n, len(heads)), np.bincount(at, off(3, n), len(heads))
            gain = (n - off(3, n)) / free[at] / chance[(runs & _LOW).astype(np.int64)]
            weight += _weight(free / total)[_places(heads, (first << high) | middle)]
            weight += _weight(1 + gain)[_places(runs, (first << high) | place.astype(np.uint64))]
        found, at = [], 0
        for portion, extra in zip(texts["portion"].to_pylist(), texts["extra"].to_pylist()):
            text = np.frombuffer(extra, dtype=np.uint16)
            here = slice(at, at := at + len(text))
            which, text = np.unique(text, return_inverse=True)
            sums = [np.bincount(text, x[here]).astype(np.int64) for x in (weight, first != 0)]
            found.append((np.full(len(which), portion), which.astype(np.int32), np.zeros(len(which), dtype=np.int64), *sums))
        for row in rows.filter(pc.equal(rows["kind"], _BODIES)).select(["portion", "extra"]).to_pylist():
            bodies = np.frombuffer(row["extra"], dtype=np.int64)
            none = np.zeros(len(bodies), dtype=np.int64)
            found.append((np.full(len(bodies), row["portion"]), np.arange(len(bodies), dtype=np.int32), bodies, none, none))
        types = {"portion": np.int64, "text": np.int32, "body": np.int64, "total": np.int64, "words": np.int64}
        columns = zip(*found) if found else [[np.empty(0)]] * len(types)
        return pa.table({name: np.concatenate(x).astype(kind) for (name, kind), x in zip(types.items(), columns)})

    return score


def _frequent(texts: DataFrame, groups: int) -> dict[int, int]:
    """Into how many shares each of the most frequent words is dealt, so that none fills a group on its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, *_ in _portions(batches):
            word, n = np.unique(words, return_counts=True)
            n[0] = len(words)  # the gaps between texts stand for all words
            often = n * groups > len(words)
            yield pa.RecordBatch.from_arrays([pa.array(word[often].view(np.int64)), pa.array(n[often])], ["word", "n"])

    found = {r.word: r.n for r in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = found.pop(0, 1)
    return {word: -(-n * groups // total) for word, n in found.items()}


def _lookup(values: dict, key: Column, kind: str) -> Column:
    """The value of a small dictionary for a column's keys, else null."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), key).cast(kind) if pairs else F.lit(None).cast(kind)


def text_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", trusted_col: str = "trusted"
) -> DataFrame:
    """One row per document: its id and language, the ``perplexity`` per word, and whether it is ``kept``.

    ``trusted_col`` marks the documents to learn from, all of which count. Texts whose language is unknown or has
    no trusted text are measured against all languages together. Null and empty texts have no perplexity and
    aren't kept, nor are texts beyond the limits of their language. Without trusted texts all others are kept.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.col(lang_col).alias("lang"), F.coalesce(trusted_col, F.lit(False)).alias("trusted"),
        F.xxhash64(text, lang_col).alias("body"), F.pmod(F.xxhash64(text), F.lit(2)).cast("int").alias("half"),
    )
    full = rows.where("text != ''")
    langs = sorted(r.lang for r in full.where("trusted and lang is not null").select("lang").distinct().collect())
    # models 0 and 1 are those of all languages together, for the two halves of the texts
    number = F.coalesce(_lookup({lang: 2 * i for i, lang in enumerate(langs, 1)}, F.col("lang"), "int"), F.lit(0))
    model = (number + F.col("half")).alias("model")
    unseen = not full.where(number == 0).isEmpty()
    unknown: dict[int, float] = {}
    size = full.agg(F.count("*").alias("texts"), F.sum(F.length("text")).alias("chars")).first()
    number_of_groups = GROUPS + (size.chars or 0) // GROUP_CHARS
    some = full.where(F.pmod("body", F.lit(1 + size.texts // LOOKED_AT)) == 0)
    some = some.select("text", "body", F.explode(F.array_distinct(F.array(number, number + 1, F.lit(0), F.lit(1)))).alias("model"))
    groups = _Groups(number_of_groups, _frequent(some, number_of_groups))
    with passing_tables(docs.sparkSession, "quality") as (store, free):
        sums = []
        for half in (0, 1):
            trusted = full.where("trusted").where(F.col("half") == 1 - half)
            learned = trusted.select("text", "body", (number + half).alias("model")).where("model > 1")
            if unseen:
                learned = learned.union(trusted.select("text", "body", F.lit(half).alias("model")))
            learned = learned.mapInArrow(groups.runs(_TRUSTED), _PACKED)
            pairs = learned.groupBy("part").applyInArrow(_pairs_of_runs(groups), _PACKED)
            pairs = store(pairs.groupBy("part").applyInArrow(_pairs_with_words(groups), _PACKED))
            seen: dict[int, np.ndarray] = {}
            for row in pairs.where(F.col("kind") == _TOTALS).select("part", "extra").collect():
                at = row.part // number_of_groups
                seen[at] = seen.get(at, 0) + np.frombuffer(row.extra, dtype=np.int64).reshape(3, 6)
            unknown |= {at: float(np.log(_least(x))) for at, x in seen.items()}
            known = pairs.where(F.col("kind") == _PAIRS).union(learned)
            for part in range(PARTS):
                texts = full.where((F.col("half") == half) & (F.pmod(F.shiftright("body", 8), F.lit(PARTS)) == part))
                runs = texts.select("text", "body", model).mapInArrow(groups.runs(_TEXT), _PACKED)
                found = known.union(runs).groupBy("part").applyInArrow(_scores(groups, seen), _SCORES)
                add = [F.sum(name).alias(name) for name in ("body", "total", "words")]
                # equal texts of a language add up to a multiple of both sums, which leaves their ratio as it is
                sums.append(store(found.groupBy("portion", "text").agg(*add).groupBy("body").agg(*add[1:])))
            free(pairs)
        sums = reduce(DataFrame.union, sums)
        mean = F.coalesce("total", F.lit(0)) * _UNIT / F.col("words") + _lookup(unknown, F.col("model"), "double")
        full_text = (F.coalesce(F.length("text"), F.lit(0)) > 0).alias("full")
        found = rows.select("id", "lang", "trusted", "body", model, full_text).join(sums, "body", "left")
        found = found.select("id", "lang", "trusted", "full", F.when(F.col("full"), F.exp(-mean)).alias("perplexity")).checkpoint()
    quantiles = F.percentile_approx("perplexity", [REPETITIVE, GARBLED], 10_000).alias("q")
    trusted = found.where("trusted and perplexity is not null")
    limits = {r.lang: r.q for r in trusted.where("lang is not null").groupBy("lang").agg(quantiles).collect()}
    overall = trusted.agg(quantiles).first().q or [0.0, float("inf")]
    low, high = (F.coalesce(_lookup({k: q[i] for k, q in limits.items()}, F.col("lang"), "double"), F.lit(overall[i])) for i in (0, 1))
    kept = F.col("full") & F.coalesce(F.col("perplexity").between(low, high), F.lit(True))
    return found.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", kept.alias("kept"))
