"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for repeats.

The patterns find e-mail and IP addresses, payment cards and phone numbers in their full form. What
looks similar but fails its pattern (a phone number without its country sign, an address written with
"(at)") becomes an open node of a random field. Neighbouring candidates of a text share potentials,
and so do distant ones with the same digits or letters; message passing over these skip links labels an
open node like the entity that it repeats, so that one text treats one entity one way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
#: Log-odds that candidates of one text with the same digits or letters share their label.
SAME_ENTITY = 9.0
#: Log-odds that candidates next to each other share their label.
NEXT_TO = 0.3
#: Share of candidates failing their pattern that are taken to be entities before looking at repeats.
MISSED = 0.02
#: An open candidate is reported when its label is at least this likely.
SURE = 0.9
ROUNDS = 8
#: Digits or letters at the end of a candidate that make it a repeat; numbers may lack a prefix.
KEY_DIGITS = 9

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SPELT_HOST = re.compile(r"\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]+(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]+)+", re.I)
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_NUMBER = re.compile(r"\+?[0-9](?:[\x20().0-9-]*[0-9])?")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    values = list(map(int, reversed(digits)))
    return (sum(values[::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def _addresses(text: str, host: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost spans of a host pattern with the longest local part before it."""
    last = 0
    for match in host.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The entities found by pattern, and the candidates that only look similar (their kind is empty)."""
    found: list[Span] = []
    open_: list[Span] = []
    if "@" in text:
        found += [(a, b, "email") for a, b in _addresses(text, _HOST)]
    if "(" in text or "[" in text:
        open_ += [(a, b, "") for a, b in _addresses(text, _SPELT_HOST)]
    for run in _NUMBER.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        before = len(found)
        for match in _IP.finditer(text, a, b):
            if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in match[0].split("."))):
                found.append((*match.span(), "ip"))
        for match in _CARD.finditer(text, a, b):
            digits = _NO_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*match.span(), "card"))
        if text[a] == "+" and (match := _PHONE.match(text, a, b)) and 9 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            found.append((a, b, "phone"))
        if len(found) == before and 7 <= len(_NO_DIGIT.sub("", run[0])) <= 19:
            open_.append((a, b, ""))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))), open_


def _shape(entity: str) -> str:
    """What a candidate looks like, apart from what its pattern asks for."""
    if any(c.isalpha() for c in entity):
        return "address"
    return f"{len(_NO_DIGIT.sub('', entity))}{'.' if '.' in entity else ''}"


def _key(entity: str) -> str:
    if any(c.isalpha() for c in entity):
        plain = re.sub(r"\W+(?:at|dot)\W+", "", entity.lower())
        return re.sub(r"[\W_]+", "", plain)
    return _NO_DIGIT.sub("", entity)[-KEY_DIGITS:]


@dataclass(frozen=True)
class EntityModel:
    """For each shape of a candidate, the learned share of each kind among entities of that shape."""

    kinds_of_shape: dict[str, list[float]]

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Entities of a whole text found by pattern, and those that the random field adds."""
        if not text:
            return [], []
        found, open_ = pattern_spans(text)
        if not found or not open_:
            return found, []
        nodes = sorted(found + open_)
        links = defaultdict(list)
        hubs: dict[str, int] = {}
        for at, (a, b, _) in enumerate(nodes):
            key = _key(text[a:b])
            hub = hubs.setdefault(key, len(nodes) + len(hubs))  # one node for each entity ties its mentions
            links[at].append((hub, SAME_ENTITY))
            links[hub].append((at, SAME_ENTITY))
            if at:
                links[at].append((at - 1, NEXT_TO))
                links[at - 1].append((at, NEXT_TO))
        local = np.zeros((len(nodes) + len(hubs), len(KINDS) + 1))
        for at, (a, b, kind) in enumerate(nodes):
            if kind:
                local[at] = -30.0
                local[at, KINDS.index(kind)] = 0.0
            else:
                even = [1 / len(KINDS)] * len(KINDS)
                share = np.array(self.kinds_of_shape.get(_shape(text[a:b]), even))
                local[at] = np.log([*(MISSED * (share + 1e-3)), 1 - MISSED])
        likely = _message_passing(local, links)
        added = []
        for at, (a, b, kind) in enumerate(nodes):
            best = int(likely[at, : len(KINDS)].argmax())
            if not kind and likely[at, best] >= SURE:
                added.append((a, b, KINDS[best]))
        return found, added


def _message_passing(local: np.ndarray, links: dict[int, list[tuple[int, float]]]) -> np.ndarray:
    """Label probabilities of each node after loopy belief propagation over links that favour equal labels."""
    source, target, weight = (np.array(x) for x in zip(*((a, b, w) for a in links for b, w in links[a])))
    place = {(a, b): i for i, (a, b) in enumerate(zip(source.tolist(), target.tolist()))}
    back = np.array([place[b, a] for a, b in zip(source.tolist(), target.tolist())])
    messages = np.zeros((len(source), local.shape[1]))
    for _ in range(ROUNDS):
        belief = local.copy()
        np.add.at(belief, target, messages)
        sent = np.exp((out := belief[source] - messages[back]) - out.max(axis=1, keepdims=True))
        messages = np.log(sent.sum(axis=1, keepdims=True) + sent * np.expm1(weight)[:, None])
        messages -= messages.max(axis=1, keepdims=True)
    belief = local.copy()
    np.add.at(belief, target, messages)
    likely = np.exp(belief - belief.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def train_entity_model(docs: DataFrame, text_col: str = "text") -> EntityModel:
    """Count the kinds of the entities of each shape in all texts; the shapes number a few dozen."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], int] = defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                for a, b, kind in pattern_spans(text)[0]:
                    seen[_shape(text[a:b]), kind] += 1
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["shape", "kind", "n"])

    counts = (
        docs.select(F.col(text_col).alias("text")).dropna().mapInPandas(count, "shape string, kind string, n long")
        .groupBy("shape", "kind").agg(F.sum("n").alias("n"))
    )
    shares: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(KINDS))
    for row in counts.collect():
        shares[row.shape][KINDS.index(row.kind)] = float(row.n)
    return EntityModel({shape: [n / sum(ns) for n in ns] for shape, ns in shares.items()})


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def personal_spans(text: Column, model: EntityModel) -> Column:
    """``found`` by pattern and ``added`` by the random field: spans in code points, end exclusive.

    Null and empty texts have none.
    """

    @F.pandas_udf(f"found {_SPANS}, added {_SPANS}")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda found: [{"start": a, "end": b, "kind": kind} for a, b, kind in found]
        for batch in texts:
            yield pd.DataFrame([map(named, model.spans(t)) for t in batch], columns=["found", "added"])

    return spans(text)


def redact(text: Column, model: EntityModel) -> Column:
    """The text with each entity replaced by its kind, as in ``<email>``; overlapping ones become one."""

    @F.pandas_udf("string")
    def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: _without(t, sorted(sum(model.spans(t), []))), na_action="ignore")

    return redacted(text)


def _without(text: str, spans: list[Span]) -> str:
    parts, last = [], 0
    for a, b, kind in spans:
        if a >= last:
            parts += [text[last:a], f"<{kind}>"]
        last = max(last, b)
    return "".join(parts) + text[last:]
