"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Insults are learned from labelled texts, as words and as word stems. Small transducers each know one thing about
a clause: what a negation denies, where reported speech goes on, whether someone is meant, whether there is a
threat. Composed, they are one transducer that reads each word once; the state in which a clause ends says what
its insults and threats weigh. Boosted trees turn the clause scores of a text into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.boosted_trees import BoostedTrees, train_boosted_trees
from tripstack.llm.components import hashed_sample

#: Labelled texts to learn from at most: those with the smallest hashes of their ids.
TRAIN_ROWS = 12_000
#: An insult occurs in so many toxic texts, and is so much likelier there (as a logarithm).
INSULT_TEXTS, INSULT_WEIGHT = 4, 1.5
#: What a clause's insults count for when aimed at someone, negated, or reported; and what a threat weighs.
AIMED, NEGATED, REPORTED, THREAT = 1.5, 0.25, 0.5, 3.0
#: Words that a negation reaches.
NEGATION_REACH = 3
#: Words whose meaning a task remembers before it starts anew.
REMEMBERED = 400_000

#: Function words of the grammar in English, German, French and Spanish.
_TARGETS = frozenset("you your yours he she they them him her du dich dir dein ihr euch sie tu toi te ton vous votre il elle tú ti usted ustedes vosotros".split())
_THREATS = frozenset("kill hurt destroy beat shoot stab burn töten umbringen schlagen vernichten tuer frapper détruire brûler matar golpear destruir quemar".split())
_NEGATIONS = frozenset("not no never isn aren wasn don doesn nicht kein keine nie niemals pas jamais aucun nunca jamás ningún".split())
_REPORTS = frozenset("said says wrote claimed called quoted sagte sagt schrieb nannte dit écrit appelé cité dijo dice escribió llamó".split())
_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_STEMS = range(3, 9)
_END, _TARGET, _THREAT, _NEGATION, _REPORT, _COLON = -1.0, -2.0, -3.0, -4.0, -5.0, -6.0


class _Meaning(dict):
    """What each word means to the grammar: 0 nothing, above 0 the weight of an insult, below 0 a function."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self._insults = insults
        self._functions = {
            **dict.fromkeys(".!?;\n", _END),
            ":": _COLON,
            **dict.fromkeys(_TARGETS, _TARGET),
            **dict.fromkeys(_THREATS, _THREAT),
            **dict.fromkeys(_NEGATIONS, _NEGATION),
            **dict.fromkeys(_REPORTS, _REPORT),
        }

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        stems = (self._insults.get(word[:n] + "*", 0.0) for n in _STEMS if n < len(word))
        found = self._functions.get(word) or max(self._insults.get(word, 0.0), *stems, 0.0)
        self[word] = found
        return found


#: What the transducers read and write: words by their meaning, and insults that a negation denies.
_OTHER, _INSULT, _DENIED = 0, 7, 8
_SYMBOLS = [_OTHER, *(int(-m) for m in (_END, _TARGET, _THREAT, _NEGATION, _REPORT, _COLON)), _INSULT]
_STOP, _SOMEONE, _MENACE, _NOT, _SAYS, _THEN = _SYMBOLS[1:-1]

State = tuple[int, ...]
Step = Callable[[State, int], tuple[State, int]]


def denying(state: State, symbol: int) -> tuple[State, int]:
    """Denies insults and threats up to ``NEGATION_REACH`` words after a negation, but not beyond whom it is about."""
    if symbol == _NOT:
        return (NEGATION_REACH,), symbol
    if symbol in (_STOP, _THEN, _SOMEONE) or not state[0]:
        return (0,), symbol
    return (state[0] - 1,), {_INSULT: _DENIED, _MENACE: _OTHER}.get(symbol, symbol)


def reporting(state: State, symbol: int) -> tuple[State, int]:
    """Notices reported speech, which goes on after a colon; any other colon ends the clause."""
    if symbol == _THEN:
        symbol = _OTHER if state[0] else _STOP
    return ((0,) if symbol == _STOP else (1,) if symbol == _SAYS else state), symbol


def noticing(wanted: int) -> Step:
    """Notices a symbol anywhere in a clause."""
    return lambda state, symbol: ((0,) if symbol == _STOP else (1,) if symbol == wanted else state, symbol)


def compose(first: Step, second: Step, split: int) -> Step:
    """The transducer that gives what ``first`` writes to ``second``; its state is both states, one after the other."""

    def step(state: State, symbol: int) -> tuple[State, int]:
        before, symbol = first(state[:split], symbol)
        after, symbol = second(state[split:], symbol)
        return before + after, symbol

    return step


def _table(step: Step, start: State) -> tuple[list[list[tuple[int, int]]], list[State]]:
    """All states reached from ``start``, and for each the next state and the written symbol by what is read."""
    states, table = [start], []
    for state in states:
        moves = [step(state, symbol) for symbol in range(_INSULT + 1)]
        states += [new for new in dict.fromkeys(new for new, _ in moves) if new not in states]
        table.append([(states.index(new), symbol) for new, symbol in moves])
    return table, states


_CLAUSE = compose(compose(compose(denying, reporting, 1), noticing(_SOMEONE), 2), noticing(_MENACE), 3)
_MOVES, _STATES = _table(_CLAUSE, (0, 0, 0, 0))
#: What a clause that ends in each state weighs: a factor for its insults, and what it adds for a threat.
_WEIGHTS = [
    ((AIMED if aimed else 1) * (REPORTED if said else 1), (THREAT if threat and aimed else 0) * (REPORTED if said else 1))
    for _, said, aimed, threat in _STATES
]


def clause_scores(meanings: list[float]) -> list[float]:
    """The score of every clause that holds an insult, or a threat with a target."""
    scores, state, insults = [], 0, 0.0
    for meaning in [*meanings, _END]:
        new, symbol = _MOVES[state][_INSULT if meaning > 0 else int(-meaning)]
        if symbol == _INSULT:
            insults += meaning
        elif symbol == _DENIED:
            insults += meaning * NEGATED
        elif symbol == _STOP:
            factor, threat = _WEIGHTS[state]
            if total := insults * factor + threat:
                scores.append(total)
            insults = 0.0
        state = new
    return scores


def _features(text: str | None, meaning: _Meaning) -> tuple[float, ...]:
    """The largest and the total clause score, the total for the length, and the length of a text."""
    found = list(map(meaning.__getitem__, _TOKEN.findall((text or "").lower())))
    scores = clause_scores(found) if found and max(found) > 0 or _THREAT in found else []
    size = len(found)
    return max(scores, default=0.0), sum(scores), sum(scores) / (size + 20) * 100, float(np.log1p(size))


_FEATURES = ["largest", "total", "dense", "size"]


def _clauses(text: Column, insults: dict[str, float]) -> Column:
    @F.pandas_udf(", ".join(f"{name} double" for name in _FEATURES))
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        meaning = _Meaning(insults)
        for batch in texts:
            yield pd.DataFrame([_features(t, meaning) for t in batch], columns=_FEATURES)

    return scored(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insulting words and stems (which end in ``*``), and what clause scores mean."""

    insults: dict[str, float]
    trees: BoostedTrees


def _insults(texts: DataFrame) -> dict[str, float]:
    """Words and stems by how much likelier toxic texts hold them."""
    stems = F.expr("flatten(transform(filter(words, w -> length(w) > 3), w -> transform(sequence(3, least(8, length(w) - 1)), n -> concat(substring(w, 1, n), '*'))))")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    terms = texts.select("toxic", F.filter(words, lambda w: F.length(w) > 0).alias("words"))
    terms = terms.select("toxic", F.explode(F.array_distinct(F.concat("words", stems))).alias("term"))
    n = texts.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    if not n.bad:
        return {}
    weight = F.log((F.col("bad") + 0.5) / (n.bad + 1)) - F.log((F.col("good") + 1) / (n.good + 1))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    kept = counts.where(F.col("bad") >= INSULT_TEXTS).select("term", "bad", weight.alias("weight"))
    kept = kept.where(F.col("weight") >= INSULT_WEIGHT)
    found = {row.term: row for row in kept.collect()}
    covered: dict[str, int] = {}  # a stem that says no more than one of its words is left out
    for term, row in found.items():
        for size in range(len(term) if term[-1] != "*" else 0):
            covered[term[:size] + "*"] = max(row.bad, covered.get(term[:size] + "*", 0))
    return {term: row.weight for term, row in found.items() if row.bad > 1.2 * covered.get(term, 0)}


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from up to ``TRAIN_ROWS`` labelled documents; without any, every text scores the same."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    known = hashed_sample(known, "id", TRAIN_ROWS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    texts = rows.join(F.broadcast(known), "id").repartition("id").checkpoint()
    insults = _insults(texts)
    table = texts.select("toxic", _clauses(F.col("text"), insults).alias("f")).select("toxic", "f.*").toPandas()
    return ToxicityModel(insults, train_boosted_trees(table[_FEATURES].to_numpy(), table["toxic"].to_numpy(), rounds=60, depth=3))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1; null and empty texts score like harmless short ones."""

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        meaning = _Meaning(model.insults)
        for batch in texts:
            rows = np.array([_features(t, meaning) for t in batch]).reshape(-1, len(_FEATURES))
            yield pd.Series(1 / (1 + np.exp(-model.trees.log_odds(rows))))

    return scored(text)
