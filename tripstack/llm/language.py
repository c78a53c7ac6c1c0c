"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, a binary classifier over hashed letter trigrams
tells the languages with a 1 from those with a 0; a text gets the language whose codeword lies nearest
to the predicted bits, each weighted by how well its classifier separates the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed to so many buckets.
BUCKETS = 1 << 14
#: Up to so many languages the code holds every way to part them in two; beyond, random parts.
EXHAUSTIVE = 7
#: A text of more trigrams is no surer than one of so many: they aren't independent.
STRONG = 24
#: Below this score another language is about as likely.
UNSURE = 0.6
#: A text in a language that was never learned agrees less than so much with the nearest codeword, where 1 is usual
#: for texts of that language. Of four languages, each left out in turn, most texts reached 0.1 to 0.3, learned ones over 0.3.
FOREIGN = 0.3
UNKNOWN = "und"
_SLICE = 1 << 20
_LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case, all other ASCII characters as a space, the bytes of other characters as they are.
_FOLD = bytes((c | 32 if chr(c).isalpha() else 32) if c < 128 else c for c in range(256))


def _buckets(text: str) -> Iterator[np.ndarray]:
    """The hashed trigrams of a text's bytes, a slice at a time."""
    data = np.frombuffer(b" " + text.encode().translate(_FOLD) + b" ", dtype=np.uint8)
    for at in range(0, len(data) - 2, _SLICE):
        x = data[at : at + _SLICE + 2].astype(np.uint32)
        yield ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(18)


def _codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1, pairwise far apart; the same each time."""
    if n <= EXHAUSTIVE:
        parts = [[0, *rest] for size in range(n - 1) for rest in combinations(range(1, n), size)]
        return np.array([[1 if row in part else -1 for part in parts] for row in range(n)]).reshape(n, len(parts))
    bits = int(np.ceil(12 * np.log2(n)))
    random = np.random.default_rng(7)
    tries = (random.choice([-1, 1], size=(n, bits)) for _ in range(50))
    return max(tries, key=lambda code: (bits - code @ code.T)[~np.eye(n, dtype=bool)].min())


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords, per bit the trigram weights and reliability, and how far texts usually agree."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    usual: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The nearest language of a whole text, how likely it is, and whether the text is too far from all languages.

        The language is ``und`` without letters or languages.
        """
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        margins, n = np.zeros(self.code.shape[1]), 0
        for found in _buckets(text):
            margins += self.weights[found].sum(axis=0, dtype=np.float64)
            n += len(found)
        margins *= min(1.0, STRONG / n)
        loss = np.logaddexp(0, -self.code * margins) @ self.trust
        likely, best = np.exp(loss.min() - loss), int(loss.argmin())
        # few trigrams say little: the limit falls with their number
        strength = min(n, STRONG)
        foreign = (self.code[best] * margins) @ self.trust / strength < FOREIGN * self.usual[best] * strength / STRONG
        return self.languages[best], float(1 / likely.sum()), bool(foreign)


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language.

    Trigrams are counted where the texts lie; only the counts per language and bucket are gathered,
    at most ``BUCKETS`` for each language. Without such rows the model knows no language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                have = seen.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for found in _buckets(text):
                    have += np.bincount(found, minlength=BUCKETS)
        for lang, have in seen.items():
            (bucket,) = have.nonzero()
            yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": have[bucket]})

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas().pivot(index="lang", columns="bucket", values="n").reindex(columns=range(BUCKETS)).fillna(0)
    languages = sorted(table.index)
    share = table.loc[languages].to_numpy(dtype=np.float64) + 0.5
    share /= share.sum(axis=1, keepdims=True)
    if len(languages) < 2:
        return LanguageModel(languages, np.ones((len(languages), 1)), np.zeros((BUCKETS, 1)), np.ones(1), np.zeros(len(languages)))
    code = _codewords(len(languages))
    ones, zeros = ((code == bit).astype(float) for bit in (1, -1))
    weights = np.log((ones / ones.sum(axis=0)).T @ share) - np.log((zeros / zeros.sum(axis=0)).T @ share)
    agreement = code * (share @ weights.T)
    trust = np.clip(agreement.min(axis=0), 0.01, None)
    trust /= trust.max()
    return LanguageModel(languages, code, weights.T.astype(np.float32).copy(), trust, agreement @ trust)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A text's ``lang``, its ``score`` from 0 to 1, ``ambiguous`` where another one is about as likely, and ``foreign``.

    Null texts and texts without a letter get the language ``und`` and the score 0. They are ``foreign``, as are texts
    that are unlike those of every learned language.
    """

    @F.pandas_udf("lang string, score double, foreign boolean")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score", "foreign"])

    found = predicted(text)
    return F.struct(
        found["lang"].alias("lang"),
        found["score"].alias("score"),
        (found["score"] < UNSURE).alias("ambiguous"),
        found["foreign"].alias("foreign"),
    )


def keep_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` whose text is in a language that the model knows. Columns stay as they are."""
    return docs.where(~language_of(F.col(text_col), model)["foreign"])
