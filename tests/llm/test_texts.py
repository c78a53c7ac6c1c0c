"""Language, personal data, toxicity and quality of texts. All texts and numbers are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripstack.llm import quality as quality_module

from tripstack.llm.language import keep_known_language, language_of, train_language_model
from tripstack.llm.personal_data import KINDS, pattern_spans, personal_spans, redact, train_entity_model
from tripstack.llm.quality import text_quality
from tripstack.llm.queries import table
from tripstack.llm.toxicity import AIMED, NEGATED, REPORTED, THREAT, _Meaning, clause_scores, toxicity, train_toxicity_model
from tripstack.workspace import checkpoint_root

ENGLISH = "the weather was nice and they walked with the dogs through the woods of this old town"
GERMAN = "das wetter war schön und sie gingen mit den hunden durch den wald der alten stadt"
BAD = "you are such a dumbo and nobody likes this dumbo at all"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((*match.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_languages(make_docs):
    docs = make_docs([ENGLISH, GERMAN] * 5 + [None, "", "123 !?"], ["en", "de"] * 5 + ["en", None, "de"])
    model = train_language_model(docs)
    new = make_docs(["they walked through the town", "sie gingen durch die stadt", None, "", "12 ² !", GERMAN * 2000])
    found = [r.p for r in new.orderBy("doc_id").select(language_of(F.col("text"), model).alias("p")).collect()]
    assert [p.lang for p in found] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= p.score <= 1 for p in found)
    assert {r.doc_id for r in keep_known_language(new, model).collect()} == {0, 1, 5}


def test_texts_in_unlearned_languages_go_and_short_known_ones_stay(make_docs, spark, data_root):
    documents = table(spark, str(data_root / "sf0.01"), "documents")
    model = train_language_model(documents.where("lang != 'fr'"))
    rows = documents.where("length(text) > 0 and lang is not null")
    total, kept = ({r.lang: r["count"] for r in docs.groupBy("lang").count().collect()} for docs in (rows, keep_known_language(rows, model)))
    assert kept.pop("fr", 0) < 0.1 * total.pop("fr")
    assert sum(kept.values()) > 0.99 * sum(total.values())
    new = make_docs(["Hello!", "ok", "The cat sat.", "Это написано на другом языке, и его никто не учил.", "これは知らない言葉で書かれた長い文章です。"])
    assert {r.doc_id for r in keep_known_language(new, model).collect()} == {0, 1, 2}


def test_languages_without_training_rows(make_docs):
    model = train_language_model(make_docs([ENGLISH]))
    assert make_docs([ENGLISH]).select(language_of(F.col("text"), model)["lang"]).first()[0] == "und"


def test_many_languages_get_different_codewords(make_docs):
    texts = [chr(97 + i) * 3 + " " + chr(98 + i) * 4 for i in range(12)]
    docs = make_docs(texts * 3, [f"l{i}" for i in range(12)] * 3)
    found = docs.select("lang", language_of(F.col("text"), train_language_model(docs))["lang"].alias("p")).collect()
    assert all(r.lang == r.p for r in found)


def test_patterns_match_plain_regular_expressions():
    for text in [
        "a.b@c.de, @x.y @@a@b.c@d.e a@b a@b.c. é@b.cd", "1.2.3.4.5 256.1.1.1 01.002.3.4 1.2.3 9.9.9.9", "4111 1111-1111 1111 x 4111111111111112",
        "+49 (30) 123-4567. +1 (2 +123456789012345678", "+4111111111111111", "1 " * 5000 + "+" * 50, "+1" * 3000, "0" * 4000 + ".1.1.1",
    ]:
        assert pattern_spans(text)[0] == plain_spans(text)


def test_a_repeated_entity_is_labelled_like_its_full_form(make_docs):
    texts = ["Call +49 30 1234567. Again: 49 30 1234567, not 49 99 7654321.", "49 30 1234567", None, "", "ann@example.org or ann (at) example (dot) org"]
    docs = make_docs(texts)
    model = train_entity_model(docs)
    spans = {r.doc_id: r.s for r in docs.select("doc_id", personal_spans(F.col("text"), model).alias("s")).collect()}
    added = {i: [texts[i][a.start : a.end] for a in s.added] for i, s in spans.items()}
    assert added == {0: ["49 30 1234567"], 1: [], 2: [], 3: [], 4: ["ann (at) example (dot) org"]}
    clean = [r[0] for r in docs.orderBy("doc_id").select(redact(F.col("text"), model)).collect()]
    assert clean == ["Call <phone>. Again: <phone>, not 49 99 7654321.", texts[1], None, "", "<email> or <email>"]


def test_clauses_weigh_targets_negation_and_reports():
    score = lambda text: clause_scores([_Meaning({"dumbo": 2.0})[w] for w in re.findall(r"\w+|[.]", text)])
    assert score("a dumbo . a nice day") == [2.0]
    assert score("you dumbo") == [2.0 * AIMED]
    assert score("not a dumbo") == [2.0 * NEGATED]
    assert score("mia said dumbo") == [2.0 * REPORTED]


def test_clauses_keep_threats_and_insults_that_others_dont_deny():
    score = lambda text: clause_scores([_Meaning({"dumbo": 2.0})[w] for w in re.findall(r"\w+|[.:]", text)])
    assert score("i will kill you and not hurt them") == [THREAT]
    assert score("i will not kill you") == score("how to kill time") == []
    assert score("he said : you dumbo") == [2.0 * AIMED * REPORTED]
    assert score("look here : dumbo") == [2.0]
    assert score("it was not him you dumbo") == [2.0 * AIMED]
    assert score("not a dumbo but you dumbo") == [(2.0 * NEGATED + 2.0) * AIMED]
    assert score("said he . dumbo") == [2.0]


def test_toxicity_is_learned_from_labels(spark, make_docs):
    texts = [f"{ENGLISH} {BAD}" if i % 4 == 0 else ENGLISH for i in range(80)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(81, 0), (5, 0), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(make_docs(texts), labels)
    new = make_docs([f"what a dumbo {ENGLISH}", ENGLISH, None, "", f"{ENGLISH} . " * 3000])
    scores = [r[0] for r in new.orderBy("doc_id").select(toxicity(F.col("text"), model)).collect()]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.3


def test_short_insults_are_learned(spark, make_docs):
    texts = [f"{ENGLISH} zog" if i % 4 == 0 else ENGLISH for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    model = train_toxicity_model(make_docs(texts), labels)
    assert set(model.insults) == {"zog"}
    scores = make_docs([f"zog {ENGLISH}", ENGLISH]).orderBy("doc_id").select(toxicity(F.col("text"), model)).collect()
    assert scores[0][0] > 0.7 and scores[1][0] < 0.3


def test_toxicity_without_labels(spark, make_docs):
    model = train_toxicity_model(make_docs([BAD]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= make_docs([BAD]).select(toxicity(F.col("text"), model)).first()[0] <= 1


def quality(make_docs, trusted, new, langs):
    docs = make_docs([*new, *trusted], [*langs, *["en"] * len(trusted)])
    found = text_quality(docs.withColumn("trusted", F.col("doc_id") >= len(new)))
    return found.where(F.col("doc_id") < len(new)).orderBy("doc_id").collect()


def test_quality_keeps_text_like_the_trusted_one(make_docs):
    words = ENGLISH.split()
    good = [" ".join(words[i % 7 :] + words[: i % 5]) for i in range(60)]
    new = [good[3], "§§ xq%% zzkq ## §§", None, "", good[8]]
    found = quality(make_docs, good, new, ["en", "en", "en", "en", "de"])
    assert [q.kept for q in found] == [True, False, False, False, True]
    assert found[1].perplexity > found[0].perplexity and found[2].perplexity is None


def test_quality_tells_words_and_letters_of_any_script_apart(make_docs):
    words = "погода была хорошей и они гуляли с собаками по лесу старого города".split()
    good = [" ".join(words[i % 7 :] + words[: i % 5]) for i in range(60)]
    other = good[3].translate({ord(a): b for a, b in zip("аеиоулс", "юэыёяжщ")})
    mixed = " ".join(sorted(good[3].split(), key=lambda w: w[::-1]))
    found = quality(make_docs, good, [good[3], other, mixed], ["en"] * 3)
    assert found[0].kept and not found[1].kept and not found[2].kept


def test_quality_without_trusted_texts(make_docs):
    assert quality(make_docs, [], [ENGLISH], ["en"])[0].kept


def test_quality_frees_the_disk_of_its_steps(make_docs, spark):
    kept = Path(checkpoint_root(spark).removeprefix("file:"))
    used = lambda: sum(f.stat().st_size for f in kept.rglob("*") if f.is_file())
    texts = [" ".join(f"w{(i * 7919 + j * j * 31) % 5003}" for j in range(400)) for i in range(100)]
    before = used()
    assert len(quality(make_docs, texts[10:], texts[:10], ["en"] * 10)) == 10
    assert used() - before < sum(map(len, texts)) / 2


def test_quality_keeps_less_on_disk_than_its_texts(make_docs, spark, monkeypatch):
    kept = Path(checkpoint_root(spark).removeprefix("file:"))
    used = lambda: sum(f.stat().st_size for f in kept.rglob("*.parquet"))
    texts = [" ".join(f"w{(i * 7919 + j * j * 31) % 5003}" for j in range(4000)) for i in range(100)]
    before, after_steps = used(), []
    passing = quality_module.passing_tables

    @contextmanager
    def watched(*args):
        with passing(*args) as (store, free):
            yield lambda rows: (store(rows), after_steps.append(used() - before))[0], free

    monkeypatch.setattr(quality_module, "passing_tables", watched)
    assert len(quality(make_docs, texts[10:], texts[:10], ["en"] * 10)) == 10
    assert 0 < max(after_steps) < sum(map(len, texts))


def plain_perplexity(trusted, text):
    """The same model, word by word."""
    runs = lambda t: ["<s>", *t.split(), "</s>"]
    triples = Counter(x for t in trusted for x in zip(runs(t), runs(t)[1:], runs(t)[2:]))
    pairs = Counter(x[1:] for x in triples) + Counter(tuple(runs(t)[:2]) for t in trusted)
    singles = Counter(x[1:] for x in pairs)

    def discount(counts):
        n = [max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4)]
        ratio = n[0] / (n[0] + 2 * n[1])
        steps = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
        steps = [min(max(x, 0.1), most) for x, most in zip(steps, (0.9, 1.8, 2.7))]
        return lambda c: steps[min(c, 3) - 1]

    off = {len(next(iter(counts))): discount(counts) for counts in (singles, pairs, triples)}
    least = sum(map(off[1], singles.values())) / singles.total() / (len(singles) + 1)

    def chance(run):
        counts = {1: singles, 2: pairs, 3: triples}[len(run)]
        after = [c for x, c in counts.items() if x[:-1] == run[:-1]]
        shorter = chance(run[1:]) if len(run) > 1 else None
        if not after:
            return shorter
        left = (counts[run] - off[len(run)](counts[run])) / sum(after) if run in counts else 0
        return left + (least if shorter is None else shorter * sum(map(off[len(run)], after)) / sum(after))

    words = runs(text)
    chances = [chance(tuple(words[max(0, i - 2) : i + 1])) for i in range(1, len(words))]
    return math.exp(-sum(map(math.log, chances)) / len(chances))


def test_quality_equals_a_plain_model(make_docs):
    # every third word is the same one, so it is dealt to several groups
    texts = [" ".join("the" if j % 3 == 0 else f"w{(i * 7 + j * j) % 23}" for j in range(5 + i % 9)) for i in range(60)]
    new = [*texts[:4], "the w1 w2 the the unseen w3", "unseen"]
    halves = {r.text: r.half for r in make_docs([*texts, *new]).select("text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")).collect()}
    for text, row in zip(new, quality(make_docs, texts, new, ["en"] * len(new))):
        assert row.perplexity == pytest.approx(plain_perplexity([t for t in texts if halves[t] != halves[text]], text), rel=1e-5)
