"""Encoding, decoding and packing of token ids."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstack.llm.byte_bpe import ROW_BYTES, SPLIT_PATTERN, ByteBpe, decode_ids, encode_text
from tripstack.llm import packing
from tripstack.llm.packing import STRETCH, WordTokenizer, _possible_cuts, best_cuts, pack_documents

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [
    "Hello world, it's 12.5 o'clock.\n\n  Two  spaces\tand a tab. ", None, "", " ", "ΣΑΣ İstanbul é é 東京 नमस्ते 😀", "a" * 5000,
    "<|endoftext|> x", "\x1c y\x85z", "Hello world, it's 12.5 o'clock.\n\n  Two  spaces\tand a tab. ",
]


def test_ids_equal_those_of_the_reference_library(make_docs):
    vocabulary = (FOLDER / "byte_bpe_50k.tiktoken").read_text()
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ByteBpe(vocabulary).ranks, special_tokens={})
    docs = make_docs(TEXTS).withColumn("ids", encode_text(F.col("text"), vocabulary))
    for row in docs.withColumn("back", decode_ids(F.col("ids"), vocabulary)).collect():
        if row.text is None:
            assert row.ids is None and row.back is None
        else:
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text)
            assert row.back.decode() == row.text


def test_pre_tokens_of_few_letters_merge_in_rank_order():
    encoder = ByteBpe((FOLDER / "byte_bpe_50k.tiktoken").read_text())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    random.seed(1)
    texts = ["".join(random.choices("aabhe t", k=80)) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_only_long_pre_tokens_wait_in_a_queue(monkeypatch):
    queued, merge = [], ByteBpe._merge_queue
    monkeypatch.setattr(ByteBpe, "_merge_queue", lambda self, words: queued.extend(words) or merge(self, words))
    encoder = ByteBpe((FOLDER / "byte_bpe_50k.tiktoken").read_text())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    random.seed(6)
    letters = [*"abehtinoäß東😀19.,'s", *"    \n\t\r\x1c\x85\xa0\u2003"]
    texts = ["".join(random.choices(letters, k=random.randrange(60))) for _ in range(3000)]
    texts += ["x " + "".join(random.choices("thein", k=k)) for k in range(ROW_BYTES - 5, ROW_BYTES + 5)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    assert queued and all(len(word) > ROW_BYTES for word in queued)


def test_packed_pieces_give_back_every_document(make_docs):
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    random.seed(2)
    texts = TEXTS + [" ".join(random.choices(["cat", "dog.", "Tree,", "1a"], k=random.randrange(700))) for _ in range(40)]
    pieces = pack_documents(make_docs(texts).repartition(3), definition, end_id=1, window=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(docs[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        assert sum(p.length for p in parts) <= 256
    assert pack_documents(make_docs(["a"]).where("false"), definition, end_id=1).count() == 0


def test_words_of_any_script_get_the_ids_of_their_text(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 500)  # so that words are forgotten and met again
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    random.seed(4)
    letters = "abStTréÉßİΣσς \n\t.,'!?*-012\u0301\u094d\u01c5\u2126\uac00\u1100\u1161中한글अक्ष😀\u200d_\x1c\x85\xa0²½"
    texts = ["".join(random.choices(letters, k=random.randrange(40))) for _ in range(5000)] + ["x" * 3000 + "!"]
    expected = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for found, text in zip(WordTokenizer(definition).encode(texts), expected, strict=True):
        assert found.tolist() == text.ids


def test_every_end_of_a_sentence_may_be_a_cut():
    ids = np.zeros(5 * STRETCH, dtype=int)
    ids[[2, 5, 9, STRETCH + 3, STRETCH + 4]] = 1
    places, penalties = _possible_cuts(ids, np.array([len(ids)]), np.array([False, True]))
    fillers = [n * STRETCH for n in (2, 3, 4)]
    assert places.tolist() == [0, 3, 6, 10, STRETCH + 4, STRETCH + 5, *fillers, len(ids)]
    assert len(set(penalties[1:6])) == 1 and penalties[1] < penalties[6]


def test_cuts_cost_no_more_than_the_best_of_all():
    random.seed(5)
    for _ in range(60):
        places = np.unique([0, 40, *random.sample(range(1, 40), 12), *range(0, 40, 8)])
        penalties = np.array([random.choice([0, 2, 8]) for _ in places])

        def cost(cuts):
            pads = [0 if (n := b - a) == 16 else 24 if n & (n - 1) == 0 else 16 - n for a, b in zip(cuts, cuts[1:])]
            whole = [min(pad, 16 - b + a) for pad, a, b in zip(pads, cuts, cuts[1:])]
            return sum(whole) + sum(penalties[np.searchsorted(places, c)] for c in cuts[1:])

        best = {0: 0.0}
        for here in places[1:].tolist():
            ways = [best[a] + cost([a, here]) for a in best if here - a <= 16]
            best[here] = min(ways)
        assert cost(best_cuts(places, penalties, 16)) == best[40]
