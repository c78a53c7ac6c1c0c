"""Ready-made jobs over a folder of corpus tables: each takes ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). The jobs
apply an operator to its whole table and reduce long outputs to digests that are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.byte_bpe import decode_ids, encode_text
from tripstack.llm.components import mark_ids
from tripstack.llm.exact_duplicates import exact_duplicates
from tripstack.llm.language import LanguageModel, language_of, train_language_model
from tripstack.llm.main_text import main_text, train_page_model
from tripstack.llm.merkle_manifest import folded, merkle_proofs, proof_digest, record_digest
from tripstack.llm.packing import pack_documents
from tripstack.llm.personal_data import KINDS, personal_spans, train_entity_model
from tripstack.llm.quality import text_quality
from tripstack.llm.repeated_passages import without_repeated_passages
from tripstack.llm.simhash import simhash_groups
from tripstack.llm.toxicity import toxicity, train_toxicity_model
from tripstack.llm.vector_links import vector_links
from tripstack.llm.whitening import whitened_vectors

#: Shingle length and bit distance of near-duplicate detection.
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Longest training sequence, and the id that ends each document in it.
WINDOW, END_ID = 2048, 1
#: Least cosine of linked vectors, and the score from which a text counts as toxic.
MIN_COSINE, TOXIC_SCORE = 0.95, 0.7
#: Length in words from which a passage counts as repeated.
PASSAGE_WORDS = 50
#: Texts that a Python worker gets at a time.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers hold at most ``BATCH_ROWS`` texts at a time, as some are very long.

    This lowers the session's Arrow batch size, which changes no result.
    """
    if int(spark.conf.get(_BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by its id alone."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def _spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    rank = lambda s: F.array_position(F.lit(KINDS), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers of every document: counts by pattern and all spans."""
    docs = table(spark, data_dir, "documents")
    spans = personal_spans(F.col("text"), train_entity_model(docs))
    count = lambda kind: F.size(F.filter("s.found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", spans.alias("s")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_spans_text(F.col("s.found")), 256).alias("base_sha256"),
        _spans_text(F.concat("s.found", "s.added")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash_groups(table(spark, data_dir, "documents"), shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    return exact_duplicates(table(spark, data_dir, "documents"), all_digests=True)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences, with a checksum of the ids of each piece."""
    docs = table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID, WINDOW)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_model(docs: DataFrame) -> LanguageModel:
    """Languages as labelled in three quarters of the documents; the others stay held out."""
    return train_language_model(docs.where(fold("doc_id", 4) != 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, data_dir, "documents")
    found = language_of(F.col("text"), language_model(docs))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of two thirds of the documents."""
    docs = table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of what they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    text = F.coalesce("text", F.lit(""))
    ids = table(spark, data_dir, "documents").select("doc_id", encode_text(text, vocabulary).alias("ids"))
    return ids.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled as good, and which to keep."""
    docs = table(spark, data_dir, "documents")
    good = table(spark, data_dir, "labels").where("quality = 1")
    return text_quality(mark_ids(docs, good, "doc_id", "trusted"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies every embedding has, and the group it belongs to."""
    return vector_links(table(spark, data_dir, "embeddings"), MIN_COSINE)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, data_dir, "pages")
    text = main_text(F.col("html"), train_page_model(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of earlier documents, and the digest of what is left."""
    left = without_repeated_passages(table(spark, data_dir, "documents"), PASSAGE_WORDS)
    n_removed = F.aggregate(F.coalesce("removed", F.array()), F.lit(0).cast("long"), lambda n, i: n + i["stop"] - i["start"])
    return left.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on a copy in which half of the texts have lost their line breaks."""
    docs = table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    damaged = record_digest(*fields[:-1], F.replace("text", F.lit("\n"), F.lit("")))
    received = F.when(fold("doc_id", 2) == 0, damaged).otherwise(record_digest(*fields))
    proofs = merkle_proofs(docs.select("doc_id", "source", record_digest(*fields).alias("leaf"), received.alias("received")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to unit variance."""
    return whitened_vectors(table(spark, data_dir, "embeddings"), components=4)
