"""From raw documents to packed training sequences, in stages that each write a table.

Each stage takes ``(spark, docs, data_dir)`` and gets what the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm import queries
from tripstack.llm.exact_duplicates import drop_exact_duplicates
from tripstack.llm.language import keep_known_language
from tripstack.llm.packing import pack_documents
from tripstack.llm.personal_data import redact, train_entity_model
from tripstack.llm.simhash import drop_near_duplicates
from tripstack.workspace import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a known language; those without any letter go."""
    queries.bound_batches(spark)
    return keep_known_language(docs, queries.language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return drop_near_duplicates(docs, shingle_words=queries.SHINGLE_WORDS, max_bits=queries.MAX_BITS)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of each address and number in its place."""
    clean = docs.withColumn("text", redact(F.col("text"), train_entity_model(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, cut and packed into training sequences."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_ID, queries.WINDOW)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the tables go to the shared checkpoint folder."""
    root = fresh_dir(spark, "corpus")
    docs = queries.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
