"""Exact duplicate documents by progressive refinement, in built-in functions only.

Texts count as equal when they are the same after deleting ASCII white space. A first scan reduces
each text to its length and the hash of a prefix. Only where several documents agree on both can there
be copies, so only those are hashed in full, in a second scan; no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.components import join_groups, row_text, without_rows

#: Characters whose hash refines a group of texts of equal length.
PREFIX_CHARS = 256
#: The groups that hold several documents are sent to the second scan as marks in so many 64-bit
#: words: 2 MB of longs whatever the number of documents. Marks may collide, which costs a hash, no copy.
MARK_WORDS = 1 << 17


def without_space(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in " \n\r\t\v\f":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _marks(sketch: DataFrame) -> DataFrame:
    """``(word, marks)``: a bit is set where two or more documents agree on length and prefix."""
    shared = sketch.groupBy("length", "prefix", "word", "bit").agg(F.count("*").alias("n")).where("n > 1")
    return shared.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))


def _verdicts(docs: DataFrame, id_col: str, text_col: str, all_digests: bool) -> DataFrame:
    """``id``, ``row_text``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of every row."""
    body = without_space(F.col(text_col))
    mark = F.xxhash64("length", "prefix")
    sketch = (
        docs.select(
            F.col(id_col).alias("id"),
            row_text(F.col(text_col)).alias("row_text"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
            body.alias("body"),
        )
        .withColumns({"length": F.length("body"), "prefix": F.xxhash64(F.substring("body", 1, PREFIX_CHARS))})
        .withColumns({"word": F.pmod(mark, F.lit(MARK_WORDS)), "bit": F.pmod(F.shiftright(mark, 20), F.lit(64)).cast("int")})
    )
    shared = F.coalesce(F.getbit("marks", "bit"), F.lit(0)) == 1
    digest = F.sha2("body", 256)
    rows = (
        sketch.join(F.broadcast(_marks(sketch)), "word", "left")
        .select("id", "row_text", "chars", shared.alias("shared"), (digest if all_digests else F.when(shared, digest)).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    first = F.min(F.struct(-F.col("chars"), "id", "row"))
    groups = (
        rows.where("shared")
        .groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("n"))
        .select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), F.col("n").alias("group_size"), "n")
        .checkpoint()
    )
    copies = join_groups(rows.where("shared"), groups, "digest")
    alone = rows.where("not shared").withColumns({"keep_id": F.col("id"), "keep_row": F.col("row"), "group_size": F.lit(1).cast("long")})
    return copies.unionByName(alone).select(
        "id", "row_text", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_digests: bool = False
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the longest original stays, then the smallest id; ``keep_id`` names it. Exactly one row
    of each group is ``kept``, also where rows share an id. A document without copies keeps itself.
    ``text_sha256`` is the digest of the text without white space; it is null where length and prefix
    already tell a document from all others, unless ``all_digests`` asks for every digest. Null, empty and
    blank texts are equal to each other. Other columns are ignored.
    """
    found = _verdicts(docs, id_col, text_col, all_digests)
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where ids repeat. Columns stay as they are."""
    return without_rows(docs, _verdicts(docs, id_col, text_col, all_digests=False), id_col, text_col)
