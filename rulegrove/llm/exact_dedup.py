"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Texts are equal when they agree after every run of ASCII white space has
become one space.  Measuring a text's length already reads all of it, so one
scan takes the length, a hash of the first characters and the SHA-256 digest,
and writes these few bytes per document.  The refinement then works on that
narrow table alone: rows whose length occurs once leave first, then rows whose
(length, prefix hash) occurs once, and only the survivors' digests are read
and grouped.  No text is ever shuffled to find the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.llm.tables import id_and_text, table
from rulegrove.session import materialize

SPACE_RUN = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 128


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the smallest id of each group of equal texts is kept.  A NULL
    text counts as empty, and empty texts are equal to each other.  Rows that
    repeat an id count towards ``group_size`` and share that id's decision.
    An empty table gives an empty result.
    """
    prints = materialize(
        id_and_text(docs, id_col, text_col)
        .select("doc_id", F.regexp_replace("text", SPACE_RUN, " ").alias("norm"))
        .select(
            "doc_id",
            F.octet_length("norm").alias("length"),
            F.xxhash64(F.substring("norm", 1, prefix_chars)).alias("prefix"),
            F.sha2("norm", 256).alias("text_sha256"),
        ),
        "text-prints",
    )
    lengths = materialize(
        prints.groupBy("length").count().where("count > 1").select("length"), "lengths")
    prefixes = materialize(
        prints.join(lengths, "length", "left_semi")
        .groupBy("length", "prefix").count().where("count > 1").select("length", "prefix"),
        "prefixes",
    )
    groups = materialize(
        prints.join(prefixes, ["length", "prefix"], "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, without later copies of an equal text."""
    dropped = exact_groups(docs, id_col, text_col).where(~F.col("kept"))
    return docs.join(dropped.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti") \
        .select(docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and its group's size."""
    return exact_groups(table(spark, folder, "documents"))
