"""What the corpus operators share: reading tables, naming columns, sizes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\r\x0b\x0c"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (string; NULL becomes empty).

    Other columns never reach an operator, so their names cannot clash.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches to at most ``rows`` rows, to bound a task's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None):
    """A broadcast of one vocabulary file's bytes, at most a few megabytes.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.  Only the
    driver reads the file, so executors need no copy of it on their disks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
