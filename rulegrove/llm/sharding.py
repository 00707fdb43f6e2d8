"""Sharding along a Hilbert curve over several metadata dimensions.

Each dimension is quantised to 256 steps of about equal row counts.  The
Hilbert index of the steps orders rows so that neighbours on the curve are
close in every dimension.  Runs cut from that order become shards, whose files
cover narrow ranges of all dimensions at once and can be skipped by any of
them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulegrove.llm.tables import table
from rulegrove.session import materialize, shuffle_partitions

SHARDS = 16
BITS = 8


def hilbert_index(steps: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of rows of quantised coordinates.

    Works from the highest bit down: each level's sub-cube is turned so that
    the curve enters and leaves it at neighbouring corners.
    """
    x = steps.T.astype(np.uint64).copy()
    n = len(x)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for i in range(n):
            high = (x[i] >> np.uint64(bit)) & one == 1
            swap = (x[0] ^ x[i]) & low
            x[0] ^= np.where(high, low, swap)
            x[i] ^= np.where(high, np.uint64(0), swap)
    for i in range(1, n):  # Gray code across the dimensions
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[n - 1] >> np.uint64(bit)) & one == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << one | (x[i] >> np.uint64(bit)) & one
    return index.astype(np.int64)


def _borders(rows: DataFrame, name: str, kind: str) -> np.ndarray:
    """At most 255 ordered values that cut a dimension into steps.

    Numbers are cut at their quantiles, strings at their most frequent values.
    """
    if kind == "string":
        top = rows.where(F.col(name).isNotNull()).groupBy(name).count() \
            .orderBy(F.desc("count"), name).limit((1 << BITS) - 2).collect()
        return np.array(sorted(r[0] for r in top), object)
    cuts = rows.agg(F.percentile_approx(name, [i / 255 for i in range(1, 255)], 10_000)).first()[0]
    return np.unique(np.array(cuts or [], np.float64))


def curve_order(rows: DataFrame, dimensions: list[str], tie: str, name: str = "place") -> DataFrame:
    """Add each row's number from 0 along the Hilbert curve, as column ``name``.

    Dimensions are numeric or string columns; NULL counts as the lowest step.
    Rows with one index follow ``tie``, so that a frequent combination is
    sorted by many tasks.  Row numbers come from each sorted partition's count.
    A column of that name in ``rows`` gives way to it.
    """
    kinds = {c: "string" if t == "string" else "number" for c, t in rows.dtypes if c in dimensions}
    borders = {c: _borders(rows, c, kinds[c]) for c in dimensions}
    columns, schema = rows.columns, rows.schema

    def run(batches):
        for batch in batches:
            steps = np.zeros((batch.num_rows, len(dimensions)), np.int64)
            for i, c in enumerate(dimensions):
                values = batch[c].to_pandas()
                there = values.notna().to_numpy()
                kept = values[there].to_numpy(object if kinds[c] == "string" else np.float64)
                # A dimension with few values spreads over all steps, or it would hardly turn the curve.
                step = np.searchsorted(borders[c], kept, "right") + 1
                steps[there, i] = step * ((1 << BITS) - 1) // (len(borders[c]) + 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(hilbert_index(steps))], [*columns, "_curve"])

    indexed = rows.mapInArrow(run, T.StructType([*schema.fields, T.StructField("_curve", T.LongType())]))
    ordered = materialize(
        materialize(indexed, "curve-index")
        .repartitionByRange(shuffle_partitions(rows.sparkSession), "_curve", tie)
        .sortWithinPartitions("_curve", tie).withColumn("_row", F.monotonically_increasing_id()), "curve-order")
    # monotonically_increasing_id counts from partition number * 2^33.
    part = F.shiftright("_row", 33)
    counts = ordered.groupBy(part.alias("_part")).count()
    firsts = counts.select("_part", (  # one row per partition
        F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_first"))
    return ordered.join(F.broadcast(firsts), part == F.col("_part")).select(
        *(c for c in columns if c != name), (F.col("_first") + F.col("_row") - F.shiftleft("_part", 33)).alias(name))


def shard_rows(rows: DataFrame, dimensions: list[str], tie: str, shards: int = SHARDS) -> DataFrame:
    """Add shard (int, from 0) and slot (long, gapless from 0 in its shard).

    Shards are consecutive runs of the curve whose row counts differ by one at
    most.  An empty table gives an empty result, repeated rows each get a slot,
    and columns of ``rows`` named shard or slot give way to the result's own.
    """
    ordered = curve_order(rows, dimensions, tie, "_place")
    small, more = divmod(rows.count(), shards)  # the first ``more`` shards get one row more
    place, border = F.col("_place"), more * (small + 1)
    shard = F.when(place < border, F.expr(f"_place div {small + 1}")).otherwise(
        F.expr(f"{more} + (_place - {border}) div {max(small, 1)}"))
    first = F.col("shard") * small + F.least("shard", F.lit(more))
    return ordered.withColumn("shard", shard).withColumn("slot", place - first) \
        .withColumn("shard", F.col("shard").cast("int")).drop("_place")


def write_shards(docs: DataFrame, path: str, dimensions: list[str], id_col: str = "doc_id",
                 shards: int = SHARDS) -> None:
    """Write whole documents to one folder per shard, each sorted by slot."""
    placed = shard_rows(docs.select(id_col, *dimensions), dimensions, id_col, shards).select(id_col, "shard", "slot")
    docs.join(placed, id_col).repartitionByRange(shuffle_partitions(docs.sparkSession), "shard", "slot") \
        .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard along language, source and size."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, ["lang", "source", "size"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
