"""Item counts over streamed baskets in which old baskets fade.

A basket counts 1 when it is loaded and half as much after each half-life.  The
state holds one number per item, as of the newest basket.  Whenever the stream
moves on, all numbers shrink, and items below ``FORGOTTEN`` leave the state,
whether or not they ever return.  A count that starts again was last dropped at
least one half-life earlier, so less than twice ``FORGOTTEN`` is ever missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulegrove.operators.incremental import SnapshotStore
from rulegrove.plans.weeks import micros_between
from rulegrove.session import materialize
from rulegrove.sources.baskets import parse_basket_lines

FORGOTTEN = 0.5
_DAY = 86_400_000_000


def _store(spark: SparkSession, path: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{path}/counts", columns=None)


def fade(old: DataFrame | None, lines: DataFrame, half_life_days: float) -> DataFrame:
    """``item, value, as_of`` after the basket ``lines`` (``loaded_at, line``) have joined ``old``.

    One row without an item carries the time while no item is left.
    """
    latest = lines.agg(F.max("loaded_at")).first()[0]
    if old is not None:
        latest = max(latest, old.agg(F.max("as_of")).first()[0])
    now = F.lit(latest).cast("timestamp_ntz")

    def weight(since: str) -> Column:
        return F.pow(F.lit(0.5), micros_between(since, now) / (_DAY * half_life_days))

    parts = parse_basket_lines(lines, keep=["loaded_at"]).select(F.explode("items").alias("item"), weight("loaded_at").alias("value"))
    if old is not None:
        parts = parts.union(old.where("item is not null").select("item", F.col("value") * weight("as_of")))
    kept = parts.groupBy("item").agg(F.sum("value").alias("value")).where(F.col("value") >= FORGOTTEN)
    clock = lines.sparkSession.range(1).select(F.lit(None).cast("string").alias("item"), F.lit(0.0).alias("value"))
    return kept.union(clock).withColumn("as_of", now)


def start_fading_count_stream(stream: DataFrame, out_path: str, *, half_life_days: float = 7.0, id_col: str = "basket_id",
                              available_now: bool = True) -> StreamingQuery:
    """Keep fading item counts of basket lines that arrive in ascending ``loaded_at``.

    A redelivered basket has its first copy's ``loaded_at``, so ids are only
    remembered for a day of it.  Each micro-batch leaves one snapshot of the
    counts; a restarted stream goes on from the last one and repeats none.
    """
    spark = stream.sparkSession
    store = _store(spark, out_path)
    once = (stream.select(id_col, F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "line",
                          F.col("loaded_at").cast("timestamp").alias("_time"))
            .withWatermark("_time", "1 day").dropDuplicates([id_col, "_time"]))

    def process(micro: DataFrame, epoch_id: int) -> None:
        if store.has(epoch_id):
            return
        lines = materialize(micro.select("loaded_at", "line"), "arrived-lines")
        if not lines.isEmpty():
            before = store.latest(before=epoch_id)
            store.write(epoch_id, fade(before[1] if before else None, lines, half_life_days))

    writer = once.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_path}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def fading_counts(spark: SparkSession, out_path: str, least: float = 5.0) -> DataFrame:
    """``item, faded_support`` of the items that now count ``least`` or more."""
    newest = _store(spark, out_path).latest()
    if newest is None:
        return spark.createDataFrame([], "item string, faded_support double")
    return newest[1].where(F.col("item").isNotNull() & (F.col("value") >= least)).select("item", F.col("value").alias("faded_support"))
