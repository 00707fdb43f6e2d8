"""Streaming versions of the batch jobs.

The itemset state is kept by ``foreachBatch``: each micro-batch's rows are
grouped by their batch number, and each batch still without a complete
snapshot is mined and merged in ascending order, exactly as the batch
replay does.  The stream checkpoint lives inside the state folder, so a
state is always tied to the one checkpoint whose batch ids it has seen; a
restart re-runs at most the last micro-batch, whose batches are skipped if
their snapshots are complete.

Per-micro-batch outputs (prepared rows, rules) go to an
:class:`EpochOutputs` folder, which writes each epoch once and ignores an
epoch's incomplete attempt, so a restart never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulegrove.functions.spec import ColumnSpec
from rulegrove.operators.incremental import SnapshotStore, replay_batches
from rulegrove.operators.prepare import to_baskets
from rulegrove.operators.rules import association_rules
from rulegrove.session import materialize
from rulegrove.sources.baskets import distinct_baskets, parse_basket_lines
from rulegrove.sources.sinks import rules_text_frame


class EpochOutputs:
    """Exactly-once outputs of a stream, one immutable folder per epoch."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = SnapshotStore(spark, path, columns=None)

    def write(self, epoch_id: int, df: DataFrame, text: DataFrame | None = None) -> None:
        if not self.store.has(epoch_id):
            self.store.write(epoch_id, df, text=text)

    def read(self, id_col: str = "epoch") -> DataFrame:
        return self.store.history(id_col)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_itemset_state_stream(
        stream: DataFrame, state_path: str, *,
        to_baskets: Callable[[DataFrame], DataFrame],
        fraction: str, floor: int = 5, initial: DataFrame | None = None,
        batch_col: str = "batch_no", per_epoch: bool = False,
        rules_min_confidence: float | None = None, merged_factor: int = 1,
        rejected: Callable[[DataFrame], DataFrame] | None = None,
        available_now: bool = True) -> StreamingQuery:
    """Maintain an itemset state from ``stream``.

    ``to_baskets`` turns a micro-batch into ``batch_col, items`` rows (one
    per basket of a batch).  With ``per_epoch`` the engine's micro-batches
    are the batches: micro-batch e becomes batch e + 1, whatever the rows'
    own batch numbers.  Otherwise every batch must arrive whole, in order, in
    one micro-batch: later rows of a finished batch raise an error, since its
    snapshot cannot take them.  Snapshots go to ``state_path/snapshots``; with
    ``rules_min_confidence`` the rules of each new state go to
    ``state_path/rules``, as a table and as text lines.  What ``rejected`` picks
    from a micro-batch goes to ``state_path/quarantine``.  Merged supports must
    reach ``merged_factor`` times the batch's own minimum support.
    """
    spark = stream.sparkSession
    store = SnapshotStore(spark, f"{state_path}/snapshots")
    rules_out = EpochOutputs(spark, f"{state_path}/rules")
    quarantine = EpochOutputs(spark, f"{state_path}/quarantine")

    def process(micro: DataFrame, epoch_id: int) -> None:
        if rejected is not None:
            quarantine.write(epoch_id, rejected(micro))
        baskets = to_baskets(micro)
        if per_epoch:
            baskets = baskets.withColumn(batch_col, F.lit(epoch_id + 1).cast("int"))
            batch_ids = [epoch_id + 1]
        else:
            # One row per batch number present in this micro-batch.
            batch_ids = sorted(int(r[0]) for r in micro.select(batch_col).distinct().collect())
        store.refuse_late_rows(batch_ids, str(epoch_id))
        replay_batches(store, materialize(baskets, "micro-batch"), batch_ids, fraction=fraction,
                       floor=floor, initial=initial, batch_col=batch_col, merged_factor=merged_factor,
                       source=str(epoch_id))
        if rules_min_confidence is not None:
            for b in batch_ids:
                rules = materialize(association_rules(store.read(b), rules_min_confidence), "batch-rules")
                rules_out.write(b, rules, rules_text_frame(rules))

    writer = stream.writeStream.foreachBatch(process)
    return _start(writer, f"{state_path}/_checkpoint", available_now)


def start_record_rules_stream(stream: DataFrame, state_path: str, *, spec: ColumnSpec, fraction: str,
                              min_confidence: float, merged_factor: int = 1,
                              initial: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Take deliveries of export lines through preparation, mining, merge and rules.

    Each delivery is one batch.  Lines that ``spec`` rejects go to quarantine
    with their reason; outputs are those of :func:`start_itemset_state_stream`.
    """
    from rulegrove.plans.records import prepared_record_lines, rejected_lines

    def baskets(micro: DataFrame) -> DataFrame:
        return to_baskets(prepared_record_lines(micro, spec), keep=["batch_no"]).select("batch_no", "items")

    return start_itemset_state_stream(
        stream, state_path, to_baskets=baskets, fraction=fraction, initial=initial, merged_factor=merged_factor,
        rejected=lambda micro: rejected_lines(micro, spec), rules_min_confidence=min_confidence,
        available_now=available_now)


def basket_lines_to_baskets(micro: DataFrame, batch_col: str = "batch_no",
                            id_col: str = "basket_id") -> DataFrame:
    """One basket per id within the micro-batch, with its batch number."""
    return parse_basket_lines(distinct_baskets(micro.select(batch_col, id_col, "line")),
                              keep=[batch_col]).select(batch_col, "items")


def start_item_count_stream(stream: DataFrame, out_path: str, *, id_col: str = "basket_id",
                            line_col: str = "line",
                            available_now: bool = True) -> StreamingQuery:
    """Running basket counts per item.

    Basket ids are deduplicated in the streaming state, so a redelivered
    basket never counts twice whichever micro-batch it arrives in; the
    changed counts of each micro-batch are written as one epoch folder.
    """
    spark = stream.sparkSession
    changes = EpochOutputs(spark, f"{out_path}/changes")
    baskets = parse_basket_lines(stream.select(id_col, line_col).dropDuplicates([id_col]),
                                 line_col=line_col, keep=[id_col])
    counts = (baskets.select(F.explode("items").alias("item"))
              .groupBy("item").agg(F.count(F.lit(1)).alias("support")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: changes.write(epoch, df)))
    return _start(writer, f"{out_path}/_checkpoint", available_now)


def current_item_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest count of every item written by :func:`start_item_count_stream`."""
    changes = EpochOutputs(spark, f"{out_path}/changes").read()
    return changes.groupBy("item").agg(F.max_by("support", "epoch").cast("bigint").alias("support"))


def start_prepared_lines_stream(stream: DataFrame, out_path: str, *, spec: ColumnSpec,
                                available_now: bool = True) -> StreamingQuery:
    """Distinct prepared rows of each micro-batch under ``spec``, and its
    rejected lines, each written once per epoch."""
    from rulegrove.plans.records import prepared_record_lines, rejected_lines

    spark = stream.sparkSession
    prepared = EpochOutputs(spark, f"{out_path}/prepared")
    quarantine = EpochOutputs(spark, f"{out_path}/quarantine")

    def process(micro: DataFrame, epoch_id: int) -> None:
        micro = micro.persist()
        prepared.write(epoch_id, prepared_record_lines(micro, spec))
        quarantine.write(epoch_id, rejected_lines(micro, spec))
        micro.unpersist()

    writer = stream.writeStream.foreachBatch(process)
    return _start(writer, f"{out_path}/_checkpoint", available_now)


def start_rejected_lines_stream(stream: DataFrame, out_path: str, *, spec: ColumnSpec,
                                available_now: bool = True) -> StreamingQuery:
    """Append the rejected lines, each line id once over the whole stream,
    to a Parquet quarantine table; the file sink commits each micro-batch
    exactly once."""
    from rulegrove.plans.records import REJECTED_KEYS, with_rejection_reason

    rejected = with_rejection_reason(stream.dropDuplicates(["line_id"]), spec, REJECTED_KEYS)
    writer = rejected.writeStream.format("parquet").option("path", f"{out_path}/table")
    return _start(writer, f"{out_path}/_checkpoint", available_now)
