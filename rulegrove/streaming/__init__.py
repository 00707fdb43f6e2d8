"""Structured Streaming jobs: the itemset state maintained per micro-batch
with ``foreachBatch``, running item counts, and prepared rows and
quarantined lines written exactly once per micro-batch."""

from rulegrove.streaming.jobs import (
    EpochOutputs,
    current_item_counts,
    start_item_count_stream,
    start_itemset_state_stream,
    start_prepared_lines_stream,
    start_rejected_lines_stream,
)

__all__ = [
    "EpochOutputs",
    "current_item_counts",
    "start_item_count_stream",
    "start_itemset_state_stream",
    "start_prepared_lines_stream",
    "start_rejected_lines_stream",
]
