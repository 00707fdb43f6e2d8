"""A finished batch cannot take more rows, and gaps between batches are no change."""
import pytest
from frames import as_dict

from rulegrove.operators.incremental import SnapshotStore, replay_batches
from rulegrove.plans.state import _consecutive
from rulegrove.session import new_output_dir
from rulegrove.streaming.jobs import start_itemset_state_stream

SCHEMA = "batch_no int, items array<string>"


def start(spark, folder, state):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    return start_itemset_state_stream(stream, state, to_baskets=lambda df: df, fraction="0.5", floor=2)


def test_rows_of_a_finished_batch_raise_an_error(spark):
    folder, state = new_output_dir(spark, "late-in"), new_output_dir(spark, "late-state")
    rows = spark.createDataFrame([(1, ["a", "b"])] * 6, SCHEMA).coalesce(1)
    rows.write.parquet(folder)
    start(spark, folder, state).awaitTermination()
    start(spark, folder, state).awaitTermination()  # a restart changes nothing
    store = SnapshotStore(spark, f"{state}/snapshots")
    assert as_dict(store.read(1))[("a", "b")] == 6
    rows.write.mode("append").parquet(folder)
    with pytest.raises(Exception, match="rows of batch 1 arrived"):
        start(spark, folder, state).awaitTermination()
    assert as_dict(store.read(1))[("a", "b")] == 6


def test_states_compare_with_the_batch_before_them(spark):
    store = SnapshotStore(spark, new_output_dir(spark, "gap-state"))
    state = spark.createDataFrame([(["a"], 5)], "items array<string>, support bigint")
    for batch in (0, 1, 3):
        store.write(batch, state)
    assert sorted((r.batch_no, r.before, r.after) for r in _consecutive(store).collect()) == [(1, 5, 5), (3, 5, 5)]


def test_merged_minimum_can_differ_from_the_batch_minimum(spark):
    store = SnapshotStore(spark, new_output_dir(spark, "two-minimums"))
    baskets = spark.createDataFrame([(1, ["a"])] * 3 + [(1, ["b"])] * 2, SCHEMA)
    replay_batches(store, baskets, [1], fraction="0.1", floor=2, merged_min_support=3)
    assert as_dict(store.read(1)) == {("a",): 3}
