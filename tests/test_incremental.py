import uuid

from pyspark.sql import functions as F

from frames import as_dict, baskets_frame
from rulegrove.operators.incremental import (SnapshotStore, merge_itemsets, replay_batches,
                                             union_itemsets, update_itemsets)
from rulegrove.operators.itemsets import frequent_itemsets
from rulegrove.operators.rules import association_rules
from rulegrove.session import new_output_dir

BATCH1 = [r.split(",") for r in [
    "young,red,none,web", "mid,red,some,shop", "mid,blue,some,shop", "senior,blue,some,shop",
    "young,blue,none,web", "senior,red,some,web", "young,green,none,shop"]]
BATCH2 = [r.split(",") for r in [
    "young,red,none,web", "young,green,none,web", "mid,green,some,shop", "senior,blue,some,shop"]]


def itemsets(spark, pairs):
    return spark.createDataFrame([(k.split(","), v) for k, v in pairs], "items array<string>, support bigint")


def test_f3_merge_of_two_batches(spark):
    one = frequent_itemsets(baskets_frame(spark, BATCH1), 2)
    two = frequent_itemsets(baskets_frame(spark, BATCH2), 2)
    assert one.count() == 23 and association_rules(one, 0.75).count() == 14
    assert two.count() == 11
    merged = merge_itemsets(one, two, 2)
    got = as_dict(merged)
    assert len(got) == 24 and association_rules(merged, 0.75).count() == 22
    assert got[("none", "web", "young")] == 4
    assert got[("blue",)] == 3 and got[("green",)] == 2
    assert ("blue", "senior") not in got


def test_f3_order_matters_when_merged_minimum_exceeds_mining_minimum(spark):
    one = frequent_itemsets(baskets_frame(spark, BATCH1), 2)
    two = frequent_itemsets(baskets_frame(spark, BATCH2), 2)
    empty = one.limit(0)
    first_then_second = merge_itemsets(merge_itemsets(empty, one, 3), two, 3)
    second_then_first = merge_itemsets(merge_itemsets(empty, two, 3), one, 3)
    assert as_dict(first_then_second)[("shop",)] == 6
    assert as_dict(second_then_first)[("shop",)] == 4


def test_f4_merge_cases(spark):
    old = itemsets(spark, [("b,a", 3)])
    new = itemsets(spark, [("a,b", 2)])
    assert as_dict(merge_itemsets(old, new, 5)) == {("a", "b"): 5}
    assert as_dict(merge_itemsets(itemsets(spark, [("a", 2)]), itemsets(spark, [("a", 2)]), 4)) == {("a",): 4}
    assert as_dict(merge_itemsets(None, itemsets(spark, [("a", 2), ("b", 3)]), 3)) == {("b",): 3}


def test_union_keeps_every_row(spark):
    out = union_itemsets(itemsets(spark, [("b,a", 3), ("a,b", 1)]), itemsets(spark, [("a,b", 2)]))
    assert sorted((r.source, tuple(r.items), r.support) for r in out.collect()) == [
        ("new", ("a", "b"), 2), ("stored", ("a", "b"), 1), ("stored", ("a", "b"), 3)]


def weekly(spark):
    rows = [(1, b) for b in BATCH1 * 3] + [(2, b) for b in BATCH2 * 3] + [(4, b) for b in BATCH1[:3] * 2]
    return spark.createDataFrame(rows, "batch_no int, items array<string>")


def test_replay_equals_batch_by_batch_merge(spark):
    baskets = weekly(spark)
    store = SnapshotStore(spark, new_output_dir(spark, "test-state"))
    replay_batches(store, baskets, [1, 2, 3, 4], fraction="0.3", floor=2)
    assert sorted(store.complete()) == [0, 1, 2, 3, 4]
    state = {}
    for b, n in ((1, 21), (2, 12), (4, 6)):
        rows = [r.items for r in baskets.where(F.col("batch_no") == b).collect()]
        s = max(2, -(-3 * n // 10))
        found = as_dict(frequent_itemsets(baskets_frame(spark, rows), s))
        merged = {k: state.get(k, 0) + found.get(k, 0) for k in set(state) | set(found)}
        state = {k: v for k, v in merged.items() if v >= s}
        if b == 2:
            # Batch 3 has no basket: its snapshot carries batch 2 forward.
            assert as_dict(store.read(3)) == state
    assert as_dict(store.read(4)) == state


def test_stopped_run_resumes_without_merging_twice(spark):
    baskets = weekly(spark)
    whole = SnapshotStore(spark, new_output_dir(spark, "test-whole"))
    replay_batches(whole, baskets, [1, 2, 3, 4], fraction="0.3", floor=2)
    path = new_output_dir(spark, "test-resume")
    stopped = SnapshotStore(spark, path)
    replay_batches(stopped, baskets, [1, 2, 3, 4], fraction="0.3", floor=2, until=1)
    # A snapshot whose write never finished: made up for the test.
    spark.createDataFrame([(["junk"], 99)], "items array<string>, support bigint") \
        .write.parquet(f"{path}/snapshot-000000002-{uuid.uuid4().hex[:8]}")
    assert sorted(stopped.complete()) == [0, 1]
    replay_batches(stopped, baskets, [1, 2, 3, 4], fraction="0.3", floor=2)
    replay_batches(stopped, baskets, [1, 2, 3, 4], fraction="0.3", floor=2)
    assert as_dict(stopped.read(4)) == as_dict(whole.read(4))
    assert sorted(stopped.complete()) == [0, 1, 2, 3, 4]


def test_update_skips_a_complete_batch(spark):
    store = SnapshotStore(spark, new_output_dir(spark, "test-skip"))
    store.write(0, itemsets(spark, [("a", 5)]))
    first = as_dict(update_itemsets(store, 1, itemsets(spark, [("a", 2)]), 2, n_baskets=4))
    again = as_dict(update_itemsets(store, 1, itemsets(spark, [("a", 9)]), 2, n_baskets=4))
    assert first == again == {("a",): 7}
