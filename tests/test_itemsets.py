import random

import pytest
from pyspark.sql import functions as F

from bruteforce import frequent
from frames import as_dict, baskets_frame
from rulegrove.operators import candidates as cand
from rulegrove.operators.itemsets import (LevelwiseMiner, frequent_itemsets, item_counts,
                                          min_support_count, relative_thresholds)

F2 = [["a", "b", "c", "d"], ["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "d"],
      ["a", "b", "c", "d"], ["e"], ["c", "e"]]


def test_f2_itemsets_at_three(spark):
    got = as_dict(frequent_itemsets(baskets_frame(spark, F2), 3))
    assert got == {("a",): 5, ("b",): 5, ("c",): 5, ("d",): 3, ("a", "b"): 4, ("a", "c"): 4,
                   ("b", "c"): 3, ("b", "d"): 3, ("a", "b", "c"): 3}


def test_f2_fpgrowth_agrees(spark):
    b = baskets_frame(spark, F2)
    assert as_dict(frequent_itemsets(b, 2, method="fpgrowth")) == as_dict(frequent_itemsets(b, 2))
    assert len(as_dict(frequent_itemsets(b, 2))) == 16


def test_f2_candidates_extend_then_prune(spark):
    b = baskets_frame(spark, F2)
    levels = iter(LevelwiseMiner(b, 3))
    f1 = next(levels).frequent.select(F.col("items")[0].alias("item"))
    f2 = next(levels).frequent
    extended = cand.extend_candidates(f2, f1)
    assert sorted(tuple(r.items) for r in extended.collect()) == [
        ("a", "b", "c"), ("a", "b", "d"), ("a", "c", "d"), ("b", "c", "d")]
    pruned = cand.prune_candidates(extended, f2)
    assert [tuple(r.items) for r in pruned.collect()] == [("a", "b", "c")]


def test_threshold_rounding_keeps_support_equal_to_minimum(spark):
    rows = [["x", "y"] if i < 7 else ["y"] for i in range(100)]
    b = baskets_frame(spark, rows)
    for method in ("apriori", "fpgrowth"):
        assert as_dict(frequent_itemsets(b, 7, method=method))[("x",)] == 7


def test_nothing_frequent_gives_empty_table_with_schema(spark):
    b = baskets_frame(spark, [["a"], ["b"]])
    for method in ("apriori", "fpgrowth"):
        out = frequent_itemsets(b, 3, method=method)
        assert out.count() == 0 and out.columns == ["items", "support"]
    empty = spark.createDataFrame([], "items array<string>")
    assert frequent_itemsets(empty, 1).count() == 0


def test_threshold_applies_to_final_counts_only(spark):
    b = baskets_frame(spark, [["a"], ["b"], ["a"], ["c"], ["a"], ["d"]]).repartition(3)
    assert as_dict(item_counts(b, min_support=3), "item") == {"a": 3}


def test_repeated_items_count_once(spark):
    df = spark.createDataFrame([(["a", "a", "b"],), (["a"],)], "items array<string>")
    assert as_dict(frequent_itemsets(df, 1)) == {("a",): 2, ("b",): 1, ("a", "b"): 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_baskets_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    vocab = [f"i{j}" for j in range(12)] + ["I0", " i0", "é"]
    rows = [rnd.sample(vocab, rnd.randint(1, 8)) for _ in range(150)]
    s = rnd.randint(8, 20)
    b = baskets_frame(spark, rows)
    assert as_dict(frequent_itemsets(b, s)) == frequent(rows, s)
    assert as_dict(frequent_itemsets(b.repartition(5), s)) == frequent(rows, s)


def test_grouped_mining_equals_mining_each_group(spark):
    rnd = random.Random(9)
    vocab = [f"v{j}" for j in range(9)]
    rows = [(g, rnd.sample(vocab, rnd.randint(1, 6))) for g in ("hot",) * 120 + ("p", "q") * 30]
    df = spark.createDataFrame(rows, "g string, items array<string>")
    t = relative_thresholds(df, ["g"], "0.1", 5)
    got = {}
    for r in frequent_itemsets(df, t, group_cols=["g"]).collect():
        got[(r.g, tuple(r.items))] = r.support
    expected = {}
    for g in ("hot", "p", "q"):
        member = [items for gg, items in rows if gg == g]
        for x, v in frequent(member, min_support_count(len(member), "0.1", 5)).items():
            expected[(g, x)] = v
    assert got == expected


def test_min_support_count_is_exact():
    assert min_support_count(1200, "0.01") == 12
    assert min_support_count(1201, "0.01") == 13
    assert min_support_count(10, "0.01") == 5


def test_count_support_matches_containment(spark):
    rows = [["a", "b", "c"], ["a", "c"], ["b"], ["a", "b", "c", "d"]]
    b = baskets_frame(spark, rows)
    chosen = spark.createDataFrame([(["a", "c"],), (["c", "a"],), (["d", "e"],), (["b"],)],
                                   "items array<string>").select(F.array_sort("items").alias("items"))
    assert as_dict(cand.count_support(b, chosen)) == {("a", "c"): 3, ("d", "e"): 0, ("b",): 3}


def test_dense_index_is_consecutive(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(50)] * 2, "item string")
    got = {r.item: r.idx for r in cand.dense_index(df.repartition(7), "item").collect()}
    assert got == {f"k{i:03d}": i + 1 for i in range(50)}


def test_pairs_of_few_groups_need_no_second_table(spark, monkeypatch):
    from rulegrove.operators import itemsets

    rows = [(1, ["a", "b", "c"])] * 3 + [(1, ["a"])] + [(2, ["b", "c"])] * 2 + [(2, ["a", "b"])]
    baskets = spark.createDataFrame(rows, "week int, items array<string>")
    calls = []
    occurring = itemsets.occurring_pairs
    monkeypatch.setattr(itemsets, "occurring_pairs", lambda *a: calls.append(1) or occurring(*a))

    def mined():
        limits = itemsets.relative_thresholds(baskets, ["week"], "0.5", floor=2)
        found = itemsets.frequent_itemsets(baskets, limits, group_cols=["week"])
        return {(r.week, tuple(r["items"])): r.support for r in found.collect()}

    few = mined()
    assert few == {(1, ("a",)): 4, (1, ("b",)): 3, (1, ("c",)): 3, (1, ("a", "b")): 3, (1, ("a", "c")): 3,
                   (1, ("b", "c")): 3, (1, ("a", "b", "c")): 3, (2, ("b",)): 3, (2, ("c",)): 2, (2, ("b", "c")): 2}
    assert not calls
    monkeypatch.setattr(itemsets, "BLOCK_SETS", 1)
    assert mined() == few and calls


def test_itemsets_of_all_larger_sizes_share_a_pass(spark, monkeypatch):
    from itertools import combinations

    from rulegrove.operators import itemsets, supports

    passes, count = [], itemsets.count_itemsets
    monkeypatch.setattr(itemsets, "count_itemsets", lambda *a, **k: passes.append(1) or count(*a, **k))
    rows = [(1, list("abcde"))] * 3 + [(1, list("abc")), (2, list("abd")), (2, list("abd"))]
    baskets = spark.createDataFrame(rows, "week int, items array<string>")

    def mined():
        found = frequent_itemsets(baskets, spark.createDataFrame([(1, 3), (2, 2)], "week int, min_support long"), group_cols=["week"])
        return {(r.week, "".join(r["items"])): r.support for r in found.collect()}

    expected = {(1, "".join(s)): 4 if set(s) <= set("abc") else 3 for k in range(1, 6) for s in combinations("abcde", k)}
    expected |= {(2, "".join(s)): 2 for k in range(1, 4) for s in combinations("abd", k)}
    assert mined() == expected and len(passes) == 2
    for few in (13, 17):  # too few for all sizes at once
        monkeypatch.setattr(supports, "FEW_SETS", few)
        assert mined() == expected
