"""Itemsets of all baskets so far against a plain count at every week."""

import pyarrow.parquet as pq

from bruteforce import basket_sets, frequent
from rulegrove.operators.cumulative import cumulative_itemsets
from rulegrove.plans import baskets as B


def found(frame):
    return {(r.batch_no, tuple(r["items"])): r.support for r in frame.collect()}


def test_itemsets_after_each_week(spark, data_dir):
    weeks = {}
    for batch, items in basket_sets(pq.read_table(data_dir / "odd" / "basket_lines.parquet").to_pylist()).values():
        weeks.setdefault(batch, []).append(items)
    expected, so_far = {}, []
    for b in sorted(weeks):
        so_far += weeks[b]
        expected |= {(b, x): n for x, n in frequent(so_far, max(5, -(-len(so_far) // 100))).items()}
    assert found(B.cumulative_frequent_itemsets_job(spark, str(data_dir / "odd"))) == expected


def test_an_itemset_returns_with_its_full_count(spark):
    rows = [(1, ["a", "b"])] * 2 + [(2, ["c"])] * 4 + [(4, ["a", "b", "c"])] * 3
    baskets = spark.createDataFrame(rows, "batch_no int, items array<string>")
    got = found(cumulative_itemsets(baskets, fraction="0.5", floor=1))
    assert got == {(1, ("a",)): 2, (1, ("b",)): 2, (1, ("a", "b")): 2, (2, ("c",)): 4,
                   (4, ("a",)): 5, (4, ("b",)): 5, (4, ("a", "b")): 5, (4, ("c",)): 7}
    assert found(cumulative_itemsets(baskets.limit(0), fraction="0.5")) == {}


def test_pairs_are_counted_like_larger_itemsets(spark, monkeypatch):
    from rulegrove.operators import cumulative

    sizes = []
    count = cumulative.count_support
    monkeypatch.setattr(cumulative, "count_support",
                        lambda baskets, chosen, **by: sizes.append(len(chosen.first()["items"])) or count(baskets, chosen, **by))
    baskets = spark.createDataFrame([(1, ["a", "b"])] * 2 + [(2, ["b", "a"])], "batch_no int, items array<string>")
    assert found(cumulative_itemsets(baskets, fraction="0.5", floor=1))[2, ("a", "b")] == 3
    assert sizes == [2]
