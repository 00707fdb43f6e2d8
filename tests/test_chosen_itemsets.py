"""Counting chosen itemsets reads each basket once and copies none."""

from frames import as_dict
from rulegrove.operators.candidates import count_support


def test_chosen_itemsets_meet_no_exploded_basket(spark):
    rows = [(1, ["a", "b"]), (1, ["a"]), (2, ["b", "a", "a"]), (2, ["c"])]
    baskets = spark.createDataFrame(rows, "week int, items array<string>")
    chosen = spark.createDataFrame([(["a", "b"],), (["c"],), (["a", "c"],), (["c"],)], "items array<string>")
    counts = count_support(baskets, chosen)
    assert as_dict(counts) == {("a", "b"): 2, ("c",): 1, ("a", "c"): 0}
    assert "Generate" not in counts._jdf.queryExecution().optimizedPlan().toString()
    by_week = {(r.week, tuple(r["items"])): r.support for r in count_support(baskets, chosen, by=["week"]).collect()}
    assert by_week == {(1, ("a", "b")): 1, (2, ("a", "b")): 1, (2, ("c",)): 1}
