import pytest

from bruteforce import frequent, rules as brute_rules
from frames import baskets_frame
from rulegrove.operators.itemsets import frequent_itemsets
from rulegrove.operators.rules import (association_rules, enumerate_rules, recommend,
                                       top_rules_per_consequent)

F2 = [["a", "b", "c", "d"], ["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "d"],
      ["a", "b", "c", "d"], ["e"], ["c", "e"]]


def itemsets(spark, pairs):
    return spark.createDataFrame([(sorted(k), v) for k, v in pairs], "items array<string>, support bigint")


def rule_dict(df):
    return {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in df.collect()}


def test_f2_rules(spark):
    found = frequent_itemsets(baskets_frame(spark, F2), 3)
    at_06 = rule_dict(association_rules(found, 0.6))
    assert len(at_06) == 14 and len(rule_dict(association_rules(found, 0.75))) == 8
    assert at_06[(("a",), ("b", "c"))] == 0.6 and at_06[(("b", "c"), ("a",))] == 1.0
    assert enumerate_rules(frequent_itemsets(baskets_frame(spark, F2), 2)).count() == 50


def test_rules_match_brute_force(spark):
    found = frequent_itemsets(baskets_frame(spark, F2), 2)
    assert rule_dict(association_rules(found, 0.3)) == brute_rules(frequent(F2, 2), 0.3)


def test_each_k_itemset_gives_two_to_the_k_minus_two_rules(spark):
    items = [f"x{i:02d}" for i in range(12)]
    out = enumerate_rules(itemsets(spark, [(items, 5), (items[:3], 9)]))
    assert out.count() == (2 ** 12 - 2) + 6
    sample = out.where("size(antecedent) = 11").collect()
    assert len(sample) == 12 and all(len(r.consequent) == 1 for r in sample)


def test_singletons_give_no_rules(spark):
    assert enumerate_rules(itemsets(spark, [(["a"], 3)])).count() == 0


def test_support_lookup_never_matches_substrings(spark):
    found = itemsets(spark, [(["male"], 8), (["female"], 4), (["x"], 6), (["female", "x"], 3)])
    assert rule_dict(association_rules(found, 0.0))[(("female",), ("x",))] == 0.75
    found = itemsets(spark, [(["5-LOW"], 4), (["F"], 5), (["5-LOW", "F"], 2)])
    assert rule_dict(association_rules(found, 0.0))[(("5-LOW",), ("F",))] == 0.5


def test_missing_antecedent_gives_no_rule(spark):
    found = itemsets(spark, [(["a"], 4), (["a", "b"], 2)])
    assert rule_dict(association_rules(found, 0.0)) == {(("a",), ("b",)): 0.5}


def test_top_rules_keep_ties(spark):
    rules = spark.createDataFrame(
        [(["a"], ["z"], 0.9), (["b"], ["z"], 0.8), (["c"], ["z"], 0.8), (["d"], ["z"], 0.7),
         (["e"], ["z"], 0.6)], "antecedent array<string>, consequent array<string>, confidence double")
    got = sorted((r.antecedent[0], r.rank) for r in top_rules_per_consequent(rules, 3).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_recommend_suggests_missing_consequents(spark):
    rules = spark.createDataFrame(
        [(["a"], ["b"], 0.9), (["a", "c"], ["d", "b"], 0.6), (["x"], ["y"], 1.0)],
        "antecedent array<string>, consequent array<string>, confidence double")
    baskets = spark.createDataFrame([(1, ["a", "c"]), (2, ["a", "b"]), (3, ["c"])],
                                    "basket_id long, items array<string>")
    got = {(r.basket_id, r.item): r.score for r in recommend(baskets, rules).collect()}
    assert got == {(1, "b"): 0.9, (1, "d"): 0.6}


def test_top_rules_match_brute_force_ranking(spark):
    import random

    rng = random.Random(7)
    rows = []
    for c in range(5):
        for a in range(40 if c == 0 else 6):  # consequent 0 holds most rules
            rows.append(([f"a{a}"], [f"c{c}"], rng.choice([0.5, 0.6, 0.75, 0.8, 1.0])))
    rules = spark.createDataFrame(rows, "antecedent array<string>, consequent array<string>, "
                                        "confidence double")
    expected = set()
    for ante, cons, conf in rows:
        rank = 1 + sum(1 for _, c2, f2 in rows if c2 == cons and f2 > conf)
        if rank <= 3:
            expected.add((ante[0], cons[0], conf, rank))
    got = {(r.antecedent[0], r.consequent[0], r.confidence, r.rank)
           for r in top_rules_per_consequent(rules, 3).collect()}
    assert got == expected
