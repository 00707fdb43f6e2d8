"""Absence rules, the rule basis, significance, top itemsets and hits against their definitions."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from bruteforce import frequent, rules
from frames import baskets_frame
from rulegrove.operators.absence import absence_rules
from rulegrove.operators.basis import rule_basis
from rulegrove.operators.rules import recommendation_hits
from rulegrove.operators.significance import log_tail, significant_rules
from rulegrove.operators.top import top_itemsets

RNG = random.Random(11)
# "x" comes with "a" unless "b" is there too; "twin" always comes with "c".
BASKETS = []
for _ in range(160):
    b = {i for i in "abcdé" if RNG.random() < 0.45}
    b |= {"twin"} if "c" in b else set()
    b |= {"x"} if "a" in b and "b" not in b and RNG.random() < 0.9 else set()
    BASKETS.append(sorted(b) or ["d"])
LEAST = 12


def itemsets_frame(spark, found):
    return spark.createDataFrame([(list(x), n) for x, n in found.items()], "items array<string>, support bigint")


@pytest.fixture(scope="module")
def found():
    return frequent(BASKETS, LEAST)


def held(*wanted):
    return sum(set(wanted) <= set(b) for b in BASKETS)


def test_rules_with_absent_items(spark, found):
    expected = {}
    for (a, c), base in rules(found, 0.0).items():
        for (b,) in (x for x in found if len(x) == 1 and not set(x) & {*a, *c}):
            support, of = held(*a, *c) - held(*a, *c, b), held(*a) - held(*a, b)
            if support >= LEAST and support / of >= 0.5 and Fraction(support, of) > Fraction(held(*a, *c), held(*a)):
                expected[a, b, c] = (support, support / of, base)
    result = absence_rules(baskets_frame(spark, BASKETS), itemsets_frame(spark, found), LEAST, 0.5).collect()
    assert {(tuple(r.antecedent), r.absent_item, tuple(r.consequent)): (r.support, r.confidence, r.base_confidence) for r in result} == expected
    assert (("a",), "b", ("x",)) in expected and len(result) == len(expected)


def test_rule_basis(spark, found):
    closed = {x for x in found if not any(set(x) < set(y) and found[y] == found[x] for y in found)}
    generators = {x for x in found if not any(set(y) < set(x) and found[y] == found[x] for y in found)}
    expected = {}
    for g in generators:
        closure = next(c for c in closed if set(g) <= set(c) and found[c] == found[g])
        above = [c for c in closed if set(closure) < set(c)]
        targets = [c for c in above if not any(set(m) < set(c) for m in above)] + [closure] * (closure != g)
        for c in targets:
            if found[c] / found[g] >= 0.3:
                expected[g, tuple(i for i in c if i not in g)] = (found[c], found[c] / found[g])
    result = rule_basis(itemsets_frame(spark, found), 0.3).collect()
    assert {(tuple(r.antecedent), tuple(r.consequent)): (r.support, r.confidence) for r in result} == expected
    assert len(result) == len(expected) and expected[("c",), ("twin",)][1] == 1.0

    # Every other rule of at least 0.3 is certain or a product of confidences in the basis.
    steps = {}
    for (a, c), (_, confidence) in expected.items():
        whole = tuple(sorted(a + c))
        steps.setdefault(found[a], set()).add((whole, found[whole]))
    for (a, c), confidence in rules(found, 0.3).items():
        todo, target = {found[a]}, found[tuple(sorted(a + c))]
        while todo and target not in todo:
            todo = {n for s in todo for _, n in steps.get(s, ()) if target <= n < s}
        assert confidence == 1.0 or target in todo


def exact_tail(both, one, other, total):
    return Fraction(sum(math.comb(one, k) * math.comb(total - one, other - k) for k in range(both, min(one, other) + 1)),
                    math.comb(total, other))


def test_chances_are_exact():
    cases = [(0, 5, 5, 20), (5, 5, 5, 20), (20, 30, 40, 100), (3, 900, 900, 2000), (700, 900, 900, 2000), (900, 900, 900, 2000),
             (500, 900, 1900, 2000), (800, 900, 1900, 2000), (1, 1, 1, 1), (40, 3000, 3000, 60_000), (2900, 3000, 3000, 60_000)]
    cases = [c for c in cases if c[0] >= c[1] + c[2] - c[3]]
    got = log_tail(*(np.array(x) for x in zip(*cases)))
    for case, value in zip(cases, got):
        p = exact_tail(*case)
        assert value == pytest.approx(math.log(p.numerator) - math.log(p.denominator), rel=1e-9, abs=1e-9), case


def expected_significant(found, n, least_confidence):
    chance = {}
    for a, c in rules(found, 0.0):
        whole = tuple(sorted(a + c))
        chance[a, c] = exact_tail(found[whole], found[a], found[c], n)
    limit = max((p for i, p in enumerate(sorted(chance.values()), 1) if p <= Fraction(5 * i, 100 * len(found) ** 2)), default=-1)
    return {rule for rule, p in chance.items() if p <= limit and rule in rules(found, least_confidence)}, chance


def test_significant_rules(spark, found):
    expected, chance = expected_significant(found, len(BASKETS), 0.3)
    result = {(tuple(r.antecedent), tuple(r.consequent)): r for r in significant_rules(itemsets_frame(spark, found), len(BASKETS), 0.3).collect()}
    assert set(result) == expected and 0 < len(expected) < len(rules(found, 0.3))
    for rule, r in result.items():
        assert r.evidence == pytest.approx(-math.log10(chance[rule]), rel=1e-6)


def test_shuffled_items_leave_almost_no_rule(spark):
    rng = random.Random(2)
    baskets = [[f"{name}{rng.randrange(3)}" for name in "pqrs"] for _ in range(600)]
    found = frequent(baskets, 6)
    assert significant_rules(itemsets_frame(spark, found), len(baskets), 0.3).count() <= 1


@pytest.mark.parametrize("k, least", [(5, 5), (12, 5), (10_000, 5), (3, 500)])
def test_top_itemsets(spark, k, least):
    all_sets = sorted((n for x, n in frequent(BASKETS, least).items() if len(x) > 1), reverse=True)
    expected = {x: (n, 1 + sum(m > n for m in all_sets)) for x, n in frequent(BASKETS, least).items() if len(x) > 1}
    result = {tuple(r["items"]): (r.support, r["rank"]) for r in top_itemsets(baskets_frame(spark, BASKETS), k, least).collect()}
    assert result == {x: v for x, v in expected.items() if v[1] <= k}


def test_recommendation_hits(spark, found):
    known = rules(found, 0.6)
    later = BASKETS[:40] + [["only here"], ["a", "c"]]
    expected = {i: [0, 0, 0] for b in later for i in b}
    for b in later:
        suggested = {i for a, c in known for i in c if set(a) <= set(b) - {i}}
        for i in b:
            expected[i][0] += 1
            expected[i][1] += i in suggested
        for i in suggested - set(b):
            expected.setdefault(i, [0, 0, 0])[2] += 1
    frame = spark.createDataFrame([(list(a), list(c)) for a, c in known], "antecedent array<string>, consequent array<string>")
    result = recommendation_hits(baskets_frame(spark, later), frame).collect()
    assert {r["item"]: [r.baskets, r.hits, r.wrong] for r in result} == expected
