"""Weekly rules, stored states and merge orders on the real tables against plain Python."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from bruteforce import basket_sets, frequent, parse_spec, prepare_record, rules, stored_itemset
from rulegrove.functions.spec import ColumnSpec
from rulegrove.operators.incremental import mine_batch
from rulegrove.plans import baskets as B
from rulegrove.plans import household as H
from rulegrove.plans import state as S

FOLDERS = ["sf0.01", "odd"]


def _rows(base, name):
    return pq.read_table(base / f"{name}.parquet").to_pylist()


def _weeks(base):
    weeks = {}
    for batch, items in basket_sets(_rows(base, "basket_lines")).values():
        weeks.setdefault(batch, []).append(items)
    return weeks


def _least(n):
    return max(5, -(-n // 100))


def _stored(base):
    states = {}
    for r in _rows(base, "stored_itemsets"):
        if parsed := stored_itemset(r["line"]):
            states.setdefault(r["state_name"], Counter())[parsed[0]] += parsed[1]
    return states


@pytest.mark.parametrize("folder", FOLDERS)
def test_rules_hold_or_fail_in_the_next_week(spark, data_dir, folder):
    weeks = _weeks(data_dir / folder)
    expected = {}
    for b, after in zip(sorted(weeks), sorted(weeks)[1:]):
        for (a, c), confidence in rules(frequent(weeks[b], _least(len(weeks[b]))), 0.5).items():
            n_a = sum(set(a) <= x for x in weeks[after])
            n = sum({*a, *c} <= x for x in weeks[after])
            expected[b, a, c] = (after, confidence, n_a, n, n / n_a if n_a else None)
    got = {(r.batch_no, tuple(r.antecedent), tuple(r.consequent)): tuple(r[3:])
           for r in B.next_week_rule_check_job(spark, str(data_dir / folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_rules_of_stored_states(spark, data_dir, folder):
    expected = {(name, *rule): confidence for name, state in _stored(data_dir / folder).items()
                for rule, confidence in rules(state, 0.5).items()}
    got = {(r.state_name, tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in S.rules_from_stored_state_files_job(spark, str(data_dir / folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_order(spark, data_dir, folder):
    weeks = _weeks(data_dir / folder)
    mined = {b: frequent(x, _least(len(x))) for b, x in weeks.items()}
    finals = []
    for order in (sorted(weeks), sorted(weeks, reverse=True)):
        state = Counter(_stored(data_dir / folder)["baskets"])
        for b in order:
            state.update(mined[b])
            state = Counter({k: v for k, v in state.items() if v >= 2 * _least(len(weeks[b]))})
        finals.append(state)
    up, down = finals
    expected = {k: (up.get(k), down.get(k)) for k in {*up, *down} if up.get(k) != down.get(k)}
    got = {tuple(r["items"]): (r.ascending_support, r.descending_support)
           for r in S.merge_order_sensitivity_job(spark, str(data_dir / folder)).collect()}
    assert got == expected


def test_household_rules_of_each_week(spark, data_dir):
    base = data_dir / "odd"
    spec = parse_spec([(r["position"], r["spec_line"]) for r in _rows(base, "column_specs")
                       if r["spec_name"] == "household_v1"])
    weeks = {}
    for r in _rows(base, "survey_records"):
        values, why = prepare_record(spec, r)
        if why is None:
            weeks.setdefault(r["batch_no"], set()).add(tuple(values))
    expected = {(b, *rule): confidence for b, rows in weeks.items()
                for rule, confidence in rules(frequent(rows, _least(len(rows))), 0.3).items()}
    got = {(r.batch_no, tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in H.household_rules_by_batch_job(spark, str(base)).collect()}
    assert got == expected


def test_one_batch_after_another_with_its_own_merged_minimum(spark):
    fields = ["age", "colour", "children", "channel"]
    spec = ColumnSpec.from_lines("survey", [
        (1, "Alphanumeric,young,mid,senior"), (2, "Alphanumeric,red,blue,green"),
        (3, "Alphanumeric,none,some"), (4, "Alphanumeric,web,shop")], fields)
    first, second = (spark.createDataFrame([r.split(",") for r in rows], fields) for rows in (
        ["young,red,none,web", "mid,red,some,shop", "mid,blue,some,shop", "senior,blue,some,shop",
         "young,blue,none,web", "senior,red,some,web", "young,green,none,shop"],
        ["young,red,none,web", "young,green,none,web", "mid,green,some,shop", "senior,blue,some,shop"]))
    least = {"min_support": 2, "min_confidence": 0.75}
    state, found = mine_batch(first, spec, None, merged_min_support=2, **least)
    assert (state.count(), found.count()) == (23, 14)
    merged, found = mine_batch(second, spec, state, merged_min_support=2, **least)
    assert (merged.count(), found.count()) == (24, 22)

    def shop(a, b):
        old, _ = mine_batch(a, spec, None, merged_min_support=3, **least)
        new, _ = mine_batch(b, spec, old, merged_min_support=3, **least)
        return {tuple(r["items"]): r.support for r in new.collect()}[("shop",)]

    assert (shop(first, second), shop(second, first)) == (6, 4)
