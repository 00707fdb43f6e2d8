"""Basket mining, candidate and rule jobs on the real tables against the
plain-Python miner (regular tables and odd rows)."""

import pyarrow.parquet as pq
import pytest

from bruteforce import basket_sets, frequent, rules
from rulegrove.plans import baskets as B

FOLDERS = ["sf0.01", "odd"]


def _threshold(n, percent):
    return max(5, -(-n * percent // 100))


def _baskets(data_dir, folder):
    rows = pq.read_table(data_dir / folder / "basket_lines.parquet").to_pylist()
    store = {r["basket_id"]: r["store_code"] for r in rows}
    return str(data_dir / folder), basket_sets(rows), store


def _close(got, expected):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_whole_table_itemsets_rules_and_summaries(spark, data_dir, folder):
    base, baskets, _ = _baskets(data_dir, folder)
    sets = [held for _, held in baskets.values()]
    s = _threshold(len(sets), 1)
    found = frequent(sets, s)

    got = {tuple(r.items): r.support for r in B.frequent_itemsets_job(spark, base).collect()}
    assert got == found

    expected = rules(found, 0.5)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in B.association_rules_job(spark, base).collect()}
    _close(got, expected)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in B.long_consequent_rules_job(spark, base).collect()}
    _close(got, {k: v for k, v in expected.items() if len(k[1]) >= 2})

    def supersets(x):
        return [y for y in found if len(y) > len(x) and set(x) < set(y)]

    got = {tuple(r.items): r.support for r in B.maximal_itemsets_job(spark, base).collect()}
    assert got == {x: v for x, v in found.items() if not supersets(x)}
    got = {tuple(r.items): r.support for r in B.closed_itemsets_job(spark, base).collect()}
    assert got == {x: v for x, v in found.items() if all(found[y] != v for y in supersets(x))}

    sizes = {}
    for x, v in found.items():
        sizes.setdefault(len(x), []).append(v)
    got = {r.size: (r.itemsets, r.max_support, r.min_support)
           for r in B.itemsets_per_level_job(spark, base).collect()}
    assert got == {k: (len(v), max(v), min(v)) for k, v in sizes.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_candidates_and_level_stats(spark, data_dir, folder):
    import itertools

    base, baskets, _ = _baskets(data_dir, folder)
    sets = [held for _, held in baskets.values()]
    found = frequent(sets, _threshold(len(sets), 1))
    f1 = sorted(x[0] for x in found if len(x) == 1)
    f2 = {x for x in found if len(x) == 2}

    extended = {p + (x,) for p in f2 for x in f1 if x > p[-1]}
    got = {tuple(r.items) for r in B.extend_candidates_job(spark, base).collect()}
    assert got == extended
    pruned = {c for c in extended if all(sub in f2 for sub in itertools.combinations(c, 2))}
    got = {tuple(r.items) for r in B.prune_candidates_job(spark, base).collect()}
    assert got == pruned

    expected = {1: (len({i for held in sets for i in held}),) * 2 + (len(f1),)}
    k = 1
    while expected[k][2] > 0 and expected[k][0] > 0:
        k += 1
        prev = [x for x in found if len(x) == k - 1]
        cands = [p + (x,) for p in prev for x in f1 if x > p[-1]]
        kept = [c for c in cands if all(sub in found for sub in itertools.combinations(c, k - 1))]
        expected[k] = (len(cands), len(kept), sum(1 for x in found if len(x) == k))
    got = {r.level: (r.candidates, r.pruned, r.frequent)
           for r in B.candidate_level_stats_job(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_grouped_mining(spark, data_dir, folder):
    base, baskets, store = _baskets(data_dir, folder)
    by_batch, by_store = {}, {}
    for bid, (batch, held) in baskets.items():
        by_batch.setdefault(batch, []).append(held)
        by_store.setdefault(store[bid], []).append(held)

    expected, expected_rules = {}, {}
    for b, sets in by_batch.items():
        found = frequent(sets, _threshold(len(sets), 1))
        expected.update({(b, x): v for x, v in found.items()})
        expected_rules.update({(b,) + k: v for k, v in rules(found, 0.5).items()})
    got = {(r.batch_no, tuple(r.items)): r.support
           for r in B.frequent_itemsets_by_batch_job(spark, base).collect()}
    assert got == expected
    got = {(r.batch_no, tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in B.weekly_basket_rules_job(spark, base).collect()}
    _close(got, expected_rules)

    expected = {}
    for st, sets in by_store.items():
        expected.update({(st, x): v for x, v in frequent(sets, _threshold(len(sets), 2)).items()})
    got = {(r.store_code, tuple(r.items)): r.support
           for r in B.per_store_itemsets_job(spark, base).collect()}
    assert got == expected
