"""Carried basket state on the real tables against a plain-Python replay:
state 0 is the stored lines summed per itemset; each batch is mined alone
with its own threshold and merged with the same value."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from bruteforce import basket_sets, frequent, stored_itemset
from rulegrove.plans import state as S


def _replay(base):
    stored = Counter()
    for r in pq.read_table(base / "stored_itemsets.parquet").to_pylist():
        parsed = stored_itemset(r["line"]) if r["state_name"] == "baskets" else None
        if parsed:
            stored[parsed[0]] += parsed[1]
    baskets = basket_sets(pq.read_table(base / "basket_lines.parquet").to_pylist())
    batches = sorted({r for r in pq.read_table(base / "basket_lines.parquet")
                      .column("batch_no").to_pylist()})
    state, history = dict(stored), {}
    for b in batches:
        sets = [items for batch, items in baskets.values() if batch == b]
        if sets:
            s_b = max(5, -(-len(sets) // 100))
            mined = frequent(sets, s_b)
            merged = Counter(state)
            merged.update(mined)
            state = {k: v for k, v in merged.items() if v >= s_b}
        history[b] = dict(state)
    return dict(stored), history


def _tables(base):
    rows = pq.read_table(base / "basket_lines.parquet").to_pylist()
    batches = sorted({r["batch_no"] for r in rows})
    return basket_sets(rows), batches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_replay_and_diff(spark, data_dir, folder):
    base = data_dir / folder
    state0, history = _replay(base)

    got = {(r.batch_no, tuple(r.items)): r.support
           for r in S.update_itemsets_job(spark, str(base)).collect()}
    assert got == {(b, k): v for b, st in history.items() for k, v in st.items()}

    last = history[max(history)]
    got = {tuple(r.items): r.support for r in S.replay_basket_batches_job(spark, str(base)).collect()}
    assert got == last

    expected = {}
    before = state0
    for b in sorted(history):
        after = history[b]
        for k in set(before) | set(after):
            x, y = before.get(k), after.get(k)
            if x != y:
                change = "added" if x is None else "removed" if y is None else "changed"
                expected[(b, k)] = (change, x, y)
        before = after
    got = {(r.batch_no, tuple(r.items)): (r.change, r.before, r.after)
           for r in S.snapshot_diff_job(spark, str(base)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_audits(spark, data_dir, folder):
    base = data_dir / folder
    state0, history = _replay(base)
    baskets, batches = _tables(base)
    final = history[max(history)]

    def support(items, batch=None):
        need = set(items)
        return sum(1 for b, held in baskets.values()
                   if (batch is None or b == batch) and need <= held)

    got = {tuple(r.items): (r.state_support, r.prior_support, r.batch_support, r.shortfall)
           for r in S.merge_shortfall_audit_job(spark, str(base)).collect()}
    expected = {}
    for k, v in final.items():
        prior, total = state0.get(k, 0), support(k)
        expected[k] = (v, prior, total, prior + total - v)
    assert got == expected

    expected, before = {}, state0
    for b in sorted(history):
        for k in set(before) - set(history[b]):
            expected[(b, k)] = (before[k], support(k, b))
        before = history[b]
    got = {(r.batch_no, tuple(r.items)): (r.lost_support, r.batch_support)
           for r in S.pruned_itemsets_job(spark, str(base)).collect()}
    assert got == expected

    full = frequent([held for _, held in baskets.values()], max(5, -(-len(baskets) // 100)))
    expected = {k: (k in final, k in full, final.get(k), full.get(k)) for k in set(final) | set(full)}
    got = {tuple(r.items): (r.in_state, r.in_full, r.state_support, r.full_support)
           for r in S.state_vs_full_mining_job(spark, str(base)).collect()}
    assert got == expected

    expected = {(k, b): support(k, b) for k in final for b in batches}
    got = {(tuple(r.items), r.batch_no): r.support
           for r in S.itemset_support_by_batch_job(spark, str(base)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_state_violations(spark, data_dir, folder):
    summed = {}
    for r in pq.read_table(data_dir / folder / "stored_itemsets.parquet").to_pylist():
        parsed = stored_itemset(r["line"])
        if parsed:
            st = summed.setdefault(r["state_name"], Counter())
            st[parsed[0]] += parsed[1]
    expected = {}
    for name, st in summed.items():
        for x, sx in st.items():
            if len(x) < 2:
                continue
            for drop in x:
                y = tuple(i for i in x if i != drop)
                if y not in st or st[y] < sx:
                    expected[(name, x, y)] = (sx, st.get(y))
    got = {(r.state_name, tuple(r.items), tuple(r.subset)): (r.support, r.subset_support)
           for r in S.stored_state_violations_job(spark, str(data_dir / folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_rules_and_their_changes(spark, data_dir, folder):
    from bruteforce import rules

    base = data_dir / folder
    state0, history = _replay(base)

    def close(got, expected):
        assert set(got) == set(expected)
        for k, (change, v) in expected.items():
            assert got[k][0] == change and got[k][1] == pytest.approx(v, rel=1e-12), k

    final = rules(history[max(history)], 0.5)
    got = {(tuple(r.antecedent), tuple(r.consequent)): ("", r.confidence)
           for r in S.state_rules_job(spark, str(base)).collect()}
    close(got, {k: ("", v) for k, v in final.items()})

    expected, before = {}, rules(state0, 0.5)
    for b in sorted(history):
        after = rules(history[b], 0.5)
        for k in set(before) ^ set(after):
            expected[(b,) + k] = ("added", after[k]) if k in after else ("removed", before[k])
        before = after
    got = {(r.batch_no, tuple(r.antecedent), tuple(r.consequent)): (r.change, r.confidence)
           for r in S.rule_changes_by_batch_job(spark, str(base)).collect()}
    close(got, expected)
