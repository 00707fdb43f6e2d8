"""The exact state and its border against mining everything again, on small random baskets."""

import itertools
import random

import pytest

from bruteforce import frequent
from rulegrove.operators.exact_state import STATE_COLUMNS, batch_reports, keep_exact
from rulegrove.operators.incremental import SnapshotStore
from rulegrove.session import new_output_dir


def weekly_baskets(seed=3, weeks=(1, 2, 3, 5, 6), size=25):
    """Item "new" appears in week 3 only, and the favourites change from week to week."""
    rng = random.Random(seed)
    rows = []
    for week in weeks:
        items = "abcdef"[week % 3:] + "é"
        rows += [(week, sorted(set(rng.choices(items, k=rng.randrange(1, 5))) | ({"new"} if week == 3 and i % 2 else set())))
                 for i in range(size)]
    return rows


def border(baskets, found):
    """Infrequent itemsets whose every smaller subset is frequent, with their supports."""
    items = {i for b in baskets for i in b}
    singles = {(i,) for i in items if (i,) not in found}
    larger = {tuple(sorted(set(x) | {i})) for x in found for i in items if (i,) in found and i not in x} - set(found)
    larger = {x for x in larger if all(s in found for s in itertools.combinations(x, len(x) - 1))}
    return {x: sum(set(x) <= set(b) for b in baskets) for x in singles | larger}


@pytest.mark.parametrize("window", [None, 2])
def test_every_state_equals_full_mining(spark, window):
    rows = weekly_baskets()
    frame = spark.createDataFrame(rows, "batch_no int, items array<string>")
    store = SnapshotStore(spark, new_output_dir(spark, "exact"), STATE_COLUMNS)
    keep_exact(store, frame.where("batch_no <= 3"), fraction="0.2", window=window)
    keep_exact(store, frame, fraction="0.2", window=window)  # goes on after the third batch
    states = {}
    for r in store.history().collect():
        states.setdefault(r.batch_no, {})[tuple(r["items"])] = r
    reports = {r.batch_no: r for r in batch_reports(store).collect()}
    assert set(states) == set(reports) == {1, 2, 3, 5, 6}
    before = {}
    for week in sorted(states):
        baskets = [b for w, b in rows if w <= week and (window is None or w > week - window)]
        least = max(5, -(-len(baskets) // 5))
        found = frequent(baskets, least)
        edge = border(baskets, found)
        state = states[week]
        assert {x: r.support for x, r in state.items() if r.frequent} == found
        assert {x: r.support for x, r in state.items() if not r.frequent} == edge
        promoted = {x for x in found if x in before}
        assert {x for x, r in state.items() if r.promoted} == promoted
        report = reports[week]
        assert (report.baskets, report.min_support, report.reread) == (len(baskets), least, bool(promoted))
        before = edge
    assert not all(r.reread for r in reports.values()) and any(r.reread for r in reports.values())
