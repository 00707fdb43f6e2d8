"""Rare pairs, valuable groups, learned bins and fading counts against plain Python."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from rulegrove.functions.spec import parse_spec_line
from rulegrove.operators import value
from rulegrove.operators.learned_bins import bin_lines, learned_cuts
from rulegrove.operators.similar import rare_pairs
from rulegrove.operators.value import valuable_groups
from rulegrove.session import materialize, new_output_dir
from rulegrove.streaming.fading import fading_counts, start_fading_count_stream


def test_rare_pairs_keep_their_recall_and_exact_values(spark):
    rng = random.Random(4)
    baskets = [{f"p{i}" for i in rng.sample(range(60), 3)} for _ in range(1500)]
    for i in range(40):  # twins that meet more or less often
        for b in rng.sample(baskets, 12):
            b.add(f"a{i}")
            if rng.random() < i / 40:
                b.add(f"b{i}")
        for b in rng.sample(baskets, 4):
            b.add(f"b{i}")
    held = defaultdict(set)
    for n, b in enumerate(baskets):
        for item in b:
            held[item].add(n)
    rare = {i for i, s in held.items() if 5 <= len(s) < 30}
    wanted = {}
    for one, other in itertools.combinations(sorted(rare), 2):
        both = len(held[one] & held[other])
        if both / len(held[one] | held[other]) >= 0.2:
            wanted[one, other] = (both, both / len(held[one] | held[other]))
    frame = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets)], "basket_id long, items array<string>")
    found = {(r.first_item, r.second_item): (r.support, r.similarity) for r in rare_pairs(frame, 30, 0.2).collect()}
    assert found.items() <= wanted.items() and len(found) >= 0.9 * len(wanted) > 10
    assert rare_pairs(frame, 5, 0.2).count() == 0


def check_valuable_groups(spark, lines, share):
    """Compares the groups found in ``lines`` with those found by trying every one."""
    baskets = defaultdict(Counter)
    for basket, item, worth in lines:
        baskets[basket][item] += worth or 0
    items = sorted({i for _, i, _ in lines})
    least, expected = share * sum(v or 0 for *_, v in lines), {}
    for size in range(1, len(items) + 1):
        for group in itertools.combinations(items, size):
            holding = [b for b in baskets.values() if all(i in b for i in group)]
            worth = sum(b[i] for b in holding for i in group)
            if holding and worth >= least:
                expected[group] = (len(holding), worth)
    found = valuable_groups(spark.createDataFrame(lines, "basket long, item string, value double"), share).collect()
    assert {tuple(r["items"]): (r.baskets, pytest.approx(r.value)) for r in found} == expected and len(found) == len(expected)
    return expected


@pytest.fixture
def written(monkeypatch):
    """Names of the tables that the search for valuable groups writes."""
    names = []
    monkeypatch.setattr(value, "materialize", lambda df, name: names.append(name) or materialize(df, name))
    return names


@pytest.mark.parametrize("share", [0.01, 0.05, 0.3])
def test_valuable_groups(spark, share):
    rng = random.Random(6)
    check_valuable_groups(spark, [(rng.randrange(60), rng.choice("abcdefé"), float(rng.choice([1, 2, 5, 40]))) for _ in range(260)], share)


def test_short_baskets_are_written_once_and_their_groups_never(spark, written):
    rng = random.Random(7)
    lines = [(b, i, 1.0) for b in range(80) for i in rng.sample("abcdef", 3)]
    assert max(map(len, check_valuable_groups(spark, lines, 0.01))) == 3
    assert written == ["basket-values"] + ["group-values"] * 3


def test_groups_of_many_items_start_from_written_occurrences(spark, written):
    lines = [(b, i, float(n + 1)) for b in range(5) for n, i in enumerate("abcdefgh")]
    assert len(check_valuable_groups(spark, lines, 0.01)) == 255
    assert "group-occurrences" in written


def test_occurrences_of_closed_groups_are_left_out(spark, written):
    lines = [(b, i, 100.0 if i == "a" else 1.0) for b in range(5) for i in "abcd"]
    check_valuable_groups(spark, lines, 0.5)
    assert written == ["basket-values", "group-values", "group-occurrences"] + ["group-values"] * 3


def test_valuable_groups_of_odd_lines(spark):
    """Lines without a basket belong together, repeated lines all count, a line may be worth nothing."""
    lines = [(None, "a", 3.0), (None, "b", 2.0), (1, "a", 3.0), (1, "a", 3.0), (1, "b", 0.0), (2, "", 4.0), (2, "b", 1.0), (3, "a", None), (3, "a", 1.0)]
    assert check_valuable_groups(spark, lines, 0.1)["a", "b"] == (2, 11.0)


def test_no_lines_give_no_group(spark):
    assert valuable_groups(spark.createDataFrame([], "basket long, item string, value double"), 0.1).count() == 0


def entropy(classes):
    return -sum(n / len(classes) * math.log2(n / len(classes)) for n in Counter(classes).values())


def plain_cuts(rows):
    """Accepted cuts of ``(value, class)`` rows, by trying every one."""
    tried = []
    for cut in sorted({v for v, _ in rows})[1:]:
        low, high = [c for v, c in rows if v < cut], [c for v, c in rows if v >= cut]
        tried.append((round((len(low) * entropy(low) + len(high) * entropy(high)) / len(rows), 12), cut, low, high))
    if not tried:
        return []
    mean, cut, low, high = min(tried, key=lambda t: t[:2])
    every = [c for _, c in rows]
    kinds = [len(set(x)) for x in (every, low, high)]
    cost = (math.log2(len(rows) - 1) + math.log2(3 ** kinds[0] - 2) - kinds[0] * entropy(every)
            + kinds[1] * entropy(low) + kinds[2] * entropy(high)) / len(rows)
    if entropy(every) - mean <= cost:
        return []
    return plain_cuts([r for r in rows if r[0] < cut]) + [cut] + plain_cuts([r for r in rows if r[0] >= cut])


def test_learned_bins(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(900):
        age, size = rng.randrange(-5, 60), rng.randrange(4)
        likely = "low" if age < 0 else "mid" if age < 25 else "high" if age < 48 else "low"
        band = likely if rng.random() < 0.8 else rng.choice(["low", "mid", "high"])
        rows += [("age", age, band), ("size", size, band), ("one", 3, band)]
    frame = spark.createDataFrame(rows, "field string, value long, class string")
    cuts = learned_cuts(frame, ["low", "mid", "high"])
    lines = {r.field: r.spec_line for r in bin_lines(cuts, ["age", "size", "one", "none"]).collect()}
    expected = plain_cuts([(v, c) for f, v, c in rows if f == "age"])
    assert len(expected) >= 3 and plain_cuts([(v, c) for f, v, c in rows if f == "size"]) == []
    assert lines == {"size": "Delete", "one": "Delete", "none": "Delete", "age": "Integer," + ",".join(
        [f"age_{i}:<-{cut}" for i, cut in enumerate(expected, 1)] + [f"age_{len(expected) + 1}:>-{expected[-1] - 1}"])}
    assert len(parse_spec_line(lines["age"])[2]) == len(expected) + 1


def test_fading_counts_over_restarts(spark):
    rng, start = random.Random(9), datetime(2026, 1, 5)
    rows = []
    for i in range(600):
        at = start + timedelta(hours=i * 2)
        items = {rng.choice("abcdefgh")} | ({"early"} if i < 30 else set()) | ({"back"} if i < 30 or i > 560 else set())
        rows += [(i, at, ",".join(sorted(items)) if i % 50 else None)] * (2 if i % 7 == 0 else 1)
    path = new_output_dir(spark, "stream-input")
    schema = "basket_id long, loaded_at timestamp_ntz, line string"
    bounds = [0, 100, 101, 350, 500, len(rows)]
    out = new_output_dir(spark, "fading")
    for part, (a, b) in enumerate(zip(bounds, bounds[1:])):  # each start continues from the last one's checkpoint
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(f"{path}/part-{part}")
        query = start_fading_count_stream(spark.readStream.schema(schema).parquet(f"{path}/*"), out)
        query.awaitTermination()
        assert query.exception() is None
    true, end = Counter(), rows[-1][1]
    for _, at, line in set(rows):
        for item in (line or "").split(",") if line else []:
            true[item] += 0.5 ** ((end - at) / timedelta(days=7))
    found = {r["item"]: r.faded_support for r in fading_counts(spark, out, 0.0).collect()}
    assert "early" not in found and true["early"] < 0.5
    assert all(true[i] - 1 <= v <= true[i] + 1e-9 for i, v in found.items())
    assert {i for i, v in true.items() if v >= 1.5} <= set(found)
    assert {r["item"] for r in fading_counts(spark, out).collect()} == {i for i, v in found.items() if v >= 5}
