import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bruteforce import frequent
from frames import as_dict, baskets_frame
from rulegrove.operators.sketches import heavy_items, sampled_itemsets


def skewed_rows(seed, n=3000):
    rnd = random.Random(seed)
    vocab = [f"p{j}" for j in range(400)]
    weights = [1.0 / (j + 1) for j in range(400)]
    return [sorted(set(rnd.choices(vocab, weights, k=rnd.randint(1, 12)))) for _ in range(n)]


def test_heavy_items_bounds(spark):
    rows = skewed_rows(4)
    n = len(rows)
    truth = Counter(i for r in rows for i in r)
    got = as_dict(heavy_items(baskets_frame(spark, rows).repartition(6), min_fraction=0.05,
                              epsilon=0.01), "item", "support_estimate")
    for item, c in truth.items():
        if c >= 0.05 * n:
            assert item in got
        if c < 0.04 * n:
            assert item not in got
    for item, est in got.items():
        assert truth[item] - 0.01 * n <= est <= truth[item]


def test_sampled_itemsets_bounds(spark):
    # 50 copies of each basket, so that the sample is a part of the table.
    rows = skewed_rows(5)
    s = 120 * 50
    truth = {x: 50 * v for x, v in frequent(rows, int(0.8 * 120)).items()}
    many = baskets_frame(spark, rows).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
    got = as_dict(sampled_itemsets(many.select("items"), s), "items", "support_estimate")
    for x, v in truth.items():
        if v >= 1.2 * s:
            assert x in got
    for x, est in got.items():
        assert x in truth and abs(est - truth[x]) <= 0.1 * truth[x]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_items_and_size_deciles(spark, data_dir, folder):
    import pyarrow.parquet as pq

    from bruteforce import basket_sets
    from rulegrove.plans import baskets as B

    rows = pq.read_table(data_dir / folder / "basket_lines.parquet").to_pylist()
    store = {r["basket_id"]: r["store_code"] for r in rows}
    baskets = basket_sets(rows)
    exact = {}
    for bid, (_, held) in baskets.items():
        exact.setdefault(store[bid], set()).update(held)
    base = str(data_dir / folder)
    got = {r.store_code: r.distinct_items
           for r in B.approx_distinct_items_per_store_job(spark, base).collect()}
    assert set(got) == set(exact)
    for st, items in exact.items():
        assert abs(got[st] - len(items)) <= 0.05 * len(items), st

    sizes = {}
    for batch, held in baskets.values():
        sizes.setdefault(batch, []).append(len(held))
    got = B.approx_basket_size_quantiles_job(spark, base).collect()
    assert {(r.batch_no, round(r.q, 1)) for r in got} == \
        {(b, round(0.1 * i, 1)) for b in sizes for i in range(1, 10)}
    for r in got:
        batch = sorted(sizes[r.batch_no])
        n = len(batch)
        # Ranks lo+1 .. hi hold the estimated value.
        lo = sum(1 for x in batch if x < r.size_estimate)
        hi = sum(1 for x in batch if x <= r.size_estimate)
        assert hi > lo, r
        assert r.q * n - 0.01 * n <= hi and lo <= r.q * n + 0.01 * n, r


def test_sampled_itemsets_on_tables(spark, data_dir):
    """A real sample of the largest table, against the exact itemsets."""
    from rulegrove.operators.itemsets import min_support_count
    from rulegrove.plans import baskets as B

    base = str(data_dir / "sf0.1")
    s = min_support_count(B.read_baskets_job(spark, base).count(), "0.01")
    exact = as_dict(B.frequent_itemsets_job(spark, base), "items", "support")
    got = as_dict(B.sampled_frequent_itemsets_job(spark, base), "items", "support_estimate")
    assert {i for i, n in exact.items() if n >= 1.2 * s} <= set(got)
    assert any(got[i] != n for i, n in exact.items() if i in got)
    for items, estimate in got.items():
        if items in exact:
            assert abs(estimate - exact[items]) <= 0.1 * exact[items], items
        else:  # below the threshold, but not by far
            assert 0.9 * s <= estimate <= 1.1 * s, items


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_item_supports_on_tables(spark, data_dir, folder):
    import pyarrow.parquet as pq

    from bruteforce import basket_sets
    from rulegrove.plans import baskets as B

    baskets = basket_sets(pq.read_table(data_dir / folder / "basket_lines.parquet").to_pylist())
    n = len(baskets)
    true = Counter(i for _, held in baskets.values() for i in held)
    got = {r.item: r.support_estimate
           for r in B.approx_item_supports_job(spark, str(data_dir / folder)).collect()}
    assert {i for i, c in true.items() if c >= 0.01 * n} <= set(got)
    for item, estimate in got.items():
        assert true[item] >= 0.009 * n, item
        assert abs(estimate - true[item]) <= 0.001 * n, item
