"""Lexical search and the comparison of sources against plain Python."""
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rulegrove.llm import divergence, search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
RNG = random.Random(5)
WORDS = ["River", "stone", "é梦", "ÉTÉ", "x1", "window", "a-b", "the", "the", "The", "garden's"]
TEXTS = [None, "", " .,;\x00\x7f", "stone", "stone", "STONE stone", "the " * 20_000, *(
    " ".join(RNG.choices(WORDS, k=RNG.randrange(1, 40))) for _ in range(80))]


def terms(pattern, text):
    return Counter(re.findall(pattern, (text or "").translate(LOWER)))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "", None][i % 4], "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "stone the", "en", "a", "x", 1)], "doc_id long, text string, lang string, "
                                 "source string, term string, count long").repartition(3)


def plain_search(texts, queries, top):
    held = [terms(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t) for t in texts]
    n_docs, total = sum(map(bool, held)), sum(c.total() for c in held)
    df = Counter(t for c in held for t in c)
    for name, text in queries:
        scores = []
        for i, c in enumerate(held[:-1]):  # the last one has no id
            m = 25 + 75 * c.total() * n_docs // total
            scores.append((-sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t, n in terms(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text).items()), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1):
            yield name, rank, i, -score


@pytest.mark.parametrize("block", [512, 2])
def test_search(spark, docs, block, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_QUERIES", block)
    queries = [("q1", "The stone, the RIVER"), ("q2", None), ("q3", "nowhere"), ("q4", "été ÉTÉ x1 " * 3000), ("q5", "")]
    found = search.search(docs, spark.createDataFrame(queries, "item_id string, text string"), top=7)
    expected = list(plain_search([*TEXTS, "stone the"], queries, 7))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_products_are_exact_beyond_float64():
    rng = np.random.default_rng(1)
    values, weights = rng.integers(0, 10**6, (5, 40)), rng.integers(0, 10**10, (40, 3))
    assert (search.exact_product(values, weights) == values @ weights).all()


def test_search_in_and_for_nothing(spark, docs):
    queries = spark.createDataFrame([(1, "stone")], "item_id int, text string")
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0


def plain_divergence(rows, least, top):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = terms(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang or "", source or ""].update(found)
        held[lang or ""].update(found.keys())
    for lang, df in held.items():
        kept = [t for t, n in df.items() if n >= least]

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 5) // (sum(count[k] for k in kept) + 5 * len(kept)) for t in kept}

        p = {s: shares(c) for (g, s), c in groups.items() if g == lang}
        q = shares(sum((c for (g, _), c in groups.items() if g == lang), Counter()))
        for s in p:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in p if o != s)
            more = sorted((q[t] - p[s][t], t.encode(), t) for t in kept if groups[lang, s][t] and p[s][t] > q[t])[:top]
            yield from ((lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1))
            yield from ((lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(more, 1))


@pytest.mark.parametrize("shard", [10, 10**6])
@pytest.mark.parametrize("least, top", [(3, 50), (10, 2), (1000, 50)])
def test_divergence(docs, least, top, shard, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_COUNTS", shard)
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    found = divergence.source_divergence(docs, least, top)
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(rows, least, top))


def test_counts_and_blocks_do_not_depend_on_memory_limits(monkeypatch):
    texts = pa.record_batch({"lang": ["en"] * 3000, "source": ["a", "b", "c"] * 1000, "text": [
        " ".join("".join(RNG.choices("abcd", k=2)) for _ in range(5)) for _ in range(3000)]})
    counts = pa.Table.from_batches(divergence._partial_counts(iter([texts])))
    assert len(counts) == len(divergence._merged([counts]))
    groups = pa.table({"lang": ["en"] * 3, "source": ["c", "a", "b"], "total": [5000] * 3, "terms": [16] * 3})
    used = counts.filter(pc.not_equal(counts["term"], ""))
    compared = divergence._compare(used, groups, 50)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 20)
    parts = pa.Table.from_batches(divergence._partial_counts(iter([texts])))
    assert len(parts) > len(counts) and rows_of(divergence._merged([parts])) == rows_of(counts)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 8)
    assert rows_of(divergence._compare(used, groups, 50)) == rows_of(compared)


def rows_of(table):
    return sorted(tuple(r.values()) for r in table.to_pylist())


def test_shares_are_exact_for_large_counts():
    count, total, kept = 10**14 + 7, 8 * 10**15, 10**6
    assert divergence.billionths(np.int64(count), np.int64(total), kept) == 1 + 10**9 * (count + 5) // (total + 5 * kept)


def test_divergence_of_nothing(docs):
    assert divergence.source_divergence(docs.limit(0)).count() == 0
