"""Jobs against their reference SQL, run by DuckDB over the same Parquet
tables (the regular tables and the ones with odd rows)."""

import duckdb
import pytest

from rulegrove.plans import baskets as B
from rulegrove.plans import household as H
from rulegrove.plans import state as S

TABLES = ["basket_lines", "stored_itemsets", "survey_records"]

CASES = {
    "read_baskets": (B.read_baskets_job, B.READ_BASKETS_SQL),
    "item_counts": (B.item_counts_job, B.ITEM_COUNTS_SQL),
    "frequent_items": (B.frequent_items_job, B.FREQUENT_ITEMS_SQL),
    "basket_size_histogram": (B.basket_size_histogram_job, B.BASKET_SIZE_HISTOGRAM_SQL),
    "item_counts_by_batch": (B.item_counts_by_batch_job, B.ITEM_COUNTS_BY_BATCH_SQL),
    "late_baskets_per_batch": (B.late_baskets_per_batch_job, B.LATE_BASKETS_PER_BATCH_SQL),
    "count_support": (B.count_support_job, B.COUNT_SUPPORT_SQL),
    "item_variants": (B.item_variants_job, B.ITEM_VARIANTS_SQL),
    "read_itemsets": (S.read_itemsets_job, S.READ_ITEMSETS_SQL),
    "canonical_itemsets": (S.canonical_itemsets_job, S.CANONICAL_ITEMSETS_SQL),
    "strip_quotes": (H.strip_quotes_job, H.STRIP_QUOTES_SQL),
}


def _norm(rows):
    def cell(v):
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, float):
            return round(v, 9)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = str(data_dir / folder)
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cursor = con.execute(sql)
    expected_cols = [d[0] for d in cursor.description]
    expected = _norm(cursor.fetchall())
    df = job(spark, base)
    assert df.columns == expected_cols
    assert _norm(df.collect()) == expected
