"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.spec import ColumnSpec
from rulegrove.operators.itemsets import min_support_count
from rulegrove.session import materialize
from rulegrove.sources.baskets import distinct_baskets, parse_basket_lines
from rulegrove.sources.itemsets import parse_itemset_lines
from rulegrove.sources.specs import load_spec

# The eleven positional fields of a household survey record, in spec order.
SURVEY_FIELDS = [
    "respondent_ref", "age", "sex", "marital", "occupation", "hours_week",
    "children", "tenure", "channel", "region", "income_band",
]

# Share of baskets an itemset must reach in the basket jobs, and the floor
# below which no absolute threshold goes.
BASKET_FRACTION = "0.01"
SUPPORT_FLOOR = 5


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spec(spark: SparkSession, base: str, name: str) -> ColumnSpec:
    return load_spec(table(spark, base, "column_specs"), name, SURVEY_FIELDS)


def basket_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per basket id with at least one item:
    ``basket_id, store_code, batch_no, items``."""
    raw = table(spark, base, "basket_lines").select("basket_id", "store_code", "batch_no", "line")
    parsed = parse_basket_lines(distinct_baskets(raw), keep=["basket_id", "store_code", "batch_no"])
    return parsed.drop("n_tokens")


def basket_table(spark: SparkSession, base: str) -> DataFrame:
    """The basket rows, written once for jobs that read them several times."""
    return materialize(basket_rows(spark, base), "baskets")


def basket_threshold(baskets: DataFrame, fraction: str = BASKET_FRACTION) -> tuple[int, int]:
    """Number of baskets and the absolute minimum support."""
    n = baskets.count()
    return n, min_support_count(n, fraction, SUPPORT_FLOOR)


def stored_itemsets(spark: SparkSession, base: str, state_name: str) -> DataFrame:
    """Readable stored lines of one state: ``file_name, level, items, support``."""
    lines = table(spark, base, "stored_itemsets").where(F.col("state_name") == state_name)
    return parse_itemset_lines(lines.select("file_name", "level", "line"),
                               keep=["file_name", "level"])
