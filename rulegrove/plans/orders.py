"""Jobs over orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.operators.value import valuable_groups
from rulegrove.plans.tables import table


def brand_groups_by_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    """The groups of brands that bring 0.2% of all revenue when bought in one order."""
    parts = table(spark, base, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("item"))
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    lines = (table(spark, base, "lineitem").join(parts, "l_partkey")
             .select(F.col("l_orderkey").alias("basket"), "item", revenue.cast("double").alias("value"))
             .where(F.col("item").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")))
    return valuable_groups(lines, 0.002).select(
        F.col("items").alias("brands"), F.col("baskets").alias("orders"), F.col("value").alias("revenue"))
