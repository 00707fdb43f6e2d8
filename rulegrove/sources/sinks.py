"""Text sinks.  Text forms cannot escape, so items containing a comma or a
line break are refused with an error instead of being written unreadably."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.functions.expressions import itemset_text, rule_text


def _unwritable(items: str) -> Column:
    return F.exists(F.col(items), lambda x: x.rlike("[,\r\n]"))


def guarded(value: Column, items: list[str], what: str) -> Column:
    """``value``, or a task error when any item would break the text form."""
    bad = None
    for c in items:
        test = _unwritable(c)
        bad = test if bad is None else (bad | test)
    return F.when(bad, F.raise_error(F.lit(
        f"{what}: an item contains a comma or a line break and cannot be "
        "written as text"))).otherwise(value)


def basket_text(df: DataFrame, items_col: str = "row_values") -> Column:
    return guarded(F.array_join(F.col(items_col), ","), [items_col], "baskets")


def write_baskets(df: DataFrame, path: str, *, items_col: str = "row_values",
                  partition_by: list[str] | None = None) -> None:
    """Write ``item,item,...`` lines, one folder per ``partition_by`` value."""
    partition_by = list(partition_by or [])
    out = df.select(*partition_by, basket_text(df, items_col).alias("value"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def itemsets_text_frame(df: DataFrame) -> DataFrame:
    """``level`` and ``item,item<TAB>support`` per itemset."""
    return df.select(F.size("items").alias("level"),
                     guarded(itemset_text("items", "support"), ["items"],
                             "itemsets").alias("value"))


def write_itemsets(df: DataFrame, path: str) -> None:
    """Write itemsets as text, one folder (``level=k``) per itemset size."""
    itemsets_text_frame(df).write.mode("errorifexists").partitionBy("level").text(path)


def rules_text_frame(df: DataFrame) -> DataFrame:
    return df.select(guarded(rule_text("antecedent", "consequent", "confidence"),
                             ["antecedent", "consequent"], "rules").alias("value"))


def write_rules(df: DataFrame, path: str) -> None:
    """Write ``{a,b}--->{c}<TAB>confidence`` lines."""
    rules_text_frame(df).write.mode("errorifexists").text(path)
