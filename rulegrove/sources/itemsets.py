"""Stored itemset lines: ``item,item,...<TAB>support``.

A line is cut at its last tab, so items may themselves contain tabs.  The
support must be ASCII digits with a value of at least 1; the item part is
split at commas, empty items dropped, and must give at least one item.
Lines failing a test are quarantined with a reason instead of being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.expressions import canonical_items, split_items

_LAST_TAB = r"(?s)^(.*)\t([^\t]*)$"

# Reference SQL (DuckDB dialect) for the readable lines of the
# ``stored_itemsets`` table: state_name, file_name, level, items, support.
STORED_ITEMSETS_SQL = """
WITH cut AS (
    SELECT state_name, file_name, level,
           regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 1) AS head,
           regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 2) AS tail
    FROM stored_itemsets WHERE contains(line, chr(9))),
parsed AS (
    SELECT state_name, file_name, level, tail, TRY_CAST(tail AS BIGINT) AS support,
           list_sort(list_distinct(list_filter(string_split(head, ','), lambda x: x <> '')))
               AS items
    FROM cut)
SELECT state_name, file_name, level, items, support FROM parsed
WHERE regexp_full_match(tail, '[0-9]+') AND support >= 1 AND len(items) > 0
"""


def itemset_line_status(df: DataFrame, *, line_col: str = "line") -> DataFrame:
    """Add ``items``, ``support`` and ``reason`` (NULL for readable lines)."""
    line = F.col(line_col)
    has_tab = F.instr(line, "\t") > 0
    head = F.regexp_extract(line, _LAST_TAB, 1)
    tail = F.regexp_extract(line, _LAST_TAB, 2)
    digits = tail.rlike(r"^[0-9]+\z")
    value = tail.try_cast("bigint")
    items = canonical_items(split_items(head))
    reason = (F.when(line.isNull() | (line == ""), F.lit("empty_line"))
              .when(~has_tab, F.lit("no_tab"))
              .when(tail == "", F.lit("missing_support"))
              .when(~digits, F.lit("bad_support"))
              .when(value.isNull(), F.lit("support_overflow"))
              .when(value < 1, F.lit("zero_support"))
              .when(F.size(items) == 0, F.lit("no_item")))
    return df.withColumns({
        "items": F.when(reason.isNull(), items),
        "support": F.when(reason.isNull(), value),
        "reason": reason,
    })


def parse_itemset_lines(df: DataFrame, *, line_col: str = "line",
                        keep: list[str] | None = None) -> DataFrame:
    """The readable lines as ``keep + [items, support]``; one row per line,
    so an itemset stored twice or in two orders gives two rows."""
    keep = list(keep if keep is not None else [c for c in df.columns if c != line_col])
    return (itemset_line_status(df, line_col=line_col)
            .where(F.col("reason").isNull())
            .select(*keep, "items", "support"))


def quarantined_itemset_lines(df: DataFrame, *, line_col: str = "line",
                              keep: list[str] | None = None) -> DataFrame:
    """The unreadable lines with their ``reason``."""
    keep = list(keep if keep is not None else [c for c in df.columns if c != line_col])
    return (itemset_line_status(df, line_col=line_col)
            .where(F.col("reason").isNotNull())
            .select(*keep, line_col, "reason"))


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Scan itemset text files of all level folders below ``path``."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .withColumn("file_name", F.input_file_name()))
    return parse_itemset_lines(lines, line_col="value", keep=["file_name"])
