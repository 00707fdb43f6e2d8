"""One run of the whole program from text files to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.spec import ColumnSpec
from rulegrove.operators.incremental import merge_itemsets, sum_itemsets
from rulegrove.operators.itemsets import frequent_itemsets, min_support_count
from rulegrove.operators.prepare import prepare, to_baskets
from rulegrove.operators.rules import association_rules
from rulegrove.plans.records import with_rejection_reason
from rulegrove.plans.tables import SUPPORT_FLOOR, SURVEY_FIELDS
from rulegrove.session import materialize
from rulegrove.sources.itemsets import parse_itemset_lines, quarantined_itemset_lines
from rulegrove.sources.records import parse_record_lines
from rulegrove.sources.sinks import write_itemsets, write_rules


def read_spec_file(spark: SparkSession, path: str, fields: list[str]) -> ColumnSpec:
    """A column spec from a text file with one line per record field."""
    lines = spark.read.text(path, wholetext=True).first()[0].splitlines()
    return ColumnSpec.from_lines(path, list(enumerate(lines, 1)), fields)


def _minimum(value: int | str, n: int) -> int:
    """A number of baskets, or a share of ``n`` such as "0.02" with its floor."""
    return value if isinstance(value, int) else min_support_count(n, value, SUPPORT_FLOOR)


def run_files(spark: SparkSession, spec_path: str, records_path: str, itemsets_path: str | None, out_path: str, *,
              min_support: int | str, merged_min_support: int | str, min_confidence: float,
              fields: list[str] | None = None) -> None:
    """Take a delivery of record files into the itemsets of earlier runs.

    Reads a spec file, delimited record lines and the ``itemsets`` folder of an
    earlier run (None for the first run without any).  The new folder
    ``out_path`` gets ``itemsets`` (``item,item<TAB>support``, one folder per
    size), ``rules`` (``{a}--->{b}<TAB>confidence``) and ``quarantine`` with the
    record and itemset lines that cannot be used and why.  Nothing that was
    read is changed, so a failed run can be repeated into another folder.

    Minimum supports are numbers of baskets or, as text, shares of the
    delivery's distinct prepared rows.  A delivery without a valid record
    leaves the itemsets as they are.
    """
    fields = fields or SURVEY_FIELDS
    spec = read_spec_file(spark, spec_path, fields)
    lines = spark.read.text(records_path)
    with_rejection_reason(lines, spec, ["value"], "value").withColumnRenamed("value", "line") \
        .write.parquet(f"{out_path}/quarantine/records")
    baskets = to_baskets(prepare(parse_record_lines(lines, fields, line_col="value"), spec), keep=[]).select("items")
    baskets = materialize(baskets, "delivered-baskets")
    n = baskets.count()

    stored = None
    if itemsets_path is not None:
        earlier = spark.read.option("recursiveFileLookup", "true").text(itemsets_path)
        quarantined_itemset_lines(earlier, line_col="value", keep=[]).write.parquet(f"{out_path}/quarantine/itemsets")
        stored = parse_itemset_lines(earlier, line_col="value", keep=[])
    if n:
        # Records share most of their values, which suits FP-growth better than mining by level.
        mined = frequent_itemsets(baskets, _minimum(min_support, n), method="fpgrowth")
        state = merge_itemsets(stored, mined, _minimum(merged_min_support, n))
    else:
        state = sum_itemsets(stored if stored is not None else spark.createDataFrame([], "items array<string>, support bigint"))
    state = materialize(state, "merged-itemsets")
    write_itemsets(state, f"{out_path}/itemsets")
    write_rules(association_rules(state, min_confidence), f"{out_path}/rules")


def written_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """``kind`` (itemset or rule) and ``value`` of every line that a run wrote."""
    itemsets = spark.read.option("recursiveFileLookup", "true").text(f"{out_path}/itemsets")
    rules = spark.read.text(f"{out_path}/rules")
    return itemsets.select(F.lit("itemset").alias("kind"), "value").union(rules.select(F.lit("rule"), "value"))
