import pytest
from pyspark.sql import functions as F

from rulegrove.functions.expressions import double_text, rule_text
from rulegrove.sources.baskets import parse_basket_lines
from rulegrove.sources.itemsets import itemset_line_status, parse_itemset_lines, read_itemsets
from rulegrove.sources.records import parse_record_lines
from rulegrove.sources.sinks import write_baskets, write_itemsets
from rulegrove.session import new_output_dir


def test_record_lines_quoted_commas_and_widths(spark):
    lines = spark.createDataFrame([
        (1, 'a,"b,c",d'), (2, '"x",,"z"'), (3, "a,b"), (4, "a,b,c,d"), (5, None), (6, ""),
        (7, '"a"b,c,d'), (8, ' p , q ,r')], "id long, line string")
    got = {r.id: (r.f1, r.f2, r.f3) for r in parse_record_lines(lines, ["f1", "f2", "f3"], keep=["id"]).collect()}
    assert got == {1: ("a", "b,c", "d"), 2: ("x", None, "z"), 7: ('"a"b', "c", "d"), 8: (" p ", " q ", "r")}


def test_basket_lines_skip_empty_tokens(spark):
    lines = spark.createDataFrame([(1, "a,,b,"), (2, ",,"), (3, None), (4, "b, a,a,A")],
                                  "basket_id long, line string")
    got = {r.basket_id: (r.items, r.n_tokens) for r in parse_basket_lines(lines).collect()}
    assert got == {1: (["a", "b"], 2), 4: ([" a", "A", "a", "b"], 4)}


def test_itemset_lines_cut_at_last_tab(spark):
    lines = spark.createDataFrame([
        ("a\tb,c\t12",), ("b,a\t3",), ("a\t1.5",), ("a\t-2",), ("a\t0",), ("a",), ("",), (",\t4",),
        ("a\t",), ("a,,a\t7",)], "line string")
    status = {r.line: (r.items, r.support, r.reason) for r in itemset_line_status(lines).collect()}
    assert status["a\tb,c\t12"] == (["a\tb", "c"], 12, None)
    assert status["b,a\t3"] == (["a", "b"], 3, None)
    assert status["a,,a\t7"] == (["a"], 7, None)
    for bad in ("a\t1.5", "a\t-2", "a\t0", "a", "", ",\t4", "a\t"):
        assert status[bad][2] is not None


def test_itemsets_round_trip_through_text(spark):
    found = spark.createDataFrame([(["a", "b"], 5), (["c"], 9), (["x\ty", "z"], 2)],
                                  "items array<string>, support bigint")
    out = new_output_dir(spark, "test-itemsets-text")
    write_itemsets(found, out)
    back = read_itemsets(spark, out)
    assert sorted((tuple(r.items), r.support) for r in back.collect()) == [
        (("a", "b"), 5), (("c",), 9), (("x\ty", "z"), 2)]


def test_text_sinks_refuse_commas(spark):
    rows = spark.createDataFrame([(1, ["a,b", "c"])], "batch_no int, row_values array<string>")
    with pytest.raises(Exception):
        write_baskets(rows, new_output_dir(spark, "test-refuse"), partition_by=["batch_no"])


def test_rule_text_removes_spaces_and_writes_shortest_double(spark):
    df = spark.createDataFrame([(["small ring"], ["A", "F"], 0.75), (["a"], ["b"], 1.0),
                                (["ü b"], ["c"], 2 / 3)],
                               "antecedent array<string>, consequent array<string>, confidence double")
    got = [r.t for r in df.select(rule_text("antecedent", "consequent", "confidence").alias("t")).collect()]
    assert got == ["{smallring}--->{A,F}\t0.75", "{a}--->{b}\t1.0", "{üb}--->{c}\t" + repr(2 / 3)]


def test_double_text_reads_back(spark):
    values = [0.1, 0.5, 1 / 3, 0.123456789, 5 / 7, 1.0, 0.05]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", double_text("v").alias("t")).collect():
        assert float(r.t) == r.v and r.t == repr(r.v)
