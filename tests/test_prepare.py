from pyspark.sql import functions as F

from rulegrove.functions.spec import ColumnSpec
from rulegrove.operators import prepare as prep

FIELDS = ["id", "age", "colour", "children", "channel"]
SPEC = ColumnSpec.from_lines("f1", [
    (1, "Delete"),
    (2, "Integer,young:<-30,mid:30-49,senior:>-49"),
    (3, "Alphanumeric,red,blue,green"),
    (4, "Integer,none:=-0,some:1-9"),
    (5, "Alphanumeric,web,shop"),
], FIELDS)

F1_ROWS = [
    ("1", "25", "red", "0", "web"),
    ("2", "29", '"red"', "0", "web"),
    ("3", "30", "red", "2", "shop"),
    ("4", "49", "blue", "1", "shop"),
    ("5", "50", "blue", "3", "shop"),
    ("6", " 22 ", "blue", "0", "web"),
    ("7", "41", "?", "1", "web"),
    ("8", "35", "green", "12", "shop"),
    ("9", "64", "red", "2", "web"),
    ("10", "19", "green", "0", "shop"),
]


def records(spark, rows=F1_ROWS):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


def test_f1_ten_rows_eight_valid_seven_distinct(spark):
    df = records(spark)
    valid = prep.drop_invalid(df, SPEC, ["id"])
    assert valid.count() == 8
    distinct = {tuple(r.row_values) for r in prep.prepare(df, SPEC).collect()}
    assert distinct == {
        ("young", "red", "none", "web"), ("mid", "red", "some", "shop"),
        ("mid", "blue", "some", "shop"), ("senior", "blue", "some", "shop"),
        ("young", "blue", "none", "web"), ("senior", "red", "some", "web"),
        ("young", "green", "none", "shop")}


def test_first_bin_wins_and_equal_bins_compare_values(spark):
    rule = ColumnSpec.from_lines("b", [(1, "Integer,x:1-10,y:5-20,k:=-1000")], ["v"]).rules[0]
    df = spark.createDataFrame([("7",), ("15",), ("1000",), ("?",), ("1.5",), ("",), (None,), ("-3",)], "v string")
    got = [r.label for r in prep.discretize(df, "v", rule, "label").collect()]
    assert got == ["x", "y", "k", None, None, None, None, None]


def test_domain_is_exact_membership(spark):
    rule = ColumnSpec.from_lines("d", [(1, "Alphanumeric,red,blue")], ["v"]).rules[0]
    df = spark.createDataFrame([("re",), ("num",), ("",), (None,), ("red",), ('"blue"',), ("Red",)], "v string")
    assert [r.valid for r in prep.validate_domain(df, "v", rule).collect()] == [
        False, False, False, False, True, True, False]


def test_distinct_is_positional(spark):
    spec = ColumnSpec.from_lines("p", [(1, "Alphanumeric,a,b"), (2, "Alphanumeric,a,b")], ["x", "y"])
    df = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "b")], "x string, y string")
    rows = prep.prepare(df, spec)
    assert rows.count() == 2
    baskets = prep.to_baskets(rows, keep=[])
    assert sorted(r.items for r in baskets.collect()) == [["a", "b"], ["a", "b"]]


def test_equal_values_in_two_fields_count_once_unless_qualified(spark):
    spec = ColumnSpec.from_lines("q", [(1, "Alphanumeric,yes"), (2, "Alphanumeric,yes")], ["x", "y"])
    df = spark.createDataFrame([("yes", "yes")], "x string, y string")
    plain = prep.to_baskets(prep.prepare(df, spec), keep=[]).first()
    assert plain.items == ["yes"] and plain.width == 2
    qualified = prep.drop_invalid(df, spec, [], qualify=True).first().row_values
    assert sorted(qualified) == ["x=yes", "y=yes"]


def test_rejections_give_first_failing_field_and_reason(spark):
    rows = F1_ROWS + [("11", "x1", "pink", "0", "web"), ("12", "40", None, "1", "web"),
                      ("13", "40", "red", "99", "web"), ("14", "40", '""', "1", "web")]
    got = {r.id: (r.position, r.field, r.reason, r.raw)
           for r in prep.rejections(records(spark, rows), SPEC, ["id"]).collect()}
    assert got == {"7": (3, "colour", "not_in_domain", "?"), "8": (4, "children", "no_bin", "12"),
                   "11": (2, "age", "not_integer", "x1"), "12": (3, "colour", "missing", None),
                   "13": (4, "children", "no_bin", "99"), "14": (3, "colour", "missing", '""')}


def test_strip_quotes_everywhere_only_double_quotes(spark):
    df = spark.createDataFrame([('a"b"', "'x'"), ('""', None)], "p string, q string")
    got = prep.strip_quotes(df, ["p", "q"]).collect()
    assert [(r.p, r.q) for r in got] == [("ab", "'x'"), ("", None)]


def test_dedupe_off_keeps_every_valid_row(spark):
    rows = prep.prepare(records(spark), SPEC, dedupe=False)
    assert rows.count() == 8
    copies = prep.prepare(records(spark), SPEC, copies=True)
    assert copies.agg(F.sum("copies")).first()[0] == 8


def test_records_are_prepared_once_for_test_and_result(spark):
    from rulegrove.functions.spec import ColumnSpec
    from rulegrove.operators.prepare import drop_invalid

    spec = ColumnSpec.from_lines("made_up", [(1, "Alphanumeric,a,b")], ["letter"])
    kept = drop_invalid(spark.createDataFrame([(1, '"a"'), (2, "c"), (3, None)], "id int, letter string").repartition(2), spec, ["id"])
    assert [(r.id, r.row_values) for r in kept.collect()] == [(1, ["a"])]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Filter" in step and "translate" in step]
