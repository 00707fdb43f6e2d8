"""Mining households, whose records share most of their values."""

import random

import pytest

from bruteforce import SURVEY_FIELDS, frequent, parse_spec, prepare_record
from frames import as_dict
from rulegrove.operators.basis import rule_basis
from rulegrove.plans import household
from rulegrove.session import new_output_dir


@pytest.fixture
def no_fpgrowth(monkeypatch):
    from pyspark.ml.fpm import FPGrowth

    def sends_records_on(*_):
        raise AssertionError("every record would be shuffled several times")

    monkeypatch.setattr(FPGrowth, "fit", sends_records_on)


def test_household_itemsets_do_not_send_records_on(spark, no_fpgrowth):
    baskets = spark.createDataFrame([(["a", "b"],)] * 5 + [(["a", "c"],)] * 4, "items array<string>")
    assert as_dict(household._household_itemsets(baskets)) == {("a",): 9, ("b",): 5, ("a", "b"): 5}


def household_tables(spark, records):
    """A folder with the records and two specs that bin the age differently."""
    kept = {"age": ("Integer,under_40:<-40,from_40:>-39", "Integer,under_60:<-60,from_60:>-59"),
            "tenure": ("Alphanumeric,own,rent", "Alphanumeric,own,rent,other"),
            "channel": ("Alphanumeric,web,phone,visit", "Delete")}
    specs = [(name, i, kept.get(field, ("Delete", "Delete"))[k])
             for k, name in enumerate(["household_v1", "household_v2"]) for i, field in enumerate(SURVEY_FIELDS, 1)]
    base = new_output_dir(spark, "household-tables")
    spark.createDataFrame(specs, "spec_name string, position int, spec_line string").write.parquet(f"{base}/column_specs.parquet")
    schema = "record_id long, " + ", ".join(f"{f} string" for f in SURVEY_FIELDS)
    rows = [(i, *(r.get(f) for f in SURVEY_FIELDS)) for i, r in enumerate(records)]
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/survey_records.parquet")
    return base, [parse_spec([(i, line) for n, i, line in specs if n == name]) for name in ("household_v1", "household_v2")]


def basis_rows(rules):
    return sorted((r.antecedent, r.consequent, r.support, r.confidence) for r in rules.collect())


def test_rule_basis_of_odd_records(spark, no_fpgrowth, monkeypatch):
    """Missing, quoted, invalid and repeated values; all of them are made up for this test."""
    monkeypatch.setattr(household, "SUPPORT_FLOOR", 2)
    rng = random.Random(3)
    records = [{"age": rng.choice(["25", '"45"', " 70 ", "-3", "x", "", None]), "tenure": rng.choice(["own", 'r"ent', "other", None]),
                "channel": rng.choice(["web", "phone", "visit", "", None])} for _ in range(300)]
    base, specs = household_tables(spark, records * 2)
    baskets = set()
    for r in records:
        values = [prepare_record(s, dict.fromkeys(SURVEY_FIELDS) | r)[0] for s in specs]
        if None not in values:
            baskets.add(frozenset(values[0] + values[1]))
    found = frequent(baskets, 2)
    expected = basis_rows(rule_basis(spark.createDataFrame([(list(x), n) for x, n in found.items()], "items array<string>, support long"), 0.3))
    assert basis_rows(household.household_rule_basis_job(spark, base)) == expected and len(expected) > 10


def test_no_valid_record_gives_no_rule(spark, no_fpgrowth):
    base, _ = household_tables(spark, [{"age": "25", "tenure": None, "channel": "web"}])
    assert household.household_rule_basis_job(spark, base).count() == 0
