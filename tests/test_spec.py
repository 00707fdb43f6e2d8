import pytest

from rulegrove.functions.spec import ColumnSpec, parse_spec_line


def test_integer_bins_stop_at_empty_cell_and_ignore_quotes():
    kind, domain, bins = parse_spec_line('"Integer","a:<-5",b:5-9,,c:>-9')
    assert kind == "Integer" and domain == ()
    assert [(b.label, b.op, b.lo, b.hi) for b in bins] == [("a", "lt", 5, None), ("b", "between", 5, 9)]


def test_negative_bounds_and_equality_bins():
    _, _, bins = parse_spec_line("Integer,neg:-10--1,zero:=-0,big:>-1000")
    assert [(b.op, b.lo, b.hi) for b in bins] == [("between", -10, -1), ("eq", 0, None), ("gt", 1000, None)]


def test_alphanumeric_domain_keeps_case_and_spaces():
    kind, domain, _ = parse_spec_line('Alphanumeric,"own", Rent,other')
    assert kind == "Alphanumeric" and domain == ("own", " Rent", "other")


def test_unknown_kind_is_an_error():
    with pytest.raises(ValueError):
        parse_spec_line("Float,1,2")


def test_bad_bin_is_an_error():
    with pytest.raises(ValueError):
        parse_spec_line("Integer,a:1-")


def test_spec_positions_map_to_fields():
    s = ColumnSpec.from_lines("x", [(2, "Alphanumeric,a"), (1, "Delete")], ["id", "value"])
    assert [r.field for r in s.kept] == ["value"]
    with pytest.raises(ValueError):
        ColumnSpec.from_lines("x", [(3, "Delete")], ["id", "value"])
