"""Column specs: one rule per positional record field.

A spec line is ``Delete``, ``Alphanumeric,v1,v2,...`` (the allowed values)
or ``Integer,label:bin,...``.  Bins are ``<-n`` (value < n), ``>-n``
(value > n), ``=-n`` (value = n) and ``lo-hi`` (lo <= value <= hi); the
hyphen is a separator, so bounds may themselves be negative.  Double quotes
in a spec line are ignored, the first matching bin wins and an empty cell
ends the bin list.

A spec is a handful of lines, so it is parsed once on the driver and its
rules become literals in the plan: every record is tested by JVM code, and
no spec lookup happens per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulegrove.functions.expressions import is_plain_integer, strip_quotes

DELETE = "Delete"
ALPHANUMERIC = "Alphanumeric"
INTEGER = "Integer"

_LESS = re.compile(r"^<-(-?[0-9]+)$")
_GREATER = re.compile(r"^>-(-?[0-9]+)$")
_EQUAL = re.compile(r"^=-(-?[0-9]+)$")
_RANGE = re.compile(r"^(-?[0-9]+)-(-?[0-9]+)$")

# Integer values are compared exactly as decimals of up to 38 digits.
_INTEGER_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Bin:
    """One ``label:bin`` cell of an Integer spec line."""

    label: str
    op: str  # "lt", "gt", "eq" or "between"
    lo: int
    hi: int | None = None

    def matches(self, value: Column) -> Column:
        if self.op == "lt":
            return value < F.lit(self.lo)
        if self.op == "gt":
            return value > F.lit(self.lo)
        if self.op == "eq":
            return value == F.lit(self.lo)
        return (value >= F.lit(self.lo)) & (value <= F.lit(self.hi))

    @staticmethod
    def parse(cell: str) -> "Bin":
        label, sep, rng = cell.rpartition(":")
        if not sep or not label:
            raise ValueError(f"bin cell {cell!r} is not label:bin")
        for pattern, op in ((_LESS, "lt"), (_GREATER, "gt"), (_EQUAL, "eq")):
            m = pattern.match(rng)
            if m:
                return Bin(label, op, int(m.group(1)))
        m = _RANGE.match(rng)
        if m:
            return Bin(label, "between", int(m.group(1)), int(m.group(2)))
        raise ValueError(f"bin {rng!r} of cell {cell!r} is not <-n, >-n, =-n or lo-hi")


@dataclass(frozen=True)
class ColumnRule:
    """The rule for one record field."""

    position: int
    field: str
    kind: str
    domain: tuple[str, ...] = ()
    bins: tuple[Bin, ...] = ()

    @property
    def kept(self) -> bool:
        return self.kind != DELETE

    def integer_value(self, raw: Column) -> Column:
        """The field as an exact integer, or NULL when it is not an optional
        minus sign and digits after quote removal and trimming."""
        text = F.trim(strip_quotes(raw))
        return F.when(is_plain_integer(text), text.try_cast(_INTEGER_TYPE))

    def bin_label(self, raw: Column) -> Column:
        """Label of the first matching bin; NULL for invalid or unbinned values."""
        value = self.integer_value(raw)
        expr = None
        for b in self.bins:
            cond = b.matches(value)
            expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
        return F.lit(None).cast("string") if expr is None else expr

    def in_domain(self, raw: Column) -> Column:
        """True exactly when the quote-free value equals a domain value;
        never NULL."""
        return F.coalesce(strip_quotes(raw).isin(list(self.domain)), F.lit(False))

    def prepared_value(self, raw: Column) -> Column:
        """The kept value (or bin label), NULL when the field is invalid."""
        if self.kind == INTEGER:
            return self.bin_label(raw)
        if self.kind == ALPHANUMERIC:
            value = strip_quotes(raw)
            return F.when(self.in_domain(raw), value)
        raise ValueError(f"column {self.position} is deleted and has no value")

    def rejection_reason(self, raw: Column) -> Column:
        """Why the field fails, or NULL when it passes."""
        unquoted = strip_quotes(raw)
        missing = raw.isNull() | (unquoted == "")
        if self.kind == INTEGER:
            text = F.trim(unquoted)
            return (F.when(missing, F.lit("missing"))
                    .when(~is_plain_integer(text), F.lit("not_integer"))
                    .when(self.bin_label(raw).isNull(), F.lit("no_bin")))
        if self.kind == ALPHANUMERIC:
            return (F.when(missing, F.lit("missing"))
                    .when(~self.in_domain(raw), F.lit("not_in_domain")))
        raise ValueError(f"column {self.position} is deleted and is never tested")


@dataclass(frozen=True)
class ColumnSpec:
    """An ordered list of column rules, one per positional record field."""

    name: str
    rules: tuple[ColumnRule, ...] = field(default_factory=tuple)

    @property
    def kept(self) -> tuple[ColumnRule, ...]:
        return tuple(r for r in self.rules if r.kept)

    def rule(self, field_name: str) -> ColumnRule:
        for r in self.rules:
            if r.field == field_name:
                return r
        raise KeyError(field_name)

    @staticmethod
    def from_lines(name: str, lines: list[tuple[int, str]],
                   fields: list[str]) -> "ColumnSpec":
        """Build a spec from ``(position, spec_line)`` pairs; position ``i``
        governs ``fields[i - 1]``."""
        rules = []
        for position, line in sorted(lines):
            if not 1 <= position <= len(fields):
                raise ValueError(f"spec {name!r} has position {position} "
                                 f"outside the {len(fields)} record fields")
            kind, domain, bins = parse_spec_line(line)
            rules.append(ColumnRule(position, fields[position - 1], kind, domain, bins))
        positions = [r.position for r in rules]
        if len(set(positions)) != len(positions):
            raise ValueError(f"spec {name!r} has a position twice")
        return ColumnSpec(name, tuple(rules))


def parse_spec_line(line: str) -> tuple[str, tuple[str, ...], tuple[Bin, ...]]:
    """Split one spec line into its kind, domain values and bins."""
    cells = line.replace('"', "").split(",")
    kind = cells[0]
    rest = cells[1:]
    if kind == DELETE:
        return kind, (), ()
    if kind == ALPHANUMERIC:
        return kind, tuple(c for c in rest if c != ""), ()
    if kind == INTEGER:
        bins = []
        for cell in rest:
            if cell == "":
                break
            bins.append(Bin.parse(cell))
        return kind, (), tuple(bins)
    raise ValueError(f"unknown column kind {kind!r} in spec line {line!r}")
