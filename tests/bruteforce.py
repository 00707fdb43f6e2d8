"""Plain-Python reference computations for the tests."""

import itertools
from collections import Counter


def frequent(baskets, min_support):
    """Every itemset (sorted tuple) with support >= min_support."""
    sets = [sorted(set(b)) for b in baskets]
    counts = Counter(i for b in sets for i in b)
    level = {(i,): c for i, c in counts.items() if c >= min_support}
    found = dict(level)
    k = 1
    while level:
        k += 1
        keep = {i for x in level for i in x}
        c = Counter()
        for b in sets:
            for comb in itertools.combinations([i for i in b if i in keep], k):
                if all(sub in level for sub in itertools.combinations(comb, k - 1)):
                    c[comb] += 1
        level = {x: v for x, v in c.items() if v >= min_support}
        found.update(level)
    return found


def rules(itemsets, min_confidence):
    out = {}
    for x, sx in itemsets.items():
        for r in range(1, len(x)):
            for a in itertools.combinations(x, r):
                if a in itemsets and sx / itemsets[a] >= min_confidence:
                    out[(a, tuple(i for i in x if i not in a))] = sx / itemsets[a]
    return out


# Column-spec rules for survey records, written directly from their
# definition: quotes removed everywhere, Delete fields ignored, exact domain
# membership, integers binned by the first matching bin.
SURVEY_FIELDS = ["respondent_ref", "age", "sex", "marital", "occupation", "hours_week",
                 "children", "tenure", "channel", "region", "income_band"]


def parse_spec(lines):
    """``{position: (kind, cells)}`` from ``(position, spec_line)`` pairs."""
    out = {}
    for pos, line in lines:
        cells = line.replace('"', "").split(",")
        out[pos] = (cells[0], cells[1:])
    return out


def _bins(cells):
    import re

    bins = []
    for cell in cells:
        if cell == "":
            break
        label, rule = cell.split(":", 1)
        m = re.fullmatch(r"([<>=])-(-?\d+)", rule)
        if m:
            bins.append((label, m.group(1), int(m.group(2)), None))
            continue
        lo, hi = re.fullmatch(r"(-?\d+)-(-?\d+)", rule).groups()
        bins.append((label, "range", int(lo), int(hi)))
    return bins


def bin_label(cells, raw):
    import re

    if raw is None:
        return None
    v = raw.replace('"', "").strip(" ")
    if not re.fullmatch(r"-?[0-9]+", v):
        return None
    v = int(v)
    for label, op, a, b in _bins(cells):
        if ((op == "<" and v < a) or (op == ">" and v > a) or (op == "=" and v == a)
                or (op == "range" and a <= v <= b)):
            return label
    return None


def judge_field(kind, cells, raw):
    """``(value, reason)``: the prepared value, or None and why not."""
    import re

    if raw is None or raw.replace('"', "") == "":
        return None, "missing"
    if kind == "Alphanumeric":
        v = raw.replace('"', "")
        return (v, None) if v in cells else (None, "not_in_domain")
    if not re.fullmatch(r"-?[0-9]+", raw.replace('"', "").strip(" ")):
        return None, "not_integer"
    label = bin_label(cells, raw)
    return (label, None) if label is not None else (None, "no_bin")


def prepare_record(spec, record):
    """``(row_values, None)`` for a valid record, else ``(None, (position,
    field, reason))`` for its first invalid kept field."""
    values = []
    for pos in sorted(spec):
        kind, cells = spec[pos]
        if kind == "Delete":
            continue
        field = SURVEY_FIELDS[pos - 1]
        value, reason = judge_field(kind, cells, record[field])
        if reason is not None:
            return None, (pos, field, reason)
        values.append(value)
    return values, None


def stored_itemset(line):
    """``(items, support)`` of a readable stored line, else None: cut at the
    last tab, digits-only support of at least 1 (within a 64-bit count),
    comma-separated items with empty ones dropped."""
    import re

    if line is None or "\t" not in line:
        return None
    head, _, tail = line.rpartition("\t")
    if not re.fullmatch(r"[0-9]+", tail) or not 1 <= int(tail) < 2 ** 63:
        return None
    items = tuple(sorted({x for x in head.split(",") if x}))
    return (items, int(tail)) if items else None


def basket_sets(rows):
    """Baskets by id from basket_lines rows: ``{basket_id: (batch_no, items)}``
    for lines holding at least one non-empty token."""
    out = {}
    for r in rows:
        items = {x for x in (r["line"] or "").split(",") if x}
        if items:
            out[r["basket_id"]] = (r["batch_no"], items)
    return out
