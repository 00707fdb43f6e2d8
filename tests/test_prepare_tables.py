"""Preparation jobs on the survey tables against the spec rules applied
record by record in plain Python (regular tables and odd rows)."""

import pyarrow.parquet as pq
import pytest

from bruteforce import SURVEY_FIELDS, bin_label, parse_spec, prepare_record
from rulegrove.plans import household as H

FOLDERS = ["sf0.01", "odd"]


def _load(data_dir, folder, spec_name="household_v1"):
    base = data_dir / folder
    lines = pq.read_table(base / "column_specs.parquet").to_pylist()
    spec = parse_spec([(r["position"], r["spec_line"]) for r in lines
                       if r["spec_name"] == spec_name])
    records = pq.read_table(base / "survey_records.parquet").to_pylist()
    return str(base), spec, records


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepare_drop_invalid_and_rejections(spark, data_dir, folder):
    base, spec, records = _load(data_dir, folder)
    kept, rejected = {}, {}
    for r in records:
        values, why = prepare_record(spec, r)
        if why is None:
            kept[r["record_id"]] = (r["batch_no"], tuple(values))
        else:
            pos, field, reason = why
            rejected[r["record_id"]] = (r["batch_no"], pos, field, reason, r[field])

    got_valid = {r.record_id: (r.batch_no, tuple(r.row_values))
                 for r in H.drop_invalid_job(spark, base).collect()}
    assert got_valid == kept

    got_rows = sorted((r.batch_no, tuple(r.row_values)) for r in H.prepare_job(spark, base).collect())
    assert got_rows == sorted(set(kept.values()))

    got_rej = {r.record_id: (r.batch_no, r.position, r.field, r.reason, r.raw)
               for r in H.rejected_records_job(spark, base).collect()}
    assert got_rej == rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_discretize_and_domain(spark, data_dir, folder):
    base, spec, records = _load(data_dir, folder)
    hours = spec[SURVEY_FIELDS.index("hours_week") + 1][1]
    expected = {r["record_id"]: bin_label(hours, r["hours_week"]) for r in records}
    got = {r.record_id: r.hours_label for r in H.discretize_job(spark, base).collect()}
    assert got == expected

    domain = spec[SURVEY_FIELDS.index("region") + 1][1]
    expected = {}
    for r in records:
        region = r["region"].replace('"', "") if r["region"] is not None else None
        expected[r["record_id"]] = (region, region is not None and region != "" and region in domain)
    got = {r.record_id: (r.region, r.valid) for r in H.validate_domain_job(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_summaries_of_preparation(spark, data_dir, folder):
    from collections import Counter

    base, spec, records = _load(data_dir, folder)
    received, valid, distinct, rej = Counter(), Counter(), {}, Counter()
    bins, ood = Counter(), Counter()
    for r in records:
        b = r["batch_no"]
        received[b] += 1
        values, why = prepare_record(spec, r)
        if why is None:
            valid[b] += 1
            distinct.setdefault(b, set()).add(tuple(values))
        else:
            rej[(b, why[1], why[2])] += 1
        for pos, (kind, cells) in spec.items():
            field = SURVEY_FIELDS[pos - 1]
            if kind == "Integer":
                bins[(field, bin_label(cells, r[field]))] += 1
            elif kind == "Alphanumeric":
                v = r[field].replace('"', "") if r[field] is not None else None
                if v not in cells:
                    ood[(field, v)] += 1

    got = {r.batch_no: (r.received, r.valid, r.distinct_rows)
           for r in H.duplicate_rate_per_batch_job(spark, base).collect()}
    assert got == {b: (received[b], valid[b], len(distinct.get(b, ()))) for b in received}

    expected = {(b, f, why): (n, None) for (b, f, why), n in rej.items()}
    for b in received:
        expected[(b, "all", "all")] = (sum(n for (bb, _, _), n in rej.items() if bb == b), received[b])
    got = {(r.batch_no, r.field, r.reason): (r.rejected, r.received)
           for r in H.rejection_summary_job(spark, base).collect()}
    assert got == expected

    got = {(r.field, r.label): r.records for r in H.bin_label_counts_job(spark, base).collect()}
    assert got == dict(bins)
    got = {(r.field, r.value): r.records for r in H.out_of_domain_values_job(spark, base).collect()}
    assert got == dict(ood)


@pytest.mark.parametrize("folder", FOLDERS)
def test_whole_table_rows_and_baskets(spark, data_dir, folder):
    from collections import Counter

    base, spec2, records = _load(data_dir, folder, "household_v2")
    copies = Counter(tuple(v) for v, why in (prepare_record(spec2, r) for r in records) if why is None)
    got = {tuple(r.row_values): r.copies for r in H.deduplicate_job(spark, base).collect()}
    assert got == dict(copies)

    kept = [SURVEY_FIELDS[p - 1] for p in sorted(spec2) if spec2[p][0] != "Delete"]
    got = [tuple(r) for r in H.drop_columns_job(spark, base).collect()]
    assert sorted(got, key=lambda t: t[0]) == sorted(
        (tuple([r["record_id"]] + [r[f] for f in kept]) for r in records), key=lambda t: t[0])

    _, spec3, _ = _load(data_dir, folder, "household_v3")
    rows3 = {tuple(v) for v, why in (prepare_record(spec3, r) for r in records) if why is None}
    got = {tuple(r.row_values): (tuple(r.items), r.width) for r in H.to_baskets_job(spark, base).collect()}
    assert got == {v: (tuple(sorted(set(v))), len(v)) for v in rows3}

    _, spec1, _ = _load(data_dir, folder)
    fields1 = [SURVEY_FIELDS[p - 1] for p in sorted(spec1) if spec1[p][0] != "Delete"]
    rows1 = {tuple(v) for v, why in (prepare_record(spec1, r) for r in records) if why is None}
    got = {tuple(r.row_values): tuple(r.items) for r in H.qualified_baskets_job(spark, base).collect()}
    assert got == {v: tuple(sorted(f"{f}={x}" for f, x in zip(fields1, v))) for v in rows1}


def _close(got, expected):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_household_rules_against_python_miner(spark, data_dir, folder):
    from bruteforce import frequent, rules

    base, spec, records = _load(data_dir, folder)
    valid = [v for v, why in (prepare_record(spec, r) for r in records) if why is None]
    distinct_rows = {tuple(v) for v in valid}

    baskets = [set(v) for v in distinct_rows]
    found = frequent(baskets, max(5, -(-len(baskets) // 100)))
    expected = rules(found, 0.3)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in H.household_attribute_rules_job(spark, base).collect()}
    _close(got, expected)

    bands = {"inc_low", "inc_mid", "inc_high"}
    expected_bands = {k: v for k, v in expected.items()
                      if len(k[1]) == 1 and k[1][0] in bands and not bands & set(k[0])}
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in H.income_band_rules_job(spark, base).collect()}
    _close(got, expected_bands)

    every = [set(v) for v in valid]
    expected = rules(frequent(every, max(5, -(-len(every) // 100))), 0.3)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
           for r in H.household_rules_all_rows_job(spark, base).collect()}
    _close(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_site_itemsets_against_python_miner(spark, data_dir, folder):
    from bruteforce import frequent

    base, spec, records = _load(data_dir, folder, "household_v2")
    by_site = {}
    for r in records:
        values, why = prepare_record(spec, r)
        if why is None:
            by_site.setdefault(r["site_code"], set()).add(tuple(values))
    expected = {}
    for site, rows in by_site.items():
        baskets = [set(v) for v in rows]
        for items, support in frequent(baskets, max(5, -(-5 * len(baskets) // 100))).items():
            expected[(site, items)] = support
    got = {(r.site_code, tuple(r.items)): r.support
           for r in H.per_site_itemsets_job(spark, base).collect()}
    assert got == expected
