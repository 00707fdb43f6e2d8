"""Jobs over household survey records prepared by a column spec.

The spec comes from the ``column_specs`` table; position i governs the i-th
record field.  Preparation removes double quotes, drops ``Delete`` fields,
tests categories for exact domain membership, bins integers by the first
matching bin, rejects a record when any kept field fails, and keeps one copy
of each prepared row per batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.expressions import canonical_items
from rulegrove.functions.spec import ALPHANUMERIC, INTEGER
from rulegrove.operators import prepare as prep
from rulegrove.operators.basis import rule_basis
from rulegrove.operators.itemsets import (frequent_itemsets, min_support_count,
                                          relative_thresholds)
from rulegrove.operators.learned_bins import bin_lines, learned_cuts
from rulegrove.operators.rules import association_rules
from rulegrove.operators.significance import significant_rules
from rulegrove.plans.tables import SUPPORT_FLOOR, SURVEY_FIELDS, spec, table
from rulegrove.session import materialize, new_output_dir

# Minimum support share and confidence of the household attribute rules.
HOUSEHOLD_FRACTION = "0.01"
HOUSEHOLD_MIN_CONFIDENCE = 0.3
INCOME_LABELS = ["inc_low", "inc_mid", "inc_high"]


def records(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "survey_records")


# Reference SQL (DuckDB dialect) for strip_quotes.
STRIP_QUOTES_SQL = "SELECT record_id, " + ", ".join(
    f"replace({f}, '\"', '') AS {f}" for f in SURVEY_FIELDS) + " FROM survey_records"


def strip_quotes_job(spark: SparkSession, base: str) -> DataFrame:
    r = records(spark, base).select("record_id", *SURVEY_FIELDS)
    return prep.strip_quotes(r, SURVEY_FIELDS)


def drop_columns_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v2")
    r = records(spark, base).select("record_id", *SURVEY_FIELDS)
    return prep.drop_columns(r, s)


def discretize_job(spark: SparkSession, base: str) -> DataFrame:
    rule = spec(spark, base, "household_v1").rule("hours_week")
    r = records(spark, base).select("record_id", "hours_week")
    return prep.discretize(r, "hours_week", rule, "hours_label").select("record_id", "hours_label")


def validate_domain_job(spark: SparkSession, base: str) -> DataFrame:
    rule = spec(spark, base, "household_v1").rule("region")
    r = records(spark, base).select("record_id", "region")
    return (prep.validate_domain(r, "region", rule)
            .select("record_id", F.translate("region", '"', "").alias("region"), "valid"))


def drop_invalid_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v1")
    return prep.drop_invalid(records(spark, base), s, ["record_id", "batch_no"])


def prepare_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v1")
    return prep.prepare(records(spark, base), s, batch_cols=["batch_no"])


def deduplicate_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v2")
    return prep.prepare(records(spark, base), s, copies=True)


def to_baskets_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v3")
    return prep.to_baskets(prep.prepare(records(spark, base), s), keep=["row_values"])


def qualified_baskets_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct prepared rows under household_v1 with ``field=value`` items."""
    s = spec(spark, base, "household_v1")
    rows = prep.prepare(records(spark, base), s)
    names = [r.field for r in s.kept]
    qualified = F.array(*[F.concat(F.lit(f"{name}="), F.col("row_values")[i])
                          for i, name in enumerate(names)])
    return rows.select("row_values", F.array_sort(F.array_distinct(qualified)).alias("items"))


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v1")
    return prep.rejections(records(spark, base), s, ["record_id", "batch_no"])


def rejected_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records with the first failing field, written as a quarantine table."""
    out = new_output_dir(spark, "quarantine-records")
    rejected_records(spark, base).write.parquet(out)
    return spark.read.parquet(out)


def rejection_summary_job(spark: SparkSession, base: str) -> DataFrame:
    rejected = rejected_records(spark, base)
    detail = (rejected.groupBy("batch_no", "field", "reason")
              .agg(F.count(F.lit(1)).alias("rejected"))
              .withColumn("received", F.lit(None).cast("bigint")))
    received = records(spark, base).groupBy("batch_no").agg(F.count(F.lit(1)).alias("received"))
    per_batch = rejected.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rejected"))
    totals = (received.join(per_batch, "batch_no", "left")
              .select("batch_no", F.lit("all").alias("field"), F.lit("all").alias("reason"),
                      F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                      "received"))
    return detail.unionByName(totals)


def duplicate_rate_per_batch_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v1")
    r = records(spark, base)
    valid = prep.drop_invalid(r, s, ["batch_no"])
    # Count valid rows and distinct prepared rows in one aggregation over
    # the per-row-value copies.
    copies = valid.groupBy("batch_no", "row_values").agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = copies.groupBy("batch_no").agg(F.sum("_copies").cast("bigint").alias("valid"),
                                               F.count(F.lit(1)).alias("distinct_rows"))
    received = r.groupBy("batch_no").agg(F.count(F.lit(1)).alias("received"))
    return (received.join(per_batch, "batch_no", "left")
            .select("batch_no", "received",
                    F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
                    F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows")))


def _field_values(s, kind: str, value_of) -> F.Column:
    rules = [r for r in s.kept if r.kind == kind]
    return F.explode(F.array(*[F.struct(F.lit(r.field).alias("field"), *value_of(r))
                               for r in rules]))


def bin_label_counts_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v1")
    labels = _field_values(s, INTEGER, lambda r: [r.bin_label(F.col(r.field)).alias("label")])
    return (records(spark, base).select(labels.alias("_v"))
            .groupBy("_v.field", "_v.label").agg(F.count(F.lit(1)).alias("records")))


def out_of_domain_values_job(spark: SparkSession, base: str) -> DataFrame:
    s = spec(spark, base, "household_v1")
    values = _field_values(s, ALPHANUMERIC, lambda r: [
        F.translate(F.col(r.field), '"', "").alias("value"),
        r.in_domain(F.col(r.field)).alias("valid")])
    return (records(spark, base).select(values.alias("_v"))
            .where(~F.col("_v.valid"))
            .groupBy("_v.field", "_v.value").agg(F.count(F.lit(1)).alias("records")))


def household_baskets(spark: SparkSession, base: str, spec_name: str = "household_v1",
                      dedupe: bool = True) -> DataFrame:
    """Prepared rows (whole table as one batch) as baskets of their values."""
    s = spec(spark, base, spec_name)
    rows = prep.prepare(records(spark, base), s, dedupe=dedupe)
    return materialize(prep.to_baskets(rows, keep=[]).select("items"), f"{spec_name}-baskets")


def _household_itemsets(baskets: DataFrame, fraction: str = HOUSEHOLD_FRACTION) -> DataFrame:
    # Records share most of their values, so FP-growth would send each of them
    # on many times; counting by bitmaps sends on none.
    n = baskets.count()
    return materialize(frequent_itemsets(baskets, min_support_count(n, fraction, SUPPORT_FLOOR)),
                       "household-itemsets")


def household_attribute_rules_job(spark: SparkSession, base: str) -> DataFrame:
    found = _household_itemsets(household_baskets(spark, base))
    return association_rules(found, HOUSEHOLD_MIN_CONFIDENCE)


def household_rules_all_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Rules from true frequencies: every valid record is a basket."""
    found = _household_itemsets(household_baskets(spark, base, dedupe=False))
    return association_rules(found, HOUSEHOLD_MIN_CONFIDENCE)


def household_rule_basis_job(spark: SparkSession, base: str) -> DataFrame:
    """A basis of the rules between the values that either of two specs gives a record."""
    first, second = (spec(spark, base, name) for name in ("household_v1", "household_v2"))
    values = F.concat(prep.prepared_values(first), prep.prepared_values(second))
    both = records(spark, base).select(values.alias("row_values")).where(F.forall("row_values", lambda v: v.isNotNull()))
    baskets = materialize(both.select(canonical_items("row_values").alias("items")).distinct(), "two-spec-baskets")
    return rule_basis(_household_itemsets(baskets, "0.05"), HOUSEHOLD_MIN_CONFIDENCE)


def significant_household_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """The rules between household attributes that chance cannot explain."""
    baskets = household_baskets(spark, base, dedupe=False)
    return significant_rules(_household_itemsets(baskets), baskets.count(), HOUSEHOLD_MIN_CONFIDENCE)


def learned_bin_specs_job(spark: SparkSession, base: str) -> DataFrame:
    """Spec lines whose bins tell the income bands of the survey records apart."""
    s = spec(spark, base, "household_v1")
    band, numbers = s.rule("income_band"), [r for r in s.kept if r.kind == INTEGER]
    values = F.array(*(F.struct(F.lit(r.field).alias("field"), r.integer_value(F.col(r.field)).alias("value")) for r in numbers))
    rows = records(spark, base).select(F.explode(values).alias("_v"), band.prepared_value(F.col("income_band")).alias("class")) \
        .select("_v.field", "_v.value", "class").where("value is not null and class is not null")
    return bin_lines(learned_cuts(rows, list(band.domain)), [r.field for r in numbers])


def income_band_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Attribute combinations implying exactly one income band."""
    found = _household_itemsets(household_baskets(spark, base))
    rules = association_rules(found, HOUSEHOLD_MIN_CONFIDENCE, keep_supports=True)
    labels = F.array(*[F.lit(x) for x in INCOME_LABELS])
    return (rules.where((F.size("consequent") == 1)
                        & F.array_contains(labels, F.col("consequent")[0])
                        & (F.size(F.array_intersect("antecedent", labels)) == 0))
            .select("antecedent", "consequent", "support", "confidence"))


def household_rules_by_batch_job(spark: SparkSession, base: str) -> DataFrame:
    """Attribute rules of each weekly batch, from that batch's own itemsets."""
    rows = prep.prepare(records(spark, base), spec(spark, base, "household_v1"), batch_cols=["batch_no"])
    baskets = materialize(prep.to_baskets(rows, keep=["batch_no"]).select("batch_no", "items"), "weekly-households")
    limits = materialize(relative_thresholds(baskets, ["batch_no"], HOUSEHOLD_FRACTION, SUPPORT_FLOOR),
                         "weekly-thresholds")
    found = materialize(frequent_itemsets(baskets, limits, group_cols=["batch_no"]), "weekly-household-itemsets")
    return association_rules(found, HOUSEHOLD_MIN_CONFIDENCE, group_cols=["batch_no"])


def per_site_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    """Each collecting site mined on its own under household_v2, in one
    grouped pass, with ``max(5, ceil(0.05 * N_site))``."""
    s = spec(spark, base, "household_v2")
    rows = prep.prepare(records(spark, base), s, batch_cols=["site_code"])
    baskets = materialize(prep.to_baskets(rows, keep=["site_code"]).select("site_code", "items"),
                          "site-baskets")
    t = materialize(relative_thresholds(baskets, ["site_code"], "0.05", SUPPORT_FLOOR),
                    "site-thresholds")
    return frequent_itemsets(baskets, t, group_cols=["site_code"])


def predict_income_band_job(spark: SparkSession, base: str) -> DataFrame:
    """Income band of the records of weeks 10 to 12, predicted by rules
    mined from the valid records of weeks 1 to 9 (``field=value`` items)."""
    from rulegrove.operators.classify import class_rules, predict

    s = spec(spark, base, "household_v1")
    band = [f"income_band={x}" for x in INCOME_LABELS]
    earlier = records(spark, base).where(F.col("batch_no") <= 9)
    train = materialize(prep.drop_invalid(earlier, s, [], qualify=True)
                        .withColumnRenamed("row_values", "items"), "labelled-records")
    n = train.count()
    rules = class_rules(train, band, min_support_count(n, HOUSEHOLD_FRACTION, SUPPORT_FLOOR))
    majority = (train.select(F.explode("items").alias("item")).where(F.col("item").isin(band))
                .groupBy("item").count().orderBy(F.desc("count"), "item").first())
    default = majority["item"] if majority else band[0]
    # The band is what is asked for, so a record without a valid one is predicted too.
    others = replace(s, rules=tuple(r for r in s.rules if r.field != "income_band"))
    later = records(spark, base).where(F.col("batch_no") >= 10)
    test = materialize(prep.drop_invalid(later, others, ["record_id"], qualify=True)
                       .withColumnRenamed("row_values", "items"), "records-to-predict")
    predicted = predict(test, rules, default)
    return predicted.select("record_id",
                            F.regexp_replace("predicted_band", "^income_band=", "").alias("predicted_band"))
