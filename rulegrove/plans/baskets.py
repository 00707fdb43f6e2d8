"""Jobs over the till baskets: item statistics, frequent itemsets, candidates,
rules and their text outputs.

Baskets are one per distinct ``basket_id`` (redelivered copies are exact),
holding the distinct non-empty comma-separated tokens of the line, untrimmed
and case-sensitive.  The minimum support is ``max(5, ceil(0.01 * N))`` for N
baskets unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.operators import candidates as cand
from rulegrove.operators import summaries
from rulegrove.operators.absence import absence_rules
from rulegrove.operators.cumulative import cumulative_itemsets
from rulegrove.operators.itemsets import (LevelwiseMiner, frequent_itemsets, item_counts,
                                          relative_thresholds)
from rulegrove.operators.rules import (association_rules, enumerate_rules, recommend, recommendation_hits,
                                       rule_confidence, top_rules_per_consequent)
from rulegrove.operators.similar import rare_pairs
from rulegrove.operators.top import top_itemsets
from rulegrove.plans.tables import (BASKET_FRACTION, SUPPORT_FLOOR, basket_rows, basket_table,
                                    basket_threshold, table)
from rulegrove.session import materialize, new_output_dir
from rulegrove.sources.baskets import parse_basket_lines
from rulegrove.sources.itemsets import STORED_ITEMSETS_SQL
from rulegrove.sources.sinks import itemsets_text_frame, rules_text_frame

# Minimum confidence of the basket rule jobs.
BASKET_MIN_CONFIDENCE = 0.5

# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the basket statistics; the tests compare the Spark jobs with them.
# One basket per basket_id with its distinct non-empty tokens.
_BASKET_ITEMS_SQL = """
WITH basket AS (
    SELECT basket_id, any_value(batch_no) AS batch_no, any_value(line) AS line
    FROM basket_lines GROUP BY basket_id),
token AS (
    SELECT basket_id, batch_no, unnest(string_split(line, ',')) AS item
    FROM basket WHERE line IS NOT NULL),
basket_item AS (
    SELECT DISTINCT basket_id, batch_no, item FROM token WHERE item <> '')
"""

READ_BASKETS_SQL = """
WITH parsed AS (
    SELECT basket_id, store_code, batch_no,
           list_filter(string_split(line, ','), lambda x: x <> '') AS tokens
    FROM basket_lines WHERE line IS NOT NULL)
SELECT basket_id, store_code, batch_no,
       list_sort(list_distinct(tokens)) AS items, len(tokens)::INTEGER AS n_tokens
FROM parsed WHERE len(tokens) > 0
"""

ITEM_COUNTS_SQL = _BASKET_ITEMS_SQL + """
SELECT item, count(*) AS support FROM basket_item GROUP BY item
"""

FREQUENT_ITEMS_SQL = _BASKET_ITEMS_SQL + """
, threshold AS (
    SELECT greatest(5, ceil(0.01 * count(DISTINCT basket_id))) AS s FROM basket_item)
SELECT item, count(*) AS support FROM basket_item GROUP BY item
HAVING count(*) >= (SELECT s FROM threshold)
"""

BASKET_SIZE_HISTOGRAM_SQL = _BASKET_ITEMS_SQL + """
, sized AS (
    SELECT b.basket_id, b.batch_no, count(i.item) AS size
    FROM basket b LEFT JOIN basket_item i USING (basket_id)
    GROUP BY b.basket_id, b.batch_no)
SELECT batch_no, size::INTEGER AS size, count(*) AS baskets FROM sized GROUP BY batch_no, size
"""

ITEM_COUNTS_BY_BATCH_SQL = _BASKET_ITEMS_SQL + """
, per_batch AS (
    SELECT batch_no, count(DISTINCT basket_id) AS n FROM basket_item GROUP BY batch_no)
SELECT batch_no, item, count(*) AS support, count(*) / any_value(n) AS share
FROM basket_item JOIN per_batch USING (batch_no) GROUP BY batch_no, item
"""

LATE_BASKETS_PER_BATCH_SQL = """
WITH basket AS (
    SELECT DISTINCT basket_id, batch_no, sold_at, loaded_at FROM basket_lines)
SELECT batch_no, count(*) AS baskets,
       count(*) FILTER (WHERE floor(epoch(sold_at - TIMESTAMP '2026-01-05') / 604800) + 1 < batch_no)
           AS late,
       max(floor(epoch(loaded_at - sold_at) / 86400))::BIGINT AS max_delay_days
FROM basket GROUP BY batch_no
"""


def read_baskets_job(spark: SparkSession, base: str) -> DataFrame:
    """Every basket line with at least one token, redelivered copies
    included, as sorted distinct items and the token count."""
    raw = table(spark, base, "basket_lines").select("basket_id", "store_code", "batch_no", "line")
    return parse_basket_lines(raw, keep=["basket_id", "store_code", "batch_no"])


def item_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return item_counts(basket_rows(spark, base))


def frequent_items_job(spark: SparkSession, base: str) -> DataFrame:
    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    return item_counts(baskets, min_support=s)


def all_frequent_itemsets(spark: SparkSession, base: str, method: str = "apriori") -> DataFrame:
    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    return frequent_itemsets(baskets, s, method=method)


def frequent_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    return all_frequent_itemsets(spark, base)


def frequent_itemsets_fpgrowth_job(spark: SparkSession, base: str) -> DataFrame:
    """The same table through Spark's parallel FP-growth."""
    return all_frequent_itemsets(spark, base, method="fpgrowth")


def mine_basket_levels_job(spark: SparkSession, base: str) -> DataFrame:
    """Frequent itemsets with their level, also written as
    ``item,item<TAB>support`` text, one folder per level."""
    found = all_frequent_itemsets(spark, base)
    out = new_output_dir(spark, "basket-levels")
    itemsets_text_frame(found).write.partitionBy("level").text(out)
    return found.select(F.size("items").alias("level"), "items", "support")


def write_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    found = all_frequent_itemsets(spark, base)
    text = materialize(itemsets_text_frame(found), "itemset-lines")
    text.write.partitionBy("level").text(new_output_dir(spark, "itemsets-text"))
    return text.select(F.col("level").cast("int").alias("level"), "value")


def batch_thresholds(baskets: DataFrame, group: str, fraction: str) -> DataFrame:
    return materialize(relative_thresholds(baskets, [group], fraction, SUPPORT_FLOOR),
                       f"thresholds-{group}")


def frequent_itemsets_by_batch_job(spark: SparkSession, base: str) -> DataFrame:
    """Each weekly batch mined on its own, all batches in one grouped pass."""
    baskets = basket_table(spark, base)
    t = batch_thresholds(baskets, "batch_no", BASKET_FRACTION)
    return frequent_itemsets(baskets, t, group_cols=["batch_no"])


def cumulative_frequent_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    """After each weekly batch, the frequent itemsets of all baskets so far."""
    return cumulative_itemsets(basket_table(spark, base), fraction=BASKET_FRACTION, floor=SUPPORT_FLOOR)


def per_store_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    """Each store mined on its own with ``max(5, ceil(0.02 * N_store))``."""
    baskets = basket_table(spark, base)
    t = batch_thresholds(baskets, "store_code", "0.02")
    return frequent_itemsets(baskets, t, group_cols=["store_code"])


def _f1_f2(spark: SparkSession, base: str):
    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    levels = iter(LevelwiseMiner(baskets, s, max_size=2))
    f1 = next(levels).frequent
    f2 = next(levels, None)
    f2 = f2.frequent if f2 is not None else f1.where(F.lit(False))
    return f1, f2


def extend_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    f1, f2 = _f1_f2(spark, base)
    return cand.extend_candidates(f2, f1.select(F.col("items")[0].alias("item")))


def prune_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    f1, f2 = _f1_f2(spark, base)
    extended = materialize(cand.extend_candidates(f2, f1.select(F.col("items")[0].alias("item"))),
                           "extended")
    return cand.prune_candidates(extended, f2)


def candidate_level_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Per level: ordered-extension candidates, survivors of subset pruning,
    and frequent itemsets."""
    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    rows = []
    f1_items = None
    previous = None
    for lv in LevelwiseMiner(baskets, s):
        if lv.size == 1:
            n_items = item_counts(baskets).count()
            rows.append((1, n_items, n_items, lv.n_frequent))
            f1_items = lv.frequent.select(F.col("items")[0].alias("item"))
        else:
            generated = cand.extension_counts(previous, f1_items)
            pruned = generated if lv.size == 2 else lv.candidates
            rows.append((lv.size, generated, pruned, lv.n_frequent))
            if generated == 0:
                break
        previous = lv.frequent
        if lv.n_frequent == 0:
            break
    return spark.createDataFrame(rows, "level int, candidates bigint, pruned bigint, frequent bigint")


def itemsets_per_level_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.itemsets_per_level(all_frequent_itemsets(spark, base))


def maximal_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.maximal_itemsets(all_frequent_itemsets(spark, base))


def closed_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    return summaries.closed_itemsets(all_frequent_itemsets(spark, base))


def enumerate_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return enumerate_rules(all_frequent_itemsets(spark, base))


def rule_confidence_job(spark: SparkSession, base: str) -> DataFrame:
    found = all_frequent_itemsets(spark, base)
    return rule_confidence(enumerate_rules(found), found)


def basket_rules(spark: SparkSession, base: str) -> DataFrame:
    return association_rules(all_frequent_itemsets(spark, base), BASKET_MIN_CONFIDENCE)


def association_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return basket_rules(spark, base)


def long_consequent_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return basket_rules(spark, base).where(F.size("consequent") >= 2)


def top_rules_per_consequent_job(spark: SparkSession, base: str) -> DataFrame:
    return top_rules_per_consequent(basket_rules(spark, base), 3)


def write_rules_job(spark: SparkSession, base: str) -> DataFrame:
    text = rules_text_frame(basket_rules(spark, base))
    out = new_output_dir(spark, "rules-text")
    text.write.text(out)
    return spark.read.text(out)


def recommend_from_rules_job(spark: SparkSession, base: str) -> DataFrame:
    rules = materialize(basket_rules(spark, base), "basket-rules")
    return recommend(basket_table(spark, base), rules)


def weekly_basket_rules_job(spark: SparkSession, base: str) -> DataFrame:
    found = materialize(frequent_itemsets_by_batch_job(spark, base), "weekly-itemsets")
    return association_rules(found, BASKET_MIN_CONFIDENCE, group_cols=["batch_no"])


def next_week_rule_check_job(spark: SparkSession, base: str) -> DataFrame:
    """How each week's rules do on the baskets of the next week that has any."""
    baskets = basket_table(spark, base)
    limits = batch_thresholds(baskets, "batch_no", BASKET_FRACTION)
    found = materialize(frequent_itemsets(baskets, limits, group_cols=["batch_no"]), "weekly-itemsets")
    weeks = limits.select("batch_no", F.lead("batch_no").over(Window.orderBy("batch_no")).alias("next_batch_no"))
    rules = materialize(
        association_rules(found, BASKET_MIN_CONFIDENCE, group_cols=["batch_no"])
        .join(weeks.where("next_batch_no is not null"), "batch_no")
        .withColumn("whole", F.array_sort(F.concat("antecedent", "consequent"))), "rules-to-check")
    week = F.col("next_batch_no").alias("batch_no")
    chosen = rules.select(week, F.col("antecedent").alias("items")).union(rules.select(week, "whole"))
    counts = materialize(cand.count_support(baskets, chosen, group_cols=["batch_no"]), "next-week-supports")

    def support_of(col: str, name: str) -> DataFrame:
        return counts.select(F.col("batch_no").alias("next_batch_no"), F.col("items").alias(col),
                             F.col("support").alias(name))

    return (rules.join(support_of("antecedent", "next_antecedent_support"), ["next_batch_no", "antecedent"])
            .join(support_of("whole", "next_support"), ["next_batch_no", "whole"])
            .select("batch_no", "antecedent", "consequent", "next_batch_no", "confidence",
                    "next_antecedent_support", "next_support",
                    F.try_divide(F.col("next_support").cast("double"), F.col("next_antecedent_support").cast("double"))
                    .alias("next_confidence")))


# Reference SQL for count_support: each distinct stored basket itemset
# against every basket, support 0 when no basket holds it.
COUNT_SUPPORT_SQL = _BASKET_ITEMS_SQL + """
, basket_set AS (SELECT basket_id, list(item) AS items FROM basket_item GROUP BY basket_id),
stored AS (""" + STORED_ITEMSETS_SQL + """),
chosen AS (SELECT DISTINCT items FROM stored WHERE state_name = 'baskets')
SELECT c.items, count(b.basket_id) AS support
FROM chosen c LEFT JOIN basket_set b ON list_has_all(b.items, c.items)
GROUP BY c.items
"""


def count_support_job(spark: SparkSession, base: str) -> DataFrame:
    """Support, in all current baskets, of every itemset of the stored basket state."""
    from rulegrove.plans.tables import stored_itemsets

    chosen = stored_itemsets(spark, base, "baskets").select("items")
    return cand.count_support(basket_table(spark, base), chosen)


def basket_size_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    """Baskets per batch and number of distinct items; ids whose line holds
    no item count under size 0."""
    from rulegrove.functions.expressions import split_items

    raw = table(spark, base, "basket_lines").select("basket_id", "batch_no", "line")
    sized = raw.distinct().select(
        "batch_no", F.coalesce(F.size(F.array_distinct(split_items("line"))), F.lit(0)).alias("size"))
    sized = sized.withColumn("size", F.greatest(F.col("size"), F.lit(0)))
    return sized.groupBy("batch_no", "size").agg(F.count(F.lit(1)).alias("baskets"))


def item_counts_by_batch_job(spark: SparkSession, base: str) -> DataFrame:
    baskets = basket_table(spark, base)
    counts = item_counts(baskets, group_cols=["batch_no"])
    n = baskets.groupBy("batch_no").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(n, "batch_no")
            .select("batch_no", "item", "support",
                    (F.col("support").cast("double") / F.col("_n").cast("double")).alias("share")))


# Reference SQL for item_variants.
ITEM_VARIANTS_SQL = _BASKET_ITEMS_SQL + """
, counts AS (SELECT item, count(*) AS support FROM basket_item GROUP BY item),
keyed AS (SELECT lower(trim(item, ' ')) AS variant_key, item, support FROM counts)
SELECT variant_key, item, support FROM keyed
WHERE variant_key IN (SELECT variant_key FROM keyed GROUP BY variant_key HAVING count(*) > 1)
"""


def item_variants_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct items sharing a trimmed, lower-cased variant key with
    another item, and their supports."""
    counts = item_counts(basket_table(spark, base))
    keyed = counts.withColumn("variant_key", F.lower(F.trim(F.col("item"))))
    shared = (keyed.groupBy("variant_key").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("variant_key"))
    return keyed.join(shared, "variant_key", "left_semi").select("variant_key", "item", "support")


def late_baskets_per_batch_job(spark: SparkSession, base: str) -> DataFrame:
    """Baskets per loading batch, those sold in an earlier loading week, and
    the longest loading delay in whole days."""
    from rulegrove.plans.weeks import loading_week, whole_days_between

    raw = (table(spark, base, "basket_lines").select("basket_id", "batch_no", "sold_at", "loaded_at")
           .distinct())
    delay_days = whole_days_between("sold_at", "loaded_at")
    return raw.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.count(F.when(loading_week("sold_at") < F.col("batch_no"), 1)).alias("late"),
        F.max(delay_days).cast("bigint").alias("max_delay_days"))


def approx_item_supports_job(spark: SparkSession, base: str) -> DataFrame:
    """Items of at least 1% of baskets, counted in one pass to within 0.1% of
    the number of baskets."""
    from rulegrove.operators.sketches import heavy_items

    return heavy_items(basket_rows(spark, base), min_fraction=0.01, epsilon=0.001)


def approx_distinct_items_per_store_job(spark: SparkSession, base: str) -> DataFrame:
    baskets = basket_rows(spark, base)
    return (baskets.select("store_code", F.explode("items").alias("item"))
            .groupBy("store_code")
            .agg(F.approx_count_distinct("item", rsd=0.01).cast("bigint").alias("distinct_items")))


def approx_basket_size_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    sized = basket_rows(spark, base).select("batch_no", F.size("items").alias("size"))
    per_batch = sized.groupBy("batch_no").agg(
        F.percentile_approx("size", qs, 10000).alias("_est"))
    return per_batch.select(
        "batch_no",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_est").alias("e")))
        .alias("_z")).select("batch_no", F.col("_z.q").alias("q"),
                             F.col("_z.e").cast("int").alias("size_estimate"))


def top_frequent_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent groups of two or more items, ties included."""
    return top_itemsets(basket_table(spark, base), 100, SUPPORT_FLOOR)


def rules_with_absent_items_job(spark: SparkSession, base: str) -> DataFrame:
    """Rules that hold better among the baskets that lack one more item."""
    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    found = materialize(frequent_itemsets(baskets, s), "basket-itemsets")
    return absence_rules(baskets, found, s, BASKET_MIN_CONFIDENCE)


def rare_item_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    """Items below the minimum support that share a fifth or more of their baskets."""
    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    return rare_pairs(baskets, s, 0.2, SUPPORT_FLOOR)


def recommendation_hits_job(spark: SparkSession, base: str) -> DataFrame:
    """How often the rules of weeks 1 to 9 suggest an item that a later basket holds, or lacks."""
    baskets = basket_table(spark, base)
    earlier = baskets.where("batch_no <= 9")
    _, s = basket_threshold(earlier)
    rules = association_rules(materialize(frequent_itemsets(earlier, s), "earlier-itemsets"), BASKET_MIN_CONFIDENCE)
    return recommendation_hits(baskets.where("batch_no between 10 and 12"), rules)


def sampled_frequent_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    from rulegrove.operators.sketches import sampled_itemsets

    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    return sampled_itemsets(baskets, s)
