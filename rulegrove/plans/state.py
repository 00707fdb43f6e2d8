"""Jobs over stored itemset states and their weekly maintenance.

The basket state starts from the readable stored lines of state
``baskets`` summed per itemset (snapshot 0); each weekly batch b is mined
alone with ``max(5, ceil(0.01 * N_b))`` and merged with that same value as
the merged minimum support.  The household state does the same with the
prepared rows of spec household_v2 and ``max(5, ceil(0.02 * N_b))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.operators import prepare as prep
from rulegrove.operators import summaries
from rulegrove.operators.candidates import count_support
from rulegrove.operators.exact_state import STATE_COLUMNS, keep_exact
from rulegrove.operators.incremental import (SnapshotStore, carry_state, merge_itemsets, replay_batches,
                                             sum_itemsets, union_itemsets)
from rulegrove.operators.itemsets import frequent_itemsets, relative_thresholds
from rulegrove.operators.rules import association_rules
from rulegrove.plans.baskets import BASKET_MIN_CONFIDENCE, all_frequent_itemsets
from rulegrove.plans.tables import (BASKET_FRACTION, SUPPORT_FLOOR, basket_rows, basket_table,
                                    basket_threshold, spec, stored_itemsets, table)
from rulegrove.session import materialize, new_output_dir
from rulegrove.sources.itemsets import (STORED_ITEMSETS_SQL, parse_itemset_lines,
                                        quarantined_itemset_lines)
from rulegrove.sources.sinks import rules_text_frame

HOUSEHOLD_STATE_FRACTION = "0.02"
HOUSEHOLD_STATE_MIN_CONFIDENCE = 0.3


# ---------------------------------------------------------------- stored lines

# Reference SQL (DuckDB dialect) for the stored-line jobs.
READ_ITEMSETS_SQL = STORED_ITEMSETS_SQL

CANONICAL_ITEMSETS_SQL = "WITH stored AS (" + STORED_ITEMSETS_SQL + """)
SELECT state_name, items, count(*) AS lines, sum(support)::BIGINT AS total_support,
       bool_and(level = len(items)) AS levels_agree
FROM stored GROUP BY state_name, items
"""


def quarantine_unreadable_lines(lines: DataFrame) -> None:
    """Write the stored lines that cannot be read, with their file and reason."""
    out = new_output_dir(lines.sparkSession, "quarantine-itemsets")
    quarantined_itemset_lines(lines, keep=["state_name", "file_name", "level"]).write.parquet(out)


def read_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    """Readable stored lines of all states and levels; unreadable ones are
    written to a quarantine table with their file and reason."""
    lines = table(spark, base, "stored_itemsets")
    quarantine_unreadable_lines(lines)
    return parse_itemset_lines(lines, keep=["state_name", "file_name", "level"])


def canonical_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    lines = parse_itemset_lines(table(spark, base, "stored_itemsets"),
                                keep=["state_name", "level"])
    return lines.groupBy("state_name", "items").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("support").cast("bigint").alias("total_support"),
        F.bool_and(F.col("level") == F.size("items")).alias("levels_agree"))


def stored_state_violations_job(spark: SparkSession, base: str) -> DataFrame:
    lines = parse_itemset_lines(table(spark, base, "stored_itemsets"), keep=["state_name"])
    summed = sum_itemsets(lines, ["state_name"])
    return summaries.subset_violations(summed, ["state_name"])


def stored_state(spark: SparkSession, base: str, state_name: str) -> DataFrame:
    return sum_itemsets(stored_itemsets(spark, base, state_name))


def rules_from_stored_state_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Rules of every stored state, from its text lines alone.

    A confidence above 1 shows an antecedent stored with too small a support.
    """
    lines = table(spark, base, "stored_itemsets")
    quarantine_unreadable_lines(lines)
    states = materialize(sum_itemsets(parse_itemset_lines(lines, keep=["state_name"]), ["state_name"]),
                         "stored-states")
    return association_rules(states, BASKET_MIN_CONFIDENCE, group_cols=["state_name"], keep_supports=True)


# ---------------------------------------------------------- one merge of baskets

def _stored_and_new(spark: SparkSession, base: str):
    baskets = basket_table(spark, base)
    _, s = basket_threshold(baskets)
    new = frequent_itemsets(baskets, s)
    stored = stored_itemsets(spark, base, "baskets").select("items", "support")
    return stored, new, s


def union_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    stored, new, _ = _stored_and_new(spark, base)
    return union_itemsets(stored, new)


def merge_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    stored, new, s = _stored_and_new(spark, base)
    return merge_itemsets(stored, new, s)


def merge_and_derive_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge, write the merged state per level as a new snapshot, and
    derive and write the rules of the merged state."""
    quarantine_unreadable_lines(table(spark, base, "stored_itemsets").where("state_name = 'baskets'"))
    stored, new, s = _stored_and_new(spark, base)
    out = new_output_dir(spark, "merged-state")
    store = SnapshotStore(spark, out)
    store.write(0, sum_itemsets(stored))
    merged = store.write(1, merge_itemsets(stored, new, s))
    merged.withColumn("level", F.size("items")).write.partitionBy("level").parquet(f"{out}/by-level")
    rules = association_rules(merged, BASKET_MIN_CONFIDENCE)
    rules_text_frame(rules).write.text(f"{out}/rules")
    return rules


# ------------------------------------------------------------ weekly basket state

def basket_batch_ids(spark: SparkSession, base: str) -> list[int]:
    """The loading weeks present (one value per batch)."""
    rows = table(spark, base, "basket_lines").select("batch_no").distinct().collect()
    return sorted(int(r[0]) for r in rows)


def basket_state(spark: SparkSession, base: str, path: str | None = None,
                 until: int | None = None) -> tuple[SnapshotStore, DataFrame]:
    """Run (or resume) the weekly basket state job; returns the snapshot
    store and the basket table."""
    store = SnapshotStore(spark, path or new_output_dir(spark, "basket-state"))
    baskets = basket_table(spark, base)
    replay_batches(store, baskets, basket_batch_ids(spark, base), fraction=BASKET_FRACTION,
                   floor=SUPPORT_FLOOR, initial=stored_state(spark, base, "baskets"),
                   until=until)
    return store, baskets


def final_state(store: SnapshotStore) -> DataFrame:
    latest = store.latest()
    return latest[1]


def update_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    store, _ = basket_state(spark, base)
    return store.history().where(F.col("batch_no") >= 1)


def replay_basket_batches_job(spark: SparkSession, base: str) -> DataFrame:
    store, _ = basket_state(spark, base)
    state = final_state(store)
    rules_text_frame(association_rules(state, BASKET_MIN_CONFIDENCE)) \
        .write.text(f"{store.path}/final-rules")
    return state


def _as_of_next_batch(store: SnapshotStore, rows: DataFrame) -> DataFrame:
    """Renumber each batch's rows to the batch present after it; drop the last's."""
    ids = sorted(store.complete())
    follows = store.spark.createDataFrame(list(zip(ids, ids[1:])), "batch_no int, _next int")
    return rows.join(follows, "batch_no").drop("batch_no").withColumnRenamed("_next", "batch_no")


def _consecutive(store: SnapshotStore) -> DataFrame:
    """``batch_no, items, before, after`` comparing each state with the one before it."""
    history = store.history()
    before = _as_of_next_batch(store, history).select("batch_no", "items",
                                                      F.col("support").alias("before"))
    after = history.where(F.col("batch_no") >= 1).select(
        "batch_no", "items", F.col("support").alias("after"))
    return before.join(after, ["batch_no", "items"], "full_outer")


def snapshot_diff_job(spark: SparkSession, base: str) -> DataFrame:
    store, _ = basket_state(spark, base)
    pairs = _consecutive(store)
    change = (F.when(F.col("before").isNull(), F.lit("added"))
              .when(F.col("after").isNull(), F.lit("removed"))
              .when(F.col("before") != F.col("after"), F.lit("changed")))
    return (pairs.withColumn("change", change).where(F.col("change").isNotNull())
            .select("batch_no", "items", "change", "before", "after"))


def pruned_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    """Itemsets leaving the state at each batch, with the support they lose
    and their (unthresholded) support in that batch."""
    store, baskets = basket_state(spark, base)
    lost = (_consecutive(store).where(F.col("after").isNull())
            .select("batch_no", "items", F.col("before").alias("lost_support")))
    lost = materialize(lost, "pruned")
    counts = count_support(baskets, lost.select("batch_no", "items"), group_cols=["batch_no"])
    return (lost.join(counts, ["batch_no", "items"], "left")
            .select("batch_no", "items", "lost_support",
                    F.coalesce("support", F.lit(0)).cast("bigint").alias("batch_support")))


def state_rules_job(spark: SparkSession, base: str) -> DataFrame:
    store, _ = basket_state(spark, base)
    return association_rules(final_state(store), BASKET_MIN_CONFIDENCE)


def rule_changes_by_batch_job(spark: SparkSession, base: str) -> DataFrame:
    store, _ = basket_state(spark, base)
    history = materialize(store.history(), "state-history")
    rules = materialize(association_rules(history, BASKET_MIN_CONFIDENCE, group_cols=["batch_no"]),
                        "state-rules")
    before = _as_of_next_batch(store, rules).select(
        "batch_no", "antecedent", "consequent", F.col("confidence").alias("_before"))
    after = rules.where(F.col("batch_no") >= 1).select(
        "batch_no", "antecedent", "consequent", F.col("confidence").alias("_after"))
    pairs = before.join(after, ["batch_no", "antecedent", "consequent"], "full_outer")
    return (pairs.where(F.col("_before").isNull() | F.col("_after").isNull())
            .select("batch_no", "antecedent", "consequent",
                    F.when(F.col("_before").isNull(), F.lit("added")).otherwise(F.lit("removed"))
                    .alias("change"),
                    F.coalesce("_after", "_before").alias("confidence")))


def state_vs_full_mining_job(spark: SparkSession, base: str) -> DataFrame:
    store, _ = basket_state(spark, base)
    state = final_state(store).select("items", F.col("support").alias("state_support"))
    full = all_frequent_itemsets(spark, base).select("items", F.col("support").alias("full_support"))
    return (state.join(full, "items", "full_outer")
            .select("items", F.col("state_support").isNotNull().alias("in_state"),
                    F.col("full_support").isNotNull().alias("in_full"),
                    "state_support", "full_support"))


def merge_shortfall_audit_job(spark: SparkSession, base: str) -> DataFrame:
    store, baskets = basket_state(spark, base)
    state = materialize(final_state(store), "final-state")
    prior = stored_state(spark, base, "baskets").select("items", F.col("support").alias("prior_support"))
    true_counts = count_support(baskets, state.select("items")).select(
        "items", F.col("support").alias("batch_support"))
    return (state.join(prior, "items", "left").join(true_counts, "items", "left")
            .select("items", F.col("support").alias("state_support"),
                    F.coalesce("prior_support", F.lit(0)).cast("bigint").alias("prior_support"),
                    F.coalesce("batch_support", F.lit(0)).cast("bigint").alias("batch_support"))
            .withColumn("shortfall", F.col("prior_support") + F.col("batch_support")
                        - F.col("state_support")))


def itemset_support_by_batch_job(spark: SparkSession, base: str) -> DataFrame:
    """True weekly support of every itemset of the final state, 0 where
    no basket of the week holds it."""
    store, baskets = basket_state(spark, base)
    state = materialize(final_state(store).select("items"), "final-itemsets")
    batches = basket_batch_ids(spark, base)
    counts = count_support(baskets, state.select("items"), by=["batch_no"])
    grid = state.select("items", F.explode(F.array(*[F.lit(b) for b in batches])).alias("batch_no"))
    return (grid.join(counts, ["items", "batch_no"], "left")
            .select("items", "batch_no", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")))


def merge_order_sensitivity_job(spark: SparkSession, base: str) -> DataFrame:
    """Itemsets whose final support depends on the order of the weekly merges.

    The merged minimum is twice each batch's own minimum support, so an itemset
    may leave the state in one order and stay in the other.
    """
    baskets = basket_table(spark, base)
    limits = materialize(relative_thresholds(baskets, ["batch_no"], BASKET_FRACTION, SUPPORT_FLOOR),
                         "batch-thresholds")
    mined = materialize(frequent_itemsets(baskets, limits, group_cols=["batch_no"]), "batch-itemsets")
    # One row per batch.
    merged_min = {r.batch_no: 2 * r.min_support for r in limits.collect()}
    start = materialize(stored_state(spark, base, "baskets"), "stored-state")
    ascending = carry_state(start, mined, merged_min, sorted(merged_min))
    descending = carry_state(start, mined, merged_min, sorted(merged_min, reverse=True))
    return (ascending.select("items", F.col("support").alias("ascending_support"))
            .join(descending.select("items", F.col("support").alias("descending_support")), "items", "full_outer")
            .where(~F.col("ascending_support").eqNullSafe(F.col("descending_support"))))


def exact_state_with_border_job(spark: SparkSession, base: str) -> DataFrame:
    """After each week, all frequent itemsets so far and those just below the threshold."""
    store = SnapshotStore(spark, new_output_dir(spark, "exact-state"), STATE_COLUMNS)
    keep_exact(store, basket_rows(spark, base), fraction=BASKET_FRACTION, floor=SUPPORT_FLOOR)
    return store.history().select("batch_no", "items", "support", "frequent", "promoted")


def sliding_window_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    """After each week, the frequent itemsets of the last four weeks."""
    store = SnapshotStore(spark, new_output_dir(spark, "window-state"), STATE_COLUMNS)
    keep_exact(store, basket_rows(spark, base), fraction=BASKET_FRACTION, floor=SUPPORT_FLOOR, window=4)
    return store.history().where("frequent").select("batch_no", "items", "support")


# --------------------------------------------------------------- household state

def household_batch_baskets(spark: SparkSession, base: str, lines: DataFrame | None = None) -> DataFrame:
    """Distinct prepared rows of each batch under household_v2, as baskets."""
    s = spec(spark, base, "household_v2")
    src = lines if lines is not None else table(spark, base, "survey_records")
    rows = prep.prepare(src, s, batch_cols=["batch_no"])
    return materialize(prep.to_baskets(rows, keep=["batch_no"]).select("batch_no", "items"),
                       "household-batch-baskets")


def household_state(spark: SparkSession, base: str, baskets: DataFrame, batch_ids: list[int],
                    path: str | None = None) -> SnapshotStore:
    store = SnapshotStore(spark, path or new_output_dir(spark, "household-state"))
    replay_batches(store, baskets, batch_ids, fraction=HOUSEHOLD_STATE_FRACTION,
                   floor=SUPPORT_FLOOR, initial=stored_state(spark, base, "household_v2"))
    return store


def household_state_replay_job(spark: SparkSession, base: str) -> DataFrame:
    rows = table(spark, base, "survey_records").select("batch_no").distinct().collect()
    store = household_state(spark, base, household_batch_baskets(spark, base),
                            sorted(int(r[0]) for r in rows))
    return final_state(store)


def _mine_one_batch(spark: SparkSession, base: str, baskets: DataFrame) -> DataFrame:
    """Merge batch 1 into the stored household state, write the merged state
    as snapshot 1 next to the stored state (snapshot 0), and write its
    rules as text."""
    quarantine_unreadable_lines(table(spark, base, "stored_itemsets").where("state_name = 'household_v2'"))
    store = household_state(spark, base, baskets, [1])
    merged = store.read(1)
    rules = association_rules(merged, HOUSEHOLD_STATE_MIN_CONFIDENCE)
    rules_text_frame(rules).write.text(f"{store.path}/rules")
    return merged


def mine_batch_job(spark: SparkSession, base: str) -> DataFrame:
    first = table(spark, base, "survey_records").where("batch_no = 1")
    baskets = household_batch_baskets(spark, base, first)
    return _mine_one_batch(spark, base, baskets)


def mine_batch_rules_job(spark: SparkSession, base: str) -> DataFrame:
    merged = mine_batch_job(spark, base)
    return association_rules(merged, HOUSEHOLD_STATE_MIN_CONFIDENCE)


def mine_record_files_job(spark: SparkSession, base: str) -> DataFrame:
    """The household batch job fed from delivered export lines of batch 1."""
    from rulegrove.plans.records import parsed_record_lines

    fields = parsed_record_lines(spark, base).where(F.col("batch_no") == 1)
    return _mine_one_batch(spark, base, household_batch_baskets(spark, base, fields))
