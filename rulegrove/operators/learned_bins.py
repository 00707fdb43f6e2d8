"""Bins of integer fields that best tell classes apart, learned from the records.

The values are split where the classes on both sides are purest, and the parts
are split again while a split saves more bits than it takes to describe it.  All
parts of all fields are split at the same time, each step in one pass over the
counts of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.session import materialize


def _entropy(counts: list[Column], total: Column) -> Column:
    parts = [F.when(c > 0, -c / total * F.log2(c / total)).otherwise(0.0) for c in counts]
    return sum(parts[1:], parts[0])


def _kinds(counts: list[Column]) -> Column:
    return sum([(c > 0).cast("int") for c in counts[1:]], (counts[0] > 0).cast("int"))


def learned_cuts(values: DataFrame, classes: list[str]) -> DataFrame:
    """``field, cut``: the accepted cuts of each field; a cut is the lowest value of its upper part.

    ``values`` has ``field``, ``value`` (an integer) and ``class``, one of ``classes``.
    """
    names = [f"_n{i}" for i in range(len(classes))]
    parts = materialize(
        values.groupBy("field", "value").agg(*(F.count_if(F.col("class") == c).alias(n) for c, n in zip(classes, names)))
        .withColumn("part", F.lit(0).cast("long")), "value-counts")
    spark, cuts = values.sparkSession, None
    while True:
        part = Window.partitionBy("field", "part")
        below = part.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
        sums = parts.select("field", "part", "value",
                            *(F.coalesce(F.sum(n).over(below), F.lit(0)).alias(f"{n}_low") for n in names))
        totals = parts.groupBy("field", "part").agg(*(F.sum(n).alias(n) for n in names))
        both = sums.join(totals, ["field", "part"])
        low, every = [F.col(f"{n}_low") for n in names], [F.col(n) for n in names]
        high = [a - b for a, b in zip(every, low)]
        n_low, n_high, n = sum(low[1:], low[0]), sum(high[1:], high[0]), sum(every[1:], every[0])
        mean = (n_low * _entropy(low, n_low) + n_high * _entropy(high, n_high)) / n
        # Equal means may differ in their last digits; then the lowest cut wins.
        best = both.where(n_low > 0).groupBy("field", "part").agg(
            F.min_by(F.struct("value", *(f"{x}_low" for x in names), *names, mean.alias("mean")),
                     F.struct(F.round(mean, 12), "value")).alias("_best")).select("field", "part", "_best.*")
        saved = _entropy(every, n) - F.col("mean")
        kinds = _kinds(every)
        cost = (F.log2(n - 1) + F.log2(F.pow(F.lit(3.0), kinds) - 2) - kinds * _entropy(every, n)
                + _kinds(low) * _entropy(low, n_low) + _kinds(high) * _entropy(high, n_high)) / n
        accepted = materialize(best.where(saved > cost).select("field", "part", F.col("value").alias("cut")), "accepted-cuts")
        cuts = accepted.select("field", "cut") if cuts is None else cuts.union(accepted.select("field", "cut"))
        if accepted.isEmpty():
            return cuts
        # Parts without an accepted cut are finished.
        parts = materialize(parts.join(accepted, ["field", "part"]).withColumn(
            "part", F.col("part") * 2 + (F.col("value") >= F.col("cut")).cast("int")).drop("cut"), "value-parts")


def bin_lines(cuts: DataFrame, fields: list[str]) -> DataFrame:
    """``field, spec_line`` for each of ``fields``: one bin up to each cut and one after the last, or ``Delete``."""
    every = cuts.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    cut = F.col("_cuts")
    bins = F.transform(cut, lambda c, i: F.concat("field", F.lit("_"), i + 1, F.lit(":<-"), c))
    last = F.concat("field", F.lit("_"), F.size(cut) + 1, F.lit(":>-"), F.element_at(cut, -1) - 1)
    return (every.join(cuts.groupBy("field").agg(F.array_sort(F.collect_list("cut")).alias("_cuts")), "field", "left")
            .select("field", F.when(cut.isNull(), "Delete").otherwise(
                F.concat(F.lit("Integer,"), F.array_join(F.concat(bins, F.array(last)), ","))).alias("spec_line")))
