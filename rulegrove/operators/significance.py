"""Rules that chance cannot explain.

Every rule gets the probability that its two sides would meet in as many baskets
if they had nothing to do with each other.  With very many rules some will look
good by chance, so the limit is set for an expected share of false discoveries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.rules import enumerate_rules, rule_confidence
from rulegrove.session import materialize

# Coefficients of Stirling's series for the logarithm of a factorial.
_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680)


def log_factorial(n: np.ndarray) -> np.ndarray:
    """``ln n!``: summed up to 32, by Stirling's series beyond."""
    small = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 33)))])
    x = np.maximum(n, 1).astype(np.float64)
    series = sum(c / x ** (2 * i + 1) for i, c in enumerate(_SERIES))
    large = x * np.log(x) - x + 0.5 * np.log(2 * np.pi * x) + series
    return np.where(n <= 32, small[np.minimum(n, 32)], large)


def log_tail(both: np.ndarray, one: np.ndarray, other: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``ln`` of the chance that ``other`` of ``total`` baskets drawn at random meet ``one`` marked ones ``both`` times or more."""
    f = log_factorial
    first = (f(one) - f(both) - f(one - both) + f(total - one) - f(other - both) - f(total - one - other + both)
             - f(total) + f(other) + f(total - other))
    # Each further term is the one before it times a falling ratio.
    term, tail, k = np.ones(len(both)), np.ones(len(both)), both.astype(np.float64)
    going = np.arange(len(both))
    scale = np.zeros(len(both))
    while len(going):
        ratio = (one[going] - k[going]) * (other[going] - k[going]) / (
            (k[going] + 1) * (total[going] - one[going] - other[going] + k[going] + 1))
        term[going] *= ratio
        tail[going] += term[going]
        k[going] += 1
        large = going[tail[going] > 1e250]  # only where both sides meet less often than chance has it
        scale[large] += np.log(tail[large])
        term[large] /= tail[large]
        tail[large] = 1
        going = going[term[going] > tail[going] * 1e-17]
    return np.minimum(first + scale + np.log(tail), 0.0)


def significant_rules(frequent: DataFrame, n_baskets: int, min_confidence: float, false_share: float = 0.05) -> DataFrame:
    """antecedent, consequent, support, confidence, evidence (``-log10`` of the chance).

    All rules within ``frequent`` are tested.  Any two of its F itemsets could
    have formed a rule, so the i-th smallest chance must not exceed
    ``false_share * i / F^2``; the last one that holds this is the limit.
    """
    found = frequent.select("items", "support")

    @F.pandas_udf("double")
    def chance(both: pd.Series, one: pd.Series, other: pd.Series) -> pd.Series:
        total = np.full(len(both), n_baskets)
        return pd.Series(log_tail(both.to_numpy(), one.to_numpy(), other.to_numpy(), total))

    consequents = found.select(F.col("items").alias("consequent"), F.col("support").alias("consequent_support"))
    rules = rule_confidence(enumerate_rules(found), found).join(consequents, "consequent")
    # The chance is the same for both directions of a rule and for equal counts.
    one, other = F.least("antecedent_support", "consequent_support"), F.greatest("antecedent_support", "consequent_support")
    rules = materialize(rules.withColumns({"one": one, "other": other}).drop("antecedent_support", "consequent_support"), "all-rules")
    counts = rules.groupBy("support", "one", "other").count()
    tested = materialize(counts.withColumn("chance", chance("support", "one", "other")), "rule-chances")
    # The limit depends on how many rules stay within it, so it is lowered until both agree.
    pairs, within = found.count() ** 2, rules.count()
    while within:
        limit = float(np.log(false_share * within / pairs))
        now = tested.where(F.col("chance") <= limit).agg(F.sum("count")).first()[0] or 0
        if now == within:
            break
        within = now
    kept = tested.where(F.col("chance") <= (limit if within else float("-inf"))).drop("count")
    return (rules.where(F.col("confidence") >= min_confidence).join(kept, ["support", "one", "other"])
            .select("antecedent", "consequent", "support", "confidence", (-F.col("chance") / np.log(10)).alias("evidence")))
