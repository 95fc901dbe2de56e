"""12- and 24-month lifetime value: discounted management fees on forecast AUM.

AUM is forecast with the archetype lifecycle.  From consecutive labelled
months of the feature matrix come the month-to-month transition
probabilities ``P(s -> t)`` and, per archetype ``t`` entered, the geometric
mean growth ``g_t`` of average AUM over that step.  Starting from a user's
latest labelled month with AUM ``a`` in archetype ``s``, the expected AUM
held in each archetype after ``m`` months follows

    A_0 = a * e_s,    A_m(t) = g_t * sum_u A_{m-1}(u) * P(u -> t)

and the lifetime value over ``H`` months is the management fee on that AUM,
discounted monthly:

    LTV_H = sum_{m=1..H} fee / 12 * sum_t A_m(t) / (1 + discount) ** m

Because ``A_m`` is linear in ``a``, ``LTV_H = a * c_H(s)``: the four
coefficients per horizon are computed once from the 4 x 4 transition and
growth summary (16 rows), and joined to every user by broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.models.inputs import single_archetype_months
from folioscope.sources.contracts import ARCHETYPES

# Management fee of 0.25% a year, charged monthly; future fees discounted 0.5% a month.
ANNUAL_FEE = 0.0025
MONTHLY_DISCOUNT = 0.005
HORIZONS_MONTHS = (12, 24)
OUTPUT_COLUMNS = ["user_id", "month", "archetype", "aum", "ltv_12m", "ltv_24m"]


def monthly_steps(matrix: DataFrame) -> DataFrame:
    """Consecutive single-archetype months of each user with their AUM growth factor."""
    by_user = Window.partitionBy("user_id").orderBy("month")
    months = single_archetype_months(matrix).select("user_id", "month", "archetype", "avg_aum")
    return (
        months.withColumn("next_month", F.lead("month").over(by_user))
        .withColumn("next_archetype", F.lead("archetype").over(by_user))
        .withColumn("next_aum", F.lead("avg_aum").over(by_user))
        .filter(F.col("next_month") == F.add_months(F.col("month"), 1))
        .select(
            F.col("archetype").alias("from_archetype"),
            F.col("next_archetype").alias("to_archetype"),
            F.when((F.col("avg_aum") > 0) & (F.col("next_aum") > 0),
                   F.log(F.col("next_aum") / F.col("avg_aum"))).alias("log_growth"),
        )
    )


def step_summary(steps: DataFrame) -> DataFrame:
    """Per (from, to) archetype pair: step count and summed log growth (at most 16 rows)."""
    return steps.groupBy("from_archetype", "to_archetype").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("log_growth").alias("sum_log_growth"),
        F.count("log_growth").alias("growth_steps"),
    )


def value_coefficients(summary_rows, horizons=HORIZONS_MONTHS, annual_fee: float = ANNUAL_FEE,
                       monthly_discount: float = MONTHLY_DISCOUNT) -> dict[int, np.ndarray]:
    """``c_H(s)`` for every horizon: lifetime value per unit of current AUM in archetype ``s``."""
    index = {a: i for i, a in enumerate(ARCHETYPES)}
    counts = np.zeros((len(ARCHETYPES), len(ARCHETYPES)))
    log_sum = np.zeros(len(ARCHETYPES))
    log_n = np.zeros(len(ARCHETYPES))
    for r in summary_rows:
        i, j = index[r["from_archetype"]], index[r["to_archetype"]]
        counts[i, j] += r["steps"]
        log_sum[j] += r["sum_log_growth"] or 0.0
        log_n[j] += r["growth_steps"]
    totals = counts.sum(axis=1, keepdims=True)
    # An archetype never left in the data keeps its users.
    transition = np.where(totals > 0, counts / np.where(totals > 0, totals, 1.0), np.eye(len(ARCHETYPES)))
    growth = np.exp(np.where(log_n > 0, log_sum / np.where(log_n > 0, log_n, 1.0), 0.0))
    out = {}
    held = np.eye(len(ARCHETYPES))  # row s: expected AUM per archetype, starting from one unit in s
    value = np.zeros(len(ARCHETYPES))
    for m in range(1, max(horizons) + 1):
        held = (held @ transition) * growth
        value = value + annual_fee / 12.0 * held.sum(axis=1) / (1.0 + monthly_discount) ** m
        if m in horizons:
            out[m] = value.copy()
    return out


def lifetime_value(matrix: DataFrame, horizons=HORIZONS_MONTHS) -> DataFrame:
    """Lifetime value over each horizon for every user, from its latest labelled month."""
    spark = matrix.sparkSession
    summary = step_summary(monthly_steps(matrix)).collect()  # at most 16 rows
    coefficients = value_coefficients(summary, horizons)
    coefficient_rows = [
        (a, *[float(coefficients[h][i]) for h in horizons]) for i, a in enumerate(ARCHETYPES)
    ]
    table = spark.createDataFrame(coefficient_rows, ["archetype", *[f"_c{h}" for h in horizons]])
    months = single_archetype_months(matrix)
    latest = months.withColumn("_last", F.max("month").over(Window.partitionBy("user_id"))).filter(
        F.col("month") == F.col("_last")
    )
    return latest.join(F.broadcast(table), "archetype").select(
        "user_id", "month", "archetype", F.col("avg_aum").alias("aum"),
        *[(F.col("avg_aum") * F.col(f"_c{h}")).alias(f"ltv_{h}m") for h in horizons],
    )
