"""Risk of churning within one and three months: a discrete-time survival model over monthly features.

A live user-month is followed for three months, for as long as the labels say that the user hasn't
churned.  Every month survived or not is one row of the fit, with features as known at the start's
close, so nothing that happens later enters.  A logistic model gives the chance of churning in the
first, second and third month (the hazard), and the hazards give the risk:
``1 - (1 - h1)(1 - h2)(1 - h3)``.

Whether the archetype and the features enter the model is decided on the last months before scoring.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.models.inputs import FEATURE_INPUTS, MISSING_INPUTS, feature_ranges, imputed, transformed
from folioscope.models.log_odds import LogOdds, best_inputs, fit_log_odds
from folioscope.operators.features import KEY
from folioscope.operators.point_in_time import becomes, labels_ahead
from folioscope.sources.contracts import ARCHETYPES

# First month that is scored; outcomes are learned up to the month before it.
SCORE_FROM = "2023-07-01"
VALIDATION_MONTHS = 3
# Months ahead that the two risks cover.
HORIZONS = {"risk_30d": 1, "risk_90d": 3}
LONGEST = max(HORIZONS.values())

PERIOD_INPUTS = [f"period_{k}" for k in range(2, LONGEST + 1)]
ARCHETYPE_INPUTS = [f"is_{a}" for a in ARCHETYPES if a not in ("churned", ARCHETYPES[0])]
INPUT_SETS = {
    "period": PERIOD_INPUTS,
    "archetype": PERIOD_INPUTS + ARCHETYPE_INPUTS,
    "features": PERIOD_INPUTS + ARCHETYPE_INPUTS + FEATURE_INPUTS + MISSING_INPUTS,
}


def live_months(user_months: DataFrame, known_features: DataFrame, labels: DataFrame) -> DataFrame:
    """User-months with a label other than churned, their model inputs and the labels ahead.

    ``known_features`` holds features as known at each month's close; a user-month that the close
    didn't know has none, and counts as missing all of them.
    """
    rows = user_months.select(*KEY).distinct().join(labels_ahead(labels, LONGEST), KEY).filter(F.col("ahead_0") != "churned")
    labels_kept = [f"ahead_{k}" for k in range(LONGEST + 1)]
    rows = rows.join(known_features.drop(*labels_kept), KEY, "left")
    return transformed(rows, [*KEY, *labels_kept]).withColumns(
        {f"is_{a}": (F.col("ahead_0") == a).cast("double") for a in ARCHETYPES if f"is_{a}" in ARCHETYPE_INPUTS})


def followed_months(rows: DataFrame, until: Column) -> DataFrame:
    """One row per live user-month and month ahead, before ``until``, at whose start the user hadn't churned.

    ``churned`` is 1 if that month's label says so.  A missing label ends the follow-up.
    """
    still_live, steps = F.lit(True), []
    for k in range(1, LONGEST + 1):
        label = F.col(f"ahead_{k}")
        steps.append(F.when(still_live & label.isNotNull(), F.struct(F.lit(k).alias("period"), (label == "churned").cast("double").alias("churned"))))
        still_live = still_live & F.coalesce(label != "churned", F.lit(False))
    followed = rows.select("*", F.inline(F.array_compact(F.array(*steps))))
    return followed.withColumn("outcome_month", F.add_months("month", F.col("period"))).filter(
        F.col("outcome_month") < until).withColumns(
        {f"period_{k}": (F.col("period") == k).cast("double") for k in range(2, LONGEST + 1)})


def risk(model: LogOdds, months: int) -> Column:
    """The chance of churning in any of the next ``months``."""
    survived = F.lit(1.0)
    for k in range(1, months + 1):
        survived = survived * (1 - model.probability(**{p: float(p == f"period_{k}") for p in PERIOD_INPUTS}))
    return 1 - survived


def churn_risk(user_months: DataFrame, known_features: DataFrame, labels: DataFrame,
               score_from: str = SCORE_FROM) -> DataFrame:
    """Both risks of every live user-month from ``score_from``, with whether they came true.

    ``churned_30d`` and ``churned_90d`` are null while labels are missing.
    """
    rows = live_months(user_months, known_features, labels).checkpoint()
    start = F.lit(score_from).cast("date")
    followed = followed_months(rows, start)
    ranges = feature_ranges(followed)
    followed = imputed(followed, ranges).checkpoint()
    late = F.col("outcome_month") >= F.add_months(start, -VALIDATION_MONTHS)
    inputs = INPUT_SETS[best_inputs(followed, late, "churned", INPUT_SETS)]
    model = fit_log_odds(followed, "churned", inputs)
    scored = imputed(rows.filter(F.col("month") >= start), ranges)
    return scored.select(*KEY, *[risk(model, k).alias(name) for name, k in HORIZONS.items()],
                         *[becomes("churned", k).alias(name.replace("risk", "churned")) for name, k in HORIZONS.items()])


def concordance(scored: DataFrame) -> dict[str, float | None]:
    """Per risk, how often a user who churned had the higher risk than one who didn't (ties count half).

    It is the area under the ROC curve, which comes from ranks, not from pairs; None if all users agree.
    """
    found = {}
    for name in HORIZONS:
        came_true = F.col(name.replace("risk", "churned"))
        rows = scored.filter(came_true.isNotNull()).select(F.col(name).alias("risk"), came_true.cast("double").alias("label"))
        mixed = rows.select("label").distinct().count() == 2
        area = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", numBins=0)
        found[name] = area.evaluate(rows) if mixed else None
    return found
