"""Uplift of retention actions: how much each arm lowers a user's chance of churning.

Arms are drawn at random, so a model fitted on each arm's users alone predicts what that arm would do
for anyone.  A user's uplift under an arm is the risk under control minus the risk under the arm.
Users count by the arm they were assigned, whether or not the action was carried out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.columns import month_start
from folioscope.models.inputs import FEATURE_INPUTS, MISSING_INPUTS, feature_ranges, imputed, transformed
from folioscope.models.log_odds import best_inputs, fit_log_odds
from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.operators.point_in_time import becomes, labels_ahead
from folioscope.sources.contracts import ARCHETYPES

CONTROL = "control"
ARMS = (CONTROL, "advisor_call", "fee_rebate")
# Months after the campaign's month in which a churned label counts.
OUTCOME_MONTHS = 3
OUTPUT_COLUMNS = ["user_id", "campaign", "assigned_arm", "arm", "control_risk", "arm_risk", "uplift"]

ARCHETYPE_INPUTS = [f"is_{a}" for a in ARCHETYPES[1:]]
INPUT_SETS = {"arm": [], "archetype": ARCHETYPE_INPUTS, "features": ARCHETYPE_INPUTS + FEATURE_INPUTS + MISSING_INPUTS}


def last_close(day: Column) -> Column:
    """The last month that was closed by a day: months close on the second day of the next."""
    return F.add_months(month_start(F.date_sub(day, 1)), -1)


def enrolments(actions: DataFrame) -> DataFrame:
    """One row per user and campaign month with the arm the user was assigned.

    Repeats count once.  Unknown and missing arms are set aside, and so are users who were assigned
    several arms in one campaign, as nothing says which of them they got.
    """
    known = actions.filter(F.col("arm").isin(*ARMS) & F.col("user_id").isNotNull() & F.col("assigned_on").isNotNull())
    return known.groupBy("user_id", month_start("assigned_on").alias("campaign")).agg(
        F.min("arm").alias("assigned_arm"), F.max("arm").alias("other"), F.min("assigned_on").alias("assigned_on"),
    ).filter(F.col("assigned_arm") == F.col("other")).drop("other")


def uplift_estimate(actions: DataFrame, training_set: DataFrame, labels: DataFrame) -> DataFrame:
    """Each enrolment's uplift under every arm but control.

    ``training_set`` holds each month's features as its close knew them, and its archetype.  A user is
    described by the last month closed before the assignment; without one, all features are missing.
    Fitting uses campaigns whose outcome is known; all enrolments are scored.
    """
    known = training_set.select("user_id", F.col("month").alias("described_in"), "archetype", *FEATURE_COLUMNS)
    after = labels_ahead(labels, OUTCOME_MONTHS).select(
        "user_id", F.col("month").alias("campaign"), becomes("churned", OUTCOME_MONTHS).cast("double").alias("churned"))
    users = (
        enrolments(actions).withColumn("described_in", last_close(F.col("assigned_on")))
        .join(known, ["user_id", "described_in"], "left").join(after, ["user_id", "campaign"], "left")
    )
    rows = transformed(users, ["user_id", "campaign", "assigned_arm", "archetype", "churned"]).withColumns(
        {f"is_{a}": F.coalesce((F.col("archetype") == a).cast("double"), F.lit(0.0)) for a in ARCHETYPES[1:]})
    ranges = feature_ranges(rows.filter(F.col("churned").isNotNull()))
    rows = imputed(rows, ranges).checkpoint()
    seen = rows.filter(F.col("churned").isNotNull())
    last_campaign = seen.agg(F.max("campaign")).first()[0]
    inputs = INPUT_SETS[best_inputs(seen, F.col("campaign") == F.lit(last_campaign), "churned", INPUT_SETS)]
    risks = {arm: fit_log_odds(seen.filter(F.col("assigned_arm") == arm), "churned", inputs).probability() for arm in ARMS}
    return rows.withColumn("control_risk", risks[CONTROL]).select(
        "user_id", "campaign", "assigned_arm", "control_risk",
        F.inline(F.array(*[F.struct(F.lit(arm).alias("arm"), risks[arm].alias("arm_risk")) for arm in ARMS if arm != CONTROL])),
    ).withColumn("uplift", F.col("control_risk") - F.col("arm_risk")).select(*OUTPUT_COLUMNS)
