"""Uplift on an invented campaign with a planted effect, and conflicting enrolments by hand."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import data_dir
from folioscope import jobs
from folioscope.models import uplift
from folioscope.operators.features import FEATURE_COLUMNS

D = dt.date
ACTIONS = "user_id string, assigned_on date, arm string, taken boolean, taken_on date"


def test_enrolments_resolve_repeats_and_conflicts(spark):
    rows = [("a", D(2022, 3, 5), "control"), ("a", D(2022, 3, 5), "control"), ("a", D(2022, 6, 1), "fee_rebate"),
            ("b", D(2022, 3, 5), "control"), ("b", D(2022, 3, 9), "advisor_call"), ("c", D(2022, 3, 5), "Control "),
            ("c", D(2022, 3, 8), "advisor_call"), ("d", D(2022, 3, 5), None)]
    actions = spark.createDataFrame([(*r, False, None) for r in rows], ACTIONS)
    found = uplift.enrolments(actions).withColumn("described_in", uplift.last_close(F.col("assigned_on"))).collect()
    assert {(r.user_id, r.campaign, r.assigned_arm, r.described_in) for r in found} == {
        ("a", D(2022, 3, 1), "control", D(2022, 2, 1)), ("a", D(2022, 6, 1), "fee_rebate", D(2022, 4, 1)),
        ("c", D(2022, 3, 1), "advisor_call", D(2022, 2, 1))}


def test_a_planted_effect_ranks_users(spark):
    # Invented: a rebate saves users with little cash, a call saves nobody.
    rng = random.Random(7)
    actions, features, labels = [], [], []
    for u in range(4000):
        campaign = (3, 6)[u % 2]
        cash, arm = rng.random() * 5, rng.choice(uplift.ARMS)
        risk = 0.05 if arm == "fee_rebate" and cash < 2 else 0.5 if cash < 2 else 0.1
        churned = rng.random() < risk
        actions.append((f"u{u}", D(2022, campaign, 10), arm, arm != "control", None))
        features.append((f"u{u}", D(2022, campaign - 1, 1), "casual", cash))
        labels += [(f"u{u}", D(2022, campaign + k, 1), "churned" if churned else "casual", "casual") for k in range(4)]
    features = spark.createDataFrame(features, "user_id string, month date, archetype string, cash_drag double")
    found = uplift.uplift_estimate(
        spark.createDataFrame(actions, ACTIONS),
        features.withColumns({c: F.lit(None).cast("double") for c in FEATURE_COLUMNS if c != "cash_drag"}),
        spark.createDataFrame(labels, "user_id string, month date, archetype string, initial_archetype string"))
    assert found.count() == 8000
    means = {(r.arm, r.low): r.mean for r in found.join(features.select("user_id", "cash_drag"), "user_id").groupBy(
        "arm", (F.col("cash_drag") < 2).alias("low")).agg(F.avg("uplift").alias("mean")).collect()}
    assert means["fee_rebate", True] > 0.25
    assert abs(means["fee_rebate", False]) < 0.12 and abs(means["advisor_call", True]) < 0.12


def test_every_enrolment_is_scored(spark):
    base = data_dir("odd")
    found = jobs.uplift_estimate(spark, base).collect()
    enrolled = uplift.enrolments(jobs.retention_actions(spark, base)).collect()
    assert sorted((r.user_id, r.campaign, r.arm) for r in found) == sorted(
        (r.user_id, r.campaign, arm) for r in enrolled for arm in uplift.ARMS[1:])
    assert all(0 <= r.control_risk <= 1 and 0 <= r.arm_risk <= 1 for r in found)
