"""Churn risk on invented labels: follow-up by hand, a planted effect, and its law on later data."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from folioscope import jobs
from folioscope.models import churn_risk as cr
from folioscope.operators import sql as osql
from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.sources import sql as ssql

LABELS = "user_id string, month date, archetype string, initial_archetype string"


def _month(k):
    return dt.date(2022 + k // 12, k % 12 + 1, 1)


def _tables(spark, users=600, months=24, seed=2):
    """Invented users who join over time, and of whom those with little cash churn twenty times as often."""
    rng = random.Random(seed)
    labels, features = [], []
    for u in range(users):
        cash, live = rng.random(), True
        for k in range(first := rng.randrange(months), months):
            live = live and (k == first or rng.random() > (0.2 if cash < 0.3 else 0.01))
            labels.append((f"u{u}", _month(k), ("casual", "active")[u % 2] if live else "churned", "casual"))
            features.append((f"u{u}", _month(k), cash))
    features = spark.createDataFrame(features, "user_id string, month date, cash_drag double").withColumns(
        {c: F.lit(None).cast("double") for c in FEATURE_COLUMNS if c != "cash_drag"})
    return features, labels


def test_follow_up_ends_at_churn_or_at_a_missing_label(spark):
    names = ["a", "b", "c"]
    rows = [("a", _month(0), "casual", "churned", "casual", "casual"), ("b", _month(0), "active", "active", None, "churned"),
            ("c", _month(1), "casual", "casual", "active", "churned")]
    rows = spark.createDataFrame(rows, "user_id string, month date, ahead_0 string, ahead_1 string, ahead_2 string, ahead_3 string")
    found = {n: [] for n in names}
    for r in cr.followed_months(rows, F.lit(_month(4))).orderBy("period").collect():
        found[r.user_id].append((r.period, r.churned))
    assert found == {"a": [(1, 1.0)], "b": [(1, 0.0)], "c": [(1, 0.0), (2, 0.0)]}


def test_a_planted_effect_is_found_and_later_data_change_nothing(spark):
    features, labels = _tables(spark)
    whole = spark.createDataFrame(labels, LABELS)
    scored = cr.churn_risk(features, features, whole).checkpoint()
    rows = {(r.user_id, r.month): r for r in scored.collect()}
    assert rows.keys() == {(u, m) for u, m, a, _ in labels if m >= dt.date(2023, 7, 1) and a != "churned"}
    assert all(0 <= r.risk_30d <= r.risk_90d <= 1 for r in rows.values())
    assert cr.concordance(scored)["risk_90d"] > 0.7

    # Invented changes after August 2023: every label and feature differs.
    late = F.col("month") > "2023-08-01"
    changed = cr.churn_risk(features, features.withColumn("cash_drag", F.when(late, 9.0).otherwise(F.col("cash_drag"))),
                            whole.withColumn("archetype", F.when(late, "churned").otherwise(F.col("archetype"))))
    before = {k: (r.risk_30d, r.risk_90d) for k, r in rows.items() if k[1] <= dt.date(2023, 8, 1)}
    after = {(r.user_id, r.month): (r.risk_30d, r.risk_90d) for r in changed.collect()}
    assert after.keys() == before.keys()
    assert all(after[k] == pytest.approx(v, abs=1e-9) for k, v in before.items())


def test_concordance_counts_pairs(spark):
    rng = random.Random(4)
    rows = [(round(rng.random(), 1), rng.random() < 0.4) for _ in range(60)]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    scored = spark.createDataFrame([(r, r, c, None) for r, c in rows],
                                   "risk_30d double, risk_90d double, churned_30d boolean, churned_90d boolean")
    assert cr.concordance(scored) == {"risk_30d": pytest.approx(sum(pairs) / len(pairs)), "risk_90d": None}


def test_every_live_user_month_is_scored(spark):
    base = data_dir("odd")
    con = duck(base)
    labels = con.execute(f"SELECT user_id, month FROM ({ssql.PREPARED_LABELS_SQL}) GROUP BY ALL"
                         " HAVING count(DISTINCT archetype) = 1 AND max(archetype) <> 'churned'").fetchall()
    months = con.execute(f"SELECT DISTINCT user_id, month FROM ({osql.FEATURE_MATRIX_SQL}) WHERE month >= '2023-07-01'").fetchall()
    found = jobs.churn_risk_30_90(spark, base)
    assert found.columns == ["user_id", "month", "risk_30d", "risk_90d"]
    keys = [(r.user_id, r.month) for r in found.collect()]
    assert sorted(keys) == sorted({(u, m if isinstance(m, dt.date) else m.date()) for u, m in months} & set(labels))
