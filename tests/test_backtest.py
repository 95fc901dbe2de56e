"""The backtest's baseline by hand, its quality on real tables, and that it reads no later month."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from folioscope import jobs
from folioscope.models import backtest
from folioscope.session import work_path

D = dt.date


def test_months_are_predicted_from_earlier_months(spark):
    base = data_dir("sf0.01")
    found = jobs.lifecycle_model_backtest(spark, base).orderBy("month").collect()
    rows = jobs.point_in_time_training_set(spark, base).filter("archetype IS NOT NULL AND next_archetype IS NOT NULL").select(
        "user_id", "month", "archetype", "next_archetype").collect()
    assert [r.month for r in found] == sorted({r.month for r in rows if r.month >= D(2023, 1, 1)})
    for result in found:
        seen = Counter((r.archetype, r.next_archetype) for r in rows if r.month < result.month)
        users = Counter(r.archetype for r in rows if r.month < result.month)
        own = [r for r in rows if r.month == result.month]
        losses = [-math.log(max(1e-6, seen[r.archetype, r.next_archetype] / max(1, users[r.archetype]))) for r in own]
        assert (result.train_rows, result.scored_rows) == (seen.total(), len(own))
        assert result.baseline_log_loss == pytest.approx(sum(losses) / len(own))
        assert 0 <= result.accuracy <= 1
    total = sum(r.scored_rows for r in found)
    model, baseline = (sum(r[c] * r.scored_rows for r in found) / total for c in ("log_loss", "baseline_log_loss"))
    assert model <= 1.05 * baseline

    scored = spark.read.parquet(work_path(spark, base, "backtest", "scored"))
    assert scored.count() == total and scored.select("user_id", "month").distinct().count() == total
    off = scored.filter(F.abs(F.col("p_casual") + F.col("p_active") + F.col("p_high_value") + F.col("p_churned") - 1) > 1e-9)
    assert off.count() == 0


def test_a_month_without_a_past_and_no_months_at_all(spark, tmp_path):
    rows = jobs.point_in_time_training_set(spark, data_dir("sf0.001")).filter(F.col("month") == "2023-05-01")
    found = backtest.lifecycle_model_backtest(rows, str(tmp_path / "one")).collect()
    assert [(r.train_rows, r.baseline_log_loss) for r in found] == [(0, pytest.approx(-math.log(1e-6)))]
    none = backtest.lifecycle_model_backtest(rows.limit(0), str(tmp_path / "none"))
    assert none.count() == 0 and none.columns == ["month", "train_rows", "scored_rows", "log_loss", "baseline_log_loss", "accuracy"]
