"""The training set against a full rebuild of single months, and its law on later rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import _close as _close_to
from conftest import data_dir
from folioscope.operators import point_in_time as pit
from folioscope.operators.features import FEATURE_COLUMNS, RiskSettings, monthly_features
from folioscope.plans.feature_matrix import benchmark_frame
from folioscope.plans.training_set import write_training_set
from folioscope.sources import labels as lab
from folioscope.sources import market as mkt
from folioscope.sources import snapshots as snap

D, T = dt.date, dt.datetime


def _inputs(spark, folder):
    base = data_dir(folder)
    return snap.read_raw_snapshots(spark, base), lab.read_raw_labels(spark, base), mkt.read_raw_market(spark, base)


def _next_month(month):
    return D(month.year + month.month // 12, month.month % 12 + 1, 1)


@pytest.mark.parametrize("settings", [RiskSettings(), RiskSettings(sharpe_window=25, sharpe_min_periods=10, beta_window=20, beta_min_periods=5)])
def test_months_equal_a_rebuild_from_what_was_known(spark, tmp_path, settings):
    raw, labels, market = _inputs(spark, "odd")
    rows = write_training_set(raw, labels, market, str(tmp_path), settings).collect()
    assert len({(r.user_id, r.month) for r in rows}) == len(rows)
    bench = benchmark_frame(mkt.prepare_market(market), settings).cache()
    for month in (D(2022, 2, 1), D(2022, 12, 1), D(2023, 12, 1)):
        end = _next_month(month)
        known = raw.filter((F.col("date") < F.lit(end)) & (F.col("loaded_at") < F.lit(T(end.year, end.month, 2)).cast("timestamp_ntz")))
        rebuilt = monthly_features(snap.prepare_snapshots(known), bench, settings).filter(F.col("month") == F.lit(month))
        want = {r.user_id: [r[c] for c in FEATURE_COLUMNS] for r in rebuilt.collect()}
        found = {r.user_id: [r[c] for c in FEATURE_COLUMNS] for r in rows if r.month == month}
        assert found.keys() == want.keys() and found
        for user, values in found.items():
            assert all(map(_close_to, values, want[user])), (user, month)


def test_later_rows_change_no_earlier_month(spark, tmp_path):
    raw, labels, market = _inputs(spark, "sf0.001")
    cut = T(2023, 4, 2)
    early = raw.filter(F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz"))
    before = write_training_set(early, labels, market, str(tmp_path / "before")).filter(F.col("month") <= "2023-03-01").collect()
    # Invented restatements of every day, loaded after the cut, and invented days after March.
    again = early.withColumn("aum", F.col("aum") * 3 + 1).withColumn("loaded_at", F.lit(cut).cast("timestamp_ntz"))
    later = again.withColumn("date", F.date_add("date", 700))
    after = write_training_set(early.unionByName(again).unionByName(later), labels, market, str(tmp_path / "after"))
    assert before and sorted(before, key=str) == sorted(after.filter(F.col("month") <= "2023-03-01").collect(), key=str)


def test_spans_of_restated_broken_and_late_days(spark):
    # Made-up loads: on time, restated two months later, then broken by a restatement; and one late day.
    def row(day, loaded, aum):
        return ("u", day, aum, 2, 0.5, 0.1, 0.0, 0.0, 1, 0.0, loaded)

    rows = [row(D(2023, 1, 31), T(2023, 2, 1, 23, 59), 10.0), row(D(2023, 1, 31), T(2023, 3, 2), 20.0),
            row(D(2023, 1, 31), T(2023, 5, 9), -1.0), row(D(2023, 1, 30), T(2023, 2, 2), 5.0)]
    raw = spark.createDataFrame(rows, "user_id string, date date, aum double, num_positions long, top_holding_pct double,"
                                      " cash_pct double, realized_pnl double, unrealized_pnl double, num_trades_today long,"
                                      " margin_used double, loaded_at timestamp_ntz")
    spans = {(r.date.day, r.aum): (r.known_from, r.known_until) for r in pit.known_versions(raw).collect()}
    assert spans == {(31, 10.0): (D(2023, 1, 1), D(2023, 3, 1)), (31, 20.0): (D(2023, 3, 1), D(2023, 5, 1)),
                     (30, 5.0): (D(2023, 2, 1), None)}


def test_outcomes_on_hand_worked_labels(spark):
    # Invented labels: b has two archetypes in March, so nothing that needs March is known.
    rows = [("a", D(2023, m, 1), x, "casual") for m, x in enumerate(["casual", "active", "high_value", "casual", "churned"], 1)]
    rows += [("b", D(2023, m, 1), "active", "active") for m in (1, 2, 3, 4)] + [("b", D(2023, 3, 1), "casual", "active"),
                                                                                  ("b", D(2023, 4, 1), "active", "casual")]
    labels = spark.createDataFrame(rows, "user_id string, month date, archetype string, initial_archetype string")
    found = {(r.user_id, r.month.month): tuple(r)[2:] for r in pit.outcomes(labels).collect() if r.month.year == 2023}
    assert found[("a", 1)] == ("casual", "active", False, True)
    assert found[("a", 2)] == ("active", "high_value", True, True)
    assert found[("a", 3)] == ("high_value", "casual", None, None)
    assert found[("a", 5)] == ("churned", None, None, None)
    assert found[("b", 1)] == ("active", "active", None, None)
    assert found[("b", 3)] == (None, "active", None, None)
    assert found[("b", 4)] == ("active", None, None, None)


def test_daily_rows_are_shuffled_once_for_versions_and_once_for_deposits(spark):
    row = ("U1", dt.date(2023, 1, 2), 5.0, 2, 0.5, 0.1, 0.0, 0.0, 1, 0.0, dt.datetime(2023, 1, 3))
    raw = spark.createDataFrame([row], "user_id string, date date, aum double, num_positions long, top_holding_pct double, "
                                       "cash_pct double, realized_pnl double, unrealized_pnl double, num_trades_today long, "
                                       "margin_used double, loaded_at timestamp_ntz")
    versions = pit.known_versions(raw)
    stored = spark.createDataFrame(pit.known_versions(raw).collect(), versions.schema)
    for rows in (versions, pit.deposit_months(stored)):
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_larger_tables_are_spread_over_more_tasks(spark):
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert pit.brought_together(spark.range(1000), "id", most=10).rdd.getNumPartitions() == 100
    assert pit.brought_together(spark.range(1000), "id").rdd.getNumPartitions() == few
