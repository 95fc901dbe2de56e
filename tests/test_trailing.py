"""Trailing statistics against a plain loop, and what the plans of the daily series carry and shuffle."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from folioscope.functions.trailing import LastFrame, with_last_frames, with_trailing_stats
from folioscope.operators.features import monthly_features
from folioscope.operators.point_in_time import known_versions, windowed_features
from folioscope.operators.risk_settings import COMPARED, ratios_by_setting
from folioscope.sources.snapshots import prepare_snapshots

SNAPSHOTS = ("user_id string, date date, aum double, num_positions long, top_holding_pct double, cash_pct double, "
             "realized_pnl double, unrealized_pnl double, num_trades_today long, margin_used double, loaded_at timestamp_ntz")


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def raw(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(40)]
    return spark.createDataFrame(
        [("a", d, 100.0 + d.day, 3, 0.5, 0.1, 0.0, 0.0, 1, 0.0, dt.datetime(d.year, d.month, d.day, 23)) for d in days], SNAPSHOTS)


def test_trailing_stats_equal_a_plain_loop(spark):
    values = [1e9, None, 0.5, 0.25, None, None, None, 2.0, -1.0, 4.0]
    rows = [(key, k, k % 4 != 3, v) for key in ("a", "b") for k, v in enumerate(values)]
    found = with_trailing_stats(
        spark.createDataFrame(rows, "key string, at long, counted boolean, value double").withColumn("row", F.col("at")),
        "key", "at", "counted", {(stat, "value", 3) for stat in ("n", "mean", "sd")})
    assert found.count() == len(rows)
    counted = [k for k in range(len(values)) if k % 4 != 3]
    for row in found.collect():
        if row.row not in counted:
            assert row.n_value_3 is None and row.mean_value_3 is None and row.sd_value_3 is None
            continue
        at = counted.index(row.row)
        known = [values[k] for k in counted[max(0, at - 2): at + 1] if values[k] is not None]
        assert row.n_value_3 == len(known)
        assert row.mean_value_3 == (pytest.approx(statistics.fmean(known), rel=1e-12) if known else None)
        assert row.sd_value_3 == (pytest.approx(statistics.stdev(known), rel=1e-12) if len(known) > 1 else None)


def test_a_period_takes_its_last_frame_with_enough_known_values(spark):
    values = [1e9, None, 0.5, 0.25, None, None, None, 2.0, -1.0, 4.0, None]
    rows = [(key, k // 4, k, v if key == "a" else v and v + 1) for key in ("a", "b") for k, v in enumerate(values)]
    entries = spark.createDataFrame([*rows, ("c", 0, 0, 7.0)], "key string, period long, at long, value double")
    periods = entries.groupBy("key", "period").agg(F.collect_list(F.struct("at", "value")).alias("rows"))
    series = periods.groupBy("key").agg(F.collect_list(F.struct("period", "rows")).alias("periods"))
    found = with_last_frames(series, "periods", "rows", "at", {
        "last": LastFrame((("value", 3, 2),), (("mean", "value", 3), ("sd", "value", 3)))}).collect()
    assert len(found) == 7
    for row in found:
        own = [v for key, _, _, v in rows if key == row.key]
        frames = [[v for v in own[max(0, k - 2): k + 1] if v is not None] for k in range(len(own)) if k // 4 == row.period]
        known = next((f for f in reversed(frames) if len(f) >= 2), None)
        assert row.last_mean_value == (pytest.approx(statistics.fmean(known), rel=1e-12) if known else None)
        assert row.last_sd_value == (pytest.approx(statistics.stdev(known), rel=1e-12) if known else None)


def test_daily_rows_are_summed_up_before_their_ratios(spark, raw, capsys):
    bench = spark.createDataFrame([(dt.date(2024, 1, 2), 0.1, 0.1, 0.1)],
                                  "date date, benchmark_return double, bench_mean double, bench_var double")
    text = plan(monthly_features(prepare_snapshots(raw), bench), capsys)
    assert "FlatMapGroupsInArrow" not in text and text.count("MapInArrow") == 1
    assert "Aggregate(keys=[user_id" in text[text.index("MapInArrow"): text.index("Exchange hashpartitioning")]


def test_all_risk_settings_share_one_pass(spark, raw, capsys):
    market = spark.createDataFrame([(dt.date(2024, 1, 1), "SPY", 1.0)], "date date, ticker string, close double")
    text = plan(ratios_by_setting(prepare_snapshots(raw), market, COMPARED), capsys)
    assert text.count("FlatMapGroupsInArrow") == 1 and "RangeFrame" not in text


def test_readers_of_few_columns_carry_no_others(raw, capsys):
    text = plan(prepare_snapshots(raw).select("user_id", "date", "aum"), capsys)
    assert "max_by(aum" in text and "max_by(realized_pnl" not in text and "max_by(margin_used" not in text


def test_rows_of_all_closes_stay_with_their_user(spark, raw, capsys):
    bench = spark.createDataFrame([(dt.date(2024, 1, 2), 0.1, 0.1, 0.1)],
                                  "date date, benchmark_return double, bench_mean double, bench_var double")
    text = plan(windowed_features(known_versions(raw), bench), capsys)
    assert "Exchange hashpartitioning" not in text[: text.index("Generate explode")]
