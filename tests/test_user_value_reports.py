"""Conversion times, asset moves, high-value drivers and risk settings against SQL, hand-worked and brute-force results."""

import datetime as dt
from statistics import median

import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir, oracle_rows
from folioscope import jobs
from folioscope.operators import drivers, lifecycle, risk_settings
from folioscope.operators import features as feat
from folioscope.operators import sql as osql
from folioscope.plans.feature_matrix import benchmark_frame

D = dt.date
LABELS = "user_id string, month date, archetype string, initial_archetype string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.time_to_high_value, osql.TIME_TO_HIGH_VALUE_SQL),
                                     (jobs.monthly_aum_bridge, osql.MONTHLY_AUM_BRIDGE_SQL)])
def test_reports_match_sql(spark, folder, job, sql):
    found = job(spark, data_dir(folder))
    assert_same_rows(found, oracle_rows(data_dir(folder), sql, found.columns))


def test_shares_of_hand_worked_users(spark):
    # Invented: of four casual users one converts after 1 month, one churns after 2, one is last seen after 1 and one after 3.
    paths = {"a": "ch", "b": "ccx", "c": "cc", "d": "cccc", "e": "hh"}
    names = {"c": "casual", "h": "high_value", "x": "churned"}
    rows = [(u, D(2023, 1 + k, 1), names[a], "casual") for u, path in paths.items() for k, a in enumerate(path)]
    found = lifecycle.time_to_high_value(spark.createDataFrame(rows, LABELS)).orderBy("months_since_start").collect()
    assert [tuple(r)[:6] for r in found] == [("casual", 0, 4, 0, 0, 0), ("casual", 1, 4, 1, 0, 1), ("casual", 2, 2, 0, 1, 0), ("casual", 3, 1, 0, 0, 1)]
    assert [(r.converted_share, r.churned_share) for r in found] == [(0, 0), (0.25, 0), (0.25, 0.375), (0.25, 0.375)]


def test_moves_between_segments_cancel_out(spark):
    rows = jobs.monthly_aum_bridge(spark, data_dir("odd")).toPandas()
    totals = rows.groupby("month")[["moved_in", "moved_out"]].sum()
    assert (totals.moved_in - totals.moved_out).abs().max() < 0.05 and totals.moved_in.sum() > 0
    closing = rows.groupby("month")["closing"].sum()
    opening = rows.groupby("month")["opening"].sum()
    assert opening.iloc[1:].tolist() == pytest.approx(closing.iloc[:-1].tolist())


def test_driver_bands_match_plain_counts(spark):
    known = jobs.point_in_time_training_set(spark, data_dir("odd")).checkpoint()
    rows = [r for r in known.collect() if r.archetype and r.next_archetype and r.archetype != "high_value"]
    want = {}
    for archetype in {r.archetype for r in rows}:
        own = [r for r in rows if r.archetype == archetype]
        rate = sum(r.next_archetype == "high_value" for r in own) / len(own)
        for c in feat.FEATURE_COLUMNS:
            values = sorted(round(r[c], 9) for r in own if r[c] is not None)
            limits = [next(v for v in values if 5 * sum(x <= v for x in values) >= k * len(values)) for k in range(1, 5)] if values else []
            bands = {}
            for r in own:
                band = 0 if r[c] is None else 1 + sum(at < round(r[c], 9) for at in limits)
                bands.setdefault(band, []).append(r.next_archetype == "high_value")
            want |= {(archetype, c, b): (len(v), sum(v), sum(v) / len(v) / rate if rate else None) for b, v in bands.items()}
    found = {(r.archetype, r.feature, r.band): (r.user_months, r.conversions, r.lift) for r in drivers.high_value_drivers(known).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][:2] == want[k][:2] and found[k][2] == pytest.approx(want[k][2]) for k in want)


def test_settings_compare_separate_runs_of_the_feature_job(spark):
    base = data_dir("sf0.001")
    daily, market = jobs.prepared_daily(spark, base).checkpoint(), jobs.prepared_market(spark, base).checkpoint()
    runs = {name: feat.risk_features(daily, benchmark_frame(market, s), s).toPandas().set_index(["month", "user_id"])
            for name, s in risk_settings.COMPARED.items()}
    found = {(r.setting, r.month, r.ratio): r for r in risk_settings.risk_settings_sensitivity(daily, market).collect()}
    cells = 0
    for name, run in runs.items():
        for ratio in risk_settings.RATIOS:
            for month, values in run[ratio].dropna().groupby("month"):
                row = found[name, month, ratio]
                cells += 1
                assert (row.users, row.median) == (len(values), pytest.approx(median(values)))
                both = pd.concat([values, runs["base"][ratio]], axis=1, join="inner").dropna().round(12).rank()
                constant = len(both) < 2 or both.nunique().min() < 2
                assert row.rank_correlation is None if constant else row.rank_correlation == pytest.approx(both.corr().iloc[0, 1])
                assert name != "base" or row.rank_correlation in (None, 1.0)
    assert cells == len(found)
