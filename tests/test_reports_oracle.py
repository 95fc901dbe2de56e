"""Reports, day-level series, profiles and lifecycle jobs agree with their SQL statements."""

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck, oracle_rows
from folioscope import jobs
from folioscope.operators import sql as q
from folioscope.sources import sql as ssql

CASES = {
    "rule_violation_report": q.RULE_VIOLATION_REPORT_SQL,
    "date_gap_check": q.DATE_GAP_CHECK_SQL,
    "duplicate_key_report": q.DUPLICATE_KEY_REPORT_SQL,
    "snapshot_quarantine": q.SNAPSHOT_QUARANTINE_SQL,
    "quarantine_daily_summary": q.QUARANTINE_DAILY_SUMMARY_SQL,
    "late_snapshot_report": q.LATE_SNAPSHOT_REPORT_SQL,
    "label_coverage_gaps": q.LABEL_COVERAGE_GAPS_SQL,
    "snapshot_completeness": q.SNAPSHOT_COMPLETENESS_SQL,
    "daily_hhi": q.DAILY_HHI_SQL,
    "calendar_returns": q.CALENDAR_RETURNS_SQL,
    "deposit_events": q.DEPOSIT_EVENTS_SQL,
    "benchmark_returns": q.BENCHMARK_RETURNS_SQL,
    "benchmark_moments": q.BENCHMARK_MOMENTS_SQL,
    "trading_day_returns": q.TRADING_DAY_RETURNS_SQL,
    "daily_risk_series": q.DAILY_RISK_SERIES_SQL,
    "daily_panel_fill": q.DAILY_PANEL_FILL_SQL,
    "ticker_daily_returns": q.TICKER_DAILY_RETURNS_SQL,
    "ticker_rolling_volatility": q.TICKER_ROLLING_VOLATILITY_SQL,
    "ticker_beta_to_benchmark": q.TICKER_BETA_TO_BENCHMARK_SQL,
    "asset_class_monthly_returns": q.ASSET_CLASS_MONTHLY_RETURNS_SQL,
    "ticker_return_correlation": q.TICKER_RETURN_CORRELATION_SQL,
    "matrix_shape": q.MATRIX_SHAPE_SQL,
    "null_profile": q.NULL_PROFILE_SQL,
    "feature_summary": q.FEATURE_SUMMARY_SQL,
    "ordered_preview": q.ORDERED_PREVIEW_SQL,
    "monthly_feature_drift": q.MONTHLY_FEATURE_DRIFT_SQL,
    "archetype_feature_means": q.ARCHETYPE_FEATURE_MEANS_SQL,
    "archetype_prevalence": q.ARCHETYPE_PREVALENCE_SQL,
    "transition_matrix": q.TRANSITION_MATRIX_SQL,
    "archetype_profile": q.ARCHETYPE_PROFILE_SQL,
    "cohort_aum_decay": q.COHORT_AUM_DECAY_SQL,
    "monthly_benchmark_comparison": q.MONTHLY_BENCHMARK_COMPARISON_SQL,
    "monthly_active_users": q.MONTHLY_ACTIVE_USERS_SQL,
    "account_lifespans": q.ACCOUNT_LIFESPANS_SQL,
    "churn_survival_curve": q.CHURN_SURVIVAL_CURVE_SQL,
    "top_traders": q.TOP_TRADERS_SQL,
    "cohort_retention": q.COHORT_RETENTION_SQL,
    "archetype_dwell_times": q.ARCHETYPE_DWELL_TIMES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, oracle_rows(base, CASES[name], df.columns), rel=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archetype_mix_forecast_by_repeated_products(spark, folder):
    base = data_dir(folder)
    labels = {}
    for user, month, archetype in duck(base).execute(
        f"SELECT user_id, month, archetype FROM ({ssql.PREPARED_LABELS_SQL})"
    ).fetchall():
        labels.setdefault((user, month), set()).add(archetype)
    usable = {k: next(iter(v)) for k, v in labels.items() if len(v) == 1}
    latest = {}
    for (user, month), a in usable.items():
        if user not in latest or month > latest[user][0]:
            latest[user] = (month, a)
    names = ["casual", "active", "high_value", "churned"]
    v = [sum(1 for _, a in latest.values() if a == n) / len(latest) for n in names]
    counts = {}
    for (user, month), a in usable.items():
        nxt = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        if (user, nxt) in usable:
            counts.setdefault(a, {}).setdefault(usable[(user, nxt)], 0)
            counts[a][usable[(user, nxt)]] += 1
    p = [[(counts[f].get(t, 0) / sum(counts[f].values())) if f in counts else float(f == t) for t in names]
         for f in names]
    want = [(0, n, v[i]) for i, n in enumerate(names)]
    for k in range(1, 13):
        v = [sum(v[i] * p[i][j] for i in range(4)) for j in range(4)]
        want += [(k, n, v[j]) for j, n in enumerate(names)]
    df = jobs.archetype_mix_forecast(spark, base)
    assert_same_rows(df, want, ["step", "archetype", "share"], rel=1e-9)
    for k in range(13):
        assert abs(sum(r.share for r in df.filter(df.step == k).collect()) - 1.0) <= 1e-9
