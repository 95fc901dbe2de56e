"""Named jobs: each takes a Spark session and the folder holding the tables.

Every function here reads the tables under ``base_dir`` (one Parquet file or
folder per table, named after the table) and returns the job's result as a
lazy DataFrame; jobs that write a table return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import month_start
from folioscope.models import backtest as back
from folioscope.models import churn_risk as churn
from folioscope.models import lifetime_value as ltv
from folioscope.models import next_archetype as nxt
from folioscope.models import segmentation as seg
from folioscope.models import uplift as upl
from folioscope.operators import activity as act
from folioscope.operators import aum_bridge as bridge
from folioscope.operators import daily, drivers
from folioscope.operators import features as feat
from folioscope.operators import lifecycle as life
from folioscope.operators import market_analytics as ma
from folioscope.operators import profiling as prof
from folioscope.operators import risk_settings as risk
from folioscope.operators import timeseries as ts
from folioscope.operators import validation as val
from folioscope.plans import build
from folioscope.plans import feature_matrix as fm
from folioscope.plans import load
from folioscope.plans import market_ingest as mi
from folioscope.plans import training_set as train
from folioscope.plans import upsert as up
from folioscope.session import work_path
from folioscope.sources import labels as lab
from folioscope.sources import market as mkt
from folioscope.sources import quotes
from folioscope.sources import snapshots as snap
from folioscope.sources.contracts import CONTRACTS
from folioscope.sources.tables import read_table, stream_path
from folioscope.streaming import market as stream_mkt
from folioscope.streaming import monitor as stream_mon
from folioscope.streaming import snapshots as stream_snap


# ---------------------------------------------------------------- inputs

def prepared_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.load_portfolio_snapshots(spark, base_dir)


def prepared_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab.load_user_states(spark, base_dir)


def prepared_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return mkt.load_market_data(spark, base_dir)


def benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark returns and moments of every trading date."""
    return fm.benchmark_frame(prepared_market(spark, base_dir))


# ---------------------------------------------------------------- loaders
# With ``strict`` a loader raises before it writes anything if the stored table breaks its contract.

def load_portfolio_snapshots(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Latest valid version of every user-day of the snapshot feed.

    Writes the quarantined rows and the users whose largest gap between
    loaded dates exceeds one day.
    """
    if strict:
        strict_input_validation(spark, base_dir, strict=True, tables=("portfolio_snapshots",))
    return load.load_snapshots(snap.read_raw_snapshots(spark, base_dir), work_path(spark, base_dir, "load"))


def load_user_states(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Distinct valid monthly labels, aligned to the first of the month; rejected rows are written."""
    if strict:
        strict_input_validation(spark, base_dir, strict=True, tables=("user_states",))
    return load.load_labels(lab.read_raw_labels(spark, base_dir), work_path(spark, base_dir, "load"))


def load_market_data(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Usable, unambiguous daily bars, one per ticker and date.

    Writes the rejected bars and the tickers whose largest gap between
    trading dates exceeds five days.
    """
    if strict:
        strict_input_validation(spark, base_dir, strict=True, tables=("market_data",))
    return load.load_market(mkt.read_raw_market(spark, base_dir), work_path(spark, base_dir, "load"))


# ---------------------------------------------------------------- features

def portfolio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.portfolio_features(prepared_daily(spark, base_dir))


def behavioral_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.behavioral_features(prepared_daily(spark, base_dir))


def risk_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.risk_features(prepared_daily(spark, base_dir), benchmark(spark, base_dir))


def risk_settings_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How users' risk ratios rank under other risk-free rates and windows."""
    return risk.risk_settings_sensitivity(prepared_daily(spark, base_dir), prepared_market(spark, base_dir))


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled matrix as a lazy plan (what ``build_feature_matrix`` writes)."""
    return fm.feature_matrix(
        prepared_daily(spark, base_dir), prepared_labels(spark, base_dir), prepared_market(spark, base_dir)
    )


# ---------------------------------------------------------------- data quality

def _raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def rule_violation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.rule_violation_report(
        _raw(spark, base_dir, "portfolio_snapshots"), _raw(spark, base_dir, "user_states"),
        _raw(spark, base_dir, "market_data"),
    )


def strict_input_validation(spark: SparkSession, base_dir: str, strict: bool = False,
                            tables: tuple[str, ...] = tuple(CONTRACTS)) -> DataFrame:
    """Whether each raw table meets its whole contract; with ``strict`` any broken rule raises, all of them named."""
    report = val.validation_verdicts(*[(_raw(spark, base_dir, name), CONTRACTS[name]) for name in tables])
    if strict:
        val.require_accepted(report)
    return report


def schema_coercion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.schema_coercion_report(
        _raw(spark, base_dir, "portfolio_snapshots"), _raw(spark, base_dir, "user_states"),
        _raw(spark, base_dir, "market_data"),
    )


def date_gap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.date_gap_check(_raw(spark, base_dir, "portfolio_snapshots"), _raw(spark, base_dir, "market_data"))


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.duplicate_key_report(
        _raw(spark, base_dir, "portfolio_snapshots"), _raw(spark, base_dir, "user_states"),
        _raw(spark, base_dir, "market_data"),
    )


def snapshot_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.quarantine_snapshots(snap.read_raw_snapshots(spark, base_dir))


def quarantine_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.quarantine_daily_summary(snapshot_quarantine(spark, base_dir))


def late_snapshot_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.late_snapshot_report(snap.read_raw_snapshots(spark, base_dir))


def label_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.label_coverage_gaps(prepared_daily(spark, base_dir), prepared_labels(spark, base_dir))


def snapshot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.snapshot_completeness(prepared_daily(spark, base_dir))


def approx_distinct_users_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.approx_distinct_users_by_month(snap.read_raw_snapshots(spark, base_dir))


# ---------------------------------------------------------------- market

def _landed(spark: SparkSession, base_dir: str):
    main = _raw(spark, base_dir, "quote_batch_main")
    retry = _raw(spark, base_dir, "quote_batch_retry")
    basket = _raw(spark, base_dir, "ticker_basket")
    return main, retry, basket


def ingested_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    main, retry, basket = _landed(spark, base_dir)
    bars, _ = quotes.ingest_bars(main, retry, basket)
    return bars


def ingest_market_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reshape, merge, clean, validate and write the market table; return it as written."""
    main, retry, basket = _landed(spark, base_dir)
    out = work_path(spark, base_dir, "market_data")
    return mi.ingest_market_bars(main, retry, basket, out)


def missing_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    main, retry, basket = _landed(spark, base_dir)
    bars, status = quotes.ingest_bars(main, retry, basket)
    return quotes.missing_tickers(bars, status, basket)


def ticker_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quotes.ticker_coverage(ingested_bars(spark, base_dir))


def ticker_daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.ticker_daily_returns(prepared_market(spark, base_dir))


def benchmark_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.benchmark_returns(prepared_market(spark, base_dir))


def benchmark_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.benchmark_moments(ts.benchmark_returns(prepared_market(spark, base_dir))).select(
        "date", "bench_mean", "bench_var"
    )


def ticker_rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return ma.ticker_rolling_volatility(ticker_daily_returns(spark, base_dir))


def ticker_beta_to_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return ma.ticker_beta_to_benchmark(ticker_daily_returns(spark, base_dir), benchmark(spark, base_dir))


def asset_class_monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ma.asset_class_monthly_returns(prepared_market(spark, base_dir), _raw(spark, base_dir, "ticker_basket"))


def ticker_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return ma.ticker_return_correlation(ticker_daily_returns(spark, base_dir))


# ---------------------------------------------------------------- daily series

def daily_hhi(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_hhi(prepared_daily(spark, base_dir))


def calendar_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.calendar_returns(prepared_daily(spark, base_dir))


def deposit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.deposit_events(prepared_daily(spark, base_dir))


def trading_day_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.trading_day_returns(prepared_daily(spark, base_dir), benchmark(spark, base_dir))


def daily_risk_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_risk_series(prepared_daily(spark, base_dir), benchmark(spark, base_dir))


def daily_panel_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_panel_fill(prepared_daily(spark, base_dir))


def sample_users(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """Every prepared row of the ``n`` smallest user ids (whole users, never part)."""
    rows = prepared_daily(spark, base_dir)
    first = rows.select("user_id").distinct().orderBy("user_id").limit(n)
    return rows.join(F.broadcast(first), "user_id", "left_semi")


# ---------------------------------------------------------------- matrix profiles

def checkpointed_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled matrix computed once and written to the checkpoint folder.

    A profile that reads the matrix more than once uses it, so the whole
    feature plan is not recomputed for each read.
    """
    return feature_matrix(spark, base_dir).checkpoint(eager=True)


def matrix_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.matrix_shape(feature_matrix(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.null_profile(feature_matrix(spark, base_dir))


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.feature_summary(checkpointed_matrix(spark, base_dir))


def ordered_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.ordered_preview(feature_matrix(spark, base_dir))


def monthly_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.monthly_feature_drift(feature_matrix(spark, base_dir))


def archetype_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.archetype_feature_means(feature_matrix(spark, base_dir))


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.approx_feature_quantiles(feature_matrix(spark, base_dir))


# ---------------------------------------------------------------- lifecycle and activity

def archetype_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.archetype_prevalence(prepared_labels(spark, base_dir))


def transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.transition_matrix(prepared_labels(spark, base_dir))


def archetype_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.archetype_dwell_times(prepared_labels(spark, base_dir))


def churn_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.churn_survival_curve(prepared_labels(spark, base_dir))


def time_to_high_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.time_to_high_value(prepared_labels(spark, base_dir))


def monthly_aum_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return bridge.monthly_aum_bridge(prepared_daily(spark, base_dir), prepared_labels(spark, base_dir))


def archetype_mix_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.archetype_mix_forecast(prepared_labels(spark, base_dir))


def archetype_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.archetype_profile(prepared_daily(spark, base_dir), prepared_labels(spark, base_dir))


def cohort_aum_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.cohort_aum_decay(prepared_daily(spark, base_dir), prepared_labels(spark, base_dir))


def approx_aum_percentiles_by_archetype(spark: SparkSession, base_dir: str) -> DataFrame:
    return life.approx_aum_percentiles_by_archetype(prepared_daily(spark, base_dir), prepared_labels(spark, base_dir))


def top_traders(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.top_traders(prepared_daily(spark, base_dir))


def monthly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.monthly_active_users(prepared_daily(spark, base_dir), prepared_labels(spark, base_dir))


def account_lifespans(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.account_lifespans(prepared_daily(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.cohort_retention(prepared_daily(spark, base_dir))


def monthly_benchmark_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.monthly_benchmark_comparison(
        portfolio_features(spark, base_dir), mkt.benchmark_bars(prepared_market(spark, base_dir))
    )


# ---------------------------------------------------------------- models

def point_in_time_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of every user-month as known at its end, with what became of the user; written by month."""
    return train.write_training_set(
        snap.read_raw_snapshots(spark, base_dir), lab.read_raw_labels(spark, base_dir), mkt.read_raw_market(spark, base_dir),
        work_path(spark, base_dir, "training_set"),
    )


def next_archetype_model(spark: SparkSession, base_dir: str, score_from: str = nxt.SCORE_FROM) -> DataFrame:
    """Next-month archetype probabilities for user-months from ``score_from``, trained on earlier months."""
    return nxt.next_archetype_model(feature_matrix(spark, base_dir), score_from)


def high_value_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which features, as known then, go with becoming high-value next month."""
    return drivers.high_value_drivers(point_in_time_training_set(spark, base_dir))


def lifecycle_model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each month's archetypes are predicted from the months before; scored rows stay in the work folder."""
    return back.lifecycle_model_backtest(point_in_time_training_set(spark, base_dir),
                                         work_path(spark, base_dir, "backtest"))


def investor_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behavioural segment of every user-month from a Gaussian mixture of up to eight components."""
    return seg.investor_segmentation(feature_matrix(spark, base_dir))


def churn_risk_30_90(spark: SparkSession, base_dir: str, score_from: str = churn.SCORE_FROM) -> DataFrame:
    """Risk of churning within one and three months for every live user-month from ``score_from``.

    Writes the concordance of both risks with what happened to ``churn_risk/concordance`` in the work folder.
    """
    features = point_in_time_training_set(spark, base_dir)
    months = prepared_daily(spark, base_dir).select("user_id", month_start("date").alias("month"))
    scored = churn.churn_risk(months, features, prepared_labels(spark, base_dir), score_from).checkpoint()
    report = spark.createDataFrame(list(churn.concordance(scored).items()), "risk string, concordance double")
    report.write.mode("overwrite").parquet(work_path(spark, base_dir, "churn_risk", "concordance"))
    return scored.select("user_id", "month", *churn.HORIZONS)


def retention_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _raw(spark, base_dir, "retention_actions").withColumn("assigned_on", F.col("assigned_on").cast("date"))


def uplift_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each retention action lowers the churn risk of every user enrolled in a campaign."""
    return upl.uplift_estimate(retention_actions(spark, base_dir), point_in_time_training_set(spark, base_dir),
                               prepared_labels(spark, base_dir))


def lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """12- and 24-month discounted management fees on each user's forecast AUM."""
    return ltv.lifetime_value(feature_matrix(spark, base_dir))


# ---------------------------------------------------------------- matrix builds

# Load cutoff separating the stored matrix from late and restated rows.
DEFAULT_CUTOFF = "2023-12-01 00:00:00"


def build_feature_matrix(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Validate inputs, write prepared and quarantined rows, write and check the matrix.

    With ``strict`` a raw table that breaks its contract raises before anything is written.
    """
    if strict:
        strict_input_validation(spark, base_dir, strict=True)
    report = build.build_feature_matrix(
        spark,
        snap.read_raw_snapshots(spark, base_dir),
        lab.read_raw_labels(spark, base_dir),
        mkt.read_raw_market(spark, base_dir),
        work_dir=work_path(spark, base_dir, "build"),
        matrix_path=work_path(spark, base_dir, "feature_matrix"),
    )
    return report.matrix


def check_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output checks of the matrix as written by :func:`build_feature_matrix`.

    Raises :class:`~folioscope.plans.feature_matrix.FeatureMatrixCheckError`,
    naming every failed check and its failing rows, when any check fails.
    """
    build_feature_matrix(spark, base_dir)
    checks = fm.check_feature_matrix(fm.read_stored(spark, work_path(spark, base_dir, "feature_matrix")))
    fm.enforce_checks(checks)
    return checks


def feature_matrix_changes(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return up.feature_matrix_changes(
        snap.read_raw_snapshots(spark, base_dir), lab.read_raw_labels(spark, base_dir),
        mkt.read_raw_market(spark, base_dir), cutoff,
    )


def feature_matrix_upsert(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the matrix of rows loaded by ``cutoff``, then merge in everything loaded later."""
    raw = snap.read_raw_snapshots(spark, base_dir)
    raw_labels = lab.read_raw_labels(spark, base_dir)
    raw_market = mkt.read_raw_market(spark, base_dir)
    path = work_path(spark, base_dir, "merged_matrix")
    up.store_matrix(
        fm.feature_matrix(snap.prepare_snapshots(up.loaded_by(raw, cutoff)), lab.prepare_labels(raw_labels),
                          mkt.prepare_market(raw_market)),
        path,
    )
    return up.upsert_feature_matrix(spark, path, raw, raw_labels, raw_market, cutoff)


# ---------------------------------------------------------------- streaming

def _snapshot_stream(spark: SparkSession, base_dir: str, name: str, with_features: bool):
    root = work_path(spark, base_dir, name)
    paths = stream_snap.SnapshotStreamPaths(
        current=f"{root}/current", quarantine=f"{root}/quarantine", staging=f"{root}/staging",
        features=f"{root}/portfolio_features" if with_features else None,
    )
    stream_snap.start_snapshot_stream(
        spark, stream_path(base_dir, snap.SNAPSHOTS.table), f"{root}/_checkpoint", paths
    )
    return paths


def snapshot_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the snapshot feed into a current table of latest valid user-days."""
    paths = _snapshot_stream(spark, base_dir, "snapshot_stream", with_features=False)
    return stream_snap.read_current(spark, paths.current)


def streaming_portfolio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-to-date portfolio features kept current while the feed streams in."""
    paths = _snapshot_stream(spark, base_dir, "portfolio_feature_stream", with_features=True)
    return stream_snap.read_features(spark, paths.features)


def streaming_market_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landed bars into a validated market table; broken bars are quarantined."""
    root = work_path(spark, base_dir, "market_stream")
    stream_mkt.start_market_stream(
        spark, stream_path(base_dir, mkt.MARKET.table), f"{root}/_checkpoint", f"{root}/market_data",
        f"{root}/quarantine", f"{root}/staging",
    )
    return stream_mkt.read_market_table(spark, f"{root}/market_data")


def streaming_violation_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-contract violations per load day, counted as the snapshot feed streams."""
    root = work_path(spark, base_dir, "violation_monitor")
    stream_mon.start_violation_monitor(
        spark, stream_path(base_dir, snap.SNAPSHOTS.table), f"{root}/_checkpoint", f"{root}/violations",
        f"{root}/staging",
    )
    return stream_mon.read_monitor(spark, f"{root}/violations")
