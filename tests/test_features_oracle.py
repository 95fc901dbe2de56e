"""The loaders and feature jobs agree with their SQL statements on real tables."""

import pytest

from conftest import assert_same_rows, data_dir, duck, oracle_rows
from folioscope import jobs
from folioscope.operators import sql as osql
from folioscope.session import work_path
from folioscope.sources import sql as ssql

CASES = [
    (jobs.load_portfolio_snapshots, ssql.PREPARED_DAILY_ROWS_SQL),
    (jobs.load_user_states, ssql.PREPARED_LABELS_SQL),
    (jobs.load_market_data, ssql.PREPARED_MARKET_SQL),
    (jobs.portfolio_features, osql.PORTFOLIO_FEATURES_SQL),
    (jobs.behavioral_features, osql.BEHAVIORAL_FEATURES_SQL),
    (jobs.risk_features, osql.RISK_FEATURES_SQL),
    (jobs.feature_matrix, osql.FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    df = job(spark, base)
    assert_same_rows(df, oracle_rows(base, sql, df.columns), rel=1e-7)


def _largest_gaps(rows):
    dates = {}
    for entity, day in rows:
        dates.setdefault(entity, set()).add(day)
    out = {}
    for entity, days in dates.items():
        ordered = sorted(days)
        out[entity] = max([(b - a).days for a, b in zip(ordered, ordered[1:])] or [0])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaders_write_quarantine_and_gap_reports(spark, folder):
    base = data_dir(folder)
    root = work_path(spark, base, "load")
    jobs.load_portfolio_snapshots(spark, base)
    jobs.load_market_data(spark, base)
    jobs.load_user_states(spark, base)

    quarantine = spark.read.parquet(f"{root}/quarantine/portfolio_snapshots")
    assert_same_rows(quarantine, oracle_rows(base, osql.SNAPSHOT_QUARANTINE_SQL, quarantine.columns), rel=1e-7)
    assert spark.read.parquet(f"{root}/quarantine/user_states").columns
    assert spark.read.parquet(f"{root}/quarantine/market_data").columns

    con = duck(base)
    for sql, entity_col, limit, report in [
        (ssql.PREPARED_DAILY_ROWS_SQL, "user_id", 1, "portfolio_snapshots_gaps"),
        (ssql.PREPARED_MARKET_SQL, "ticker", 5, "market_data_gaps"),
    ]:
        gaps = _largest_gaps(con.execute(f"SELECT {entity_col}, date FROM ({sql})").fetchall())
        want = {e: g for e, g in gaps.items() if g > limit}
        got = {r.entity: r.max_gap_days for r in spark.read.parquet(f"{root}/reports/{report}").collect()}
        assert got == want
