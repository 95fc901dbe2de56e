"""The gate before a build: every broken rule is named, nothing is written, and nanosecond files load."""

import datetime as dt
import os

import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir, oracle_rows
from folioscope import jobs
from folioscope.operators import sql as osql
from folioscope.session import checkpoint_root, work_path
from folioscope.sources.tables import ContractError, read_table


def _tables():
    """Small invented tables that meet their contracts."""
    days = pd.to_datetime(["2023-01-02", "2023-01-03"])
    snapshots = pd.DataFrame({"user_id": "u", "date": days, "aum": 10.0, "num_positions": 2, "top_holding_pct": 0.5,
                              "cash_pct": 0.1, "realized_pnl": 0.0, "unrealized_pnl": 0.0, "num_trades_today": 1,
                              "margin_used": 0.0, "loaded_at": days + pd.Timedelta("1D 00:00:00.123456789")})
    labels = pd.DataFrame({"user_id": ["u"], "month": days[:1], "archetype": ["casual"], "initial_archetype": ["active"]})
    market = pd.DataFrame({"date": days, "ticker": "SPY", "open": 1.0, "high": 2.0, "low": 1.0, "close": 1.5, "volume": 3.0})
    return {"portfolio_snapshots": snapshots, "user_states": labels, "market_data": market}


def _stored(folder, **changes):
    for name, table in (_tables() | changes).items():
        table.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)  # dates are datetime64[ns]
    return str(folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_matches_sql(spark, folder):
    found = jobs.strict_input_validation(spark, data_dir(folder))
    assert_same_rows(found, oracle_rows(data_dir(folder), osql.INPUT_VALIDATION_SQL, found.columns))


def test_files_with_nanosecond_dates_load(spark, tmp_path):
    base = _stored(tmp_path)
    raw = read_table(spark, base, "portfolio_snapshots").orderBy("date").first()
    assert raw["date"] == dt.datetime(2023, 1, 2) and raw["loaded_at"] == dt.datetime(2023, 1, 3, 0, 0, 0, 123456)
    assert [r.date for r in jobs.prepared_daily(spark, base).orderBy("date").collect()] == [dt.date(2023, 1, 2), dt.date(2023, 1, 3)]
    report = jobs.strict_input_validation(spark, base, strict=True).collect()
    assert {(r.table_name, r.row_count, tuple(r.broken_rules), r.accepted) for r in report} == {
        ("portfolio_snapshots", 2, (), True), ("user_states", 1, (), True), ("market_data", 2, (), True)}
    assert jobs.build_feature_matrix(spark, base, strict=True).count() == 1


# Each change breaks an invented table in one or more ways.
BROKEN = [
    ("market_data", lambda t: t.drop(columns="low"), ["missing:low"]),
    ("market_data", lambda t: t.assign(high=0.5), ["high_low:high"]),
    ("market_data", lambda t: t.assign(close=[0.0, None], volume=-1.0), ["not_null:close", "range:close", "range:volume"]),
    ("market_data", lambda t: t.assign(date=pd.to_datetime(["2023-01-02", "2023-01-09"])), ["date_gap:date"]),
    ("portfolio_snapshots", lambda t: t.assign(num_positions=[1.5, 2.0], aum=-1.0), ["cast:num_positions", "range:aum"]),
    ("portfolio_snapshots", lambda t: t.assign(date=pd.to_datetime(["2023-01-02", "2023-01-04"])), ["date_gap:date"]),
    ("user_states", lambda t: t.assign(archetype="Casual"), ["allowed:archetype"]),
    ("user_states", lambda t: t.assign(month="not a date"), ["cast:month", "not_null:month"]),
]


@pytest.mark.parametrize("table,change,rules", BROKEN)
def test_a_broken_table_is_refused_by_name_before_anything_is_written(spark, tmp_path, table, change, rules):
    base = _stored(tmp_path, **{table: change(_tables()[table])})
    report = {r.table_name: (r.broken_rules, r.accepted) for r in jobs.strict_input_validation(spark, base).collect()}
    assert report[table] == (rules, False)
    assert [name for name, (_, accepted) in report.items() if not accepted] == [table]
    loaders = {"market_data": jobs.load_market_data, "portfolio_snapshots": jobs.load_portfolio_snapshots, "user_states": jobs.load_user_states}
    for job in (jobs.build_feature_matrix, loaders[table]):
        with pytest.raises(ContractError, match=f"{table} breaks {', '.join(rules)}"):
            job(spark, base, strict=True)
    assert checkpoint_root(spark) and not os.path.exists(work_path(spark, base))


def test_extra_columns_repeats_and_empty_tables_are_accepted(spark, tmp_path):
    tables = _tables()
    market = pd.concat([tables["market_data"]] * 2).assign(note="x")
    base = _stored(tmp_path, market_data=market, user_states=tables["user_states"].head(0).astype({"archetype": str, "initial_archetype": str, "user_id": str}))
    assert all(r.accepted for r in jobs.strict_input_validation(spark, base).collect())
