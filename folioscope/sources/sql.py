"""The loaders' results restated in plain SQL (DuckDB dialect).

They read the raw tables by name and serve as an independent statement of
what the Spark loaders return, for tests.  Fragments named ``*_CTE`` are
bodies of common table expressions that other statements build on.
"""

def nan_free(col: str) -> str:
    """NaN as NULL.  The text test also catches NaN that DuckDB's Parquet
    statistics would otherwise hide from ``isnan``."""
    return f"CASE WHEN isnan({col}) OR CAST({col} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {col} END"


PREPARED_DAILY_ROWS_CTE = f"""
latest_versions AS (
    SELECT * FROM portfolio_snapshots
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY user_id, date)
),
distinct_latest AS (SELECT DISTINCT * FROM latest_versions),
single_latest AS (
    SELECT * FROM distinct_latest
    QUALIFY count(*) OVER (PARTITION BY user_id, date) = 1
),
nan_free AS (
    SELECT user_id, date,
        {nan_free('aum')} AS aum,
        num_positions,
        {nan_free('top_holding_pct')} AS top_holding_pct,
        {nan_free('cash_pct')} AS cash_pct,
        {nan_free('realized_pnl')} AS realized_pnl,
        {nan_free('unrealized_pnl')} AS unrealized_pnl,
        num_trades_today,
        {nan_free('margin_used')} AS margin_used,
        loaded_at
    FROM single_latest
),
prepared AS (
    SELECT * FROM nan_free
    WHERE user_id IS NOT NULL AND date IS NOT NULL
      AND aum IS NOT NULL AND num_positions IS NOT NULL AND top_holding_pct IS NOT NULL
      AND cash_pct IS NOT NULL AND realized_pnl IS NOT NULL AND unrealized_pnl IS NOT NULL
      AND num_trades_today IS NOT NULL AND margin_used IS NOT NULL
      AND aum >= 0 AND num_positions >= 1
      AND top_holding_pct BETWEEN 0 AND 1 AND cash_pct BETWEEN 0 AND 1
      AND num_trades_today >= 0 AND margin_used >= 0
)
"""

PREPARED_DAILY_ROWS_SQL = "WITH " + PREPARED_DAILY_ROWS_CTE + "SELECT * FROM prepared"

PREPARED_LABELS_CTE = """
prepared_labels AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', month) AS DATE) AS month,
        archetype, initial_archetype
    FROM user_states
    WHERE user_id IS NOT NULL AND month IS NOT NULL
      AND archetype IN ('casual', 'active', 'high_value', 'churned')
      AND initial_archetype IN ('casual', 'active', 'high_value', 'churned')
)
"""

PREPARED_LABELS_SQL = "WITH " + PREPARED_LABELS_CTE + "SELECT * FROM prepared_labels"

PREPARED_MARKET_CTE = f"""
market_nan_free AS (
    SELECT date, ticker,
        {nan_free('open')} AS open,
        {nan_free('high')} AS high,
        {nan_free('low')} AS low,
        {nan_free('close')} AS close,
        {nan_free('volume')} AS volume
    FROM market_data
),
market_usable AS (
    SELECT DISTINCT * FROM market_nan_free
    WHERE date IS NOT NULL AND ticker IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND (volume IS NULL OR volume >= 0) AND high >= low
),
prepared_market AS (
    SELECT * FROM market_usable
    QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1
)
"""

PREPARED_MARKET_SQL = "WITH " + PREPARED_MARKET_CTE + "SELECT * FROM prepared_market"

ALL_PREPARED_CTE = ",".join([PREPARED_DAILY_ROWS_CTE, PREPARED_LABELS_CTE, PREPARED_MARKET_CTE])
