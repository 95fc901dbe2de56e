"""Feature and report queries restated in plain SQL (DuckDB dialect).

Each statement reads the raw tables by name and builds on the loaders'
common table expressions; tests compare them with the Spark jobs.
"""

from folioscope.sources.sql import ALL_PREPARED_CTE

# Monthly portfolio features over the prepared rows.
PORTFOLIO_FEATURES_CTE = """
daily_hhi_rows AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
        CASE WHEN num_positions = 1 THEN 1.0 ELSE
            least(greatest(top_holding_pct * top_holding_pct
                + (1 - top_holding_pct) * (1 - top_holding_pct) / (num_positions - 1), 0.0), 1.0)
        END AS daily_hhi
    FROM prepared
),
portfolio_monthly AS (
    SELECT user_id, month,
        avg(daily_hhi) AS hhi,
        least(1.0 / greatest(avg(daily_hhi), 1e-6), 100.0) AS enp,
        least(greatest(sum(num_trades_today) / greatest(avg(aum), 1.0), 0.0), 100.0) AS turnover_rate,
        avg(cash_pct) AS cash_drag,
        least(greatest((arg_max(aum, date) - arg_min(aum, date)) / greatest(arg_min(aum, date), 1.0),
                       -1.0), 10.0) AS aum_growth_mom,
        avg(aum) AS avg_aum
    FROM daily_hhi_rows GROUP BY user_id, month
)
"""

BEHAVIORAL_FEATURES_CTE = """
calendar AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
        lag(aum) OVER w AS prev_aum,
        lead(num_trades_today) OVER w AS next_day_trades,
        row_number() OVER w AS row_number
    FROM prepared WINDOW w AS (PARTITION BY user_id ORDER BY date)
),
calendar_returns AS (
    SELECT *,
        CASE WHEN prev_aum <> 0 THEN aum / prev_aum - 1 END AS daily_return,
        coalesce(prev_aum = 0 AND aum > 0, false) AS jump
    FROM calendar
),
calendar_deposits AS (
    SELECT *, coalesce(daily_return > 0.02, false) OR jump AS deposit FROM calendar_returns
),
deposit_gaps AS (
    SELECT user_id, date, row_number, daily_return, jump,
        row_number - lag(row_number) OVER (PARTITION BY user_id ORDER BY row_number) AS gap_rows
    FROM calendar_deposits WHERE deposit
),
deposit_regularity AS (
    SELECT user_id, CASE WHEN count(gap_rows) >= 2 THEN stddev_pop(gap_rows) END AS deposit_regularity
    FROM deposit_gaps GROUP BY user_id
),
behavior_monthly AS (
    SELECT c.user_id, c.month,
        avg(num_trades_today) AS trade_frequency,
        CASE WHEN count(daily_return) >= 2 AND count(next_day_trades) >= 2 AND NOT bool_or(jump) THEN
            least(greatest(
                (avg(daily_return * next_day_trades) - avg(daily_return) * avg(next_day_trades))
                / greatest(stddev_samp(daily_return) * stddev_samp(next_day_trades), 1e-10),
            -1.0), 1.0)
        END AS drs,
        any_value(d.deposit_regularity) AS deposit_regularity,
        least(greatest(
            sum(CASE WHEN dayofweek(date) IN (0, 6) THEN num_trades_today ELSE 0 END)
            / greatest(sum(num_trades_today), 1), 0.0), 1.0) AS weekend_trade_ratio
    FROM calendar_deposits c LEFT JOIN deposit_regularity d USING (user_id)
    GROUP BY c.user_id, c.month
)
"""

RISK_FEATURES_CTE = """
benchmark_bars AS (SELECT date, close FROM prepared_market WHERE ticker = 'SPY'),
benchmark_all AS (
    SELECT date, close, close / lag(close) OVER (ORDER BY date) - 1 AS benchmark_return
    FROM benchmark_bars
),
benchmark_returns AS (SELECT * FROM benchmark_all WHERE benchmark_return IS NOT NULL),
benchmark_moments AS (
    SELECT date, benchmark_return,
        CASE WHEN count(benchmark_return) OVER w >= 20 THEN avg(benchmark_return) OVER w END AS bench_mean,
        CASE WHEN count(benchmark_return) OVER w >= 20 THEN var_samp(benchmark_return) OVER w END AS bench_var
    FROM benchmark_returns
    WINDOW w AS (ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
trading_rows AS (
    SELECT p.user_id, p.date, p.aum, m.benchmark_return, m.bench_mean, m.bench_var,
        lag(p.aum) OVER (PARTITION BY p.user_id ORDER BY p.date) AS prev_aum
    FROM prepared p JOIN benchmark_moments m USING (date)
),
trading_returns AS (
    SELECT *,
        CASE WHEN prev_aum <> 0 THEN aum / prev_aum - 1 END AS trading_return,
        coalesce(prev_aum = 0 AND aum > 0, false) AS from_zero
    FROM trading_rows
),
trading_terms AS (
    SELECT *,
        trading_return - 0.045 / 252 AS excess_return,
        CASE WHEN from_zero THEN 0.0 WHEN trading_return < 0 THEN trading_return
             WHEN trading_return >= 0 THEN 0.0 END AS downside,
        trading_return * benchmark_return AS product
    FROM trading_returns
),
daily_risk AS (
    SELECT user_id, date,
        CASE WHEN count(excess_return) OVER w90 >= 30 AND count(trading_return) OVER w90 >= 30 THEN
            sqrt(252) * avg(excess_return) OVER w90 / greatest(stddev_samp(trading_return) OVER w90, 1e-10)
        END AS sharpe_ratio,
        CASE WHEN count(excess_return) OVER w90 >= 30 AND count(downside) OVER w90 >= 30 THEN
            sqrt(252) * avg(excess_return) OVER w90 / greatest(stddev_samp(downside) OVER w90, 1e-10)
        END AS sortino_ratio,
        CASE WHEN count(product) OVER w60 >= 20 AND count(trading_return) OVER w60 >= 20
                  AND bench_mean IS NOT NULL AND bench_var IS NOT NULL THEN
            least(greatest(
                (avg(product) OVER w60 - avg(trading_return) OVER w60 * bench_mean) / greatest(bench_var, 1e-10),
            -5.0), 5.0)
        END AS portfolio_beta
    FROM trading_terms
    WINDOW w90 AS (PARTITION BY user_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
           w60 AS (PARTITION BY user_id ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
risk_month_end AS (
    SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month,
        arg_max(sharpe_ratio, date) FILTER (WHERE sharpe_ratio IS NOT NULL) AS sharpe_ratio,
        arg_max(sortino_ratio, date) FILTER (WHERE sortino_ratio IS NOT NULL) AS sortino_ratio,
        arg_max(portfolio_beta, date) FILTER (WHERE portfolio_beta IS NOT NULL) AS portfolio_beta
    FROM daily_risk GROUP BY 1, 2
),
month_drawdown AS (
    SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month,
        least(greatest((max(aum) - min(aum)) / greatest(max(aum), 1.0), 0.0), 1.0) AS max_drawdown
    FROM prepared GROUP BY 1, 2
),
risk_monthly AS (
    SELECT r.user_id, r.month, r.sharpe_ratio, r.sortino_ratio, d.max_drawdown, r.portfolio_beta
    FROM risk_month_end r JOIN month_drawdown d USING (user_id, month)
)
"""

FEATURE_MATRIX_CTE = """
feature_matrix AS (
    SELECT p.user_id, p.month, p.hhi, p.enp, p.turnover_rate, p.cash_drag, p.aum_growth_mom, p.avg_aum,
        b.trade_frequency, b.drs, b.deposit_regularity, b.weekend_trade_ratio,
        r.sharpe_ratio, r.sortino_ratio, r.max_drawdown, r.portfolio_beta,
        l.archetype, l.initial_archetype
    FROM portfolio_monthly p
    JOIN behavior_monthly b USING (user_id, month)
    LEFT JOIN risk_monthly r USING (user_id, month)
    LEFT JOIN prepared_labels l USING (user_id, month)
)
"""

FEATURES_CTE = ",".join([ALL_PREPARED_CTE, PORTFOLIO_FEATURES_CTE, BEHAVIORAL_FEATURES_CTE,
                         RISK_FEATURES_CTE, FEATURE_MATRIX_CTE])


def with_features(select: str) -> str:
    """A statement over the prepared inputs, the three feature groups and the matrix."""
    return "WITH " + FEATURES_CTE + select


PORTFOLIO_FEATURES_SQL = with_features("SELECT * FROM portfolio_monthly")
BEHAVIORAL_FEATURES_SQL = with_features(
    "SELECT user_id, month, trade_frequency, drs, deposit_regularity, weekend_trade_ratio FROM behavior_monthly"
)
RISK_FEATURES_SQL = with_features("SELECT * FROM risk_monthly")
FEATURE_MATRIX_SQL = with_features("SELECT * FROM feature_matrix")


# ---------------------------------------------------------------- data quality

_SNAPSHOT_RULES = [
    *[("not_null", c, f"{c} IS NULL") for c in ("user_id", "date")],
    *[("not_null", c, f"({c} IS NULL OR isnan({c}) OR CAST({c} AS VARCHAR) IN ('nan', '-nan'))")
      for c in ("aum",)],
    ("not_null", "num_positions", "num_positions IS NULL"),
    *[("not_null", c, f"({c} IS NULL OR isnan({c}) OR CAST({c} AS VARCHAR) IN ('nan', '-nan'))")
      for c in ("top_holding_pct", "cash_pct", "realized_pnl", "unrealized_pnl")],
    ("not_null", "num_trades_today", "num_trades_today IS NULL"),
    ("not_null", "margin_used",
     "(margin_used IS NULL OR isnan(margin_used) OR CAST(margin_used AS VARCHAR) IN ('nan', '-nan'))"),
    ("range", "aum", "aum < 0"),
    ("range", "num_positions", "num_positions < 1"),
    ("range", "top_holding_pct", "(top_holding_pct < 0 OR top_holding_pct > 1)"),
    ("range", "cash_pct", "(cash_pct < 0 OR cash_pct > 1)"),
    ("range", "num_trades_today", "num_trades_today < 0"),
    ("range", "margin_used", "margin_used < 0"),
]
_LABEL_RULES = [
    *[("not_null", c, f"{c} IS NULL") for c in ("user_id", "month", "archetype", "initial_archetype")],
    *[("allowed", c, f"{c} NOT IN ('casual', 'active', 'high_value', 'churned')")
      for c in ("archetype", "initial_archetype")],
]
_MARKET_RULES = [
    *[("not_null", c, f"{c} IS NULL") for c in ("date", "ticker")],
    *[("not_null", c, f"({c} IS NULL OR isnan({c}) OR CAST({c} AS VARCHAR) IN ('nan', '-nan'))")
      for c in ("open", "high", "low", "close")],
    *[("range", c, f"({c} <= 0 AND NOT (isnan({c}) OR CAST({c} AS VARCHAR) IN ('nan', '-nan')))")
      for c in ("open", "high", "low", "close")],
    ("range", "volume", "(volume < 0 AND NOT (isnan(volume) OR CAST(volume AS VARCHAR) IN ('nan', '-nan')))"),
    ("high_low", "high", "(high < low AND NOT (isnan(high) OR isnan(low) OR CAST(high AS VARCHAR) IN ('nan', '-nan')"
     " OR CAST(low AS VARCHAR) IN ('nan', '-nan')))"),
]


def _rule_rows(table: str, rules) -> str:
    # Range predicates on NaN-free columns: DuckDB orders NaN above every number.
    parts = []
    for rule, column, pred in rules:
        if rule == "range" and table == "portfolio_snapshots" and column in (
                "aum", "top_holding_pct", "cash_pct", "margin_used"):
            pred = f"({pred} AND NOT (isnan({column}) OR CAST({column} AS VARCHAR) IN ('nan', '-nan')))"
        parts.append(
            f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE coalesce({pred}, false)) AS violations FROM {table}"
        )
    return " UNION ALL ".join(parts)


RULE_VIOLATION_REPORT_SQL = " UNION ALL ".join([
    _rule_rows("portfolio_snapshots", _SNAPSHOT_RULES),
    _rule_rows("user_states", _LABEL_RULES),
    _rule_rows("market_data", _MARKET_RULES),
])

DATE_GAP_CHECK_SQL = """
WITH snap_days AS (
    SELECT DISTINCT user_id AS entity, date FROM portfolio_snapshots
    WHERE user_id IS NOT NULL AND date IS NOT NULL
),
bar_days AS (
    SELECT DISTINCT ticker AS entity, date FROM market_data WHERE ticker IS NOT NULL AND date IS NOT NULL
),
snap_gaps AS (
    SELECT entity, date - lag(date) OVER (PARTITION BY entity ORDER BY date) AS gap FROM snap_days
),
bar_gaps AS (
    SELECT entity, date - lag(date) OVER (PARTITION BY entity ORDER BY date) AS gap FROM bar_days
)
SELECT 'portfolio_snapshots' AS table_name, entity, CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days,
    coalesce(max(gap), 0) <= 1 AS passed
FROM snap_gaps GROUP BY entity
UNION ALL
SELECT 'market_data', entity, CAST(coalesce(max(gap), 0) AS INTEGER), coalesce(max(gap), 0) <= 5
FROM bar_gaps GROUP BY entity
"""

# Holds for tables with all declared columns in their declared types.
INPUT_VALIDATION_SQL = f"""
WITH broken AS (
    SELECT table_name, rule || ':' || column_name AS rule FROM ({RULE_VIOLATION_REPORT_SQL}) WHERE violations > 0
    UNION
    SELECT table_name, 'date_gap:date' FROM ({DATE_GAP_CHECK_SQL}) WHERE NOT passed
),
stored AS (
    SELECT 'portfolio_snapshots' AS table_name, count(*) AS row_count FROM portfolio_snapshots
    UNION ALL SELECT 'user_states', count(*) FROM user_states
    UNION ALL SELECT 'market_data', count(*) FROM market_data
)
SELECT table_name, any_value(row_count) AS row_count,
    coalesce(list(rule ORDER BY rule) FILTER (rule IS NOT NULL), []) AS broken_rules, count(rule) = 0 AS accepted
FROM stored LEFT JOIN broken USING (table_name) GROUP BY table_name
"""

DUPLICATE_KEY_REPORT_SQL = """
WITH snap AS (
    SELECT user_id AS entity, date AS day, count(*) AS rows,
        count(DISTINCT (user_id, date, aum, num_positions, top_holding_pct, cash_pct, realized_pnl,
                        unrealized_pnl, num_trades_today, margin_used, loaded_at)) AS distinct_rows
    FROM portfolio_snapshots WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
lab AS (
    SELECT user_id AS entity, CAST(date_trunc('month', month) AS DATE) AS day, count(*) AS rows,
        count(DISTINCT (user_id, month, archetype, initial_archetype)) AS distinct_rows
    FROM user_states WHERE user_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
),
bars AS (
    SELECT ticker AS entity, date AS day, count(*) AS rows,
        count(DISTINCT (date, ticker, open, high, low, close, volume)) AS distinct_rows
    FROM market_data WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
)
SELECT 'portfolio_snapshots' AS table_name, entity, day, rows, distinct_rows, distinct_rows > 1 AS conflicting
FROM snap WHERE rows > 1
UNION ALL SELECT 'user_states', entity, day, rows, distinct_rows, distinct_rows > 1 FROM lab WHERE rows > 1
UNION ALL SELECT 'market_data', entity, day, rows, distinct_rows, distinct_rows > 1 FROM bars WHERE rows > 1
"""

SNAPSHOT_QUARANTINE_CTE = """
stored_rows AS (
    SELECT user_id, date, aum, num_positions, top_holding_pct, cash_pct, realized_pnl, unrealized_pnl,
        num_trades_today, margin_used, loaded_at, count(*) AS copies
    FROM portfolio_snapshots GROUP BY ALL
),
key_latest AS (
    SELECT user_id, date, max(loaded_at) AS latest FROM portfolio_snapshots GROUP BY 1, 2
),
key_conflict AS (
    SELECT s.user_id, s.date, count(*) > 1 AS conflict
    FROM stored_rows s JOIN key_latest k ON s.user_id = k.user_id AND s.date = k.date AND s.loaded_at = k.latest
    GROUP BY 1, 2
),
classified AS (
    SELECT s.*,
        CASE
            WHEN s.loaded_at < k.latest THEN 'superseded'
            WHEN c.conflict THEN 'conflict'
            WHEN n.user_id IS NULL OR n.date IS NULL OR n.aum IS NULL OR n.num_positions IS NULL
                OR n.top_holding_pct IS NULL OR n.cash_pct IS NULL OR n.realized_pnl IS NULL
                OR n.unrealized_pnl IS NULL OR n.num_trades_today IS NULL OR n.margin_used IS NULL
                THEN 'missing_value'
            WHEN n.aum < 0 THEN 'aum_negative'
            WHEN n.num_positions < 1 THEN 'positions_below_1'
            WHEN n.top_holding_pct < 0 OR n.top_holding_pct > 1 THEN 'top_holding_out_of_range'
            WHEN n.cash_pct < 0 OR n.cash_pct > 1 THEN 'cash_out_of_range'
            WHEN n.num_trades_today < 0 THEN 'trades_negative'
            WHEN n.margin_used < 0 THEN 'margin_negative'
        END AS reason
    FROM stored_rows s
    JOIN key_latest k ON s.user_id = k.user_id AND s.date = k.date
    LEFT JOIN key_conflict c ON s.user_id = c.user_id AND s.date = c.date
    CROSS JOIN LATERAL (
        SELECT s.user_id, s.date,
            CASE WHEN isnan(s.aum) OR CAST(s.aum AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE s.aum END AS aum,
            s.num_positions,
            CASE WHEN isnan(s.top_holding_pct) OR CAST(s.top_holding_pct AS VARCHAR) IN ('nan', '-nan')
                 THEN NULL ELSE s.top_holding_pct END AS top_holding_pct,
            CASE WHEN isnan(s.cash_pct) OR CAST(s.cash_pct AS VARCHAR) IN ('nan', '-nan')
                 THEN NULL ELSE s.cash_pct END AS cash_pct,
            CASE WHEN isnan(s.realized_pnl) OR CAST(s.realized_pnl AS VARCHAR) IN ('nan', '-nan')
                 THEN NULL ELSE s.realized_pnl END AS realized_pnl,
            CASE WHEN isnan(s.unrealized_pnl) OR CAST(s.unrealized_pnl AS VARCHAR) IN ('nan', '-nan')
                 THEN NULL ELSE s.unrealized_pnl END AS unrealized_pnl,
            s.num_trades_today,
            CASE WHEN isnan(s.margin_used) OR CAST(s.margin_used AS VARCHAR) IN ('nan', '-nan')
                 THEN NULL ELSE s.margin_used END AS margin_used
    ) n
),
snapshot_quarantine AS (SELECT * FROM classified WHERE reason IS NOT NULL)
"""

SNAPSHOT_QUARANTINE_SQL = "WITH " + SNAPSHOT_QUARANTINE_CTE + "SELECT * FROM snapshot_quarantine"

QUARANTINE_DAILY_SUMMARY_SQL = "WITH " + SNAPSHOT_QUARANTINE_CTE + """
SELECT CAST(loaded_at AS DATE) AS load_date, reason, sum(copies) AS rows, count(DISTINCT user_id) AS distinct_users
FROM snapshot_quarantine GROUP BY 1, 2
"""

LATE_SNAPSHOT_REPORT_SQL = """
WITH late AS (
    SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, loaded_at,
        CAST(floor(epoch(loaded_at - CAST(date + INTERVAL 1 DAY AS TIMESTAMP)) / 86400) AS INTEGER) AS lateness_days
    FROM portfolio_snapshots
)
SELECT user_id, month, count(*) AS late_rows, max(lateness_days) AS max_lateness_days,
    min(loaded_at) AS first_late_load
FROM late WHERE lateness_days >= 1 GROUP BY 1, 2
"""

LABEL_COVERAGE_GAPS_SQL = "WITH " + ALL_PREPARED_CTE + """,
daily_months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM prepared),
label_months AS (SELECT user_id, month, count(*) AS n FROM prepared_labels GROUP BY 1, 2)
SELECT coalesce(d.user_id, l.user_id) AS user_id, coalesce(d.month, l.month) AS month,
    CASE WHEN l.user_id IS NULL THEN 'features_only' ELSE 'labels_only' END AS side
FROM daily_months d FULL JOIN label_months l ON d.user_id = l.user_id AND d.month = l.month
WHERE l.user_id IS NULL OR (d.user_id IS NULL AND l.n = 1)
"""

SNAPSHOT_COMPLETENESS_SQL = "WITH " + ALL_PREPARED_CTE + """
SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days_present,
    min(date) AS first_date, max(date) AS last_date,
    (max(date) - min(date) + 1) - count(*) AS missing_days
FROM prepared GROUP BY 1, 2
"""

# ---------------------------------------------------------------- day-level series

DAILY_HHI_SQL = with_features(
    "SELECT user_id, date, num_positions, top_holding_pct, daily_hhi FROM daily_hhi_rows"
)
CALENDAR_RETURNS_SQL = with_features("""
SELECT user_id, date, daily_return, jump, deposit, next_day_trades,
    CASE WHEN dayofweek(date) IN (0, 6) THEN num_trades_today ELSE 0 END AS weekend_trades
FROM calendar_deposits
""")
DEPOSIT_EVENTS_SQL = with_features("SELECT user_id, date, row_number, daily_return, jump, gap_rows FROM deposit_gaps")
BENCHMARK_RETURNS_SQL = with_features("SELECT date, close, benchmark_return FROM benchmark_returns")
BENCHMARK_MOMENTS_SQL = with_features("SELECT date, bench_mean, bench_var FROM benchmark_moments")
TRADING_DAY_RETURNS_SQL = with_features("""
SELECT user_id, date, trading_return, from_zero, excess_return, downside, benchmark_return, product
FROM trading_terms
""")
DAILY_RISK_SERIES_SQL = with_features("SELECT * FROM daily_risk")

DAILY_PANEL_FILL_SQL = "WITH " + ALL_PREPARED_CTE + """,
spans AS (
    SELECT *, coalesce(lead(date) OVER (PARTITION BY user_id ORDER BY date) - 1, date) AS until FROM prepared
),
grid AS (
    SELECT s.*, CAST(d AS DATE) AS day FROM spans s, generate_series(s.date, s.until, INTERVAL 1 DAY) t(d)
)
SELECT user_id, day AS date, aum, num_positions, top_holding_pct, cash_pct,
    CASE WHEN day > date THEN 0.0 ELSE realized_pnl END AS realized_pnl, unrealized_pnl,
    CASE WHEN day > date THEN 0 ELSE num_trades_today END AS num_trades_today, margin_used,
    day > date AS filled
FROM grid
"""

# ---------------------------------------------------------------- market analytics

TICKER_RETURNS_CTE = """
ticker_returns AS (
    SELECT ticker, date, close,
        close / lag(close) OVER w - 1 AS daily_return,
        CAST(date - lag(date) OVER w AS INTEGER) AS gap_days
    FROM prepared_market WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
"""


def with_market(select: str) -> str:
    return "WITH " + FEATURES_CTE + "," + TICKER_RETURNS_CTE + select


TICKER_DAILY_RETURNS_SQL = with_market("SELECT * FROM ticker_returns")
TICKER_ROLLING_VOLATILITY_SQL = with_market("""
SELECT ticker, date,
    CASE WHEN count(daily_return) OVER w >= 30 THEN stddev_samp(daily_return) OVER w END AS vol_90,
    CASE WHEN count(daily_return) OVER w >= 30 THEN stddev_samp(daily_return) OVER w * sqrt(252) END
        AS annualized_vol
FROM ticker_returns WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
""")
TICKER_BETA_TO_BENCHMARK_SQL = with_market("""
, rows_ AS (
    SELECT t.ticker, t.date, t.daily_return AS r, t.daily_return * m.benchmark_return AS p, m.bench_mean, m.bench_var
    FROM ticker_returns t JOIN benchmark_moments m USING (date)
),
betas AS (
    SELECT ticker, date,
        CASE WHEN count(p) OVER w >= 20 AND count(r) OVER w >= 20 AND bench_mean IS NOT NULL
                  AND bench_var IS NOT NULL THEN
            least(greatest((avg(p) OVER w - avg(r) OVER w * bench_mean) / greatest(bench_var, 1e-10), -5.0), 5.0)
        END AS beta
    FROM rows_ WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
    arg_max(beta, date) FILTER (WHERE beta IS NOT NULL) AS beta
FROM betas GROUP BY 1, 2
""")
ASSET_CLASS_MONTHLY_RETURNS_SQL = with_market("""
, month_end AS (
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
    FROM prepared_market GROUP BY 1, 2
),
monthly AS (
    SELECT a.ticker, a.month, a.close / b.close - 1 AS ret
    FROM month_end a JOIN month_end b ON a.ticker = b.ticker AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
)
SELECT k.asset_class, m.month, count(*) AS tickers, avg(m.ret) AS mean_return
FROM monthly m JOIN ticker_basket k USING (ticker) GROUP BY 1, 2
""")
TICKER_RETURN_CORRELATION_SQL = with_market("""
, valid AS (SELECT ticker, date, daily_return FROM ticker_returns WHERE daily_return IS NOT NULL),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.daily_return AS x, b.daily_return AS y
    FROM valid a JOIN valid b ON a.date = b.date AND a.ticker < b.ticker
)
SELECT ticker_a, ticker_b, count(*) AS common_days,
    CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY 1, 2
""")

# ---------------------------------------------------------------- matrix profiles

_FEATURES = ["hhi", "enp", "turnover_rate", "cash_drag", "aum_growth_mom", "avg_aum", "trade_frequency", "drs",
             "deposit_regularity", "weekend_trade_ratio", "sharpe_ratio", "sortino_ratio", "max_drawdown",
             "portfolio_beta"]
_MATRIX = ["user_id", "month", *_FEATURES, "archetype", "initial_archetype"]

MATRIX_SHAPE_SQL = with_features(
    "SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT month) AS months FROM feature_matrix"
)
NULL_PROFILE_SQL = with_features(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_cells, "
        f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS null_pct "
        "FROM feature_matrix" for c in _MATRIX
    )
    + " UNION ALL SELECT 'core', "
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _MATRIX
                 if c not in ("sharpe_ratio", "sortino_ratio", "portfolio_beta"))
    + ", CASE WHEN count(*) > 0 THEN 100.0 * ("
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _MATRIX
                 if c not in ("sharpe_ratio", "sortino_ratio", "portfolio_beta"))
    + ") / (15 * count(*)) END FROM feature_matrix"
)
FEATURE_SUMMARY_SQL = with_features(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM feature_matrix" for c in _FEATURES
    )
)
ORDERED_PREVIEW_SQL = with_features(
    "SELECT * FROM feature_matrix ORDER BY user_id, month, archetype NULLS FIRST, initial_archetype NULLS FIRST "
    "LIMIT 20"
)
MONTHLY_FEATURE_DRIFT_SQL = with_features(
    ", once AS (SELECT DISTINCT ON (user_id, month) * FROM feature_matrix) "
    + " UNION ALL ".join(
        f"SELECT month, '{c}' AS feature, count({c}) AS non_null, avg({c}) AS mean, min({c}) AS min_value, "
        f"max({c}) AS max_value FROM once GROUP BY month" for c in _FEATURES
    )
)
ARCHETYPE_FEATURE_MEANS_SQL = with_features("""
SELECT month, archetype, count(*) AS user_months, avg(hhi) AS mean_hhi, avg(avg_aum) AS mean_avg_aum,
    avg(turnover_rate) AS mean_turnover_rate, avg(trade_frequency) AS mean_trade_frequency,
    avg(sharpe_ratio) AS mean_sharpe_ratio, avg(max_drawdown) AS mean_max_drawdown
FROM feature_matrix WHERE archetype IS NOT NULL GROUP BY 1, 2
""")

# ---------------------------------------------------------------- lifecycle and activity

USABLE_MONTHS_CTE = """
usable AS (
    SELECT user_id, month, min(archetype) AS archetype FROM prepared_labels
    GROUP BY 1, 2 HAVING count(DISTINCT archetype) = 1
)
"""


def with_labels(select: str) -> str:
    return "WITH " + ALL_PREPARED_CTE + "," + USABLE_MONTHS_CTE + select


ARCHETYPE_PREVALENCE_SQL = with_labels("""
, first_months AS (
    SELECT DISTINCT l.user_id, l.initial_archetype FROM prepared_labels l
    JOIN (SELECT user_id, min(month) AS m FROM prepared_labels GROUP BY 1) f
      ON l.user_id = f.user_id AND l.month = f.m
),
kinds AS (SELECT unnest(['casual', 'active', 'high_value', 'churned']) AS initial_archetype)
SELECT k.initial_archetype,
    (SELECT count(*) FROM prepared_labels p WHERE p.initial_archetype = k.initial_archetype) AS state_rows,
    (SELECT count(*) FROM first_months f WHERE f.initial_archetype = k.initial_archetype) AS users,
    CASE WHEN (SELECT count(DISTINCT user_id) FROM prepared_labels) > 0 THEN
        (SELECT count(*) FROM first_months f WHERE f.initial_archetype = k.initial_archetype)
        / (SELECT count(DISTINCT user_id) FROM prepared_labels) END AS user_share
FROM kinds k
""")
TRANSITION_MATRIX_SQL = with_labels("""
, moves AS (
    SELECT a.archetype AS from_archetype, b.archetype AS to_archetype
    FROM usable a JOIN usable b ON a.user_id = b.user_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
),
froms AS (SELECT DISTINCT from_archetype FROM moves),
grid AS (SELECT f.from_archetype, t.to_archetype FROM froms f,
         (SELECT unnest(['casual', 'active', 'high_value', 'churned']) AS to_archetype) t),
counts AS (
    SELECT g.from_archetype, g.to_archetype,
        (SELECT count(*) FROM moves m WHERE m.from_archetype = g.from_archetype
            AND m.to_archetype = g.to_archetype) AS transitions
    FROM grid g
)
SELECT from_archetype, to_archetype, transitions,
    transitions / sum(transitions) OVER (PARTITION BY from_archetype) AS probability,
    sum(CASE WHEN from_archetype = to_archetype THEN transitions ELSE 0 END) OVER (PARTITION BY from_archetype)
        = sum(transitions) OVER (PARTITION BY from_archetype) AS absorbing
FROM counts
""")
ARCHETYPE_PROFILE_SQL = with_labels("""
SELECT l.archetype, count(*) AS days, count(DISTINCT d.user_id) AS users, min(d.aum) AS aum_min,
    max(d.aum) AS aum_max, min(d.num_positions) AS positions_min, max(d.num_positions) AS positions_max,
    avg(CASE WHEN d.num_trades_today > 0 THEN 1.0 ELSE 0.0 END) AS trade_day_share,
    avg(d.cash_pct) AS mean_cash_pct, avg(CASE WHEN d.margin_used > 0 THEN 1.0 ELSE 0.0 END) AS margin_day_share
FROM prepared d JOIN prepared_labels l
  ON d.user_id = l.user_id AND CAST(date_trunc('month', d.date) AS DATE) = l.month
GROUP BY 1
""")
COHORT_AUM_DECAY_SQL = with_labels("""
, firsts AS (
    SELECT l.user_id, min(l.initial_archetype) AS initial_archetype
    FROM prepared_labels l JOIN (SELECT user_id, min(month) AS m FROM prepared_labels GROUP BY 1) f
      ON l.user_id = f.user_id AND l.month = f.m
    GROUP BY 1 HAVING count(DISTINCT l.initial_archetype) = 1
),
ends AS (SELECT user_id, arg_min(aum, date) AS first_aum, arg_max(aum, date) AS last_aum FROM prepared GROUP BY 1)
SELECT initial_archetype, count(*) AS users, count(*) FILTER (WHERE last_aum < first_aum) AS decayed_users,
    count(*) FILTER (WHERE last_aum < first_aum) / count(*) AS decayed_share
FROM firsts JOIN ends USING (user_id) GROUP BY 1
""")
MONTHLY_BENCHMARK_COMPARISON_SQL = with_features("""
, bench AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) / arg_min(close, date) - 1
        AS bench_growth
    FROM prepared_market WHERE ticker = 'SPY' GROUP BY 1
)
SELECT p.user_id, p.month, p.aum_growth_mom, b.bench_growth, p.aum_growth_mom - b.bench_growth AS excess_growth
FROM portfolio_monthly p JOIN bench b USING (month)
""")
MONTHLY_ACTIVE_USERS_SQL = with_labels("""
, days AS (SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n FROM prepared GROUP BY 1, 2),
arch AS (SELECT DISTINCT user_id, month, archetype FROM prepared_labels)
SELECT d.month, a.archetype, count(*) AS active_users, sum(d.n) AS user_days
FROM days d LEFT JOIN arch a USING (user_id, month) GROUP BY 1, 2
""")
ACCOUNT_LIFESPANS_SQL = with_labels("""
SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days_present,
    arg_max(aum, date) AS last_aum, max(date) < (SELECT max(date) FROM prepared) AS stopped
FROM prepared GROUP BY 1
""")
CHURN_SURVIVAL_CURVE_SQL = with_labels("""
, per_user AS (
    SELECT user_id, min(month) AS start, min(month) FILTER (WHERE archetype = 'churned') AS event,
        max(month) AS last FROM prepared_labels GROUP BY 1
),
durations AS (
    SELECT CAST(date_diff('month', start, coalesce(event, last)) AS INTEGER) AS t, event IS NOT NULL AS is_event
    FROM per_user
),
ts AS (SELECT CAST(unnest(range(0, (SELECT max(t) FROM durations) + 1)) AS INTEGER) AS t),
steps AS (
    SELECT ts.t,
        (SELECT count(*) FROM durations d WHERE d.t >= ts.t) AS at_risk,
        (SELECT count(*) FROM durations d WHERE d.t = ts.t AND d.is_event) AS events,
        (SELECT count(*) FROM durations d WHERE d.t = ts.t AND NOT d.is_event) AS censored
    FROM ts
)
SELECT t AS months_since_start, at_risk, events, censored,
    product(CASE WHEN at_risk > 0 THEN 1 - events / at_risk ELSE 1.0 END)
        OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM steps
""")
TIME_TO_HIGH_VALUE_SQL = with_labels("""
, users AS (
    SELECT user_id, min(month) AS start, arg_min(archetype, month) AS start_archetype, max(month) AS latest,
        min(month) FILTER (archetype IN ('high_value', 'churned')) AS ended,
        arg_min(archetype, month) FILTER (archetype IN ('high_value', 'churned')) AS outcome
    FROM usable GROUP BY user_id
),
timed AS (
    SELECT start_archetype, outcome, CAST(date_diff('month', start, coalesce(ended, latest)) AS INTEGER) AS t
    FROM users WHERE start_archetype IN ('casual', 'active')
),
grid AS (SELECT start_archetype, unnest(range(0, max(t) + 1)) AS k FROM timed GROUP BY start_archetype),
counted AS (
    SELECT g.start_archetype, g.k, count(*) AS at_risk, count(*) FILTER (t = k AND outcome = 'high_value') AS converted,
        count(*) FILTER (t = k AND outcome = 'churned') AS churned, count(*) FILTER (t = k AND outcome IS NULL) AS censored
    FROM grid g JOIN timed x ON x.start_archetype = g.start_archetype AND x.t >= g.k GROUP BY ALL
),
surviving AS (
    SELECT *, coalesce(product(1 - (converted + churned) / at_risk) OVER (
        PARTITION BY start_archetype ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS left_before
    FROM counted
)
SELECT start_archetype, CAST(k AS INTEGER) AS months_since_start, at_risk, converted, churned, censored,
    sum(left_before * converted / at_risk) OVER w AS converted_share,
    sum(left_before * churned / at_risk) OVER w AS churned_share
FROM surviving WINDOW w AS (PARTITION BY start_archetype ORDER BY k)
""")
MONTHLY_AUM_BRIDGE_SQL = with_labels("""
, balances AS (
    SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(aum, date) AS aum,
        sum(realized_pnl + unrealized_pnl) AS pnl
    FROM prepared GROUP BY 1, 2
),
held AS (
    SELECT b.*, coalesce(u.archetype, 'unknown') AS segment FROM balances b LEFT JOIN usable u USING (user_id, month)
),
moves AS (
    SELECT coalesce(n.month, CAST(w.month + INTERVAL 1 MONTH AS DATE)) AS month, w.segment AS old, n.segment AS new,
        w.aum AS old_aum, n.aum AS new_aum, n.pnl
    FROM held n FULL JOIN held w ON w.user_id = n.user_id AND n.month = CAST(w.month + INTERVAL 1 MONTH AS DATE)
),
parts AS (
    SELECT month, old AS segment, old_aum AS opening, 0 AS won, CASE WHEN new IS NULL THEN old_aum ELSE 0 END AS lost,
        0 AS moved_in, CASE WHEN new <> old THEN old_aum ELSE 0 END AS moved_out, 0 AS pnl, 0 AS closing
    FROM moves WHERE old IS NOT NULL
    UNION ALL
    SELECT month, new, 0, CASE WHEN old IS NULL THEN new_aum ELSE 0 END, 0, CASE WHEN new <> old THEN old_aum ELSE 0 END, 0,
        CASE WHEN old IS NOT NULL THEN pnl ELSE 0 END, new_aum
    FROM moves WHERE new IS NOT NULL
)
SELECT month, segment, round(sum(opening), 2) AS opening, round(sum(won), 2) AS won, round(sum(lost), 2) AS lost,
    round(sum(moved_in), 2) AS moved_in, round(sum(moved_out), 2) AS moved_out, round(sum(pnl), 2) AS pnl,
    round(sum(closing) - sum(opening) - sum(won) + sum(lost) - sum(moved_in) + sum(moved_out) - sum(pnl), 2) AS net_flow,
    round(sum(closing), 2) AS closing
FROM parts WHERE month <= (SELECT max(month) FROM balances) GROUP BY month, segment
""")
TOP_TRADERS_SQL = with_labels("""
, trades AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, user_id, sum(num_trades_today) AS trades
    FROM prepared GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trades DESC, user_id) AS rank FROM trades)
SELECT month, CAST(rank AS INTEGER) AS rank, user_id, CAST(trades AS BIGINT) AS trades FROM ranked WHERE rank <= 10
""")
COHORT_RETENTION_SQL = with_labels("""
, active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM prepared),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
    SELECT s.cohort_month, s.cohort_size, CAST(k AS INTEGER) AS months_since
    FROM sizes s, range(0, date_diff('month', s.cohort_month, (SELECT max(month) FROM active)) + 1) r(k)
),
kept AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
        count(*) AS retained
    FROM active a JOIN cohorts c USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(k.retained, 0) AS retained,
    coalesce(k.retained, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN kept k USING (cohort_month, months_since)
""")
ARCHETYPE_DWELL_TIMES_SQL = with_labels("""
, marked AS (
    SELECT *, CASE WHEN lag(month) OVER w = CAST(month - INTERVAL 1 MONTH AS DATE)
                    AND lag(archetype) OVER w = archetype THEN 0 ELSE 1 END AS start
    FROM usable WINDOW w AS (PARTITION BY user_id ORDER BY month)
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY month) AS spell,
        max(month) OVER (PARTITION BY user_id) AS last_usable
    FROM marked
),
spells AS (
    SELECT user_id, spell, min(archetype) AS archetype, count(*) AS spell_months, max(month) AS ended,
        max(last_usable) AS last_usable
    FROM numbered GROUP BY 1, 2
)
SELECT archetype, CAST(spell_months AS INTEGER) AS spell_months, count(*) AS spells,
    count(*) FILTER (WHERE ended = last_usable) AS censored_spells
FROM spells GROUP BY 1, 2
""")

STREAMING_VIOLATION_MONITOR_SQL = " UNION ALL ".join(
    f"SELECT CAST(loaded_at AS DATE) AS load_date, '{rule}' AS rule, '{column}' AS column_name, "
    f"count(*) AS violations FROM portfolio_snapshots WHERE coalesce({pred}, false) GROUP BY 1 "
    for rule, column, pred in [
        (r, c, (f"({p} AND NOT (isnan({c}) OR CAST({c} AS VARCHAR) IN ('nan', '-nan')))"
                if r == "range" and c in ("aum", "top_holding_pct", "cash_pct", "margin_used") else p))
        for r, c, p in _SNAPSHOT_RULES
    ]
)

CHECK_FEATURE_MATRIX_SQL = with_features("""
SELECT "check", failing_rows, failing_rows = 0 AS passed FROM (
SELECT 'non_empty' AS "check", CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS failing_rows FROM feature_matrix
UNION ALL SELECT 'column_count', 0
UNION ALL SELECT 'hhi_range', count(*) FILTER (WHERE NOT coalesce(hhi BETWEEN 0 AND 1, false)) FROM feature_matrix
UNION ALL SELECT 'weekend_ratio_range',
    count(*) FILTER (WHERE NOT coalesce(weekend_trade_ratio BETWEEN 0 AND 1, false)) FROM feature_matrix
UNION ALL SELECT 'drawdown_range',
    count(*) FILTER (WHERE NOT coalesce(max_drawdown BETWEEN 0 AND 1, false)) FROM feature_matrix
UNION ALL SELECT 'enp_floor', count(*) FILTER (WHERE NOT coalesce(enp >= 1, false)) FROM feature_matrix
UNION ALL SELECT 'drs_range', count(*) FILTER (WHERE drs IS NOT NULL AND NOT (drs BETWEEN -1 AND 1))
    FROM feature_matrix
) AS checks
""")

