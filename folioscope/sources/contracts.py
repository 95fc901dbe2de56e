"""Declared contracts of the three raw tables.

A contract names the declared columns with their Spark types and the row
rules every stored row must satisfy.  Rules are data (a rule name, a column
and a predicate that marks a *breaking* row), so the same declaration drives
the loaders, the quarantine, the violation report and the streaming monitor.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)

# The four lifecycle labels an account can carry in a month.
ARCHETYPES = ("casual", "active", "high_value", "churned")


@dataclass(frozen=True)
class Rule:
    """One row rule: ``breaks(row)`` is true on a row that violates it."""

    rule: str
    column: str
    breaks: Callable[[], Column]


@dataclass(frozen=True)
class Contract:
    table: str
    columns: tuple[tuple[str, DataType], ...]
    rules: tuple[Rule, ...] = field(default=())
    key: tuple[str, ...] = field(default=())
    date_column: str = "date"
    entity_column: str = ""
    max_gap_days: int = 0

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def types(self) -> dict[str, DataType]:
        return dict(self.columns)

    def double_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, DoubleType)]


def _not_null(c: str) -> Rule:
    return Rule("not_null", c, lambda: F.col(c).isNull())


def _range(c: str, ok: Callable[[Column], Column]) -> Rule:
    # A NULL breaks only not_null, so a range rule is false on NULL.
    return Rule("range", c, lambda: F.coalesce(~ok(F.col(c)), F.lit(False)))


SNAPSHOT_VALUE_COLUMNS = (
    "aum",
    "num_positions",
    "top_holding_pct",
    "cash_pct",
    "realized_pnl",
    "unrealized_pnl",
    "num_trades_today",
    "margin_used",
)

SNAPSHOTS = Contract(
    table="portfolio_snapshots",
    columns=(
        ("user_id", StringType()),
        ("date", DateType()),
        ("aum", DoubleType()),
        ("num_positions", LongType()),
        ("top_holding_pct", DoubleType()),
        ("cash_pct", DoubleType()),
        ("realized_pnl", DoubleType()),
        ("unrealized_pnl", DoubleType()),
        ("num_trades_today", LongType()),
        ("margin_used", DoubleType()),
    ),
    rules=(
        *(_not_null(c) for c in ("user_id", "date", *SNAPSHOT_VALUE_COLUMNS)),
        _range("aum", lambda c: c >= 0),
        _range("num_positions", lambda c: c >= 1),
        _range("top_holding_pct", lambda c: c.between(0, 1)),
        _range("cash_pct", lambda c: c.between(0, 1)),
        _range("num_trades_today", lambda c: c >= 0),
        _range("margin_used", lambda c: c >= 0),
    ),
    key=("user_id", "date"),
    entity_column="user_id",
    max_gap_days=1,
)

LABELS = Contract(
    table="user_states",
    columns=(
        ("user_id", StringType()),
        ("month", DateType()),
        ("archetype", StringType()),
        ("initial_archetype", StringType()),
    ),
    rules=(
        *(_not_null(c) for c in ("user_id", "month", "archetype", "initial_archetype")),
        Rule("allowed", "archetype",
             lambda: F.coalesce(~F.col("archetype").isin(*ARCHETYPES), F.lit(False))),
        Rule("allowed", "initial_archetype",
             lambda: F.coalesce(~F.col("initial_archetype").isin(*ARCHETYPES), F.lit(False))),
    ),
    key=("user_id", "month"),
    date_column="month",
)

MARKET = Contract(
    table="market_data",
    columns=(
        ("date", DateType()),
        ("ticker", StringType()),
        ("open", DoubleType()),
        ("high", DoubleType()),
        ("low", DoubleType()),
        ("close", DoubleType()),
        ("volume", DoubleType()),
    ),
    rules=(
        *(_not_null(c) for c in ("date", "ticker", "open", "high", "low", "close")),
        _range("open", lambda c: c > 0),
        _range("high", lambda c: c > 0),
        _range("low", lambda c: c > 0),
        _range("close", lambda c: c > 0),
        _range("volume", lambda c: c >= 0),
        Rule("high_low", "high",
             lambda: F.coalesce(F.col("high") < F.col("low"), F.lit(False))),
    ),
    key=("ticker", "date"),
    entity_column="ticker",
    max_gap_days=5,
)

CONTRACTS = {c.table: c for c in (SNAPSHOTS, LABELS, MARKET)}

# Quarantine reasons of a chosen snapshot version, in the order they are tried.
SNAPSHOT_ROW_REASONS: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("missing_value", lambda: F.greatest(*[F.col(c).isNull() for c in SNAPSHOT_VALUE_COLUMNS])),
    ("aum_negative", lambda: F.col("aum") < 0),
    ("positions_below_1", lambda: F.col("num_positions") < 1),
    ("top_holding_out_of_range", lambda: ~F.col("top_holding_pct").between(0, 1)),
    ("cash_out_of_range", lambda: ~F.col("cash_pct").between(0, 1)),
    ("trades_negative", lambda: F.col("num_trades_today") < 0),
    ("margin_negative", lambda: F.col("margin_used") < 0),
)


def first_failing_reason(reasons=SNAPSHOT_ROW_REASONS) -> Column:
    """The first reason whose predicate holds, or NULL for a valid row.

    Predicates are evaluated on NaN-free columns; a NULL predicate (a missing
    value) never reaches the range reasons because ``missing_value`` comes first.
    """
    expr = None
    for name, pred in reversed(reasons):
        expr = F.when(pred(), F.lit(name)) if expr is None else F.when(pred(), F.lit(name)).otherwise(expr)
    return expr
