"""Monthly features as they were known at the end of each month, and what happened afterwards.

Snapshots arrive late and are restated, so the history that month m saw differs from the one that
later months see.  A month is closed at midnight after its last nightly load, on the second day of
the next month.  Every version of a user-day is known from one close until another version replaces
it.  All closes are worked out together from these spans:

- windowed features read only the months that hold the longest window before m, so a row is used for
  about six months, however long the history is;
- the regularity of deposits reads the whole history, so each month is summed up once for every
  state it was known in (seldom more than three), and the sums are put together for each close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import DEPOSIT_THRESHOLD, PERIODS_PER_YEAR, month_start
from folioscope.operators.features import (
    DEFAULT_RISK,
    FEATURE_COLUMNS,
    KEY,
    RiskSettings,
    beta_ratio,
    calendar_history,
    return_ratio,
    summed_up,
    trading_returns,
)
from folioscope.operators.lifecycle import usable_months
from folioscope.sources.snapshots import snapshot_versions

OUTCOME_COLUMNS = ["archetype", "next_archetype", "churned_3m", "high_value_3m"]
TRAINING_COLUMNS = [*KEY, *FEATURE_COLUMNS, *OUTCOME_COLUMNS]
# Months after m whose labels decide whether a user churned or became high-value.
OUTCOME_MONTHS = 3

_VALUES = ["aum", "num_positions", "top_holding_pct", "cash_pct", "num_trades_today"]


# Every close has a history of its own for each user.
BY_CLOSE = ("user_id", "close")
# Rows that a task takes at most, roughly, so that it sorts them in memory however large the table is.
ROWS_PER_TASK = 200_000
# Months that a row is used for, roughly: its rows multiply by it in the tasks that hold a user.
CLOSES_PER_ROW = 6


def brought_together(rows: DataFrame, *by: str, most: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` shuffled by some columns into tasks with about ``most`` rows each, which are counted first."""
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // most))
    return rows.repartition(tasks, *by)


def close_that_knows(date: str = "date", loaded_at: str = "loaded_at") -> Column:
    """The first month whose close knows a row: not before its own month, nor before it was loaded."""
    return F.greatest(month_start(date), month_start(F.col(loaded_at) - F.expr("INTERVAL 1 DAY")))


def known_versions(raw: DataFrame) -> DataFrame:
    """Valid user-days with the months, from ``known_from`` to before ``known_until``, whose closes see them.

    ``known_until`` is null for a version that nothing has replaced.  A version
    is replaced by a broken or conflicting one too; the user-day is then unknown.
    """
    # Rows are brought together by user-day once: neither the versions nor the window below move them again.
    rows = brought_together(raw.withColumn("known_from", close_that_knows()), "user_id", "date")
    versions = snapshot_versions(rows, "known_from")
    by_day = Window.partitionBy("user_id", "date").orderBy("known_from")
    return (
        versions.withColumn("known_until", F.lead("known_from").over(by_day))
        .filter(F.col("reason").isNull())
        .select("user_id", "date", *_VALUES, month_start("date").alias("month"), "known_from", "known_until")
    )


def _is_known(span: Column, month: Column) -> Column:
    return (span["known_from"] <= month) & (span["known_until"].isNull() | (month < span["known_until"]))


def closing_ratios(traded: DataFrame, settings: RiskSettings) -> DataFrame:
    """Adds each close's Sharpe, Sortino and beta, from the last row of its month that has them.

    Only that row's window is worked out.  Counts of whole windows, which say
    which row it is, are differences of running counts.
    """
    whole = Window.partitionBy(*BY_CLOSE)
    running = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    index = F.col("trading_index")

    def filled(c: str, window: int) -> Column:
        before = whole.orderBy("trading_index").rangeBetween(-window, -window)
        return F.col(c) - F.coalesce(F.max(c).over(before), F.lit(0))

    traded = traded.withColumns({"_returns": F.count("trading_return").over(running), "_downsides": F.count("downside").over(running)})
    traded = traded.withColumns({
        "_n": filled("_returns", settings.sharpe_window),
        "_n_dn": filled("_downsides", settings.sharpe_window),
        "_n_beta": filled("_returns", settings.beta_window),
    })
    own = F.col("is_trading") & (month_start("date") == F.col("close"))
    enough = F.col("_n") >= settings.sharpe_min_periods
    beta_known = (F.col("_n_beta") >= settings.beta_min_periods) & F.col("bench_mean").isNotNull() & F.col("bench_var").isNotNull()
    traded = traded.withColumns({
        "_sharpe_at": F.max(F.when(own & enough, index)).over(whole),
        "_sortino_at": F.max(F.when(own & enough & (F.col("_n_dn") >= settings.sharpe_min_periods), index)).over(whole),
        "_beta_at": F.max(F.when(own & beta_known, index)).over(whole),
    })

    def over(stat, c: str | Column, at: str, window: int) -> Column:
        inside = index.between(F.col(at) - (window - 1), F.col(at))
        return stat(F.when(inside, F.col(c) if isinstance(c, str) else c)).over(whole)

    excess = F.col("trading_return") - settings.risk_free_annual / PERIODS_PER_YEAR
    wide, narrow = settings.sharpe_window, settings.beta_window
    return traded.withColumns({
        "sharpe_ratio": return_ratio(over(F.avg, excess, "_sharpe_at", wide), over(F.stddev_samp, "trading_return", "_sharpe_at", wide)),
        "sortino_ratio": return_ratio(over(F.avg, excess, "_sortino_at", wide), over(F.stddev_samp, "downside", "_sortino_at", wide)),
        "portfolio_beta": beta_ratio(
            over(F.avg, "product", "_beta_at", narrow), over(F.avg, "trading_return", "_beta_at", narrow),
            over(F.max, "bench_mean", "_beta_at", 1), over(F.max, "bench_var", "_beta_at", 1)),
    }).drop("_returns", "_downsides", "_n", "_n_dn", "_n_beta", "_sharpe_at", "_sortino_at", "_beta_at")


def windowed_features(versions: DataFrame, bench: DataFrame, settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """All features but ``deposit_regularity`` for each user-month with a row that its close knows.

    Each close is handled like a user of its own.  It gets the months back to the one with which the
    trading rows that every close knows fill the longest window.
    """
    # Users stay together while their rows multiply, so these are spread over more tasks beforehand, not shuffled after.
    versions = brought_together(versions, "user_id", most=ROWS_PER_TASK // CLOSES_PER_ROW)
    trading = bench.select("date", F.lit(1).alias("trading"))
    always = (F.col("known_from") == F.col("month")) & F.col("known_until").isNull() & F.col("trading").isNotNull()
    by_user = Window.partitionBy("user_id")
    rows = versions.join(F.broadcast(trading), "date", "left").withColumn(
        "filled", F.sum(always.cast("long")).over(by_user.orderBy("month").rangeBetween(Window.unboundedPreceding, 0)))
    longest = max(settings.sharpe_window, settings.beta_window)
    enough_after = by_user.orderBy("filled").rangeBetween(longest, Window.unboundedFollowing)
    last = F.least(F.min("month").over(enough_after), F.add_months("known_until", -1), F.max("month").over(by_user))
    closes = rows.withColumn("last_close", last).filter(F.col("known_from") <= F.col("last_close")).withColumn(
        "close", F.explode(F.sequence("known_from", "last_close", F.expr("INTERVAL 1 MONTH"))))
    # Earlier months only matter for their returns.
    own_month = F.col("month") == F.col("close")
    seen = closes.select(*BY_CLOSE, "date", "aum", *[F.when(own_month, F.col(c)).alias(c) for c in _VALUES if c != "aum"])
    history = calendar_history(closing_ratios(trading_returns(seen, bench, BY_CLOSE), settings), BY_CLOSE)
    own = history.filter(own_month).withColumn("deposit_regularity", F.lit(None).cast("double"))
    return summed_up(own).select(*KEY, *[c for c in FEATURE_COLUMNS if c != "deposit_regularity"])


def deposit_months(versions: DataFrame) -> DataFrame:
    """Each user-month's deposits, summed up for every state in which the month was known.

    The first row is left open, as the month before decides whether it is a deposit.
    """
    per_month = Window.partitionBy("user_id", "month")
    changes = F.array_union(F.collect_set("known_from").over(per_month), F.collect_set("known_until").over(per_month))
    states = versions.withColumn("changes", changes).withColumn(
        "state", F.explode(F.filter("changes", lambda at: _is_known(
            F.struct("known_from", "known_until"), at))))
    until = F.array_min(F.filter("changes", lambda at: at > F.col("state")))
    days = states.select("user_id", F.col("month").alias("own_month"), "state", until.alias("until"), "date", "aum",
                         "num_trades_today")
    by = ("user_id", "own_month", "state")  # begins like the window above, so that no row moves again
    deposit_row = F.when(F.col("deposit"), F.col("row_number"))
    return calendar_history(days, by).groupBy(*by, "until").agg(
        F.count("*").alias("rows"),
        F.min_by("aum", "date").alias("first_aum"),
        F.max_by("aum", "date").alias("last_aum"),
        F.min(deposit_row).alias("first_deposit"),
        F.max(deposit_row).alias("last_deposit"),
        F.count("gap_rows").alias("gaps"),
        F.coalesce(F.sum("gap_rows"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("gap_rows") * F.col("gap_rows")), F.lit(0)).alias("squares"),
    ).select("user_id", F.col("own_month").alias("month"), F.col("state").alias("known_from"),
             F.col("until").alias("known_until"), *[
                 "rows", "first_aum", "last_aum", "first_deposit", "last_deposit", "gaps", "total", "squares"])


def _then(history: Column, month: Column) -> Column:
    """The sums over ``history`` and the month after it."""
    before = history["last_aum"]
    opens = F.coalesce(
        F.when(before == 0, month["first_aum"] > 0).when(before != 0, month["first_aum"] / before - 1 > DEPOSIT_THRESHOLD),
        F.lit(False))
    first = F.when(opens, F.lit(1).cast("long")).otherwise(month["first_deposit"])
    across = history["rows"] + first - history["last_deposit"]
    within = F.when(opens, month["first_deposit"] - 1)
    gap, inner = F.coalesce(across, F.lit(0)), F.coalesce(within, F.lit(0))
    last = F.coalesce(month["last_deposit"], F.when(opens, F.lit(1).cast("long")))
    return F.struct(
        (history["rows"] + month["rows"]).alias("rows"),
        month["last_aum"].alias("last_aum"),
        F.coalesce(history["rows"] + last, history["last_deposit"]).alias("last_deposit"),
        (history["gaps"] + month["gaps"] + across.isNotNull().cast("long") + within.isNotNull().cast("long")).alias("gaps"),
        (history["total"] + month["total"] + gap + inner).alias("total"),
        (history["squares"] + month["squares"] + gap * gap + inner * inner).alias("squares"),
    )


def deposit_regularity(versions: DataFrame) -> DataFrame:
    """Population sd of each user's deposit gaps up to each month, as its close knew them; null below 2 gaps.

    The months of one user, bounded by the calendar, are put together in one row.
    """
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("rows"), F.lit(None).cast("double").alias("last_aum"),
                     F.lit(None).cast("long").alias("last_deposit"), zero.alias("gaps"), zero.alias("total"),
                     zero.alias("squares"))

    def spread(sums: Column) -> Column:
        n = sums["gaps"].cast("double")
        return F.when(sums["gaps"] >= 2, F.sqrt(n * sums["squares"] - sums["total"].cast("double") * sums["total"]) / n)

    def at_close(own: Column) -> Column:
        seen = F.filter("months", lambda m: (m["month"] <= own["month"]) & _is_known(m, own["month"]))
        return F.struct(own["month"].alias("month"), F.aggregate(seen, start, _then, spread).alias("deposit_regularity"))

    months = deposit_months(brought_together(versions, "user_id"))
    users = months.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in months.columns if c != "user_id"]))).alias("months"))
    own = F.filter("months", lambda m: m["month"] == m["known_from"])
    return users.select("user_id", F.inline(F.transform(own, at_close)))


def labels_ahead(labels: DataFrame, months: int = OUTCOME_MONTHS) -> DataFrame:
    """``ahead_0`` to ``ahead_<months>``: a user's archetype in each month and the months after it.

    There is a row for every month with any of them.  A user-month with several archetypes counts as unlabelled.
    """
    spread = usable_months(labels).select("user_id", "archetype", F.posexplode(F.array(
        *[F.add_months("month", -k) for k in range(months + 1)])).alias("ahead", "month"))
    return spread.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("ahead") == k, F.col("archetype"))).alias(f"ahead_{k}") for k in range(months + 1)])


def becomes(archetype: str, months: int) -> Column:
    """Whether any of the next ``months`` labels is ``archetype``; null unless all are known."""
    later = F.array(*[F.col(f"ahead_{k}") for k in range(1, months + 1)])
    return F.when(F.forall(later, lambda a: a.isNotNull()), F.array_contains(later, archetype))


def outcomes(labels: DataFrame) -> DataFrame:
    """Each month's label, the next one, and whether the following three say churned or high-value."""
    return labels_ahead(labels).select(
        *KEY, F.col("ahead_0").alias("archetype"), F.col("ahead_1").alias("next_archetype"),
        becomes("churned", OUTCOME_MONTHS).alias("churned_3m"), becomes("high_value", OUTCOME_MONTHS).alias("high_value_3m"))


def training_set(versions: DataFrame, labels: DataFrame, bench: DataFrame,
                 settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """One row per user-month that its own close knows a row of: features as known then, and outcomes.

    ``versions`` comes from :func:`known_versions` and is read twice.
    """
    return (
        windowed_features(versions, bench, settings)
        .join(deposit_regularity(versions), KEY, "left")
        .join(outcomes(labels), KEY, "left")
        .select(*TRAINING_COLUMNS)
    )
