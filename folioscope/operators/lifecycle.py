"""Lifecycle measurements over the monthly labels and the daily rows.

The labels are measured the way the lifecycle model is meant to generate
them: how common each starting archetype is, how users move between
archetypes month to month, how long they stay, when they churn, and how
each archetype behaves in its daily rows.  Per-user windows hold one user's
months (bounded by the calendar); everything else is grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import month_start
from folioscope.sources.contracts import ARCHETYPES

FORECAST_STEPS = 12


def archetype_values(spark, name: str = "archetype") -> DataFrame:
    """The four archetypes as a one-column table."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(a) for a in ARCHETYPES])).alias(name))


def archetype_prevalence(labels: DataFrame) -> DataFrame:
    """Label rows per initial archetype and its share of users at their first labelled month."""
    spark = labels.sparkSession
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    earliest = (
        labels.withColumn("_first", first_month)
        .filter(F.col("month") == F.col("_first"))
        .select("user_id", "initial_archetype")
        .distinct()
    )
    rows = labels.groupBy("initial_archetype").agg(F.count(F.lit(1)).alias("state_rows"))
    users = earliest.groupBy("initial_archetype").agg(F.count(F.lit(1)).alias("users"))
    total = labels.select(F.count_distinct("user_id")).scalar()
    return (
        archetype_values(spark, "initial_archetype")
        .join(rows, "initial_archetype", "left")
        .join(users, "initial_archetype", "left")
        .select(
            "initial_archetype",
            F.coalesce("state_rows", F.lit(0)).cast("long").alias("state_rows"),
            F.coalesce("users", F.lit(0)).cast("long").alias("users"),
            F.when(total > 0, F.coalesce("users", F.lit(0)) / total).alias("user_share"),
        )
    )


def usable_months(labels: DataFrame) -> DataFrame:
    """User-months with exactly one distinct archetype, and that archetype."""
    return (
        labels.groupBy("user_id", "month")
        .agg(F.count_distinct("archetype").alias("_n"), F.min("archetype").alias("archetype"))
        .filter(F.col("_n") == 1)
        .select("user_id", "month", "archetype")
    )


def transitions(labels: DataFrame) -> DataFrame:
    """(user, from, to) for usable months m and m + 1 of the same user."""
    usable = usable_months(labels)
    w = Window.partitionBy("user_id").orderBy("month")
    return usable.select(
        "user_id",
        F.col("archetype").alias("from_archetype"),
        F.lead("archetype").over(w).alias("to_archetype"),
        (F.lead("month").over(w) == F.add_months("month", 1)).alias("_next"),
    ).filter(F.col("_next"))


def transition_matrix(labels: DataFrame) -> DataFrame:
    """Counts and probabilities of month-to-month archetype transitions.

    Every from-archetype with at least one transition gets all four
    to-archetypes, zero counts included; ``absorbing`` marks a from-archetype
    whose transitions all stay in it.
    """
    counts = transitions(labels).groupBy("from_archetype", "to_archetype").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    froms = counts.select("from_archetype").distinct()
    grid = froms.select("from_archetype", F.explode(F.array(*[F.lit(a) for a in ARCHETYPES])).alias("to_archetype"))
    full = grid.join(counts, ["from_archetype", "to_archetype"], "left").withColumn(
        "transitions", F.coalesce("transitions", F.lit(0)).cast("long")
    )
    per_from = Window.partitionBy("from_archetype")
    total = F.sum("transitions").over(per_from)
    stay = F.sum(F.when(F.col("from_archetype") == F.col("to_archetype"), F.col("transitions"))).over(per_from)
    return full.select(
        "from_archetype", "to_archetype", "transitions",
        (F.col("transitions") / total).alias("probability"),
        (stay == total).alias("absorbing"),
    )


def archetype_dwell_times(labels: DataFrame) -> DataFrame:
    """Lengths of runs of consecutive usable months with one archetype.

    A change of archetype, a missing month or an unusable month ends a run;
    a run is censored when it ends at the user's latest usable month.
    """
    usable = usable_months(labels)
    w = Window.partitionBy("user_id").orderBy("month")
    starts = usable.withColumn(
        "_start",
        F.coalesce(
            (F.lag("month").over(w) != F.add_months("month", -1)) | (F.lag("archetype").over(w) != F.col("archetype")),
            F.lit(True),
        ).cast("int"),
    ).withColumn("_spell", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last_usable = F.max("month").over(Window.partitionBy("user_id"))
    spells = (
        starts.withColumn("_last", last_usable)
        .groupBy("user_id", "_spell")
        .agg(
            F.first("archetype").alias("archetype"),
            F.count(F.lit(1)).alias("spell_months"),
            F.max("month").alias("_end"),
            F.max("_last").alias("_last"),
        )
    )
    return spells.groupBy("archetype", F.col("spell_months").cast("int").alias("spell_months")).agg(
        F.count(F.lit(1)).alias("spells"),
        F.count_if(F.col("_end") == F.col("_last")).alias("censored_spells"),
    )


def churn_survival_curve(labels: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of whole months from a user's first label to its first churn.

    Users never labelled churned are censored at their latest label.  The
    per-user table collapses to one row per month count before the curve's
    running sums and products, which run over at most the calendar's months.
    """
    per_user = labels.groupBy("user_id").agg(
        F.min("month").alias("start"),
        F.min(F.when(F.col("archetype") == "churned", F.col("month"))).alias("event"),
        F.max("month").alias("last"),
    )
    durations = per_user.select(
        F.months_between(F.coalesce("event", "last"), "start").cast("int").alias("t"),
        F.col("event").isNotNull().alias("is_event"),
    )
    by_t = durations.groupBy("t").agg(
        F.count_if("is_event").alias("events"),
        F.count_if(~F.col("is_event")).alias("censored"),
        F.count(F.lit(1)).alias("leaving"),
    )
    top = durations.select(F.max("t")).scalar()
    grid = labels.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), top)).alias("t"))
    curve = grid.join(by_t, "t", "left").fillna(0, subset=["events", "censored", "leaving"])
    all_rows = Window.partitionBy(F.lit(0)).orderBy("t")
    at_risk = F.sum("leaving").over(all_rows.rowsBetween(0, Window.unboundedFollowing))
    stepped = curve.select(
        "t", at_risk.alias("at_risk"), "events", "censored",
    ).withColumn(
        "_factor", F.when(F.col("at_risk") > 0, 1 - F.col("events") / F.col("at_risk")).otherwise(F.lit(1.0))
    )
    return stepped.select(
        F.col("t").cast("int").alias("months_since_start"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.col("censored").cast("long").alias("censored"),
        F.product("_factor").over(all_rows.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
    )


def time_to_high_value(labels: DataFrame) -> DataFrame:
    """How many months casual and active users take to become high-value, with churn as the other way to end.

    ``converted_share`` and ``churned_share`` are cumulative incidences: together with the share of
    users still on their way they make up 1.  A user who neither converts nor churns leaves at the
    latest labelled month.
    """
    ends = F.col("archetype").isin("high_value", "churned")
    users = usable_months(labels).groupBy("user_id").agg(
        F.min("month").alias("start"), F.min_by("archetype", "month").alias("start_archetype"), F.max("month").alias("latest"),
        F.min(F.when(ends, F.col("month"))).alias("end"), F.min_by("archetype", F.when(ends, F.col("month"))).alias("outcome"),
    ).filter(F.col("start_archetype").isin("casual", "active"))
    months = F.months_between(F.coalesce("end", "latest"), "start").cast("int")
    by_month = users.withColumn("months_since_start", months).groupBy("start_archetype", "months_since_start").agg(
        F.count_if(F.col("outcome") == "high_value").alias("converted"), F.count_if(F.col("outcome") == "churned").alias("churned"),
        F.count_if(F.col("end").isNull()).alias("censored"))
    # From here on there is one row per archetype and month, however many users there are.
    every = by_month.groupBy("start_archetype").agg(F.max("months_since_start").alias("last")).select(
        "start_archetype", F.explode(F.sequence(F.lit(0), "last")).alias("months_since_start"))
    rows = every.join(by_month, ["start_archetype", "months_since_start"], "left").fillna(0)
    order = Window.partitionBy("start_archetype").orderBy("months_since_start")
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("at_risk", F.sum(F.col("converted") + F.col("churned") + F.col("censored")).over(onwards))
    stay = 1 - (F.col("converted") + F.col("churned")) / F.col("at_risk")
    rows = rows.withColumn("left_before", F.coalesce(
        F.product(stay).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)))

    def share(outcome: str) -> Column:
        return F.sum(F.col("left_before") * F.col(outcome) / F.col("at_risk")).over(order).alias(f"{outcome}_share")

    return rows.select("start_archetype", "months_since_start", "at_risk", "converted", "churned", "censored",
                       share("converted"), share("churned"))


def archetype_mix_forecast(labels: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Archetype shares projected ``steps`` months ahead with the transition matrix.

    ``v0`` is the share of users by the archetype of their latest usable month;
    each step multiplies by the 4 x 4 matrix (a from-archetype without
    transitions keeps its share).  Spark reduces the labels to the two small
    summaries, user counts per archetype (4 rows) and transition
    probabilities (at most 16 rows).  The steps then multiply 4 x 4 matrices,
    so the labels are read once, however many steps are asked for.
    """
    spark = labels.sparkSession
    usable = usable_months(labels)
    latest = usable.withColumn("_last", F.max("month").over(Window.partitionBy("user_id"))).filter(
        F.col("month") == F.col("_last")
    )
    index = {a: i for i, a in enumerate(ARCHETYPES)}
    counts = [0.0] * len(ARCHETYPES)
    for r in latest.groupBy("archetype").agg(F.count(F.lit(1)).alias("_c")).collect():  # at most 4 rows
        counts[index[r["archetype"]]] = float(r["_c"])
    total = sum(counts)
    share = [c / total if total else 0.0 for c in counts]
    matrix = [[1.0 if i == j else 0.0 for j in range(len(ARCHETYPES))] for i in range(len(ARCHETYPES))]
    observed = transition_matrix(labels).select("from_archetype", "to_archetype", "probability").collect()
    for i in {index[r["from_archetype"]] for r in observed}:
        matrix[i] = [0.0] * len(ARCHETYPES)
    for r in observed:  # at most 16 rows
        matrix[index[r["from_archetype"]]][index[r["to_archetype"]]] = float(r["probability"])
    rows = [(0, a, share[i]) for i, a in enumerate(ARCHETYPES)]
    for k in range(1, steps + 1):
        share = [sum(share[i] * matrix[i][j] for i in range(len(ARCHETYPES))) for j in range(len(ARCHETYPES))]
        rows += [(k, a, share[j]) for j, a in enumerate(ARCHETYPES)]
    return spark.createDataFrame(rows, "step int, archetype string, share double")


def _month_of(c: str = "date") -> Column:
    return month_start(c)


def archetype_profile(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Behaviour of each archetype over the daily rows of its labelled user-months."""
    matched = daily.withColumn("month", _month_of()).join(labels.select("user_id", "month", "archetype"),
                                                          ["user_id", "month"])
    return matched.groupBy("archetype").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("user_id").alias("users"),
        F.min("aum").alias("aum_min"),
        F.max("aum").alias("aum_max"),
        F.min("num_positions").alias("positions_min"),
        F.max("num_positions").alias("positions_max"),
        F.avg((F.col("num_trades_today") > 0).cast("double")).alias("trade_day_share"),
        F.avg("cash_pct").alias("mean_cash_pct"),
        F.avg((F.col("margin_used") > 0).cast("double")).alias("margin_day_share"),
    )


def cohort_aum_decay(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Per starting archetype, the share of users whose last AUM is below their first."""
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    cohorts = (
        labels.withColumn("_first", first_month)
        .filter(F.col("month") == F.col("_first"))
        .groupBy("user_id")
        .agg(F.count_distinct("initial_archetype").alias("_n"), F.min("initial_archetype").alias("initial_archetype"))
        .filter(F.col("_n") == 1)
    )
    ends = daily.groupBy("user_id").agg(
        F.min_by("aum", "date").alias("first_aum"), F.max_by("aum", "date").alias("last_aum")
    )
    return (
        cohorts.join(ends, "user_id")
        .groupBy("initial_archetype")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("last_aum") < F.col("first_aum")).alias("decayed_users"),
        )
        .withColumn("decayed_share", F.col("decayed_users") / F.col("users"))
    )


def approx_aum_percentiles_by_archetype(daily: DataFrame, labels: DataFrame,
                                        accuracy: int = 10_000) -> DataFrame:
    matched = daily.withColumn("month", _month_of()).join(labels.select("user_id", "month", "archetype"),
                                                          ["user_id", "month"])
    return matched.groupBy("month", "archetype").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("aum", [0.5, 0.9], accuracy).alias("_q"),
    ).select("month", "archetype", "rows", F.col("_q")[0].alias("aum_p50"), F.col("_q")[1].alias("aum_p90"))
