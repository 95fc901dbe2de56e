"""Activity of accounts over time: who is active, retained, trading most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import month_start

TOP_K = 10
# Salt buckets for the two-stage top-k: each month's users are first ranked
# within a bucket, so no month is ever sorted whole in one task.
TOP_K_BUCKETS = 64


def monthly_trades(daily: DataFrame) -> DataFrame:
    return daily.groupBy(month_start("date").alias("month"), "user_id").agg(
        F.sum("num_trades_today").alias("trades")
    )


def top_traders(daily: DataFrame, k: int = TOP_K, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` users with most trades in each month, ties by user id.

    Two stages: the top ``k`` within each (month, hash bucket of user) and then
    the top ``k`` among those ``k * buckets`` candidates per month.  The global
    top ``k`` of a month is always among its buckets' top ``k``.
    """
    per_user = monthly_trades(daily).withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    order = [F.col("trades").desc(), F.col("user_id").asc()]
    local = per_user.withColumn(
        "_r", F.row_number().over(Window.partitionBy("month", "_bucket").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "user_id", F.col("trades").cast("long").alias("trades")
    )


def monthly_active_users(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Active users and their days per month, split by the month's labels (NULL without one)."""
    days = daily.groupBy("user_id", month_start("date").alias("month")).agg(F.count(F.lit(1)).alias("days"))
    archetypes = labels.select("user_id", "month", "archetype").distinct()
    return (
        days.join(archetypes, ["user_id", "month"], "left")
        .groupBy("month", "archetype")
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("days").alias("user_days"))
    )


def account_lifespans(daily: DataFrame) -> DataFrame:
    """First and last usable day of every account, and whether it stopped reporting early."""
    latest = daily.select(F.max("date")).scalar()
    return daily.groupBy("user_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"),
        F.max_by("aum", "date").alias("last_aum"),
    ).withColumn("stopped", F.col("last_date") < latest)


def cohort_retention(daily: DataFrame) -> DataFrame:
    """Share of each first-month cohort with a usable row N months later."""
    active = daily.select("user_id", month_start("date").alias("month")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    last_month = active.select(F.max("month")).scalar()
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        active.join(cohort, "user_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last_month), "cohort_month").cast("int")))
        .alias("months_since"),
    )
    return grid.join(retained, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def monthly_benchmark_comparison(portfolio: DataFrame, benchmark_bars: DataFrame) -> DataFrame:
    """Within-month AUM growth of each user against the benchmark's growth that month.

    The benchmark's monthly growth has one row per month, so it is broadcast.
    """
    bench = benchmark_bars.groupBy(month_start("date").alias("month")).agg(
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("bench_growth")
    )
    return portfolio.join(F.broadcast(bench), "month").select(
        "user_id", "month", "aum_growth_mom", "bench_growth",
        (F.col("aum_growth_mom") - F.col("bench_growth")).alias("excess_growth"),
    )


def approx_distinct_users_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per month over the raw feed."""
    return raw.filter(F.col("date").isNotNull()).groupBy(month_start("date").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )
