"""How each archetype's assets moved from one month end to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import month_start
from folioscope.operators.lifecycle import usable_months

UNKNOWN = "unknown"


def month_end_balances(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Each user-month's AUM on its last prepared date, profit and loss, and segment."""
    balances = daily.groupBy("user_id", month_start("date").alias("month")).agg(
        F.max_by("aum", "date").alias("aum"), F.sum(F.col("realized_pnl") + F.col("unrealized_pnl")).alias("pnl"))
    known = usable_months(labels).withColumnRenamed("archetype", "segment")
    return balances.join(known, ["user_id", "month"], "left").fillna(UNKNOWN, "segment")


def monthly_aum_bridge(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Opening to closing balance of every month and segment.

    Won and lost balances are those of users without a balance the month before or now; a user who
    changed segment takes the earlier balance along.  What profit and loss don't explain is net flow.
    Each month, ``moved_in`` and ``moved_out`` have the same total.
    """
    by_user = Window.partitionBy("user_id").orderBy("month")
    held = month_end_balances(daily, labels).withColumns({
        "follows": F.coalesce(F.lag("month").over(by_user) == F.add_months("month", -1), F.lit(False)),
        "old_aum": F.lag("aum").over(by_user),
        "old_segment": F.lag("segment").over(by_user),
        "stops": F.coalesce(F.lead("month").over(by_user) != F.add_months("month", 1), F.lit(True)),
        "last_month": F.lit(daily.select(F.max(month_start("date"))).scalar()),
    })
    moved = F.col("follows") & (F.col("segment") != F.col("old_segment"))

    def entry(applies: Column, month: Column | str, segment: str, **amounts: Column) -> Column:
        named = {c: F.lit(0.0) for c in ("opening", "won", "lost", "moved_in", "moved_out", "pnl", "closing")} | amounts
        month = F.col(month) if isinstance(month, str) else month
        return F.when(applies, F.struct(month.alias("month"), F.col(segment).alias("segment"), *[v.alias(c) for c, v in named.items()]))

    def only(condition: Column, amount: str) -> Column:
        return F.when(condition, F.col(amount)).otherwise(0.0)

    next_month = F.add_months("month", 1)
    entries = F.array_compact(F.array(
        entry(F.lit(True), "month", "segment", closing=F.col("aum"), won=only(~F.col("follows"), "aum"),
              moved_in=only(moved, "old_aum"), pnl=only(F.col("follows"), "pnl")),
        entry(F.col("follows"), "month", "old_segment", opening=F.col("old_aum"), moved_out=only(moved, "old_aum")),
        entry(F.col("stops") & (next_month <= F.col("last_month")), next_month, "segment", opening=F.col("aum"), lost=F.col("aum")),
    ))
    total = {c: F.sum(c) for c in ("opening", "won", "lost", "moved_in", "moved_out", "pnl", "closing")}
    flow = (total["closing"] - total["opening"] - total["won"] + total["lost"] - total["moved_in"] + total["moved_out"]
            - total["pnl"])
    return held.select(F.inline(entries)).groupBy("month", "segment").agg(
        *[F.round(v, 2).alias(c) for c, v in {**total, "net_flow": flow}.items()]).select(
        "month", "segment", "opening", "won", "lost", "moved_in", "moved_out", "pnl", "net_flow", "closing")
