"""Ranks of values within groups of any size, without a group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(rows: DataFrame, *by: str) -> DataFrame:
    """Per group and distinct non-null ``value``: its ``copies``, values ``at_or_below`` it, and all ``values``.

    Equal values are counted first.  The counts are then sorted over ranges, and the totals of the
    ranges before give each range its offset: a table of ranges times groups.
    """
    counts = rows.filter(F.col("value").isNotNull()).groupBy(*by, "value").agg(F.count("*").alias("copies"))
    # Written, so that both uses see the same ranges.
    ranged = counts.repartitionByRange(*by, "value").withColumn("range", F.spark_partition_id()).checkpoint()
    inside = F.sum("copies").over(Window.partitionBy("range", *by).orderBy("value"))
    group = Window.partitionBy(*by)
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range", *by).agg(F.sum("copies").alias("total"))
    offsets = totals.select("range", *by, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"),
                            F.sum("total").over(group).alias("values"))
    return ranged.withColumn("inside", inside).join(offsets, ["range", *by]).select(
        *by, "value", "copies", (F.col("before") + F.col("inside")).alias("at_or_below"), "values")


def mean_rank() -> Column:
    """The rank that equal values share, from the columns of :func:`value_ranks`."""
    return F.col("at_or_below") - (F.col("copies") - 1) / 2


def smallest_with_share(part: int, parts: int) -> Column:
    """Aggregate: the smallest value with at least ``part`` of ``parts`` of the values at or below it."""
    return F.min(F.when(F.col("at_or_below") * parts >= F.col("values") * part, F.col("value")))


def median() -> Column:
    """Aggregate: the middle value, or the mean of the two middle ones."""
    lower, upper = F.floor((F.col("values") + 1) / 2), F.floor(F.col("values") / 2) + 1
    return (F.min(F.when(F.col("at_or_below") >= lower, F.col("value")))
            + F.min(F.when(F.col("at_or_below") >= upper, F.col("value")))) / 2


def correlation(x: str, y: str) -> Column:
    """Aggregate: Pearson's correlation, exactly 1 for equal columns; null for a constant column or below two rows."""
    n, sx, sy = F.count("*"), F.sum(x), F.sum(y)
    vx, vy = n * F.sum(F.col(x) * F.col(x)) - sx * sx, n * F.sum(F.col(y) * F.col(y)) - sy * sy
    return F.when((vx > 0) & (vy > 0), (n * F.sum(F.col(x) * F.col(y)) - sx * sy) / F.sqrt(vx * vy))
