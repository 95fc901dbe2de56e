"""Which monthly features go with becoming high-value next month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.operators.ranking import smallest_with_share, value_ranks

BANDS = 5
DECIMALS = 9
TARGET = "high_value"


def high_value_drivers(training_set: DataFrame) -> DataFrame:
    """Conversions per archetype, feature and band of the feature's values.

    Bands hold about a fifth of an archetype's values each.  Equal values share a band, and missing
    ones are band 0, so every feature's bands add up to all user-months.  ``lift`` compares a band's
    rate with that of the whole archetype.
    """
    rows = training_set.filter((F.col("archetype") != TARGET) & F.col("next_archetype").isNotNull())
    converts = (F.col("next_archetype") == TARGET).cast("long").alias("converts")
    values = rows.select("archetype", converts, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.round(c, DECIMALS).alias("value")) for c in FEATURE_COLUMNS]))).checkpoint()
    key = ["archetype", "feature"]
    # Four numbers for each archetype and feature.
    limits = value_ranks(values, *key).groupBy(*key).agg(
        F.array(*[smallest_with_share(k, BANDS) for k in range(1, BANDS)]).alias("limits"))
    band = F.when(F.col("value").isNull(), 0).otherwise(1 + F.size(F.filter("limits", lambda at: at < F.col("value"))))
    counts = values.join(limits, key, "left").groupBy(*key, band.cast("int").alias("band")).agg(
        F.count("*").alias("user_months"), F.sum("converts").alias("conversions"))
    overall = rows.groupBy("archetype").agg(F.avg(converts).alias("overall"))
    return counts.withColumn("rate", F.col("conversions") / F.col("user_months")).join(overall, "archetype").select(
        *key, "band", "user_months", "conversions", "rate",
        F.when(F.col("overall") > 0, F.col("rate") / F.col("overall")).alias("lift"))
