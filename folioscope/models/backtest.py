"""Backtest of the next-archetype model: each month is predicted from the months before it alone.

Two models compete.  One gives every user the share of each next archetype among earlier users of the
same archetype, the other also reads the monthly features.  A month is predicted by the one with the
lower loss over the months backtested before it, so the choice never sees the month either.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.models.inputs import feature_ranges, imputed
from folioscope.models.next_archetype import INPUT_SETS, PROBABILITY_COLUMNS, fit_archetypes, model_inputs, predicted_archetype
from folioscope.sources.contracts import ARCHETYPES

BACKTEST_FROM = "2023-01-01"
LEAST_PROBABILITY = 1e-6
# Users assumed for each archetype and next archetype before any is seen.
PRIOR_USERS = 0.5
REGULARISATION = 1e-2
FITTING_STEPS = 25
# Months whose models are fitted at the same time.
PARALLEL_FITS = 4
RESULT = "month date, train_rows long, scored_rows long, log_loss double, baseline_log_loss double, accuracy double"


def shares(counts: Counter, prior: float = 0.0) -> Column:
    """The share of each next archetype among counted users of the row's archetype, as an array; 0 without any."""
    found = F.array(*[F.lit(0.0)] * len(ARCHETYPES))
    for now in ARCHETYPES:
        users = [counts[now, after] + prior for after in ARCHETYPES]
        if sum(users):
            found = F.when(F.col("archetype") == now, F.array(*[F.lit(n / sum(users)) for n in users])).otherwise(found)
    return found


def loss(probabilities: str) -> Column:
    """``-ln`` of the probability that an array gives to the row's next archetype."""
    at = F.col("label").cast("int") + 1
    return -F.log(F.greatest(F.element_at(probabilities, at), F.lit(LEAST_PROBABILITY)))


def scored_month(rows: DataFrame, month: date, seen: Counter) -> DataFrame:
    """The month's rows with the probabilities and losses of both models and of the baseline."""
    scored = rows.filter(F.col("month") == F.lit(month)).withColumns({"baseline": shares(seen), "shares": shares(seen, PRIOR_USERS)})
    if seen:
        train = rows.filter(F.col("month") < F.lit(month))
        model = fit_archetypes(train, INPUT_SETS["archetype_and_features"], REGULARISATION, FITTING_STEPS)
        scored = model.transform(scored).withColumn("learned", vector_to_array("probability"))
    else:
        scored = scored.withColumn("learned", F.col("shares"))
    return scored.select("user_id", "archetype", "label", "shares", "learned",
                         *[loss(name).alias(f"{name}_loss") for name in ("baseline", "shares", "learned")])


def lifecycle_model_backtest(training_set: DataFrame, path: str, first_month: str = BACKTEST_FROM) -> DataFrame:
    """One row per month from ``first_month`` with the rows used and the losses of model and baseline.

    Every month's scored rows are written to ``path`` with their probabilities.  ``training_set`` needs
    ``user_id``, ``month``, the features, ``archetype`` and ``next_archetype``; rows without either of
    these two are left out.
    """
    spark = training_set.sparkSession
    known = training_set.filter(F.col("archetype").isNotNull() & F.col("next_archetype").isNotNull())
    rows = model_inputs(known.withColumn("label_archetype", F.col("next_archetype")))
    # Missing and extreme values are judged by the months before the first one predicted.
    rows = imputed(rows, feature_ranges(rows.filter(F.col("month") < first_month))).checkpoint()
    # At most 16 rows for each month.
    steps = known.groupBy("month", "archetype", "next_archetype").count().collect()
    months = sorted({r["month"] for r in steps if str(r["month"]) >= first_month})
    seen = {month: Counter() for month in months}
    for month, counts in seen.items():
        for r in steps:
            if r["month"] < month:
                counts[r["archetype"], r["next_archetype"]] += r["count"]

    def candidates(month: date) -> None:
        scored_month(rows, month, seen[month]).write.mode("overwrite").parquet(f"{path}/candidates/month={month}")

    if not months:
        return spark.createDataFrame([], RESULT)
    with ThreadPool(PARALLEL_FITS) as pool:
        pool.map(candidates, months)
    scored = spark.read.option("basePath", f"{path}/candidates").parquet(*[f"{path}/candidates/month={m}" for m in months])
    losses = {r["month"]: r for r in scored.groupBy("month").agg(F.sum("shares_loss").alias("shares"),
                                                                 F.sum("learned_loss").alias("learned")).collect()}
    past, plan = Counter(shares=0.0, learned=0.0), []
    for month in months:
        plan.append((month, seen[month].total(), past["learned"] < past["shares"]))
        past.update(shares=losses[month]["shares"], learned=losses[month]["learned"])
    plan = spark.createDataFrame(plan, "month date, train_rows long, use_learned boolean")

    def chosen(learned: Column, other: Column) -> Column:
        return F.when(F.col("use_learned"), learned).otherwise(other)

    final = scored.join(plan, "month").select(
        "user_id", "month", "archetype",
        F.element_at(F.array(*map(F.lit, ARCHETYPES)), F.col("label").cast("int") + 1).alias("next_archetype"),
        *[chosen(F.col("learned")[i], F.col("shares")[i]).alias(p) for i, p in enumerate(PROBABILITY_COLUMNS)],
        chosen(F.col("learned_loss"), F.col("shares_loss")).alias("log_loss"), "baseline_loss", "train_rows",
    ).withColumn("predicted", predicted_archetype())
    final.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{path}/scored")
    return spark.read.parquet(f"{path}/scored").groupBy("month").agg(
        F.max("train_rows").alias("train_rows"), F.count("*").alias("scored_rows"), F.avg("log_loss").alias("log_loss"),
        F.avg("baseline_loss").alias("baseline_log_loss"),
        F.avg((F.col("predicted") == F.col("next_archetype")).cast("double")).alias("accuracy"))
