"""Loader of the monthly lifecycle labels.

Each label is moved to the first day of its calendar month.  A row is set
aside when its key is missing or either label is not exactly one of the four
known archetypes (case, surrounding spaces and empty text make it unknown).
Exact repeats count once; differing labels of one user-month are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import month_start
from folioscope.sources.contracts import ARCHETYPES, LABELS
from folioscope.sources.tables import coerce, read_table

LABEL_COLUMNS = LABELS.names


def read_raw_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return coerce(read_table(spark, base_dir, LABELS.table), LABELS)


def label_reason() -> Column:
    """Why a label row is set aside, or NULL when it is kept."""
    return (
        F.when(F.col("user_id").isNull() | F.col("month").isNull(), F.lit("missing_key"))
        .when(F.col("archetype").isNull() | F.col("initial_archetype").isNull(), F.lit("missing_label"))
        .when(~F.col("archetype").isin(*ARCHETYPES), F.lit("unknown_archetype"))
        .when(~F.col("initial_archetype").isin(*ARCHETYPES), F.lit("unknown_initial_archetype"))
    )


def _aligned(raw: DataFrame) -> DataFrame:
    return raw.withColumn("month", month_start("month"))


def prepare_labels(raw: DataFrame) -> DataFrame:
    """The prepared labels: distinct valid (user_id, month, archetype, initial_archetype)."""
    return (
        _aligned(raw)
        .filter(label_reason().isNull())
        .select(*LABEL_COLUMNS)
        .distinct()
    )


def quarantine_labels(raw: DataFrame) -> DataFrame:
    """Rejected label rows, month aligned, with their reason and copy count."""
    return (
        _aligned(raw)
        .withColumn("reason", label_reason())
        .filter(F.col("reason").isNotNull())
        .groupBy(*LABEL_COLUMNS, "reason")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def load_user_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_labels(read_raw_labels(spark, base_dir))
