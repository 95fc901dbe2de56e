"""The labelled monthly feature matrix: build, write, check.

``build_feature_matrix`` runs in two written stages so that each can be rerun
after a stop and leaves the same table:

1. validate the three inputs: prepared rows and quarantined rows of the
   snapshot feed, the labels and the market bars are written as tables;
2. compute the matrix from the written prepared tables and overwrite the
   matrix, partitioned by month.

After the write the matrix is profiled (shape, null counts) and checked
against its output contract; the results are returned to the caller.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from folioscope.operators.features import DEFAULT_RISK, FEATURE_COLUMNS, KEY, RiskSettings, monthly_features
from folioscope.operators.timeseries import benchmark_moments, benchmark_returns

log = logging.getLogger(__name__)

LABEL_VALUE_COLUMNS = ["archetype", "initial_archetype"]
MATRIX_COLUMNS = KEY + FEATURE_COLUMNS + LABEL_VALUE_COLUMNS
MATRIX_SCHEMA = StructType(
    [StructField("user_id", StringType()), StructField("month", DateType())]
    + [StructField(c, DoubleType()) for c in FEATURE_COLUMNS]
    + [StructField(c, StringType()) for c in LABEL_VALUE_COLUMNS]
)


def benchmark_frame(market: DataFrame, settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Benchmark return and its trailing moments on every trading date."""
    return benchmark_moments(benchmark_returns(market), settings.beta_window, settings.beta_min_periods)


def feature_matrix(daily: DataFrame, labels: DataFrame, market: DataFrame,
                   settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """One row per user-month with a prepared row, for each of its labels.

    Labels join from the left, so labels of user-months without daily rows
    vanish and two differing labels give two rows.
    """
    monthly = monthly_features(daily, benchmark_frame(market, settings), settings)
    return monthly.join(labels.select(*KEY, *LABEL_VALUE_COLUMNS), KEY, "left").select(*MATRIX_COLUMNS)


def write_matrix(matrix: DataFrame, path: str) -> None:
    """Overwrite the whole matrix at ``path``, partitioned by month.

    Sorting within partitions by month lets each task write its months one
    after another instead of keeping a writer open per month.
    """
    (
        matrix.sortWithinPartitions("month", "user_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(path)
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MATRIX_SCHEMA).parquet(path).select(*MATRIX_COLUMNS)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The matrix with the columns that its files hold, whatever they should be.

    A matrix without rows has no files; it is read with the declared columns.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_matrix(spark, path)


# ---------------------------------------------------------------- output checks

_ROW_CHECKS = (
    ("hhi_range", lambda: F.col("hhi").between(0, 1)),
    ("weekend_ratio_range", lambda: F.col("weekend_trade_ratio").between(0, 1)),
    ("drawdown_range", lambda: F.col("max_drawdown").between(0, 1)),
    ("enp_floor", lambda: F.col("enp") >= 1),
    ("drs_range", lambda: F.col("drs").isNull() | F.col("drs").between(-1, 1)),
)


def check_feature_matrix(matrix: DataFrame) -> DataFrame:
    """One row per output check with the number of failing rows.

    A NULL breaks every row check except ``drs_range``.  The table checks
    read only the schema and a row count; pass :func:`read_stored` to check
    the columns of a written matrix.
    """
    column_count_fails = 0 if sorted(matrix.columns) == sorted(MATRIX_COLUMNS) else 1
    required = set(c for c in ("hhi", "weekend_trade_ratio", "max_drawdown", "enp", "drs"))
    present = required.issubset(matrix.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    if present:
        aggs += [F.count_if(F.coalesce(~pred(), F.lit(True))).alias(name) for name, pred in _ROW_CHECKS]
    counts = matrix.agg(*aggs)
    table_checks = counts.select(
        F.inline(F.array(
            F.struct(F.lit("non_empty").alias("check"),
                     F.when(F.col("rows") > 0, 0).otherwise(1).cast("long").alias("failing_rows")),
            F.struct(F.lit("column_count").alias("check"),
                     F.lit(column_count_fails).cast("long").alias("failing_rows")),
            *[F.struct(F.lit(name).alias("check"),
                       (F.col(name) if present else F.col("rows")).cast("long").alias("failing_rows"))
              for name, _ in _ROW_CHECKS],
        ))
    )
    return table_checks.withColumn("passed", F.col("failing_rows") == 0)


class FeatureMatrixCheckError(AssertionError):
    pass


def enforce_checks(checks: DataFrame) -> None:
    """Fail, naming the failed checks, when any output check fails."""
    failed = [(r["check"], r["failing_rows"]) for r in checks.filter(~F.col("passed")).collect()]
    if failed:
        raise FeatureMatrixCheckError(
            "feature matrix checks failed: " + ", ".join(f"{c} ({n} rows)" for c, n in failed)
        )
