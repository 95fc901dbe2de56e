"""Reading raw tables and coercing them to their declared contracts."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from folioscope.functions.columns import nan_to_null
from folioscope.sources.contracts import Contract


class ContractError(ValueError):
    """Raised when a table cannot satisfy its declared contract."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """A pattern that matches table ``name`` alone, for file streams.

    A stream takes a table stored as one file only by a pattern; a folder works either way.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


# Columns that hold dates or times, in lower case.  Nanosecond files are read as plain numbers, so names must tell them.
TIME_COLUMNS = ("date", "month", "loaded_at", "price", "assigned_on", "taken_on")
NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def _from_nanos(nanos: Column) -> Column:
    """The timestamp without time zone of nanoseconds since 1970, cut to microseconds."""
    day = 86_400_000_000_000
    rest = F.floor(nanos % day / 1000).cast("decimal(18,0)") / 1_000_000
    span = F.make_dt_interval(F.floor(nanos / day).cast("int"), secs=rest.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + span


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``base_dir``.

    Spark refuses nanosecond timestamps, which pandas writes.  Such a file is
    read with these as numbers, and those in ``TIME_COLUMNS`` become timestamps.
    """
    path = table_path(base_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    before = spark.conf.get(NANOS_AS_LONG)
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        stored = spark.read.parquet(path)
    finally:
        spark.conf.set(NANOS_AS_LONG, before)
    return stored.withColumns({c: _from_nanos(F.col(c)) for c, kind in stored.dtypes
                               if kind == "bigint" and c.lower() in TIME_COLUMNS})


def coerce(df: DataFrame, contract: Contract, nan_as_null: bool = True) -> DataFrame:
    """Cast the declared columns to their declared types and keep the others.

    Missing declared columns raise.  A value the cast cannot hold becomes NULL
    (``try_cast``), and NaN in a floating column becomes NULL, so that the
    contract's not-null rules see it.
    """
    missing = [c for c in contract.names if c not in df.columns]
    if missing:
        raise ContractError(f"{contract.table}: missing declared columns {missing}")
    return typed(df, contract, nan_as_null)


def typed(df: DataFrame, contract: Contract, nan_as_null: bool = True) -> DataFrame:
    """:func:`coerce` for those declared columns that are stored."""
    stored = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        target = contract.types.get(name)
        c = F.col(name)
        if target is not None:
            if stored[name] != target.simpleString():
                c = c.try_cast(target)
            if nan_as_null and isinstance(target, (DoubleType, FloatType)):
                c = nan_to_null(c)
        exprs.append(c.alias(name))
    return df.select(*exprs)
