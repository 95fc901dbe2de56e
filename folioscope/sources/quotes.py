"""Ingest of landed quote downloads into long daily bars.

A landed batch is wide: a timestamp column (``price``, any case) and one
column per field and ticker, ``<field>_<suffix>``.  The suffix names the
basket ticker whose text, with every character but letters and digits read
as ``_``, equals it without regard to case (``RVLT-B`` lands as
``open_rvlt_b``).  Columns naming no basket ticker are ignored.

Reshaping is a projection: each row of a batch becomes one row per fetched
ticker through ``inline`` over an array of structs, so the wide-to-long step
is narrow (no shuffle) however many rows land.  The column-to-ticker mapping
is read from the batch schema and the basket, a dimension of bounded size.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import nan_to_null
from folioscope.sources.contracts import MARKET

log = logging.getLogger(__name__)

FIELDS = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = MARKET.names


class IngestError(ValueError):
    pass


def normalize_symbol(ticker: str) -> str:
    """A ticker as it appears in landed column names (compared lower-case)."""
    return re.sub(r"[^A-Za-z0-9]", "_", ticker).lower()


@dataclass(frozen=True)
class BatchLayout:
    """Which column of a batch holds each field of each basket ticker."""

    timestamp: str
    columns: dict  # ticker -> {field: column name}

    @property
    def tickers(self) -> set:
        return set(self.columns)


def basket_symbols(basket: DataFrame) -> list[str]:
    """The basket's tickers; each has its own columns in a batch, so the list is no longer than a row is wide."""
    return [r["ticker"] for r in basket.select("ticker").where(F.col("ticker").isNotNull()).collect()]


def batch_layout(batch: DataFrame, tickers: list[str]) -> BatchLayout:
    by_symbol: dict = {}
    for t in sorted(set(tickers)):
        other = by_symbol.setdefault(normalize_symbol(t), t)
        if other != t:
            raise IngestError(f"tickers {other} and {t} share the same columns")
    ts = [c for c in batch.columns if c.lower() == "price"]
    if not ts:
        raise IngestError("batch has no price column")
    columns: dict = {}
    for name in batch.columns:
        low = name.lower()
        if "_" not in low:
            continue
        field, suffix = low.split("_", 1)
        if field in FIELDS and suffix in by_symbol:
            columns.setdefault(by_symbol[suffix], {})[field] = name
    return BatchLayout(timestamp=ts[0], columns=columns)


def wide_to_long(batch: DataFrame, layout: BatchLayout, only: set | None = None) -> DataFrame:
    """One row per (timestamp, ticker) for every ticker with columns, all-null rows kept."""
    tickers = sorted(t for t in layout.tickers if only is None or t in only)
    if not tickers:
        return batch.sparkSession.createDataFrame([], "price timestamp_ntz, ticker string, "
                                                  + ", ".join(f"{f} double" for f in FIELDS))

    def field(t: str, f: str) -> Column:
        name = layout.columns[t].get(f)
        return (F.col(f"`{name}`") if name else F.lit(None)).cast("double").alias(f)

    entries = [F.struct(F.lit(t).alias("ticker"), *[field(t, f) for f in FIELDS]) for t in tickers]
    return batch.select(F.col(f"`{layout.timestamp}`").alias("price"), F.inline(F.array(*entries)))


def check_main_batch(main: DataFrame, layout: BatchLayout) -> None:
    if main.isEmpty():
        raise IngestError("the main quote batch is empty")
    present = {f for cols in layout.columns.values() for f in cols}
    missing = [f for f in FIELDS if f not in present]
    if missing:
        raise IngestError(f"the main quote batch has no column for fields {missing}")


def ingest_bars(main: DataFrame, retry: DataFrame | None, basket: DataFrame) -> tuple[DataFrame, dict]:
    """Long daily bars from the landed batches.

    Retry rows are added only for basket tickers the main batch did not fetch;
    nothing is de-duplicated.  Rows without a close (NULL or NaN) are dropped and ``date``
    is the calendar date of the batch timestamp.  Returns the bars and the
    fetch status per stage (sets of tickers).
    """
    tickers = basket_symbols(basket)
    main_layout = batch_layout(main, tickers)
    check_main_batch(main, main_layout)
    long = wide_to_long(main, main_layout)
    fetched = set(main_layout.tickers)
    if retry is not None:
        retry_layout = batch_layout(retry, tickers)
        wanted = retry_layout.tickers - fetched
        if wanted:
            long = long.unionByName(wide_to_long(retry, retry_layout, only=wanted))
        fetched |= wanted
    bars = (
        long.filter(nan_to_null("close").isNotNull())
        .select(F.to_date("price").alias("date"), "ticker", *FIELDS)
        .select(*BAR_COLUMNS)
    )
    status = {
        "not_in_main": set(tickers) - main_layout.tickers,
        "not_fetched": set(tickers) - fetched,
    }
    if status["not_fetched"]:
        log.warning("basket tickers no batch fetched: %s", sorted(status["not_fetched"]))
    return bars, status


def missing_tickers(bars: DataFrame, status: dict, basket: DataFrame) -> DataFrame:
    """Basket tickers missing at each stage of the ingest, with their asset class.

    ``no_usable_rows`` is found on Spark with an anti join of the basket
    against the ingested bars.
    """
    spark = basket.sparkSession
    staged = [(t, stage) for stage in ("not_in_main", "not_fetched") for t in sorted(status[stage])]
    listed = spark.createDataFrame(staged, "ticker string, stage string")
    unusable = basket.select("ticker").join(bars.select("ticker").distinct(), "ticker", "left_anti").select(
        "ticker", F.lit("no_usable_rows").alias("stage")
    )
    return (
        listed.unionByName(unusable)
        .join(basket.select("ticker", "asset_class"), "ticker")
        .select("ticker", "asset_class", "stage")
    )


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Rows and date range per ticker, and its rows as a share of the fullest ticker.

    The per-ticker table has one row per ticker, so the share is taken over a
    single small partition.
    """
    per = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    everything = Window.partitionBy(F.lit(0))
    return per.withColumn("share_of_max", F.col("bar_rows") / F.max("bar_rows").over(everything))
