"""Market ingest: landed quote batches to the validated, written market table.

Steps: reshape the main batch, add retried tickers, drop bars without a
close, report coverage and missing tickers, validate against the market
contract, and overwrite the market table.  The bars are staged beside the table
and checked first, so a strict ingest never replaces good bars with broken ones.
Every report is a small aggregate of the staged bars.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.validation import rule_violations
from folioscope.sources.contracts import MARKET
from folioscope.sources.quotes import ingest_bars, ticker_coverage
from folioscope.sources.tables import ContractError

log = logging.getLogger(__name__)

# Fewest tickers a healthy ingest delivers.
MIN_TICKERS = 45


def _overwrite(bars: DataFrame, path: str) -> DataFrame:
    bars.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return bars.sparkSession.read.parquet(path)


def ingest_market_bars(main: DataFrame, retry: DataFrame | None, basket: DataFrame, out_path: str,
                       min_tickers: int = MIN_TICKERS, strict: bool = False) -> DataFrame:
    """Write the bars to ``out_path`` and return them as written.

    The rows and dates of each ticker are written beside them, to ``<out_path>_coverage``.

    Bars that break the contract are counted in the log and kept, as batches
    often lack an opening price.  With ``strict`` they raise
    :class:`~folioscope.sources.tables.ContractError`, which names the broken
    rules, and the table stays as it was.
    """
    bars, status = ingest_bars(main, retry, basket)
    staged = _overwrite(bars.sortWithinPartitions("ticker", "date"), out_path.rstrip("/") + "_staged")
    coverage = _overwrite(ticker_coverage(staged), out_path.rstrip("/") + "_coverage")
    summary = coverage.agg(
        F.count(F.lit(1)).alias("tickers"), F.min("bar_rows").alias("min_rows"), F.max("bar_rows").alias("max_rows")
    ).first()
    log.info("market ingest: %s tickers, %s to %s rows each", summary["tickers"], summary["min_rows"],
             summary["max_rows"])
    if summary["tickers"] < min_tickers:
        log.warning("market ingest delivered %s tickers, fewer than %s", summary["tickers"], min_tickers)
    if status["not_fetched"]:
        log.warning("tickers no batch delivered: %s", sorted(status["not_fetched"]))
    broken = rule_violations(staged, MARKET).filter(F.col("violations") > 0).collect()
    if broken:
        found = "market contract: " + ", ".join(
            f"{r['rule']} {r['column_name']} broken by {r['violations']} rows" for r in broken)
        if strict:
            raise ContractError(found)
        log.warning(found)
    return _overwrite(staged, out_path)
