"""Removal of boilerplate lines, which many sites share.

A line is boilerplate if enough sites show it, in as many different texts.  HyperLogLog sketches
of its sites and texts, one pair for each line hash, are merged by aggregation; lines whose
estimate is too near the threshold to tell get an exact count.  Copies of a whole text are one
text, so they don't turn the text's own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.storage import written

LEAST_SITES = 5
SKETCH_BITS = 12
# Three standard errors of a sketch with 2^12 registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


# What a line may begin or end with beside its content; a text with Windows line ends has a \r on every line.
BLANKS = " \t\r\x0b\x0c\u00a0\u3000"


def line_hash(line: Column) -> Column:
    """A hash of a line without its outer blanks."""
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), line_hash)


def boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``line``, the hash of every boilerplate line, and ``keeper``, the smallest ``doc_id`` with it.

    Rows with null ``source`` or ``text`` don't count; blank lines are never boilerplate.
    """
    hashes = docs.filter("source is not null").select(
        "doc_id", "source", F.xxhash64("text").alias("text"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    shown = written(hashes.filter(F.col("line") != F.xxhash64(F.lit(""))), "lines-shown")
    sites, texts = (F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))) for c in ("source", "text"))
    spread = shown.groupBy("line").agg(F.least(sites, texts).alias("spread"), F.min("doc_id").alias("keeper"))
    spread = written(spread.filter(F.col("spread") >= int(least_sites * (1 - MARGIN))), "line-spread")
    sure = F.col("spread") > least_sites * (1 + MARGIN)
    near = shown.join(spread.filter(~sure).select("line"), "line", "left_semi")
    exact = near.groupBy("line").agg(F.least(F.count_distinct("source"), F.count_distinct("text")).alias("count"))
    exact = exact.filter(F.col("count") >= least_sites)
    return spread.filter(sure).select("line", "keeper").unionByName(
        spread.join(exact, "line", "left_semi").select("line", "keeper"))


def drop_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` without boilerplate lines, and with ``dropped_lines``, how many each text lost.

    Each boilerplate line stays in the document with the smallest ``doc_id`` that shows it.  No
    row is lost; null texts stay null and a text may become empty.  ``docs`` holds ``doc_id``,
    ``source`` and ``text``; other columns are kept, and none may be named ``dropped_lines``,
    ``text_key_`` or ``found_``.
    """
    key = F.xxhash64("text").alias("text_key_")
    lines = docs.select(key, F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line")).distinct()
    found = lines.join(boilerplate(docs, least_sites), "line").groupBy("text_key_").agg(
        F.collect_list(F.struct("line", "keeper")).alias("found_"))  # at most the lines of one text
    gone = F.transform(F.filter("found_", lambda m: ~m["keeper"].eqNullSafe(F.col("doc_id"))), lambda m: m["line"])
    joined = docs.withColumn("text_key_", F.xxhash64("text")).join(found, "text_key_", "left").withColumn("found_", gone)
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("found_", line_hash(line)))
    joined = joined.withColumn("found_", F.when(F.size("found_") > 0, kept))
    lost = F.size(F.split("text", "\n")) - F.size("found_")
    return joined.select(
        *(F.coalesce(F.array_join("found_", "\n"), "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.when(F.col("found_").isNull(), 0).otherwise(lost).alias("dropped_lines"))
