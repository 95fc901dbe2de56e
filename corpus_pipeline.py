"""The corpus pipeline: from raw documents to encoded, deduplicated training texts.

Each stage takes the session, the documents that the stage before it kept and the folder holding
the other tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm import bpe, decontaminate, jaccard, jobs, language, line_dedup
from folioscope.llm.storage import written
from folioscope.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, whose language can't be told.

    Labels that are missing are filled in with the language found; others stay.  If no document
    has a label, there is no language to find and the labels stay null.
    """
    found = language.label(docs, language.fit_languages(docs), "lang_found_")
    lang = F.nullif("lang_found_", F.lit(language.UNDECIDED))
    return found.filter(lang.isNotNull() | F.col("text").rlike(r"\p{L}")).select(
        "doc_id", "text", F.coalesce("lang", lang).alias("lang"), "source", "n_chars")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sites share out of the texts."""
    kept = line_dedup.drop_boilerplate(docs)
    length = F.when(F.col("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, repeated rows included."""
    rows = written(docs.select(*COLUMNS).withColumn("row_", F.monotonically_increasing_id()), "rows")
    groups = jaccard.near_duplicates(rows.select(F.col("row_").alias("doc_id"), "text"))
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row_"))
    return rows.join(copies, "row_", "left_anti").select(*COLUMNS)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    path = jobs.vocabulary_path()
    decoded = bpe.decode_documents(bpe.encode_documents(docs, path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark texts", drop_benchmark_texts),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
