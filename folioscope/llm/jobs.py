"""Named jobs over the corpus tables; each takes a session and the folder holding the tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm import (bpe, context_tree, decontaminate, jaccard, language, line_dedup, ranked_search, secrets,
                            sharding, url_filter, vectors, warc)
from folioscope.session import checkpoint_root
from folioscope.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def id_remainder(n: int) -> Column:
    """CRC-32 of the document id's text, modulo ``n``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    learned = language.fit_languages(docs.filter(id_remainder(4) != 2))
    found = language.identify(docs, learned)
    return found.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the example allow and block lists say of every page."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), url_filter.EXAMPLE_RULES)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = vocabulary_path()
    encoded = bpe.encode_documents(read_table(spark, sf_dir, "documents"), path)
    return bpe.decode_documents(encoded, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move documents laid out by source into eight shards of nearly equal bytes.

    The shards that change are written with their texts; sizes and checksums are those of the texts in the files.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", size.alias("size"), F.pmod(F.xxhash64("source"), F.lit(8)).cast("int").alias("old_shard"))
    path = f"{checkpoint_root(spark)}/folioscope/llm/shards-{uuid.uuid4().hex}"
    return sharding.rewritten(sharding.reshard(rows, "old_shard", "size"), "old_shard", path).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", id_remainder(10) == 0)
    return context_tree.score_documents(docs)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard.near_duplicates(read_table(spark, sf_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that many sites share."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items."""
    return decontaminate.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vectors.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every long token in the documents, with its chance of being a secret."""
    return secrets.scan(read_table(spark, sf_dir, "documents"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and return the captures that the archives hold, ordered by URL and time."""
    path = f"{checkpoint_root(spark)}/folioscope/llm/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, sf_dir, "pages"), path)
    return warc.capture_histories(warc.capture_runs(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "record_offset")
