"""Ranked lexical search: the best documents for each of many items, by an integer BM25-like score.

A score depends only on a document's length and on how often it holds the items' own terms.
Documents that agree in both form a class (a bag of terms), which is scored once.  As all members of
a class share their score, only its smallest document ids can be among an item's best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from folioscope.llm.storage import shared, written
from folioscope.llm.text import flat, lower_table, slices

# Item text searched in one pass over the documents; it bounds the vocabulary that tasks hold.
BLOCK_BYTES = 500_000
# Cells of the table of term scores that a task fills at once.
CELLS = 4_000_000

BAGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


@dataclass
class Items:
    """Items with their distinct terms, as numbers in ``vocabulary``."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: pa.Array


def term_table() -> np.ndarray:
    """True for bytes that belong to terms: digits, ASCII letters and all of non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, with A-Z lower-cased, and how many each text has."""
    data, offsets = flat(texts)
    inside = term_table()[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = edge[:-1].copy(), edge[1:].copy()
    begins[1:] |= ~inside[:-1]
    ends[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & begins)
    lengths = np.flatnonzero(inside & ends) + 1 - starts
    packed = lower_table()[data[inside]]
    places = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(packed)])
    return found, np.diff(np.searchsorted(starts, offsets))


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of bounded size."""
    block, size = [], 0

    def indexed() -> Items:
        found, counts = terms_of(pa.array([text for _, text in block], pa.string()))
        coded = found.dictionary_encode()
        numbers = np.split(coded.indices.to_numpy(), np.cumsum(counts)[:-1])
        return Items([item for item, _ in block], [np.unique(n) for n in numbers], coded.dictionary)

    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size > BLOCK_BYTES:
            yield indexed()
            block, size = [], 0
    if block:
        yield indexed()


def bags(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Every document's number of terms, and how often it holds each term of the vocabulary."""
    known = shared(docs.sparkSession, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known()
        for whole in batches:
            for batch in slices(whole, "text"):
                found, sizes = terms_of(batch.column("text"))
                numbers = pc.index_in(found, value_set=wanted).fill_null(-1).to_numpy()
                keys = np.repeat(np.arange(len(sizes)), sizes) * len(wanted) + numbers
                keys, counts = np.unique(keys[numbers >= 0], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(sizes) + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32)))
                         for v in (keys % max(1, len(wanted)), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)), *lists],
                    ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, BAGS)


def classes(found: DataFrame, documents: int, terms: int, k: int) -> DataFrame:
    """Distinct bags with their length factor ``m`` and their ``k`` smallest document ids.

    Bags are brought together by hash and compared in full.  Each task passes on at most ``k``
    copies of a bag, so a bag that a large share of all documents have stays small.
    """
    m = F.expr(f"100 - 90 + ((90 * n_terms * {documents}L) div {max(1, terms)}L)")
    bag = ["hash", "m", "terms", "counts"]
    rows = found.filter(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "counts")
    rows = rows.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    place = F.row_number().over(Window.partitionBy(*bag).orderBy(F.col("doc_id").asc_nulls_last()))
    members = F.array_sort(F.collect_list(F.struct("place", "doc_id")))["doc_id"]
    return (rows.withColumn("place", place).filter(F.col("place") <= k)
            .groupBy(*bag).agg(members.alias("members")).drop("hash"))


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_documents(rows: DataFrame, items: Items, weights: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best documents for each item, from classes of documents."""
    known = shared(rows.sparkSession, (items.terms, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = known()
        best: list[list[tuple[int, bool, int]]] = [[] for _ in wanted]  # minus the score, whether the id is null, the id
        step = max(1, CELLS // max(1, len(weight)))
        for whole in batches:
            for first in range(0, whole.num_rows, step):
                batch = whole.slice(first, step)
                lists = batch.column("terms")
                term, tf = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
                m = batch.column("m").to_numpy()[row]
                cells = np.zeros((len(weight), batch.num_rows), dtype=np.int64)
                cells[term, row] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                members = batch.column("members")
                smallest = pc.list_element(members, 0).fill_null(np.iinfo(np.int64).max).to_numpy()
                for item, own in enumerate(wanted):
                    scores = cells[own].sum(axis=0)
                    kept = best[item]
                    good = np.flatnonzero(scores >= (-kept[-1][0] if len(kept) == k else 1))
                    if len(good):
                        good = good[np.lexsort((smallest[good], -scores[good]))[:k]]
                        new = [(-int(scores[r]), d is None, d or 0) for r in good for d in members[int(r)].as_py()]
                        best[item] = sorted(kept + new)[:k]
        rows = [(item, None if null else d, -s) for item, kept in enumerate(best) for s, null, d in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64()))],
            ["item", "doc_id", "score"])

    return rows.mapInArrow(score, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, best first.

    Columns: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Equal scores rank by ascending
    ``doc_id``, null ids last.  Null texts and texts without terms match nothing and don't count as
    documents.  Repeated rows of documents count and rank one by one, repeated items get a ranking
    each.  Without items or documents the result is empty.  Other columns play no part.

    Items are searched in blocks of ``BLOCK_BYTES`` of text, each with a pass over the documents.
    """
    spark = docs.sparkSession
    key = items.schema["item_id"].dataType
    result = spark.createDataFrame([], StructType(
        [StructField("item_id", key), *spark.createDataFrame([], "rank int, doc_id long, score long").schema]))
    for block in item_blocks(items):
        found = written(bags(docs, block.vocabulary), "bags")
        documents, terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(block.vocabulary), dtype=np.int64)
        # One row for each term of the block.
        for term, holding in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = term_weight(documents, holding)
        best = best_documents(classes(found, documents, terms, k), block, weights, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        numbered = StructType([StructField("item", LongType()), StructField("item_id", key)])
        ids = spark.createDataFrame(list(enumerate(block.ids)), numbered)
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        result = result.unionByName(ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    return result
