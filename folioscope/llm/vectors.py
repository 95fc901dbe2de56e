"""Approximate nearest neighbours with balanced posting lists.

A bounded sample is halved again and again into equally large groups; their means are the
centroids of the posting lists.  Every vector goes to its nearest centroid's list and, near a
boundary, to others that are almost as near.  A graph over the centroids finds the lists for a
query.  How many it searches is measured: a bounded sample of the queries is compared with all
points, and enough lists are taken to hold nearly all of the sample's true neighbours.

Equal vectors are one point with its smallest ids, so any number of them costs one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.storage import shared, written

SAMPLE = 20_000  # vectors that the centroids are fitted on
LIST_SIZE = 400  # points for each list, as long as there are fewer than MOST_LISTS
MOST_LISTS = 4_096
BLOCK_SIZE = 20_000  # points of a list handled by one task
COPIES, COPY_RATIO = 6, 1.15  # lists of a point at most, and their distance against the nearest
TRIED = 200  # queries that the number of lists to search is measured on
RECALL = 0.95  # share of their true neighbours that these lists hold
DEGREE = 24  # neighbours of each centroid in the graph


class Lists(NamedTuple):
    centroids: np.ndarray
    graph: np.ndarray


def usable(vector: Column) -> Column:
    """True for vectors with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors without nulls as the rows of a matrix."""
    return pa.compute.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)


def halve(vectors: np.ndarray, lists: int) -> list[np.ndarray]:
    """Means of ``lists`` groups of nearly equal size."""
    if lists <= 1 or len(vectors) < 2:
        return [vectors.mean(axis=0)]
    ends = np.array([vectors[0], vectors[((vectors - vectors[0]) ** 2).sum(axis=1).argmax()]])
    cut = len(vectors) * (lists // 2) // lists
    for _ in range(8):
        order = np.argsort(vectors @ (ends[1] - ends[0]), kind="stable")
        ends = np.array([vectors[order[:cut or 1]].mean(axis=0), vectors[order[cut:]].mean(axis=0)])
    return halve(vectors[order[:cut or 1]], lists // 2) + halve(vectors[order[cut:]], lists - lists // 2)


def build_lists(sample: np.ndarray, lists: int) -> Lists:
    centroids = np.array(halve(sample.astype(np.float64), lists))
    squares = (centroids**2).sum(axis=1)
    near = [np.argsort(squares - 2 * centroids @ c, kind="stable")[: DEGREE + 1] for c in centroids]
    return Lists(centroids, np.array(near))


def nearest_lists(vectors: np.ndarray, lists: Lists, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroids that a walk over the graph finds for each vector, and their distances.

    Where a step of the walk would meet as many centroids as there are, all are compared instead.
    """
    centroids, graph = lists
    if max(8, width) * DEGREE >= len(centroids):
        far = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return order, np.sqrt(np.maximum(0, np.take_along_axis(far, order, axis=1)))
    starts = np.unique(np.linspace(0, len(centroids) - 1, max(width, 16)).astype(int))
    found = np.tile(starts, (len(vectors), 1))
    while True:
        reach = np.sort(np.concatenate([found, graph[found[:, : max(8, width)]].reshape(len(vectors), -1)], axis=1), axis=1)
        far = np.sqrt(((centroids[reach] - vectors[:, None, :]) ** 2).sum(axis=2))
        far[:, 1:][reach[:, 1:] == reach[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        new = np.take_along_axis(reach, order, axis=1)
        if new.shape == found.shape and (new == found).all():
            return new, np.take_along_axis(far, order, axis=1)
        found = new


def lists_to_search(points: DataFrame, queries: DataFrame, lists: Lists, most: int) -> int:
    """How many of its nearest lists a query must search to find its nearest ``most`` points."""
    tried = queries.orderBy(F.xxhash64("point")).limit(TRIED).select("point", "embedding").collect()
    if not tried:
        return 1
    asked = np.array([r["embedding"] for r in tried], dtype=np.float64)
    known = shared(points.sparkSession, (np.array([r["point"] for r in tried]), asked))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked = known()
        for batch in batches:
            vectors = matrix(batch.column("embedding"))
            far = (vectors**2).sum(axis=1) - 2 * asked @ vectors.T
            far[own[:, None] == pa.compute.list_element(batch.column("ids"), 0).to_numpy()] = np.inf
            near = np.argsort(far, axis=1)[:, :most]
            query = np.repeat(np.arange(len(asked)), near.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), pa.array(np.take_along_axis(far, near, axis=1).ravel()),
                 batch.column("embedding").take(pa.array(near.ravel())).cast(pa.list_(pa.float64()))],
                ["query", "far", "embedding"])

    near = points.select("ids", "embedding").mapInArrow(compare, "query int, far double, embedding array<double>")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("far"))
    near = near.filter("far < double('inf')").withColumn("n_", rank).filter(F.col("n_") <= most).collect()
    if not near:
        return 1
    number, far = nearest_lists(np.array([r["embedding"] for r in near]), lists, COPIES)
    order = np.argsort((lists.centroids**2).sum(axis=1) - 2 * asked @ lists.centroids.T, axis=1).argsort(axis=1)
    place = order[np.array([r["query"] for r in near])[:, None], number]
    needed = np.where(far <= COPY_RATIO * far[:, :1], place, len(lists.centroids)).min(axis=1)
    return 1 + int(np.quantile(needed, RECALL, method="higher"))


def to_lists(points: DataFrame, lists: Lists, width: int, ratio: float) -> DataFrame:
    """``points`` repeated for each of its lists, with the list's number in ``list``."""
    known = shared(points.sparkSession, lists)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = known()
        for whole in batches:
            rows = max(1, 100_000 // (max(8, width) * DEGREE))
            for k in range(0, whole.num_rows, rows):
                batch = whole.slice(k, rows)
                vectors = matrix(batch.column("embedding"))
                number, far = nearest_lists(vectors, lists, width)
                row, place = np.nonzero(np.isfinite(far) & (far <= ratio * far[:, :1]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(row)).columns, pa.array(number[row, place], pa.int32())],
                    [*batch.schema.names, "list"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in points.dtypes)
    return points.mapInArrow(assign, f"{kinds}, list int")


def nearest_in_block(queries: pa.Table, points: pa.Table, most: int) -> pa.Table:
    """The nearest ``most`` vectors of one block for each of its queries."""
    out = []
    if len(queries) and len(points):
        vectors = matrix(points.column("embedding"))
        ids = points.column("ids").to_pylist()
        for point, query in zip(queries.column("point").to_pylist(), queries.column("embedding").to_pylist()):
            far = np.sqrt(((vectors - np.array(query, dtype=np.float64)) ** 2).sum(axis=1))
            reach = np.partition(far, most - 1)[most - 1] if len(far) > most else np.inf
            near = sorted((float(far[k]), i) for k in np.flatnonzero(far <= reach) for i in ids[k])
            out += [(point, i, score) for score, i in near[:most]]
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table({"point": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest ``k`` vectors found for every query.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows,
    which are searched for among all other rows.  The score is the Euclidean distance in double
    precision; ties go to the smaller id.  Null ids, and vectors that are null, zero, of another
    length than most, or hold null or non-finite components, take no part.  Of rows with the same
    id and vector one counts.
    """
    rows = vectors.withColumn("query_", is_query).select("vec_id", "embedding", "query_")
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("embedding") == (sizes["size"] if sizes else 0))
    # A query's own id may be among the nearest, so each point keeps one id more.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = rows.withColumn("n_", first).filter(F.col("n_") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = written(points, "points")
    queries = written(rows.filter("query_").select(F.col("vec_id").alias("query_id"), "embedding").join(
        points.select("embedding", F.col("ids")[0].alias("point")), "embedding"), "queries")

    total = points.count()
    sample = points.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    number = min(MOST_LISTS, max(1, total // LIST_SIZE))
    lists = build_lists(np.array([r["embedding"] for r in sample]), number)
    blocks = max(1, total // (number * BLOCK_SIZE))
    posted = to_lists(points, lists, COPIES, COPY_RATIO).withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(blocks)))
    asked = queries.select("point", "embedding").dropDuplicates(["point"])
    asked = to_lists(asked, lists, lists_to_search(points, asked, lists, k), np.inf)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = asked.groupBy("list", "block").cogroup(posted.groupBy("list", "block")).applyInArrow(
        lambda q, p: nearest_in_block(q, p, k + 1), "point long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("point").orderBy("score", "vec_id"))
    found = found.distinct().withColumn("n_", best).filter(F.col("n_") <= k + 1).drop("n_")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        queries.select("query_id", "point").join(found, "point").filter("query_id <> vec_id")
        .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
