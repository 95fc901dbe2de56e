"""Finding secrets in texts: long tokens, with false positives removed by a random forest.

Candidates are long unbroken runs of letters, digits and a few signs.  The forest sees each one's
length, how likely its character transitions are in the corpus, how much of it known words cover,
whether it is part of a path or address, and the words around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.storage import shared, written
from folioscope.llm.text import flat, lower_table, slices, span_hashes

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
# Words that name a secret in front of its value.
NAMES = ("token", "secret", "password", "passwd", "key", "credential")
SLOTS = 1 << 18  # of the word table
KNOWN = 20  # times that a known word occurs at least
LABELLED = 20_000  # labelled findings that the forest learns from, at most
FEATURES = ("length", "transitions", "coverage", "digits", "switches", "path", "named", "quoted")

FINDINGS = "doc_id long, start long, length int, features array<double>"


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of ASCII letters and bytes above 127."""
    letter = np.zeros(256, dtype=bool)
    letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    solid = np.concatenate([[False], letter[data], [False]])
    return np.flatnonzero(solid[1:] & ~solid[:-1]), np.flatnonzero(solid[:-1] & ~solid[1:])


def corpus_tables(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """log2 probabilities of byte transitions, and which word slots hold known words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = np.zeros(65536, dtype=np.int64), np.zeros(SLOTS, dtype=np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                data, offsets = flat(batch.column("text"))
                low = lower_table()[data].astype(np.int64)
                pairs += np.bincount(low[:-1] * 256 + low[1:], minlength=65536)
                hashes = span_hashes(data, *letter_runs(data, offsets))
                words += np.bincount((hashes & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        both = np.concatenate([pairs, words])
        slot = np.flatnonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(both[slot])], ["slot", "n"])

    sums = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    rows = sums.toPandas()  # at most 65,536 transitions and SLOTS words
    both = np.zeros(65536 + SLOTS)
    both[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    pairs = both[:65536].reshape(256, 256) + 0.1
    return np.log2(pairs / pairs.sum(axis=1, keepdims=True)), both[65536:] >= KNOWN


def features(text: str, start: int, value: str, chances: np.ndarray, known: np.ndarray) -> list[float]:
    data = np.frombuffer(value.encode(), dtype=np.uint8)
    low = lower_table()[data]
    begins, ends = letter_runs(data, np.array([0, len(data)]))
    words = known[(span_hashes(data, begins, ends) & np.uint64(SLOTS - 1)).astype(np.int64)] & (ends - begins > 2)
    digit = (data >= 48) & (data <= 57)
    before, after = text[max(0, start - 40): start], text[start + len(value): start + len(value) + 10]
    return [
        float(len(value)),
        float(chances[low[:-1], low[1:]].mean()),
        float((ends - begins)[words].sum() / len(value)),
        float(digit.mean()),
        float((digit[1:] != digit[:-1]).mean()),
        float(value.count("/") + before.endswith(("/", ".", "@")) + after.startswith(("/", ".", "@"))),
        float(any(name in before.lower() for name in NAMES)),
        float(before.endswith(('"', "'")) and after.startswith(('"', "'"))),
    ]


def find_candidates(docs: DataFrame, tables: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, start, length, features`` of every candidate; ``start`` counts characters."""
    corpus = shared(docs.sparkSession, tables)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, known = corpus()
        pattern = re.compile(CANDIDATE)
        for whole in batches:
            for batch in slices(whole, "text"):
                out = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    for m in pattern.finditer(text or ""):
                        out.append((doc_id, m.start(), len(m[0]), features(text, m.start(), m[0], chances, known)))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.float64()))
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "features"])

    return docs.select("doc_id", "text").mapInArrow(find, FINDINGS)


def presumed_labels(findings: DataFrame) -> DataFrame:
    """Label findings without a review: quoted values behind a secret's name are secrets.

    The rule is narrow: it labels quoted values that a name introduces, and candidates that have
    neither.  The others get no label, and the forest decides on them.
    """
    named, quoted = (F.col("features")[FEATURES.index(name)] > 0 for name in ("named", "quoted"))
    label = F.when(named & quoted, 1.0).when(~named & ~quoted, 0.0)
    return findings.withColumn("label", label).filter("label is not null")


def fit_forest(labelled: DataFrame, seed: int = 7) -> RandomForestClassificationModel | None:
    """A forest from findings with ``label`` 1 or 0; none if only one label occurs.

    At most ``LABELLED`` findings count, half of each label, chosen by a hash.
    """
    chosen = [labelled.filter(F.col("label") == x).orderBy(F.xxhash64("doc_id", "start")).limit(LABELLED // 2) for x in (0, 1)]
    rows = written(chosen[0].unionByName(chosen[1]).select("label", array_to_vector("features").alias("features")), "labelled")
    if rows.select("label").distinct().count() < 2:
        return None
    # Few features for each split, so that trees also learn to do without the surrounding words.
    return RandomForestClassifier(numTrees=40, maxDepth=6, featureSubsetStrategy="2", seed=seed).fit(rows)


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, length, score, is_secret`` of every candidate in every whole text.

    ``labelled`` holds reviewed findings (``doc_id, start, features, label``); without it, labels
    come from :func:`presumed_labels`.  If these have one kind only, the score is null and
    ``is_secret`` false.  Null texts have no candidates; repeated rows repeat theirs.
    """
    findings = written(find_candidates(docs, corpus_tables(docs)), "findings")
    forest = fit_forest(presumed_labels(findings) if labelled is None else labelled)
    if forest is None:
        scored = findings.withColumn("score", F.lit(None).cast("double"))
    else:
        rows = findings.withColumn("features", array_to_vector("features"))
        scored = forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "length", "score", F.coalesce(F.col("score") > 0.5, F.lit(False)).alias("is_secret"))
