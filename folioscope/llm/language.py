"""Language identification with one Bloom filter for all languages.

Training keeps the byte n-grams that are typical of each language.  The filter has one mask of
language bits per slot; the AND of an n-gram's slots gives every language that holds it.  A text
belongs to the language that holds most of its n-grams, after taking off the share of hits that
the filter gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from folioscope.llm.storage import shared
from folioscope.llm.text import flat, lower_table, mix, slices

GRAM = 4
SLOTS = 1 << 20
PROBES = 3
# A language's profile holds n-grams that make up at least this share of its n-grams, so no
# profile has more than 200,000 whatever the size of the corpus,
LEAST_SHARE = 5e-6
# and that are at least this common against the language where they are most common.
LEAST_RATIO = 0.4
UNDECIDED = "und"
# N-grams looked up at once: each takes several 64-bit hashes, so a task's memory follows this.
GRAMS_AT_ONCE = 1 << 18


class LanguageFilter(NamedTuple):
    languages: list[str]  # the most common first
    slots: np.ndarray  # for each block of 64 languages, one mask per slot
    chance: np.ndarray  # share of absent n-grams that the filter reports, per language


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a flat text column in lower case, and the index of each text's first one.

    Every text is read with a space before and after it, so even one letter gives n-grams.
    """
    n = len(offsets) - 1
    spaced = np.full(len(data) + GRAM * n, 32, dtype=np.uint8)
    places = np.repeat(np.arange(n) * GRAM + GRAM // 2, np.diff(offsets))
    places += np.arange(len(data))
    spaced[places] = lower_table()[data]
    if len(spaced) < GRAM:
        return np.empty(0, np.uint32), np.zeros(n + 1, np.int64)
    spaced = np.concatenate([spaced, np.full(GRAM - 1, 32, np.uint8)]).astype(np.uint32)
    size = len(spaced) - GRAM + 1
    out = spaced[:size].copy()
    for k in range(1, GRAM):
        out |= spaced[k: k + size] << np.uint32(8 * k)
    return out, offsets + GRAM * np.arange(n + 1)


def probes(values: np.ndarray) -> list[np.ndarray]:
    """The filter slots of each n-gram."""
    hashes = mix(values)
    bits = SLOTS.bit_length() - 1
    return [((hashes >> np.uint64(bits * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(PROBES)]


def holders(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The languages of one block that hold each n-gram, as one bit each."""
    held = np.empty(len(values), np.uint64)
    for start in range(0, len(values), GRAMS_AT_ONCE):
        part = held[start: start + GRAMS_AT_ONCE]
        first, *others = probes(values[start: start + GRAMS_AT_ONCE])
        part[:] = masks[first]
        for place in others:
            part &= masks[place]
    return held


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language: ``lang, gram, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict[str, np.ndarray]] = {}
        for whole in batches:
            for batch in slices(whole, "text"):
                langs = batch.column("lang")
                for lang in langs.unique().to_pylist():
                    own = batch.column("text").filter(pa.compute.equal(langs, lang))
                    values, n = np.unique(grams(*flat(own))[0], return_counts=True)
                    if lang in found:
                        values = np.concatenate([found[lang]["gram"], values])
                        n = np.concatenate([found[lang]["n"], n])
                        values, place = np.unique(values, return_inverse=True)
                        n = np.bincount(place, weights=n).astype(np.int64)
                    found[lang] = {"gram": values, "n": n}
        for lang, table in found.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(table["gram"]), pa.string()), pa.array(table["gram"].astype(np.int64)),
                pa.array(table["n"].astype(np.int64)),
            ], ["lang", "gram", "n"])

    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame) -> LanguageFilter:
    """Learn a filter from ``text`` and non-null ``lang`` of all rows of ``docs``."""
    counts = count_grams(docs).persist()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    slots = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), dtype=np.uint64)
    if languages:
        sums = counts.sparkSession.createDataFrame([*totals.items()], "lang string, total long")
        shares = counts.join(F.broadcast(sums), "lang").withColumn("share", F.col("n") / F.col("total"))
        shares = shares.filter(F.col("share") >= LEAST_SHARE)
        best = shares.groupBy("gram").agg(F.max("share").alias("best"))
        typical = shares.join(best, "gram").filter(F.col("share") >= LEAST_RATIO * F.col("best"))
        profiles = typical.select("lang", "gram").toPandas()  # at most 1 / LEAST_SHARE rows for each language
        for i, lang in enumerate(languages):
            for slot in probes(profiles.loc[profiles["lang"] == lang, "gram"].to_numpy(np.uint64)):
                slots[i // 64, slot] |= np.uint64(1 << (i % 64))
    counts.unpersist()
    full = [((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(full) ** PROBES)


def identify(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document; see :func:`label`."""
    return label(docs.select("doc_id", "text"), learned, "lang_pred", "score").select("doc_id", "lang_pred", "score")


def label(docs: DataFrame, learned: LanguageFilter, column: str, score: str = "lang_score_") -> DataFrame:
    """``docs`` with the language of every whole text in new columns for it and its score.

    Only the text decides.  The score is the winner's share of all languages' corrected hits.
    Null texts and texts without a letter are ``und`` with score 0; so is everything if no
    language was learned.  Ties, and texts without any known n-gram, go to the language most
    common in training.  Repeated rows stay repeated.
    """
    learned_filter = shared(docs.sparkSession, learned)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, slots, chance = learned_filter()
        letter = regex.compile(r"\p{L}")
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column("text")
                values, first = grams(*flat(texts))
                hits = np.zeros((len(languages), batch.num_rows))
                for block, masks in enumerate(slots):
                    held = holders(masks, values)
                    for i in range(64 * block, min(len(languages), 64 * block + 64)):
                        bit = (held & np.uint64(1 << (i % 64)) != 0).view(np.uint8)
                        hits[i] = np.add.reduceat(bit, first[:-1], dtype=np.int64)
                share = np.maximum(0, (hits / np.maximum(1, np.diff(first)) - chance[:, None]) / (1 - chance[:, None]))
                total = share.sum(axis=0)
                best = share.argmax(axis=0) if len(languages) else None
                named = [bool(languages) and t.is_valid and letter.search(t.as_py()) is not None for t in texts]
                yield pa.RecordBatch.from_arrays([
                    *batch.columns,
                    pa.array([languages[best[k]] if ok else UNDECIDED for k, ok in enumerate(named)], pa.string()),
                    pa.array([float(share[best[k], k] / total[k]) if ok and total[k] else 0.0
                              for k, ok in enumerate(named)], pa.float64()),
                ], [*batch.schema.names, column, score])

    schema = StructType([*docs.schema.fields, StructField(column, StringType()), StructField(score, DoubleType())])
    return docs.mapInArrow(predict, schema)
