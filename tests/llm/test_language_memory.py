"""Labelling languages takes little memory, however many texts come in one batch."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StringType, StructField, StructType

from folioscope.llm import language


def test_labelling_a_large_batch_takes_little_memory(monkeypatch):
    monkeypatch.setattr(language, "shared", lambda _, value: lambda: value)
    learned = language.LanguageFilter(["en"], np.zeros((1, language.SLOTS), np.uint64), np.zeros(1))
    docs = SimpleNamespace(sparkSession=None, schema=StructType([StructField("text", StringType())]),
                           mapInArrow=lambda task, schema: task)
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 200] * 2000})  # 4.4 MB
    task = language.label(docs, learned, "found")
    tracemalloc.start()
    rows = sum(part.num_rows for part in task(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 2000
    assert peak < 70_000_000
