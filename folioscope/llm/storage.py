"""Written intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from folioscope.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    The table survives lost executors and is computed once, however often it is read.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/folioscope/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast ``value`` once and return a function with which tasks read it.

    Classes travel with their values, so executors need not have this package.  Only for values
    with a bounded size.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(packed.value)
