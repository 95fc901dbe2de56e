"""Shipping Python task code to executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value in Spark tasks.

    Executors then need only PySpark, NumPy and pandas, not this package on
    their import path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
