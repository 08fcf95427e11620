"""Utilities for broadcasting models to executors."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object whose size is independent of the data, with its class definitions.

    Each worker deserialises it once and reuses it across tasks, including any cached state.
    """
    return spark.sparkContext.broadcast(_PickledValue(model))


class _PickledValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
