"""Broadcast models to executors that don't have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledWithCode:
    """Unpickles to the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))
