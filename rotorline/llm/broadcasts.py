"""Broadcasts objects from this package to executors that may not have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_BroadcastPayload(cloudpickle.dumps(value)))


class _BroadcastPayload:
    """Wraps cloudpickle bytes and unpickles as the original object.

    Broadcasts use plain pickle, which would serialize classes by reference only.
    """

    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (self._content,)
