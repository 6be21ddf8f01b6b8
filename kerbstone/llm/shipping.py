"""Serialise and broadcast models to executors that do not have this package installed."""

import pickle
import zlib
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def serialise_model(model: object) -> bytes:
    """Serialise a model with its class, which a plain broadcast would only pickle by reference."""
    return zlib.compress(cloudpickle.dumps(model), level=1)


def broadcast_serialised_model(
    spark: SparkSession, model_bytes: bytes
) -> Callable[[], Any]:
    """Broadcast a serialised model of bounded size and return a loader for tasks to call."""
    broadcast = spark.sparkContext.broadcast(model_bytes)
    return lambda: pickle.loads(zlib.decompress(broadcast.value))
