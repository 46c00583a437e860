"""Models that every Python worker needs."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcasts ``value`` along with its class; the function returned reads it on a worker.

    A plain broadcast only names the class, and executors don't have this
    package installed.
    """
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(data.value)


@contextmanager
def lent(spark: SparkSession, value: Any) -> Iterator[Callable[[], Any]]:
    """Shares ``value`` like ``shared`` until the block ends.

    The driver and every executor keep a copy on disk, which would otherwise stay
    until the driver happens to collect its garbage.
    """
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    try:
        yield lambda: pickle.loads(data.value)
    finally:
        data.destroy()
