"""Trained models sent to Python workers that need not have this package."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def shared(spark: SparkSession, model: T) -> Callable[[], T]:
    """A function that gives a task its copy of ``model``.

    A plain broadcast names the classes of its objects, which workers would have to import. Here
    the definitions travel with the values.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(packed.value)
