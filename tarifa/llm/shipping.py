"""Models on their way to the tasks, and tables between steps."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tarifa.session import stored

__all__ = ["shipped", "stored"]


def shipped(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to each executor once; the function returned gives a task its own copy.

    Classes travel with it, so executors need no installed copy of this library.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
