"""Materialize DataFrames and broadcast models in ways that tolerate executor loss."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators.staging import materialize
from shiftledger.session import changed_settings

Model = TypeVar("Model")

_RELEASE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with changed_settings(df.sparkSession, _RELEASE_SHUFFLE_FILES):
        return materialize(df)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast an object of bounded size with its code, and return a loader for tasks to call."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(pickled.value)
