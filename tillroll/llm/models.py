"""Broadcast models of bounded size to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast `model` using cloudpickle, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
