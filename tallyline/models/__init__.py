"""Models for the viewing and booking data. Each returns its output and an evaluation report."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ModelResult(NamedTuple):
    """A model's output rows and a small DataFrame of evaluation metrics."""

    result: DataFrame
    report: DataFrame
