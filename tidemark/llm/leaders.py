"""The rows with the highest scores for each of many queries, searched block by block.

Queries and data both travel in blocks: every block of queries meets every
block of data, each of bounded size, and what is known of a query's best
scores so far lets a task skip most of the next block.
"""

from __future__ import annotations

from collections.abc import Hashable

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))


class Thresholds:
    """The score that a row needs to be among the ``k`` best of a query, from what this task has seen."""

    def __init__(self, k: int, least: int):
        self.k, self.least = k, least
        self._seen: dict[Hashable, np.ndarray] = {}

    def of(self, query: Hashable) -> int:
        seen = self._seen.get(query, ())
        return int(seen[0]) if len(seen) == self.k else self.least

    def add(self, query: Hashable, scores: np.ndarray) -> None:
        self._seen[query] = np.sort(np.concatenate((self._seen.get(query, scores[:0]), scores)))[-self.k :]


def block_numbers():
    """Numbers for the blocks that one task writes, distinct over all tasks."""
    at = TaskContext.get().partitionId() << 32
    while True:
        yield at
        at += 1


def leading(found: DataFrame, query: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each query, numbered from 1 as ``rank``; each task sorts out its own before any are moved."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*query).orderBy(*order))).where(F.col("rank") <= k)
