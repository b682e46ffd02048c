"""Utilities for avoiding recomputation in Spark."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count_if, inline, struct


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to memory and disk for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so columns are evaluated once, before any downstream filter.

    Spark pushes a filter below a projection by inlining the projected expressions into each
    predicate, which reparses JSON once per predicate. It cannot push through a generator, so this
    adds one that leaves the rows unchanged.
    """
    return rows.select(inline(array(struct("*"))))


class RowCountObserver:
    """Counts the rows matching each condition as a side effect of an action on ``rows``."""

    def __init__(self, rows: DataFrame, conditions: Mapping[str, Column]) -> None:
        self._counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._source = rows
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._counts)

    def counts(self) -> dict[str, int]:
        """Return the counts by condition name. Call this only after the action has run."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark loses observed metrics when it prunes an empty subplan, so recompute them.
            return self._source.agg(*self._counts).first().asDict()
