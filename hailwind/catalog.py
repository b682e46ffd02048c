"""Discovery of built-in queries: functions that take a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailwind.plans.fleet import queries as fleet
from hailwind.plans.orders import queries as orders
from hailwind.plans.posts import queries as posts
from hailwind.plans.trips import queries as trips
from hailwind.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (fleet, posts, trips, orders, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
