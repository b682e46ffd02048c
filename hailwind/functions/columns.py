"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, struct, transform


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, for names that come from data or a file schema."""
    return col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def record(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Otherwise Spark re-evaluates it at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]
