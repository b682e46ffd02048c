"""Declarative data quality rules for validating, filtering and quarantining rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnan,
    lit,
    typeof,
    when,
)

from hailwind.functions.columns import all_of, record

log = logging.getLogger(__name__)


class Rule(Protocol):
    """A data quality expectation on a single column.

    Reporting and filtering use separate predicates: a missing value does not count as a range
    violation, but must still be excluded from a clean table.
    """

    column: str
    expectation: ClassVar[str]

    def unexpected(self) -> Column:
        """Return a predicate matching values that are reported as violations."""

    def accepted(self) -> Column:
        """Return a predicate matching values that are allowed in a clean table."""


@dataclass(frozen=True)
class Between:
    """Expect column values to fall within an inclusive range."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    expectation: ClassVar[str] = "between"

    def unexpected(self) -> Column:
        return ~self.accepted() & ~isnan(self.column)

    def accepted(self) -> Column:
        return col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class NotNull:
    """Expect column values to be neither null nor NaN."""

    column: str
    expectation: ClassVar[str] = "not_null"

    def unexpected(self) -> Column:
        return ~self.accepted()

    def accepted(self) -> Column:
        # Spark resolves typeof at plan time, so non-floating-point columns only get a null check.
        value = col(self.column)
        is_nan = typeof(value).isin("float", "double") & (value.cast("string") == "NaN")
        return value.isNotNull() & ~is_nan


@dataclass(frozen=True)
class RuleSuite:
    """A named list of rules."""

    name: str
    rules: Sequence[Rule]

    @classmethod
    def declared(
        cls, name: str, rule_configs: Sequence[Mapping[str, Any]]
    ) -> RuleSuite:
        """Build a suite from rule configs.

        Example config: ``{"expectation": "between", "column": "fare", "low": 0}``.
        """
        rule_types = {
            rule_type.expectation: rule_type for rule_type in (Between, NotNull)
        }
        rules = []
        for config in map(dict, rule_configs):
            if (expectation := config.pop("expectation", None)) not in rule_types:
                raise ValueError(
                    f"Unknown expectation {expectation!r}; use one of {sorted(rule_types)}"
                )
            rules.append(rule_types[expectation](**config))
        if not rules:
            raise ValueError(f"The suite {name} has no rules")
        return cls(name, rules)

    def accepts(self) -> Column:
        """Return a non-null boolean column indicating whether a row passes every rule."""
        return coalesce(all_of(rule.accepted() for rule in self.rules), lit(False))

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule. The filter supports predicate pushdown."""
        return df.filter(all_of(rule.accepted() for rule in self.rules))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail any rule, listing the failing columns in ``broken_rules``."""
        failed_cols = [
            when(rule.accepted(), None).otherwise(rule.column) for rule in self.rules
        ]
        return df.filter(~self.accepts()).withColumn(
            "broken_rules", concat_ws(",", *failed_cols)
        )

    def validate(self, df: DataFrame) -> DataFrame:
        """Validate in one scan, returning a row per rule with counts and rule and suite status."""
        available_cols = {name.lower() for name in df.columns}
        if missing_cols := sorted(
            {r.column for r in self.rules if r.column.lower() not in available_cols}
        ):
            raise ValueError(
                f"The suite {self.name} names {missing_cols}; the table has {df.columns}"
            )
        return self._report(df.agg(*self._counts()))

    def validate_and_clean(
        self, df: DataFrame, write_fn: Callable[[DataFrame], object]
    ) -> DataFrame:
        """Write the clean rows with ``write_fn`` and return a report observed in the same scan."""
        observation = Observation()
        write_fn(self.clean(df.observe(observation, *self._counts())))
        counts = [
            lit(count).cast("long").alias(name)
            for name, count in observation.get.items()
        ]
        return self._report(df.sparkSession.range(1, numPartitions=1).select(*counts))

    def log_report(self, report: DataFrame) -> bool:
        """Log a :meth:`validate` report and return whether it passed. Failed rules do not raise."""
        results = report.collect()
        for result in results:
            log.log(
                logging.INFO if result.success else logging.WARNING,
                "%s: %s %s has %d unexpected values in %d rows",
                self.name,
                result.column_name,
                result.expectation,
                result.unexpected_count,
                result.element_count,
            )
        passed = all(result.success for result in results)
        log.info("%s %s", self.name, "passed" if passed else "failed")
        return passed

    def _counts(self) -> list[Column]:
        unexpected_counts = [
            count_if(r.unexpected()).alias(f"rule_{i}")
            for i, r in enumerate(self.rules)
        ]
        return [F.count("*").alias("element_count"), *unexpected_counts]

    def _report(self, counts_df: DataFrame) -> DataFrame:
        unexpected_counts = [col(f"rule_{i}") for i in range(len(self.rules))]
        results = [
            record(
                column_name=rule.column,
                expectation=rule.expectation,
                element_count=col("element_count"),
                unexpected_count=unexpected_count,
                success=unexpected_count == 0,
                suite_success=all_of(count == 0 for count in unexpected_counts),
            )
            for rule, unexpected_count in zip(self.rules, unexpected_counts)
        ]
        return counts_df.select(inline(array(*results)))
