"""Multi-column boolean expressions with explicit null handling."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, equal_null, isnotnull, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Empty input evaluates to true."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Empty input evaluates to false."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not evaluate to null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def all_not_null(columns: Iterable[str | Column]) -> Column:
    """Return true where all columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def is_true(condition: str | Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: str | Column, right: str | Column) -> Column:
    """Test for null-safe inequality. Two nulls compare equal, and the result is never null."""
    return ~equal_null(left, right)


def or_zero(count: str) -> Column:
    """Coalesce null counts, such as those from an outer join or empty sum, to 0 and preserve the column name."""
    return coalesce(count, lit(0)).alias(count)
