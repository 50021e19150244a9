"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    create_map,
    explode,
    lit,
    sort_array,
    try_element_at,
)


def lookup(key: Column, mapping: Mapping, default) -> Column:
    """Look up `key` in a small literal map, returning `default` for null or missing keys."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_col, key), lit(default))


def first_match(cases: Iterable[tuple[Column, object]], default=None) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. A null condition is treated as false."""
    case_expr = F
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Spark inlines a projected expression into every filter that references it. It does not inline
    generator output, and this generator yields exactly one row per input row.
    """
    return explode(array(expr))


def concat_sorted_distinct(column: str, separator: str) -> Column:
    """Aggregate a categorical column's distinct non-null values into a sorted, delimited string."""
    return array_join(sort_array(collect_set(column)), separator)
