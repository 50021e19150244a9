"""Parse CSV cells into typed values. Malformed cells become null instead of raising.

Spark's casts are too permissive (`NaN`, `1d`, a bare year) and are slow when they fail, so each
cast is guarded by a regex check of the cell's format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_replace,
    rlike,
    transform,
    trim,
    try_add,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from threatloom.functions.columns import first_match
from threatloom.schemas import DOUBLE, LONG, TIMESTAMP

_NUMBER = r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_SHORT_INTEGER = r"^[0-9]{1,18}\z"
_NONZERO = r"^[^1-9eE]*+[1-9]"
# Matches numbers with too many significant digits to be a 64-bit integer.
_TOO_PRECISE = _NONZERO + "[0-9.]{19,}[1-9]"

# Wide enough for any 64-bit integer (19 digits) plus 19 decimal places.
_EXACT_DECIMAL = DecimalType(38, 19)
# Decimal type used for addition, keyed by the operands' maximum number of integer digits.
_SUM_TYPES = {18: DecimalType(37, 19), 25: DecimalType(37, 12), 37: DecimalType(37, 0)}
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

_TIME_OF_DAY = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DAY_FIRST_TIME = (
    rf"(?s)^ *+([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ({_TIME_OF_DAY}) *+\z"
)
_ISO_LOCAL_TIME = (
    rf"^ *+[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_TIME_OF_DAY}(?:\.[0-9]++)?"
)
_ISO_WITH_ZONE = _ISO_LOCAL_TIME + r"(?:Z|[+-][0-9]{2}:[0-9]{2}) *+\z"
_ISO_WITHOUT_ZONE = _ISO_LOCAL_TIME + r" *+\z"


def _matches_pattern(cell: Column, pattern: str) -> Column:
    return rlike(cell, lit(pattern))


def real_number(cell: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent as a double."""
    value = cell.try_cast(DOUBLE)
    return when(
        _matches_pattern(cell, _NUMBER), when(F.abs(value) < float("inf"), value)
    )


def _parse_decimal(cell: Column) -> Column:
    """Parse to 19 decimal places. Check the magnitude first, as the cast expands any exponent."""
    magnitude = F.abs(cell.try_cast(DOUBLE))
    decimal_value = when(magnitude < 1e-19, 0).when(
        magnitude < 1e19, cell.try_cast(_EXACT_DECIMAL)
    )
    return when(_matches_pattern(cell, _NUMBER), decimal_value)


def _parse_short_integer(cell: Column) -> Column:
    return when(_matches_pattern(cell, _SHORT_INTEGER), cell.try_cast(LONG))


def whole_number(cell: Column) -> Column:
    """Parse an integral value (`443`, `443.0`, `2.5e3`) that fits in a 64-bit integer."""

    def is_integral(value: Column) -> Column:
        lost_precision = _matches_pattern(cell, _TOO_PRECISE) | (
            (value == 0) & _matches_pattern(cell, _NONZERO)
        )
        return (value % 1 == 0) & ~lost_precision

    integral_decimal = get(F.filter(array(_parse_decimal(cell)), is_integral), 0)
    return coalesce(_parse_short_integer(cell), integral_decimal.try_cast(LONG))


def truncated_number(cell: Column) -> Column:
    """Parse a number and truncate it toward zero. Return null if it overflows a 64-bit integer."""
    return coalesce(_parse_short_integer(cell), _parse_decimal(cell).try_cast(LONG))


def truncated_sum(left: Column, right: Column) -> Column:
    """Sum two cells, truncate toward zero and clamp to the 64-bit range. Invalid cells count as 0.

    The sum is exact for operands of up to 37 digits; larger ones are added in floating point.
    """

    def clamp_to_long(total: Column) -> Column:
        return greatest(least(total, lit(_HIGHEST)), lit(_LOWEST)).try_cast(LONG)

    def sum_operands(operands: Column) -> Column:
        def sum_as(dtype: DataType) -> Column:
            return try_add(*(get(operands, i).try_cast(dtype) for i in (0, 1)))

        magnitude = array_max(transform(operands, lambda x: F.abs(x.try_cast(DOUBLE))))
        decimal_cases = [
            (magnitude < 10.0**digits, clamp_to_long(sum_as(dtype)))
            for digits, dtype in _SUM_TYPES.items()
        ]
        return first_match(
            decimal_cases, clamp_to_long(nanvl(sum_as(DOUBLE), lit(0.0)))
        )

    def sanitize_operand(cell: Column) -> Column:
        is_significant = when(
            _matches_pattern(cell, _NUMBER), F.abs(cell.try_cast(DOUBLE)) >= 1e-19
        )
        return when(is_significant, cell).otherwise("0")

    fallback_sum = transform(
        array(transform(array(left, right), sanitize_operand)), sum_operands
    )
    return coalesce(
        _parse_short_integer(left) + _parse_short_integer(right), get(fallback_sum, 0)
    )


def iso_time(cell: Column) -> Column:
    """Parse `yyyy-MM-dd[T ]HH:mm:ss` with optional fraction and zone offset (default UTC)."""
    with_zone = coalesce(
        when(_matches_pattern(cell, _ISO_WITH_ZONE), cell),
        when(_matches_pattern(cell, _ISO_WITHOUT_ZONE), concat(trim(cell), lit("Z"))),
    )
    return with_zone.try_cast(TIMESTAMP)


def day_first_or_iso_time(cell: Column) -> Column:
    """Parse `dd/MM/yyyy HH:mm:ss` as UTC, falling back to ISO format."""
    iso_string = regexp_replace(cell, _DAY_FIRST_TIME, "$3-$2-$1 $4Z")
    day_first = when(
        _matches_pattern(cell, _DAY_FIRST_TIME), iso_string.try_cast(TIMESTAMP)
    )
    return coalesce(day_first, iso_time(cell))
