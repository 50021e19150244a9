"""Extract selected keys from a string that must be exactly one strictly valid JSON object.

`from_json` alone is not enough: it ignores trailing content after the first value, and it coerces
numbers and objects to strings. To preserve type information, a marker is inserted after the
opening quote of every string in the input, so only true string values start with it. A sentinel
object is then appended to verify that the parser consumed the whole input. The sentinel's key has
no marker, so it cannot collide with a key from the input.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import ArrayType

from threatloom.schemas import STRING, build_schema

_STRING_MARKER = "_"
_STRING = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse(json_text: Column, keys: Iterable[str]) -> Column:
    """Parse `json_text` into an intermediate struct for `get_object` to validate."""
    marked_json = regexp_replace(json_text, _STRING, f'"{_STRING_MARKER}$1')
    wrapped_json = concat(lit('{"items":['), marked_json, lit(',{"end":""}]}'))
    item_schema = build_schema(
        end=STRING, **{_STRING_MARKER + key: STRING for key in keys}
    )
    return from_json(
        wrapped_json,
        build_schema(items=ArrayType(item_schema), malformed=STRING),
        _STRICT_OPTIONS,
    )


def get_object(parsed: Column) -> Column:
    """Return the object from a `parse` result, or null if the input was not a single object."""
    items = parsed["items"]
    is_valid = isnull(parsed["malformed"]) & isnotnull(get(items, 1)["end"])
    return when(is_valid, get(items, 0))


def get_string(json_object: Column, key: str) -> Column:
    """Return the value of `key` if it is a string, else null. Duplicate keys use the last value."""
    value = json_object[_STRING_MARKER + key]
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def has_key(json_text: Column, key: str) -> Column:
    """Return whether the JSON object has the top-level `key`, even if its value is null."""
    return array_contains(json_object_keys(json_text), key)
