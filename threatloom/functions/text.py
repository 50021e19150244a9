"""String helpers for trimming, templating and extracting fields with few regex evaluations."""

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex flags: Unicode-aware character classes (such as \s) and DOTALL.
_FLAGS = "(?Us)"

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_CELL = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*)'
_QUOTED_CELL = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_string_or_default(value: Column, default: str) -> Column:
    """Cast `value` to a string, replacing null with `default`."""
    return coalesce(value.cast("string"), lit(default))


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Render `template`, replacing each `{name}` placeholder with the matching column."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values[name])
    return concat(*parts)


def matches(line: Column, pattern: str) -> Column:
    """Return whether `pattern` matches anywhere in `line`."""
    return rlike(line, lit(_FLAGS + pattern))


def extract_groups(
    line: Column,
    pattern: str,
    group_names: Sequence[str],
    selected_groups: Sequence[str],
) -> Column:
    """Match `pattern` at the start of a single-line string and return `selected_groups` as an array.

    `group_names` names the capture groups in order; alternatives may share a name. `regexp_extract`
    would evaluate the pattern once per group, so a single `regexp_replace` rewrites the line to the
    selected groups, separated by newlines. An unmatched group yields an empty string.
    """
    indexed_groups = list(enumerate(group_names, 1))
    replacement = "\n".join(
        "".join(f"${n}" for n, g in indexed_groups if g == name)
        for name in selected_groups
    )
    joined_groups = regexp_replace(line, f"{_FLAGS}^(?:{pattern})?.*", replacement)
    return split(joined_groups, "\n", len(selected_groups))


def split_csv(line: Column) -> Column:
    """Split a CSV line into cells, keeping quotes. An unclosed quote extends to the end of line."""
    quote_aware_cells = regexp_extract_all(concat(lit(","), line), lit(_CSV_CELL), 1)
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Remove the enclosing quotes from a `split_csv` cell and unescape doubled quotes."""
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)
