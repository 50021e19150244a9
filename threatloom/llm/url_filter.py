"""Classify URLs against allow and block rules, using only built-in DataFrame functions.

Each URL is expanded into the host-suffix and path-prefix expressions that could match a rule. These
are first joined to the rules on the leading four bytes of their SHA-256 digests, because the digest
prefixes remain small enough to broadcast for much larger rule sets than the full rules do. Only
the prefix matches go on to a second join that verifies the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from threatloom.functions.columns import evaluate_once
from threatloom.functions.text import null_to_empty
from threatloom.llm.text import lower_ascii
from threatloom.operators.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("verdict", "host", "path")]
)
PREFIX_BYTES = 4

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each row of `pages` (page_id, url).

    The host is the lowercased text between the first `://` and the next `/`, `?` or `#`. A rule
    (verdict, host, path) matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest rule takes precedence; ties go to block rules, then to the longer host. If no
    rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Duplicate pages and pages with a
    null id are preserved. A rule with a null path matches every path, rules without a host or a
    valid verdict are ignored, and rules are deduplicated. Other columns are ignored.
    """
    rules = _normalise_rules(rules)
    url = null_to_empty(col("url"))
    host = lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host")
    path = regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path")
    parsed_df = pages.select(evaluate_once(struct("page_id", host, path)).alias("page"))

    prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    url_digests = _expand_url_digests(parsed_df, rules).select("*", prefix)
    candidates = skew_aware_join(
        url_digests, rules.select(prefix).distinct(), ["prefix"], "page", "left_semi"
    )
    max_precedence = F.max("precedence").alias("precedence")
    matches = skew_aware_join(
        candidates, rules.groupBy("digest").agg(max_precedence), ["digest"], "page"
    )

    return parsed_df.join(
        matches.groupBy("page").agg(max_precedence), "page", "left"
    ).select(
        "page.*",
        "precedence.rule",
        coalesce("precedence.verdict", lit(default)).alias("verdict"),
    )


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256)).alias("digest")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's digest, label count, path length and `precedence` (highest wins)."""
    host = lower_ascii(col("host"))
    raw_path = null_to_empty(col("path"))
    path = when(raw_path.rlike("^[^/]"), concat(lit("/"), raw_path)).otherwise(raw_path)
    rule = concat(host, path)
    return rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _digest(rule),
        size(split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
        struct(
            F.length(rule).alias("length"),
            (col("verdict") == BLOCK).alias("blocks"),
            F.length(host).alias("host_length"),
            rule.alias("rule"),
            "verdict",
        ).alias("precedence"),
    )


def _expand_url_digests(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each page's host-suffix and path-prefix combinations, only at lengths used by a rule.

    Both collected lists of lengths are bounded by the longest rule, regardless of the rule count.
    """
    rule_sizes = rules.agg(
        collect_set("host_labels"), collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    host = col("page.host")
    path = col("page.path")
    suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    prefixes = transform(path_lengths, lambda length: left(path, length))
    return (
        parsed_df.select("page", explode(array_distinct(suffixes)).alias("suffix"))
        .select("*", explode(array_distinct(prefixes)).alias("start"))
        .select("page", _digest(concat("suffix", "start")))
    )
