import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import make_pages_df, uses_python_udf, table
from threatloom.llm import queries
from threatloom.llm.url_filter import classify_urls


def count_url_verdicts(spark, rows, rules=queries.URL_RULES, **options):
    rules_df = table(spark, "verdict string, host string, path string", rules)
    return Counter(
        collect_tuples(classify_urls(make_pages_df(spark, rows), rules_df, **options))
    )


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir, database):
    result = queries.url_verdicts(spark, data_dir)
    assert assert_same_rows(result, database, queries.URL_VERDICTS_SQL) > 0
    assert not uses_python_udf(result)


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://a.com?to=http://b.com/de/": ("a.com", "", None, "allow"),
        "https://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://É..com/de/\nx": ("É..com", "/de/\nx", "com/de/", "block"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
    }
    rows = [*enumerate(expected), (0, next(iter(expected))), (None, ""), (None, None)]
    assert count_url_verdicts(spark, rows) == Counter(
        (page_id, *expected[url]) for page_id, url in rows
    )


def test_tie_breaking_and_malformed_rules(spark):
    rules = [
        *[("allow", "A.com", "x")] * 2,
        ("block", "com", "/xyz"),
        ("allow", "b.net", None),
        ("maybe", "org", "/"),
        (None, "org", "/"),
        ("allow", None, "/"),
        ("allow", "", ""),
    ]
    urls = [
        "http://a.com/xyz",
        "http://a.com/xy",
        "http://b.net",
        "http://c.org/",
        None,
    ]
    verdicts = [
        row[3:]
        for row in sorted(
            count_url_verdicts(spark, enumerate(urls), rules, default="block")
        )
    ]
    assert verdicts == [
        *(("com/xyz", "block"), ("a.com/x", "allow"), ("b.net", "allow")),
        *[(None, "block")] * 2,
    ]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_prefix_collisions_do_not_affect_verdicts(spark, prefix_bytes):
    rng = random.Random(3)

    def random_host_and_path(max_length):
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3)) for _ in range(150)
    ]
    urls = list(enumerate(random_host_and_path(5) for _ in range(400)))
    expected = Counter()
    for page_id, (host, path) in urls:
        matching_rules = [
            (
                len(suffix + prefix),
                verdict == "block",
                len(suffix),
                suffix + prefix,
                verdict,
            )
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected[
            page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]
        ] += 1
    rows = [(page_id, f"http://{host}{path}") for page_id, (host, path) in urls]
    assert count_url_verdicts(spark, rows, rules, prefix_bytes=prefix_bytes) == expected


def test_empty_pages_or_rules(spark):
    assert not count_url_verdicts(spark, [])
    assert list(count_url_verdicts(spark, [(1, "http://a.org/")], [])) == [
        (1, "a.org", "/", None, "allow")
    ]
