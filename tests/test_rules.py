import logging

import pytest

from tests.expected import first_matching_rules
from tests.helpers import collect_column, events, make_df, collect_tuples
from threatloom import schemas
from threatloom.operators import default_rules, findings
from threatloom.operators.catalog import catalog_health, run_catalog, with_hits
from threatloom.operators.default_rules import CROSS_SOURCE_RULE, DEFAULT_RULES
from threatloom.queries import rules as queries
from threatloom.sources.datasets import read_dataset


@pytest.fixture(scope="module")
def five_events(spark):
    rows = (
        {"severity": n, "user": f"u{n}", "is_anomaly_hint": n == 3} for n in range(1, 6)
    )
    return events(spark, *rows)


def catalog(spark, *rule_queries: str | None):
    rules = (
        {"name": f"rule {n}", "query": query, "active": 1}
        for n, query in enumerate(rule_queries, 1)
    )
    return make_df(spark, schemas.RULES, rules)


def test_lowest_rule_id_takes_precedence_regardless_of_severity(spark, five_events):
    rules = [
        {
            "id": 2**40,
            "query": "select id from events",
            "name": "ñ",
            "severity": 5,
            "active": 1,
        },
        {"id": -3, "query": "select id from events where severity < 3", "active": 1},
        {"id": -5, "query": "select id from events", "active": 0},
        {"id": -4, "query": "select id from events", "active": None},
    ]
    hits_df = run_catalog(five_events, make_df(spark, schemas.RULES, rules)).hits
    assert sorted(collect_tuples(hits_df)) == [
        *((id_, -3, None, None) for id_ in (1, 2)),
        *((id_, 2**40, "ñ", 5) for id_ in (3, 4, 5)),
    ]
    labeled_df = with_hits(five_events, hits_df.filter("event_id <> 4"))
    assert collect_column(labeled_df, "rule_severity") == [None, None, 5, None, 5]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("SELECT id FROM events WHERE id = 1;\n", [1]),
        ("select id from events where id = 1 -- {why}", [1]),
        ("SELECT id FROM events WHERE severity=5; -- note", [5]),
        ("select id from events where \"user\" = 'u2'", [2]),
        (
            "select id from events where \"user\" <> 'u2' and '--;' = '--;';",
            [1, 3, 4, 5],
        ),
        ("select max(id) from events", [5]),
        ("select row_number() over (order by id) from events where id > 3", [1, 2]),
        ("select * from events e where e.id = 3", [3]),
        ("select id + 10 from events", [11, 12, 13, 14, 15]),
        ("select id from events where id > 1 order by id limit 2", [2, 3]),
        ("select id from events where id = 1 union all select 9", [1, 9]),
        ("select id from events where events.id = 2", [2]),
        ("select id from events where id = (select max(id) from events)", [5]),
        ("select id from events where user <> 'using reflection' and id = 4", [4]),
        ("select distinct id from events where length('(select ') = id + 7", [1]),
        (
            "select distinct id from events e where exists (select 1 from events where id > e.id + 3)",
            [1],
        ),
        (
            "select distinct id from (select id from events order by id desc limit 1)",
            [5],
        ),
        ("select id from events where is_anomaly_hint", [3]),
        ("select id from events where is_anomaly_hint = 1", [3]),
        ("select id, id, user from events where user = 'u2'", [2]),
        ("select case when id > 3 then 4 end from events", [4]),
        (
            "with big as (select * from events where severity = 5) select * from big",
            [5],
        ),
    ],
)
def test_rules_support_arbitrary_select_queries(spark, five_events, text, expected):
    result = run_catalog(five_events, catalog(spark, text))
    assert not result.skipped
    assert collect_column(result.hits, "event_id") == expected


def test_invalid_rules_are_reported_without_affecting_valid_rules(
    spark, five_events, caplog
):
    invalid_queries = [
        None,
        " ; ",
        "events",
        "select id from events where (severity >=",
        "select id from events where country = 'ZZ'",
        "select array(id) from events",
        # These fail only at runtime; the first on a single event that an earlier rule already matched.
        "select id from events where 10 / (severity - 1) > 0",
        "select user from events",
        "select id from events where user rlike concat('(', user)",
    ]
    valid_queries = [
        "select id from events where id = 1",
        "select e.id from events e where id = 5",
    ]
    with caplog.at_level(logging.WARNING):
        result = run_catalog(
            five_events,
            catalog(spark, valid_queries[0], *invalid_queries, valid_queries[1]),
        )
    assert sorted(collect_tuples(result.hits.select("event_id", "rule_id"))) == [
        (1, 1),
        (5, 11),
    ]
    assert sorted(rule.rule_id for rule in result.skipped) == list(range(2, 11))
    for rule in result.skipped:
        assert rule.error and any(rule.error in message for message in caplog.messages)


def test_rule_errors_are_classified_independently_of_query_text(spark, five_events):
    invalid_queries = [
        "SELECT id FROM events WHERE message LIKE '%No space left on device%'",
        "select id from events where int(concat('FetchFailed FAILED_READ_FILE', user)) = 1",
        "select id from events where raise_error('ExecutorLostFailure') is null",
        "SELECT id FROM events WHERE severity=5) UNION (SELECT 1",
    ]
    result = run_catalog(
        five_events,
        catalog(spark, *invalid_queries, "select id from events where id = 2"),
    )
    assert len(result.skipped) == len(invalid_queries) and collect_column(
        result.hits, "event_id"
    ) == [2]


def test_rules_can_only_read_events_table(spark, five_events, tmp_path):
    (tmp_path / "private.txt").write_text("7")
    spark.range(1).createOrReplaceTempView("own_view")
    spark.range(1).createOrReplaceGlobalTempView("shared_view")
    five_events.write.saveAsTable("kept_events")
    forbidden_tables = [
        f"text.`{tmp_path}`",
        "own_view",
        "global_temp.shared_view",
        "kept_events",
    ]
    forbidden_queries = [f"select 1 from {table}" for table in forbidden_tables]
    forbidden_queries.append(
        "select id from events where id in (table global_temp.shared_view)"
    )
    rules_df = catalog(spark, *forbidden_queries, "select max(id) from events")
    result = run_catalog(spark.table("kept_events"), rules_df)
    assert len(result.skipped) == len(forbidden_queries) and collect_column(
        result.hits, "event_id"
    ) == [5]
    assert spark.sql('select "text"').first()[0] == "text"


def test_catalog_health_reports_why_rule_has_no_hits(spark, five_events):
    rule_queries = [
        "select id from events where id < 3 union all select 1",
        "select id from events where id = 2",
        "select nullif(id, 5) from events",
        "select id from events where id > 9",
        "select user from events",
    ]
    rules_df = catalog(spark, *rule_queries).union(
        make_df(spark, schemas.RULES, [{"id": 6}])
    )
    health_df = catalog_health(five_events, rules_df).orderBy("id")
    assert collect_tuples(
        health_df.selectExpr("status", "matches", "hits", "error IS NOT NULL")
    ) == [
        ("firing", 2, 2, False),
        ("shadowed", 1, 0, False),
        ("firing", 4, 2, False),
        ("silent", 0, 0, False),
        ("broken", 0, 0, True),
        ("off", 0, 0, False),
    ]


def test_rules_cannot_have_side_effects(spark, five_events, tmp_path):
    # Synthetic malicious rules; each would have an observable side effect if executed.
    malicious_queries = [
        f"insert overwrite directory '{tmp_path}/a' using parquet select id from events",
        f"select 1) insert overwrite directory '{tmp_path}/b' using parquet (select 1",
        f"create table t using parquet location '{tmp_path}/c' as select 1",
        f"select transform(id) using 'touch {tmp_path}/d' from events",
        "select id from events where java_method('java.lang.System', 'setProperty', 'k', 'v') = ''",
        "set threatloom.touched = yes",
        "select 1; drop view events",
    ]
    spark.range(7).createOrReplaceTempView("events")
    result = run_catalog(five_events, catalog(spark, *malicious_queries))
    assert len(result.skipped) == len(malicious_queries) and result.hits.isEmpty()
    assert not list(tmp_path.iterdir())
    assert spark.conf.get("threatloom.touched", None) is None
    assert spark.table("events").count() == 7
    assert (
        run_catalog(five_events, catalog(spark, "select id from events")).hits.count()
        == 5
    )
    spark.catalog.dropTempView("events")


def test_corrupt_events_fail_run_instead_of_skipping_rules(spark, tmp_path):
    (tmp_path / "part.parquet").write_text("made up: not Parquet")
    corrupt_df = spark.read.schema(schemas.STORED_EVENTS).parquet(str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_catalog(corrupt_df, catalog(spark, "select id from events"))


def test_default_rule_sql_matches_built_in_implementation(spark, data_dir, database):
    events_df = read_dataset(spark, data_dir, "stored_events")
    matches = collect_tuples(
        default_rules.all_matches(events_df).select("rule_name", "event_id")
    )
    for rule in DEFAULT_RULES:
        expected = sorted(event_id for name, event_id in matches if name == rule.name)
        assert (
            expected
            and sorted(first_matching_rules(database, [(1, rule.query)])) == expected
        )

    # The last rule (cross-source) runs as a salted join if unmodified; otherwise its SQL runs as written.
    for query in (CROSS_SOURCE_RULE.query, CROSS_SOURCE_RULE.query + " AND true"):
        assert (
            collect_column(
                run_catalog(events_df, catalog(spark, query)).hits, "event_id"
            )
            == expected
        )


def test_catalog_hits_match_duckdb(spark, data_dir, database):
    active_rules = database.execute(
        "SELECT id, query FROM detection_rules WHERE active = 1"
    ).fetchall()
    expected = first_matching_rules(database, active_rules)
    hits_df = queries.run_detection_rules(spark, data_dir)
    assert sorted(collect_tuples(hits_df.select("event_id", "rule_id"))) == sorted(
        expected.items()
    )

    hit_counts = dict(
        collect_tuples(
            queries.etl_rules_only(spark, data_dir).select("rule_id", "hits")
        )
    )
    assert hit_counts == {
        rule_id: list(expected.values()).count(rule_id)
        for rule_id in set(expected.values())
    }

    health_df = queries.rule_catalog_health(spark, data_dir).filter("status = 'firing'")
    assert dict(collect_tuples(health_df.select("id", "hits"))) == hit_counts

    appended_df = queries.rule_findings_append(spark, data_dir)
    [(max_id,)] = database.execute("SELECT max(id) FROM anomalies").fetchall()
    assert sorted(collect_tuples(appended_df.select("id", "event_id"))) == list(
        enumerate(sorted(expected), max_id + 1)
    )


def test_seeded_rules_are_included_in_catalog_and_hit_counts(spark, data_dir, database):
    seeded_df = queries.rule_catalog_seed(spark, data_dir)
    existing_rules = database.execute(
        "SELECT * EXCLUDE created_at FROM detection_rules"
    ).fetchall()
    assert sorted(
        collect_tuples(seeded_df.filter("NOT added").drop("added"))
    ) == sorted(existing_rules)
    assert set(collect_column(seeded_df, "name")) >= {
        rule.name for rule in DEFAULT_RULES
    }

    expected = first_matching_rules(
        database, collect_tuples(seeded_df.filter("active = 1").select("id", "query"))
    )
    hit_counts = dict(
        collect_tuples(
            queries.rule_hit_counts(spark, data_dir).select("rule_id", "hits")
        )
    )
    assert hit_counts == {
        rule_id: list(expected.values()).count(rule_id)
        for rule_id in set(expected.values())
    }


def test_rule_hits_are_converted_to_labeled_findings(spark):
    schema = schemas.build_schema(
        event_id=schemas.LONG, rule_name=schemas.STRING, severity=schemas.INT
    )
    rule_severities = [
        ("c2_beacon", 5),
        ("brute_force_ssh", 4),
        ("own", 3),
        ("own", 2),
        (None, None),
    ]
    hits_df = make_df(
        spark,
        schema,
        ({"rule_name": name, "severity": level} for name, level in rule_severities),
    )
    findings_df = findings.from_rule_hits(hits_df)
    assert collect_column(findings_df, "severity") == [
        "crítica",
        "alta",
        "media",
        "baja",
        "baja",
    ]
    assert collect_column(findings_df, "attack_pattern") == [
        "botnet_c2",
        "brute_force",
        *["unknown"] * 3,
    ]
    assert set(collect_tuples(findings_df.select("method", "score"))) == {
        ("sql_rule", -1.0)
    }
