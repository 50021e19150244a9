"""Regression tests for physical plan properties that only matter at scale."""

import re

import pytest

from tests.helpers import YEAR, get_query_plan
from threatloom.operators import normalize, replies, syslog
from threatloom.operators.findings import join_events
from threatloom.operators.frames import with_missing_columns
from threatloom.operators.rule_query import RuleSession
from threatloom.queries import dashboard, findings
from threatloom.schemas import FINDINGS, STORED_EVENTS
from threatloom.sources.datasets import read_dataset


def test_parsing_uses_no_shuffle_or_python_udf(spark, data_dir):
    dataset_names = ("auth_lines", "network_flows", "windows_events")
    plan = get_query_plan(
        normalize.build_unified_events(
            *(read_dataset(spark, data_dir, n) for n in dataset_names), YEAR
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_filter_on_parsed_fields_does_not_duplicate_parse_expressions(spark, data_dir):
    parsed_df = syslog.parse_auth_log(read_dataset(spark, data_dir, "auth_lines"), YEAR)
    filtered_df = parsed_df.filter(
        "kind = 'ssh_accepted' AND ip IS NOT NULL AND host <> 'x'"
    )
    for call in ("regexp_replace(", "RLIKE(", "gettimestamp("):
        assert (
            get_query_plan(filtered_df).count(call)
            == get_query_plan(parsed_df).count(call)
            > 0
        )


def test_kind_filter_is_pushed_down_to_scan(spark, data_dir):
    lines_df = read_dataset(spark, data_dir, "auth_lines")
    assert "StringContains(line,FAILED su)" in get_query_plan(
        syslog.parse_auth_log(lines_df, YEAR, ["su_failed"])
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (dashboard.query_events, "EqualTo(event_type,auth_failure)"),
        (dashboard.query_events, "TakeOrderedAndProject"),
        (dashboard.top_attacker_ips, "GreaterThanOrEqual(severity,3)"),
        (dashboard.top_attacker_ips, "ReadSchema: struct<src_ip:string,severity:int>"),
        (dashboard.suspicious_ips, "partial_collect_set"),
        (findings.filter_anomalies, "EqualTo(source,network)"),
        (findings.pending_anomalies, "BroadcastHashJoin LeftSemi"),
        (findings.normalize_analysis_replies, "partial_max_by"),
    ],
)
def test_plan_contains_expected_optimization(spark, data_dir, query, expected):
    assert expected in get_query_plan(query(spark, data_dir))


@pytest.fixture
def is_split_for_skew(setting):
    """Return a function that executes a DataFrame and checks its plan for an AQE skew join.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 10_000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)

    def has_skew_join(df) -> bool:
        df.toArrow()
        return "SortMergeJoin(skew=true)" in get_query_plan(df)

    return has_skew_join


def test_findings_join_uses_skew_join_for_hot_event_id(spark, is_split_for_skew):
    ids_df = spark.range(0, 60_000, 1, 8)
    findings_df = ids_df.selectExpr("id", "if(id % 10 = 0, id, 7) AS event_id")
    joined_df = join_events(
        with_missing_columns(findings_df, FINDINGS),
        with_missing_columns(ids_df, STORED_EVENTS),
    )
    assert is_split_for_skew(replies.explain(joined_df))


@pytest.mark.parametrize(
    "rule",
    [
        "select id from events where src_ip in (select src_ip from events group by 1)",
        """with seen as (select src_ip from events group by src_ip having count(*) > 1)
        select id from events join seen on events.src_ip = seen.src_ip""",
        """select id from events -- the address's events
        where src_ip in (/* busy */ select src_ip from events where 'a\\'' <> '' group by 1)""",
    ],
)
def test_custom_rule_uses_skew_join_for_hot_src_ip(
    spark, is_split_for_skew, setting, rule
):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    events_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 7) AS src_ip"
    )
    assert is_split_for_skew(RuleSession(events_df).bind(rule))


def test_row_level_rules_share_single_scan(spark, data_dir):
    session = RuleSession(read_dataset(spark, data_dir, "stored_events"))
    row_level_rules_df = read_dataset(spark, data_dir, "detection_rules").filter(
        "id IN (1, 2, 5, 8, 10, 16, 19)"
    )
    plan = get_query_plan(
        session.matches(
            {rule.id: session.bind(rule.query) for rule in row_level_rules_df.collect()}
        )
    )
    assert plan.count("ReadSchema") == 1 and "dst_port" not in plan


def test_rolling_counts_evaluate_input_once(spark, data_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    flows_df = read_dataset(spark, data_dir, "network_flows")
    output_count = len(
        normalize.normalize_network(
            flows_df.mapInArrow(count_rows, flows_df.schema)
        ).toArrow()
    )
    assert rows_read.value == output_count == flows_df.count()


def test_dashboard_count_panels_do_not_rescan_events(spark, data_dir):
    assert "stored_events" not in get_query_plan(
        dashboard.dashboard_refresh(spark, data_dir)
    )
