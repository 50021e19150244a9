"""The command line: `python -m threatloom COMMAND`.

A command that yields a table prints its first rows, or writes all of it with `--output`.
"""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from threatloom import schemas
from threatloom.operators import (
    auth_attacks,
    event_reports,
    findings,
    flow_behavior,
    forest,
    normalize,
    syslog,
    verdicts,
)
from threatloom.plans import (
    chain,
    detect,
    explain,
    load,
    migrate,
    repair,
    reports,
    screen,
    submit,
    validate,
)
from threatloom.plans.reporting import format_table
from threatloom.scratch import set_local_scratch_dir
from threatloom.session import build_session
from threatloom.sources.analysis_service import (
    ChatClient,
    CollectedReplies,
    make_llm_reply_provider,
)
from threatloom.sources.datasets import dataset_path
from threatloom.sources.files import Files
from threatloom.sources.raw import InputFolder, read_csv_cells, read_log_lines
from threatloom.sources.store import Store
from threatloom.streaming import events as event_streams
from threatloom.streaming.brute_force import BruteForceDetector
from threatloom.streaming.replies import merge_replies
from threatloom.streaming.sinks import Progress
from threatloom.streaming.sources import stream_parquet, stream_source, stream_table

log = logging.getLogger("threatloom")

_LOG_REPORTS = {
    "summary": auth_attacks.summarize,
    "offenders": auth_attacks.top_offending_ips,
    "brute-force": auth_attacks.brute_force_candidates,
    "privileges": auth_attacks.privilege_escalations,
    "night-privileges": partial(auth_attacks.privilege_escalations, night_only=True),
    "events": auth_attacks.with_features,
}
_STREAMS = (
    "ingest",
    "brute-force",
    "rule-alerts",
    "watch-list",
    "hourly-counts",
    "replies",
)


def _build_input_folder(options: Namespace) -> InputFolder:
    return InputFolder(
        options.input,
        options.year,
        options.numbered,
        options.multiline_flows,
        options.mixed_flow_headers,
    )


def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check that each raw source can be read, and show what it holds."""
    return validate.validate_sources(spark, _build_input_folder(options)).mix.orderBy(
        "source", "value"
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load raw files into the store and run the rule catalogue."""
    store = Store(spark, options.store)
    if options.rules_only:
        load.run_rules_only(store)
    else:
        inputs = _build_input_folder(options)
        load.run_load(
            store, inputs, options.batch, options.export, export=not options.no_export
        )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write raw files as one time-ordered CSV export, without a store."""
    log.info(
        "Exported to %s",
        load.export_events(spark, _build_input_folder(options), options.folder),
    )


def _detect(spark: SparkSession, options: Namespace) -> None:
    """Run the isolation forest and the rules over the store, and save the findings."""
    settings = forest.Settings(options.contamination, approximate=options.approximate)
    store = Store(spark, options.store)
    result = detect.run_detector(store, options.source, settings, options.explain)
    if options.save_model:
        result.detection.model.save(spark, options.save_model)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score raw files with a saved model."""
    model = forest.Model.load(spark, options.model)
    return model.apply(load.read_unified_events(spark, _build_input_folder(options)))


def _explain(spark: SparkSession, options: Namespace) -> None:
    """Explain pending findings from replies, a hosted model or the templates."""
    answers = None
    if options.replies:
        answers = CollectedReplies(
            spark.read.schema(schemas.REPLIES).parquet(options.replies)
        )
    elif options.service:
        client = ChatClient(*options.service)
        answers = make_llm_reply_provider(
            client, options.requests_per_second, options.connections
        )
    store = Store(spark, options.store)
    if not options.drain:
        explain.explain_batch(store, options.batch_size or explain.BATCH_SIZE, answers)
    elif options.batch_size is None:
        explain.explain_all(store, answers)
    else:
        explain.drain_queue(store, options.batch_size, answers)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load, detect and explain in one go."""
    settings = forest.Settings(options.contamination)
    return chain.run_pipeline(
        Store(spark, options.store), _build_input_folder(options), settings
    )


def _screen(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the anomalies in raw files, without a store."""
    judged = screen.screen_folder(
        spark, _build_input_folder(options), options.contamination
    )
    return verdicts.filter_anomalies_for_review(
        judged, options.source, options.min_severity
    )


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute every dashboard panel from raw files, without a store."""
    panels = screen.build_folder_dashboard(
        spark, _build_input_folder(options), options.contamination
    )
    return panels.orderBy("panel", panels["events"].desc(), "label")


def _triage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the strangest events of one authentication log."""
    return screen.triage_log(
        spark, options.log, options.contamination, options.year, options.numbered
    )


def _inspect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report on one authentication log."""
    lines = read_log_lines(spark, options.log, options.numbered)
    if options.report == "coverage":
        return syslog.parse_coverage(lines, options.year)
    if options.report == "profile":
        events = normalize.linux_events(lines, options.year, fields=())
        return event_reports.hourly_profile(events).orderBy("hour_of_day")
    return _LOG_REPORTS[options.report](syslog.parse_auth_log(lines, options.year))


def _flows(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the flows of a CSV export that behave like exfiltration, a beacon or a scan."""
    judged = flow_behavior.with_behavior(read_csv_cells(spark, options.export))
    return judged.dropna(subset="behavior")


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Draw a report from the store."""
    return reports.build_store_report(Store(spark, options.store), options.name)


def _search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Search the stored events, newest first."""
    store = Store(spark, options.store)
    found = store.search_events(options.since, options.before, options.src_ip or None)
    filters = (options.min_severity, options.source, options.event_type)
    return event_reports.search(found, *filters, limit=options.limit)


def _findings(spark: SparkSession, options: Namespace) -> DataFrame:
    """List explained findings, the most severe first."""
    store = Store(spark, options.store)
    filters = (options.source, options.risk_level, options.method)
    return findings.filter_explained(
        store.findings.read(), store.events.read(), *filters
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over events, anomalies, detection_rules and run_log."""
    Store(spark, options.store).create_views()
    return spark.sql(options.query)


def _rule(spark: SparkSession, options: Namespace) -> None:
    """Add a rule to the catalogue, edit one, or switch it on or off."""
    given = {
        key: vars(options)[key]
        for key in ("query", "description", "severity", "active")
    }
    store = Store(spark, options.store)
    store.prepare()
    store.save_rule(
        options.name, **{k: value for k, value in given.items() if value is not None}
    )


def _submit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Try new rules on the stored events, and add those that run to the catalogue."""
    rules = [submit.Submission(*rule, options.severity) for rule in options.rule]
    return submit.submit_rules(Store(spark, options.store), rules)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Set aside events that were loaded twice, and point their findings to those that stay."""
    repair.repair_reloads(Store(spark, options.store))


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Start a new store from the tables in a data folder, without copying them."""
    store = Store(spark, options.store)
    files = Files(spark)
    present = [
        name
        for name in store.tables
        if files.exists(dataset_path(options.folder, name))
    ]
    if not present:
        raise FileNotFoundError(f"there are no store tables in {options.folder}")
    store.adopt(options.folder, *present).create_missing_tables()


def _migrate(spark: SparkSession, options: Namespace) -> None:
    """Bring the stored findings to the current schema."""
    store = Store(spark, options.store)
    if options.legacy:
        store.findings.adopt(options.legacy)
    migrate.migrate_findings(store)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the findings' updates into one folder, and list the folders no longer in use."""
    store = Store(spark, options.store)
    store.findings.compact()
    store.runs.compact()
    if options.events:
        store.events.compact()
    for table in store.tables.values():
        for folder in table.unused_folders():
            print(folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from files that arrive in a folder."""
    progress = Progress(options.progress, options.interval)
    target = options.target
    raw = InputFolder(options.folder, options.year, numbered=True)
    per_batch = options.files_per_batch

    def arriving(columns: Sequence[str]) -> DataFrame:
        stored = Store(spark, options.folder).events
        if stored.exists():
            return stream_table(stored, columns, per_batch)
        schema = schemas.select_fields(schemas.STORED_EVENTS, columns)
        return stream_parquet(spark, options.folder, schema, per_batch)

    match options.name:
        case "ingest":
            query = event_streams.ingest(spark, raw, target, progress, per_batch)
        case "brute-force":
            lines = stream_source(spark, raw, "linux", per_batch)
            query = BruteForceDetector(spark, target).start(
                lines, progress, options.year
            )
        case "rule-alerts":
            events = arriving(event_streams.ALERT_COLUMNS)
            query = event_streams.alert_on_rules(events, target, progress)
        case "watch-list":
            table = event_streams.watch_list_table(spark, target)
            events = arriving(event_streams.CROSS_SOURCE_COLUMNS)
            query = event_streams.track_cross_source_ips(events, table, progress)
        case "hourly-counts":
            table = event_streams.hourly_counts_table(spark, target)
            events = arriving(event_streams.COUNT_COLUMNS)
            query = event_streams.count_per_hour(events, table, progress)
        case "replies":
            replies = stream_parquet(spark, options.folder, schemas.REPLIES, per_batch)
            query = merge_replies(replies, Store(spark, target).findings, progress)
    query.awaitTermination()


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _store_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", default="data/store", help="the store's folder")


def _log_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--year", type=int, help="of the log lines (default: this year)"
    )
    parser.add_argument(
        "--numbered", action="store_true", help="a collector added record ids"
    )


def _input_options(parser: ArgumentParser) -> None:
    parser.add_argument("--input", default="data/raw", help="the folder of raw files")
    _log_options(parser)
    parser.add_argument(
        "--multiline-flows", action="store_true", help="cells hold line breaks"
    )
    parser.add_argument(
        "--mixed-flow-headers", action="store_true", help="headers vary by file"
    )


def _forest_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--contamination", type=float, default=0.05, help="the share to flag"
    )


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument("--source", choices=schemas.SOURCES)


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=100, help="how many rows to print")
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="threatloom", description="Security-event analytics on Spark."
    )
    parser.add_argument(
        "--scratch",
        default="data/scratch",
        help="for intermediate results on a single machine, if spark.checkpoint.dir is unset",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable
    ) -> Callable[..., argparse.Action]:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in option_groups:
            add_options(sub)
        return sub.add_argument

    command(_validate, _input_options, _table_options)

    add = command(_load, _input_options, _store_options)
    add("--batch", help="a name under which this input is loaded at most once")
    add("--export", help="the folder of the CSV export (default: in the store)")
    add("--no-export", action="store_true", help="write no CSV export")
    add("--rules-only", action="store_true", help="load nothing; only run the rules")

    add = command(_export, _input_options)
    add("folder")

    add = command(_detect, _store_options, _source_options, _forest_options)
    add("--approximate", action="store_true", help="accept a nearly exact cut-off")
    add(
        "--explain",
        action="store_true",
        help="then explain the ten most urgent findings",
    )
    add("--save-model", metavar="FILE")

    add = command(_score, _input_options, _table_options)
    add("model")

    add = command(_explain, _store_options)
    add(
        "--batch-size",
        type=int,
        help="findings per commit (default: 10, or all with --drain)",
    )
    add("--drain", action="store_true", help="go on until nothing is pending")
    add("--replies", help="a Parquet table of collected replies")
    add(
        "--service",
        nargs=2,
        metavar=("URL", "MODEL"),
        help="a chat-completions endpoint",
    )
    add("--requests-per-second", type=float, default=2.0)
    add(
        "--connections",
        type=int,
        default=4,
        help="how many tasks ask the service at once",
    )

    command(_run, _input_options, _store_options, _forest_options, _table_options)

    add = command(
        _screen, _input_options, _source_options, _forest_options, _table_options
    )
    add("--min-severity", type=int, default=schemas.MEDIUM)

    command(_dashboard, _input_options, _forest_options, _table_options)

    add = command(_triage, _log_options, _forest_options, _table_options)
    add("log")

    add = command(_inspect, _log_options, _table_options)
    add("report", choices=[*_LOG_REPORTS, "coverage", "profile"])
    add("log")

    add = command(_flows, _table_options)
    add("export")

    add = command(_report, _store_options, _table_options)
    add("name", choices=reports.REPORTS)

    add = command(_search, _store_options, _source_options, _table_options)
    add("--min-severity", type=int, default=schemas.INFO)
    add("--event-type")
    add("--src-ip")
    add("--since", type=_utc_time, help="an ISO time, by default in UTC")
    add("--before", type=_utc_time)
    add("--limit", type=int, default=1000)

    add = command(_findings, _store_options, _source_options, _table_options)
    add("--risk-level")
    add("--method", choices=[findings.RULE_METHOD, findings.FOREST_METHOD])

    add = command(_sql, _store_options, _table_options)
    add("query")

    add = command(_rule, _store_options)
    add("name")
    add("--query", help="SQL over events whose first column holds event ids")
    add("--description")
    add("--severity", type=int, choices=range(schemas.INFO, schemas.CRITICAL + 1))
    add("--active", type=int, choices=[0, 1])

    add = command(_submit, _store_options, _table_options)
    add("--rule", nargs=2, action="append", required=True, metavar=("NAME", "QUERY"))
    add("--severity", type=int, default=schemas.MEDIUM)

    command(_repair, _store_options)

    add = command(_adopt, _store_options)
    add("folder")

    add = command(_migrate, _store_options)
    add("--legacy", help="start the store's findings from this Parquet table")

    add = command(_compact, _store_options)
    add(
        "--events",
        action="store_true",
        help="also rewrite the events, by day and address",
    )

    add = command(_stream)
    add("name", choices=_STREAMS)
    add("folder", help="where the files arrive; for events, this may be a store")
    add("target", help="the folder of the result; for replies, the store")
    add("progress", help="where the stream saves its progress")
    add("--interval", help='such as "30 seconds" (default: catch up, then end)')
    add("--files-per-batch", type=int)
    add("--year", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    set_local_scratch_dir(options.scratch)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    # A bad rule or query is reported in one line; PySpark would add pages of stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").setLevel(logging.CRITICAL)
    try:
        table = options.run(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("Error: %s", error)
        return 1
    if table is not None and options.output:
        table.write.parquet(options.output)
    elif table is not None:
        print(format_table(table.columns, table.take(options.rows + 1), options.rows))
    return 0
