"""Ingest wind-turbine telemetry from log files through a topic into tables, and report on it."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from rotorline.maintenance import compaction, retention
from rotorline.maintenance.repair import get_unresolved_rejects, reload_rejects
from rotorline.operators.ordered import number_rows
from rotorline.plans import jobs
from rotorline.schema import LOADED_SCHEMA, POSITION_KEY, READING_SCHEMA
from rotorline.session import build_session, configured, tune_shuffle_partitions
from rotorline.sources import csv_dumps, text_files
from rotorline.sources.database import DatabaseTable
from rotorline.sources.dataset import Dataset
from rotorline.sources.folders import Folder
from rotorline.sources.tables import AppendTable, Step
from rotorline.sources.topics import Topic, open_topic
from rotorline.streaming import checker, targets, windows
from rotorline.streaming.audit_trail import CommitLog, DeliveryLog
from rotorline.streaming.flow import Flow
from rotorline.streaming.loader import (
    EventTable,
    LoadCounters,
    Loader,
    Quarantine,
    EventSink,
)
from rotorline.streaming.publisher import Publisher
from rotorline.streaming.runner import Run, finish
from rotorline.streaming.slices import DAILY, HOURLY
from rotorline.streaming.takeover import ConsumerGroupTakeover

Options = argparse.Namespace

TARGET_KINDS = (
    "all",
    "distinct",
    "merged",
    "latest",
    "sessions",
    "rollup",
    "alerts",
    "violations",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rotorline").setLevel(logging.INFO)
    options.command(options)


def publish(options: Options) -> None:
    """Publish the valid lines of JSON-lines logs to a topic and print cumulative counts."""
    spark = _create_session(options)
    delivery_log = DeliveryLog(spark, options.state) if options.audit_trail else None
    publisher = Publisher(
        spark, _open_topic(spark, options), options.state, delivery_log
    )
    if options.send == "everything":
        publisher.publish_files(options.logs)
    elif options.send == "new-files":
        with _trap_shutdown_signals() as stop:
            finish(
                publisher.watch_files(options.logs, _build_run_config(options)),
                stop=stop,
            )
    else:
        with _trap_shutdown_signals() as stop:
            publisher.publish_appended(options.logs)
            while options.follow is not None and not stop.wait(options.follow):
                publisher.publish_appended(options.logs)
    print(json.dumps(asdict(publisher.counts())))


def load(options: Options) -> None:
    """Load a topic into a table or a database and print cumulative counts."""
    spark = _create_session(options)
    counters = LoadCounters(spark, f"{options.state}/counters")
    commit_log = CommitLog(spark, options.state) if options.audit_trail else None
    target = _build_target(spark, options)
    quarantine = _open_quarantine(spark, options)
    loader = Loader(target, quarantine, options.zone, counters, commit_log)
    topic = _open_topic(spark, options)
    takeover = ConsumerGroupTakeover(spark, f"{options.state}/takeover")
    if options.take_over:
        messages = takeover.stream(
            topic, _open_dataset(spark, options).commits(), options.take_over
        )
    else:
        messages = topic.stream()
    with _trap_shutdown_signals() as stop:
        finish(loader.start(messages, _build_run_config(options)), stop=stop)
    print(
        json.dumps(counters.totals() | {"skipped_offsets": takeover.skipped_offsets()})
    )


def check(options: Options) -> None:
    """Print a topic's raw messages, or append them to a table."""
    spark = _create_session(options)
    if options.table:
        sink = checker.open_checked_messages_table(spark, options.table).append
    else:
        sink = checker.print_messages
    # Keep partitions small, since printing holds one partition in memory at a time.
    messages = _open_topic(spark, options, maxRecordsPerPartition="50000").stream()
    with (
        _trap_shutdown_signals() as stop,
        configured(spark, "spark.sql.files.maxPartitionBytes", "8m"),
    ):
        finish(
            checker.start_message_checker(messages, sink, _build_run_config(options)),
            stop=stop,
        )


def flow(options: Options) -> None:
    """Publish a folder of logs, load the topic and print the counts per stage."""
    spark = _create_session(options)
    topic_and_target = _open_topic(spark, options), _build_target(spark, options)
    pipeline_kwargs = {
        "growing": options.send == "new-lines",
        "audited": options.audit_trail,
    }
    pipeline = Flow(
        spark,
        options.logs,
        *topic_and_target,
        options.state,
        options.zone,
        **pipeline_kwargs,
    )
    with _trap_shutdown_signals() as stop:
        print(json.dumps(pipeline.run(options.follow, stop)))


def repair(options: Options) -> None:
    """Reload the quarantined messages that can be repaired safely."""
    spark = _create_session(options)
    quarantine = _open_quarantine(spark, options)
    table = EventTable(spark, options.table)
    reload_rejects(quarantine, table, options.zone)
    print(
        json.dumps(
            {"still_rejected": get_unresolved_rejects(quarantine, table).count()}
        )
    )


def compact(options: Options) -> None:
    """Compact a loader's new batches into a day-partitioned table and print superseded folders."""
    spark = _create_session(options)
    daily = compaction.daily_table(spark, options.daily, LOADED_SCHEMA)
    compaction.compact(EventTable(spark, options.table), daily)
    print(json.dumps({"superseded": daily.superseded_folders()}))


def archive(options: Options) -> None:
    """Replace the old rows of a day-partitioned table with hourly summaries."""
    spark = _create_session(options)
    daily = compaction.daily_table(spark, options.daily, LOADED_SCHEMA)
    summaries = retention.archive_table(spark, options.archive)
    retention.apply_retention(
        daily, summaries, options.before, _open_dataset(spark, options).domains()
    )
    print(
        json.dumps(
            {"superseded": daily.superseded_folders() + summaries.superseded_folders()}
        )
    )


def export(options: Options) -> None:
    """Export a table of readings as CSV dumps or as a JSON-lines log."""
    spark = _create_session(options)
    if options.jdbc_url:
        readings = _open_database_table(spark, options).read()
    else:
        readings = spark.read.parquet(options.table)
    if options.format == "log":
        text_files.append_to_log(readings, options.folder, options.zone)
        return
    if "id" not in readings.columns:
        # A loader's table has no ids, so generate them in message position order.
        readings = number_rows(readings, POSITION_KEY, "id", start=1)
    csv_dumps.write_dump(readings, options.folder, options.zone)


def import_dumps(options: Options) -> None:
    """Append the valid records of CSV dumps to a table, and malformed lines to a rejects table."""
    spark = _create_session(options)
    step = Step.one_off("import")
    table = AppendTable(spark, options.table, READING_SCHEMA)
    rejects = AppendTable(spark, options.rejects, text_files.LINE_SCHEMA)
    csv_dumps.import_records(
        csv_dumps.read_dump(spark, options.dumps), table, rejects, step
    )
    counts = {
        "imported": table.read([step]).count(),
        "rejected": rejects.read([step]).count(),
    }
    print(json.dumps(counts))


def list_jobs(options: Options) -> None:
    """List the built-in jobs and their descriptions."""
    for name, job in jobs().items():
        print(
            name, *inspect.getdoc(job).replace("\n\n", "\n").splitlines(), sep="\n    "
        )


def run_job(options: Options) -> None:
    """Run a built-in job on a dataset, and write its result or show the first rows."""
    spark = _create_session(options)
    tune_shuffle_partitions(spark, Folder(spark, options.data).size())
    result = jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rotorline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *arg_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_group in arg_groups:
            add_group(subparser)
        return subparser

    subparser = add_command("publish", publish, _add_stream_args, _add_audit_trail_arg)
    _add_log_args(subparser, "new-lines", "new-files", "everything")

    subparser = add_command(
        "load",
        load,
        _add_stream_args,
        _add_table_args,
        _add_zone_arg,
        _add_audit_trail_arg,
    )
    subparser.add_argument(
        "--keep", choices=TARGET_KINDS, default="all", help="what to store"
    )
    subparser.add_argument(
        "--hourly", action="store_true", help="partition by hour, not by day"
    )
    subparser.add_argument(
        "--take-over", metavar="GROUP", help="start at this group's commits"
    )
    subparser.add_argument(
        "--data", help="the dataset with the ranges, roster and commits"
    )

    subparser = add_command("check", check, _add_stream_args)
    subparser.add_argument(
        "--table", help="store all messages here instead of printing them"
    )

    subparser = add_command(
        "flow",
        flow,
        _add_stream_args,
        _add_table_args,
        _add_zone_arg,
        _add_audit_trail_arg,
    )
    _add_log_args(subparser, "new-lines", "new-files")
    subparser.set_defaults(keep="all")

    subparser = add_command("repair", repair, _add_zone_arg)
    subparser.add_argument("--table", required=True, help="the loader's table")
    subparser.add_argument("--state", required=True, help="the loader's state folder")

    subparser = add_command("compact", compact)
    subparser.add_argument("table", help="the loader's table")
    subparser.add_argument("daily", help="the table by day")

    subparser = add_command("archive", archive)
    subparser.add_argument("daily", help="the table by day")
    subparser.add_argument("archive", help="the table of hourly summaries")
    subparser.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="such as 2025-07-01T00:00Z",
    )
    subparser.add_argument("--data", required=True, help="the dataset with the ranges")

    subparser = add_command("export", export, _add_table_args, _add_zone_arg)
    subparser.add_argument("format", choices=("csv", "log"))
    subparser.add_argument("folder", help="where to write the files")

    subparser = add_command("import", import_dumps)
    subparser.add_argument("dumps", help="a dump file, or a folder of them")
    subparser.add_argument("--table", required=True, help="the table to append to")
    subparser.add_argument("--rejects", required=True, help="the table for bad lines")

    add_command("jobs", list_jobs)

    subparser = add_command("run", run_job)
    subparser.add_argument("job", choices=jobs(), metavar="job")
    subparser.add_argument("data", help="the folder of the dataset")
    subparser.add_argument("--output", help="a new Parquet folder for the result")
    return parser


def _add_stream_args(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--broker", required=True, help="kafka://host:port, or a folder"
    )
    options.add_argument("--topic", required=True)
    _add_key_value_arg(options, "--kafka", "an option for the Kafka connector")
    options.add_argument(
        "--partitions", type=int, help="the topic's; lets Kafka seek to commits"
    )
    options.add_argument(
        "--state", required=True, help="a folder for positions and bad records"
    )
    options.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="keep polling until SIGINT or SIGTERM",
    )


def _add_log_args(options: argparse.ArgumentParser, *modes: str) -> None:
    mode_descriptions = {
        "new-lines": "what was appended since the last run (default)",
        "new-files": "finished files not seen before",
        "everything": "all lines again",
    }
    help_text = "; ".join(f"{mode}: {mode_descriptions[mode]}" for mode in modes)
    options.add_argument("logs", help="a log file, or a folder of them")
    options.add_argument("--send", choices=modes, default="new-lines", help=help_text)


def _add_audit_trail_arg(options: argparse.ArgumentParser) -> None:
    help_text = "keep delivery reports and commits as tables in the state folder"
    options.add_argument("--audit-trail", action="store_true", help=help_text)


def _add_table_args(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--table", required=True, help="a folder, or a table of the database"
    )
    options.add_argument(
        "--jdbc-url", help="such as jdbc:postgresql://host:5432/database"
    )
    options.add_argument("--user")
    options.add_argument(
        "--password-file", type=Path, help="a file that holds just the password"
    )


def _add_zone_arg(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--zone", required=True, help="the time zone of the loggers' clocks"
    )


def _add_key_value_arg(
    options: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def key_value_pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    options.add_argument(
        flag,
        action="append",
        default=[],
        type=key_value_pair,
        metavar="KEY=VALUE",
        help=help_text,
    )


@contextmanager
def _trap_shutdown_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT and SIGTERM set within the block, instead of exiting."""
    stop = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _create_session(options: Options) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _open_topic(spark: SparkSession, options: Options, **kafka_defaults: str) -> Topic:
    kafka_options = kafka_defaults | dict(options.kafka)
    return open_topic(
        spark, options.broker, options.topic, kafka_options, options.partitions
    )


def _build_run_config(options: Options) -> Run:
    return Run(f"{options.state}/checkpoint", options.follow)


def _open_quarantine(spark: SparkSession, options: Options) -> Quarantine:
    return Quarantine(spark, f"{options.state}/quarantine")


def _open_dataset(spark: SparkSession, options: Options) -> Dataset:
    if not options.data:
        raise SystemExit(
            "these options need lookup tables: name their folder with --data"
        )
    return Dataset(spark, options.data)


def _open_database_table(spark: SparkSession, options: Options) -> DatabaseTable:
    properties = {"user": options.user} if options.user else {}
    if options.password_file:
        properties["password"] = options.password_file.read_text(
            encoding="utf-8"
        ).rstrip("\r\n")
    return DatabaseTable(spark, options.jdbc_url, options.table, properties)


def _build_target(spark: SparkSession, options: Options) -> EventSink:
    if options.keep != "all":
        if options.jdbc_url:
            raise SystemExit("a database takes all events: leave out --keep")
        return _build_live_table_target(spark, options)
    if not options.jdbc_url:
        return EventTable(spark, options.table)
    database_table = _open_database_table(spark, options)
    database_table.create()
    return database_table


def _build_live_table_target(spark: SparkSession, options: Options) -> EventSink:
    path = options.table
    partitioning = HOURLY if options.hourly else DAILY
    match options.keep:
        case "distinct":
            return targets.DistinctEvents(spark, path, partitioning)
        case "merged":
            return targets.MergedReadings(spark, path, partitioning)
        case "latest":
            return targets.LatestState(spark, path)
        case "sessions":
            return windows.ReportingSessions(spark, path, partitioning)
        case "rollup":
            return windows.TenMinuteRollup(
                spark, path, _open_dataset(spark, options).domains(), partitioning
            )
        case "alerts":
            return windows.OverheatAlerts(
                spark, path, _open_dataset(spark, options).domains(), partitioning
            )
        case _:
            dataset = _open_dataset(spark, options)
            return targets.DomainViolations(
                spark, path, dataset.domains(), dataset.roster()
            )
