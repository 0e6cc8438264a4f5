"""The command line: run the producer, the receiver, an ingest or any ready-made query."""

import argparse
import dataclasses
import logging
import signal
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chirptally.operators.tracking import Subscriptions
from chirptally.profiles import PROFILES, Profile
from chirptally.queries.catalog import all_queries, accepts_output_dir
from chirptally.queries.inputs import load_entity_dictionary, load_subscriptions
from chirptally.session import build_session
from chirptally.sources.exports import FORMATS
from chirptally.sources.feed import stream_file_lines, stream_socket_lines
from chirptally.sources.folders import create_scratch_folder
from chirptally.sources.schemas import FEED_LINES_SCHEMA
from chirptally.sources.stored import StoredTable
from chirptally.sources.tables import stream_files
from chirptally.streaming.job import StreamJob
from chirptally.streaming.landing import IngestJob, RelayJob
from chirptally.streaming.live import PreviewJob, run_live_report
from chirptally.streaming.receiver import Receiver

# Default window duration for custom (non-preset) profiles.
_DEFAULT_WINDOW_SECONDS = 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return
    if (
        args.command == "query"
        and args.tables
        and not accepts_output_dir(all_queries()[args.name])
    ):
        parser.error(f"{args.name} keeps no tables; use --output to write its result")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("chirptally").setLevel(logging.INFO)
    args.run(spark or build_session(args.master), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"output_dir": args.tables} if args.tables else {}
    result = all_queries()[args.name](spark, args.data, **options)
    if args.output:
        result.write.options(**FORMATS[args.format]).save(args.output, args.format)
    else:
        result.show(truncate=80)


def _run_relay(spark: SparkSession, args: argparse.Namespace) -> None:
    relay = RelayJob(
        spark, args.output, _subscriptions(spark, args.data, *args.profile)
    )
    _run_job(relay, args)
    relay.landed().groupBy("profile", "keyword_flag").count().show()
    relay.rejected().groupBy("reason").count().show()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest = IngestJob(spark, args.output)
    _run_job(ingest, args)
    ingest.tweets().groupBy("event_date").count().orderBy(
        "event_date", ascending=False
    ).show()
    ingest.rejected().groupBy("reason").count().show()


def _run_preview(spark: SparkSession, args: argparse.Namespace) -> None:
    _run_job(PreviewJob(spark, create_scratch_folder(spark, "preview").path), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    profile = _profile(args)
    receiver = Receiver(
        spark,
        args.output,
        profile,
        dictionary=load_entity_dictionary(spark, args.data, profile.name),
        subscriptions=(
            None if args.all_lines else _subscriptions(spark, args.data, profile.name)
        ),
        view_prefix=profile.name,
    )
    filter_mode = "all lines" if args.all_lines else "tracked lines"
    report_config = f"{profile.cycles} x {profile.window_seconds} s, top {profile.top_hashtags or 'all'}"
    _persist_or_validate_settings(
        spark, args.output, f"{profile.name}, {report_config}, {filter_mode}"
    )
    if args.command == "live":
        report = run_live_report(receiver, _lines(spark, args))
        report.orderBy("kind", "total", ascending=False).show()
        return
    _run_job(receiver, args)
    receiver.mention_report.read().orderBy(
        ["report_start", "entity"], ascending=[0, 1]
    ).show()
    receiver.hashtag_report.read().orderBy(
        "report_start", "count", ascending=False
    ).show()


def _persist_or_validate_settings(
    spark: SparkSession, output_dir: str, settings: str
) -> None:
    """Save the settings on first run and validate them on restart to avoid mixing results."""
    table = StoredTable(spark, f"{output_dir}/settings", "settings STRING")
    stored = table.read().first()
    if stored is None:
        table.add(spark.range(1).select(lit(settings).alias("settings")), 0)
    elif stored.settings != settings:
        raise SystemExit(
            f"{output_dir} holds counts for {stored.settings}, not for {settings}"
        )


def _subscriptions(spark: SparkSession, data_dir: str, *profiles: str) -> Subscriptions:
    """Load the profiles' keywords, failing fast so a misspelt profile cannot consume the input."""
    subscriptions = load_subscriptions(spark, data_dir, *profiles)
    for profile in profiles:
        if subscriptions.keywords.filter(col("profile") == profile).isEmpty():
            raise SystemExit(f"profile {profile!r} has no keywords in {data_dir}")
    return subscriptions


def _profile(args: argparse.Namespace) -> Profile:
    options = {
        name: vars(args)[name] for name in ("window_seconds", "cycles", "top_hashtags")
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    custom_profile = Profile(args.profile, _DEFAULT_WINDOW_SECONDS)
    return dataclasses.replace(PROFILES.get(args.profile, custom_profile), **overrides)


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.source_format:
        case "socket":
            host, port = args.source.rsplit(":", 1)
            return stream_socket_lines(spark, host, int(port))
        case "text":
            return stream_file_lines(spark, args.source)
        case "relay":
            return RelayJob(spark, args.source).follow(args.profile)
        case _:
            return stream_files(spark, args.source, "parquet", FEED_LINES_SCHEMA)


def _run_job(job: StreamJob, args: argparse.Namespace) -> None:
    """Run a streaming job until it terminates, stopping gracefully on SIGINT or SIGTERM."""
    query = job.start(_lines(job.spark, args), args.follow)
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not (stop_requested.is_set() or query.awaitTermination(1)):
            pass
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
        job.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chirptally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    _add_data_args(query)
    query.add_argument(
        "--tables", help="folder in which the query's job keeps its tables"
    )
    query.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query.add_argument("--format", choices=FORMATS, default="parquet")
    query.set_defaults(run=_query)

    relay = commands.add_parser(
        "relay", help="land the lines that keyword profiles track"
    )
    _add_source_args(relay, ["parquet", "text", "socket"])
    _add_output_args(relay)
    _add_data_args(relay)
    relay.add_argument(
        "--profile", action="append", default=[], help="repeatable; default: all"
    )
    relay.set_defaults(run=_run_relay)

    ingest = commands.add_parser(
        "ingest", help="decode lines into a tweet table divided by date"
    )
    _add_source_args(ingest, ["text", "parquet", "socket"])
    _add_output_args(ingest)
    ingest.set_defaults(run=_run_ingest)

    preview = commands.add_parser(
        "preview", help="print the first tweets of every batch"
    )
    _add_source_args(preview, ["text", "parquet", "socket"])
    preview.set_defaults(run=_run_preview)

    report = commands.add_parser(
        "report", help="count hashtags and mentions; write final tables"
    )
    _add_source_args(report, ["parquet", "text", "relay"])
    _add_report_args(report)

    live = commands.add_parser(
        "live", help="make one report by the wall clock, then stop"
    )
    _add_source_args(live, ["socket", "text"])
    _add_report_args(live)

    for command in (relay, ingest, preview, report):
        command.add_argument(
            "--follow",
            type=float,
            metavar="SECONDS",
            help="keep looking for new input this often",
        )
    return parser


def _add_data_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="folder of the input tables")


def _add_source_args(command: argparse.ArgumentParser, formats: list[str]) -> None:
    command.add_argument(
        "--source", required=True, help="file, folder, or HOST:PORT of a socket"
    )
    command.add_argument("--source-format", choices=formats, default=formats[0])


def _add_output_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="folder for results and the checkpoint"
    )


def _add_report_args(command: argparse.ArgumentParser) -> None:
    _add_output_args(command)
    _add_data_args(command)
    command.add_argument(
        "--profile", required=True, help=f"{', '.join(PROFILES)} or your own"
    )
    command.add_argument("--window-seconds", type=int, help="length of a window")
    command.add_argument("--cycles", type=int, help="windows per report")
    command.add_argument("--top-hashtags", type=int, help="hashtags kept per window")
    command.add_argument(
        "--all-lines", action="store_true", help="skip the keyword filter"
    )
    command.set_defaults(run=_run_report)
