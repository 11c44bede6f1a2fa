"""Load flow exports, publish reports and run stream jobs on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from wiretally.batch import CLEANED_TABLE, append, merge, other_columns, reload
from wiretally.plans.quality.csv_files import (
    infer_column_types,
    write_quarantine,
    find_rejected_lines,
)
from wiretally.registry import discover_dataset_queries
from wiretally.schemas import DETAIL_COLUMNS, SIDES
from wiretally.session import build_session
from wiretally.sinks import CatalogStore, FolderStore, JdbcStore, Store
from wiretally.sources.dataset import build_recorded_feed, read_recorded_packets
from wiretally.sources.exports import read_export_lines
from wiretally.sources.topics import DEFAULT_TOPICS, FileSource, KafkaSource, LiveSource
from wiretally.streaming import jobs
from wiretally.streaming.hosts import store_source_history
from wiretally.streaming.joins import find_skewed_hosts
from wiretally.streaming.landing import watch_landing_folder
from wiretally.streaming.replay import replay
from wiretally.streaming.runner import DEFAULT_TIME_LIMIT, StreamRunner, await_queries
from wiretally.streaming.settings import StreamSettings

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_dataset_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wiretally").setLevel(logging.INFO)
    spark = build_session(f"wiretally {args.command}", hive=_uses_catalog(args))
    args.run(spark, args)


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the cleaned table with flows from CSV files."""
    catalog = _build_catalog_store(spark, args)
    path = args.csv
    show = args.show
    if args.other_columns:
        other_columns.prepare_with_other_columns(path, catalog, args.drop, show)
    else:
        reload.prepare(spark, path, catalog, show)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the ten result tables from the cleaned table."""
    reload.publish(
        _build_catalog_store(spark, args), _build_results_store(spark, args), args.show
    ).show()


def _batch(spark: SparkSession, args: Arguments) -> None:
    """Run the prepare and publish steps in sequence."""
    catalog = _build_catalog_store(spark, args)
    results_store = _build_results_store(spark, args)
    reload.prepare_and_publish(
        spark, args.csv, catalog, results_store, args.show
    ).show()


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert CSV files into a cleaned table with one row per flow."""
    catalog = _build_catalog_store(spark, args)
    if args.history:
        merge.init_merged_table(spark.read.parquet(args.history), catalog)
    merge.merge_exports(read_export_lines(spark, args.csv), catalog, args.progress)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Append new CSV files to the cleaned table and refresh daily reports for the affected days."""
    catalog = _build_catalog_store(spark, args)
    results_store = _build_results_store(spark, args)
    if args.history:
        append.init_incremental_table(spark.read.parquet(args.history), catalog)
        append.rebuild_daily_reports(catalog, results_store)
    refreshed_days = append.refresh_from_folder(args.csv, catalog, results_store)
    print(f"Refreshed days: {refreshed_days}")


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files to the cleaned table as they land in a folder."""
    catalog = _build_catalog_store(spark, args)
    query = watch_landing_folder(
        spark, args.csv, catalog, args.progress, until_idle=args.until_idle
    )
    await_queries(spark, [query], args.time_limit)


def _inspect(spark: SparkSession, args: Arguments) -> None:
    """Show the inferred column types of CSV files and quarantine malformed lines."""
    lines = read_export_lines(spark, args.csv)
    infer_column_types(lines).orderBy("column_name").show(200, truncate=False)
    write_quarantine(
        find_rejected_lines(lines), _build_results_store(spark, args)
    ).show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run stream jobs on the packet topics; without --results they print to the console."""
    starting_positions = {
        side: position for side in SIDES if (position := getattr(args, f"{side}_start"))
    }
    selected_jobs = [
        job.starting(**starting_positions) for job in _select_stream_jobs(spark, args)
    ]
    results_store = _build_results_store(spark, args) if args.results else None
    skewed_hosts = {}
    if args.busy_hosts_from:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        skewed_hosts = find_skewed_hosts(
            read_recorded_packets(spark, args.busy_hosts_from), num_partitions
        )
    settings = StreamSettings(busy_hosts=skewed_hosts)
    runner = StreamRunner(
        _build_feed(spark, args), results_store, args.progress, settings
    )
    runner.run(selected_jobs, args.time_limit, args.until_idle)


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Backfill the tables of stream jobs from the recorded topics of a dataset."""
    selected_jobs = _select_stream_jobs(spark, args)
    feed = build_recorded_feed(
        spark,
        args.dataset,
        jobs.get_required_topics(selected_jobs),
        folder=args.progress,
    )
    replay(feed, selected_jobs, _build_results_store(spark, args))


def _send(spark: SparkSession, args: Arguments) -> None:
    """Publish a Parquet table of captured packets to the two topics."""
    packets = spark.read.parquet(args.packets)
    _build_feed(spark, args).publish_packets(packets, args.name).show()


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query with the cleaned flows registered as the view ndf."""
    reload.open_cleaned_flows(_build_catalog_store(spark, args))
    spark.sql(args.statement).show(args.rows, truncate=False)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one query on a dataset folder and show or store its result."""
    result_df = discover_dataset_queries()[args.name](spark, args.dataset)
    if args.results:
        _build_results_store(spark, args).replace(args.name, result_df)
    else:
        result_df.show(truncate=False)


def _uses_catalog(args: Arguments) -> bool:
    """Return whether a command needs the metastore. Dataset queries must not touch its tables."""
    if "jobs" in args:
        return jobs.KNOWN_SOURCES in args.jobs
    return "database" in args


def _build_catalog_store(spark: SparkSession, args: Arguments) -> CatalogStore:
    return CatalogStore(spark, args.database)


def _build_results_store(spark: SparkSession, args: Arguments) -> Store:
    if args.results.startswith("jdbc:"):
        return JdbcStore(spark, args.results, args.jdbc_options)
    return FolderStore(spark, args.results)


def _build_feed(spark: SparkSession, args: Arguments) -> LiveSource:
    if args.folder:
        return FileSource(spark, args.folder)
    topics = {"src": args.src_topic, "dst": args.dst_topic}
    return KafkaSource(spark, args.kafka, topics, args.kafka_options)


def _select_stream_jobs(
    spark: SparkSession, args: Arguments
) -> Sequence[jobs.StreamJob]:
    selected_jobs = [job for job in jobs.ALL_JOBS if job.table in args.jobs]
    if jobs.KNOWN_SOURCES in args.jobs:
        catalog = _build_catalog_store(spark, args)
        history = store_source_history(catalog.read(CLEANED_TABLE), catalog)
        selected_jobs.append(jobs.build_known_sources_job(history))
    return selected_jobs or jobs.CORE_JOBS


def _read_options_file(path: str) -> dict[str, str]:
    """Read `key=value` lines; a file keeps passwords out of the command line."""
    lines = (line.strip() for line in Path(path).read_text("utf-8").splitlines())
    return dict(
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wiretally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *argument_adders: Callable) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_adders:
            add_arguments(subparser)

    add_command(
        "prepare",
        _prepare,
        _add_csv_args,
        _add_database_args,
        _add_show_args,
        _add_other_columns_args,
    )
    add_command(
        "publish", _publish, _add_database_args, _add_results_args, _add_show_args
    )
    add_command(
        "batch",
        _batch,
        _add_csv_args,
        _add_database_args,
        _add_results_args,
        _add_show_args,
    )
    add_command(
        "merge",
        _merge,
        _add_csv_args,
        _add_database_args,
        _add_history_args,
        _add_progress_args,
    )
    add_command(
        "refresh",
        _refresh,
        _add_csv_args,
        _add_database_args,
        _add_history_args,
        _add_results_args,
    )
    add_command(
        "watch",
        _watch,
        _add_csv_args,
        _add_database_args,
        _add_progress_args,
        _add_limit_args,
    )
    add_command("inspect", _inspect, _add_csv_args, _add_results_args)
    add_command(
        "stream",
        _stream,
        _add_feed_args,
        _add_job_args,
        _add_stream_args,
        _add_progress_args,
        _add_limit_args,
    )
    add_command(
        "replay",
        _replay,
        _add_dataset_args,
        _add_job_args,
        _add_progress_args,
        _add_results_args,
    )
    add_command("send", _send, _add_packet_args, _add_feed_args)
    add_command("sql", _sql, _add_sql_args, _add_database_args)
    add_command("query", _query, _add_query_args)
    subparsers.add_parser("list", help="List the queries that run on a dataset folder.")
    return parser


def _add_csv_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("csv", help="a flow CSV file, or a folder of them")


def _add_database_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database", help=f"catalog database of the table {CLEANED_TABLE}"
    )


def _add_show_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", action="store_true", help="print the first rows of each table"
    )


def _add_other_columns_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--other-columns",
        action="store_true",
        help="keep further columns, typed by inference",
    )
    parser.add_argument(
        "--drop",
        nargs="*",
        default=DETAIL_COLUMNS,
        metavar="COLUMN",
        help="further columns not to keep (default: the direction statistics)",
    )


def _add_history_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--history", help="first start the table anew from these Parquet flows"
    )


def _add_progress_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="shared folder for resuming after a stop"
    )


def _add_results_args(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--results", required=required, help="folder or JDBC URL for result tables"
    )
    parser.add_argument(
        "--jdbc-options",
        type=_read_options_file,
        metavar="FILE",
        help="key=value lines, such as user",
    )


def _add_limit_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--time-limit",
        type=float,
        default=DEFAULT_TIME_LIMIT,
        metavar="SECONDS",
        help="stop after this long, or never with inf (default: %(default)s)",
    )
    parser.add_argument(
        "--until-idle", action="store_true", help="stop when no input is waiting"
    )


def _add_feed_args(parser: argparse.ArgumentParser) -> None:
    feed_group = parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the topics"
    )
    feed_group.add_argument(
        "--folder", help="folder whose src and dst receive Parquet files of messages"
    )
    for side, topic in DEFAULT_TOPICS.items():
        parser.add_argument(
            f"--{side}-topic", default=topic, help="(default: %(default)s)"
        )
    parser.add_argument(
        "--kafka-options",
        type=_read_options_file,
        metavar="FILE",
        help="key=value lines for Kafka",
    )


def _add_packet_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "packets", help="table with sent_at, ip_version and all packet fields"
    )
    parser.add_argument(
        "--name", help="with --folder, a capture of this name is sent only once"
    )


def _add_sql_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("statement", help="the text of the query")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )


def _add_job_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--job",
        dest="jobs",
        action="append",
        default=[],
        choices=[*(job.table for job in jobs.ALL_JOBS), jobs.KNOWN_SOURCES],
        metavar="NAME",
        help="a job to run, in place of the first five of: %(choices)s",
    )
    _add_database_args(parser)


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--busy-hosts-from",
        metavar="DATASET",
        help="recording of hosts for joins to split finer",
    )
    for side in SIDES:
        parser.add_argument(
            f"--{side}-start",
            choices=jobs.STARTING_POSITIONS,
            help="where new jobs begin to read this topic",
        )
    _add_results_args(parser, required=False)


def _add_dataset_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("dataset", help="folder with the Parquet tables")


def _add_query_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=discover_dataset_queries(), metavar="name", help="see: list"
    )
    _add_dataset_args(parser)
    _add_results_args(parser, required=False)
