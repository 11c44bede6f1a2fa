"""Entry points that run streaming jobs on a dataset's recorded topics and CSV exports.

Each function runs its job until all input is processed and returns the result read back from
`store`, which defaults to a scratch store. Given a dedicated `progress_dir`, an interrupted
function resumes from its checkpoint when called again with the same arguments, and raises an error
if the recorded topics have changed in the meantime. Without an existing checkpoint, the packet
jobs overwrite their tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from wiretally.files import Location
from wiretally.operators.combining import union_all
from wiretally.sinks import CatalogStore, Store, scratch_store
from wiretally.sinks.store import row_counts
from wiretally.sources.archive import restore_exports, with_archived_names
from wiretally.sources.dataset import (
    flow_exports,
    flow_records,
    build_recorded_feed,
    read_recorded_messages,
    topic_path,
)
from wiretally.sources.topics import FileSource
from wiretally.streaming import jobs
from wiretally.streaming.hosts import store_source_history
from wiretally.streaming.landing import loaded_files, watch_landing_folder
from wiretally.streaming.replay import replay
from wiretally.streaming.runner import StreamRunner
from wiretally.streaming.settings import StreamSettings
from wiretally.workspace import create_scratch_dir

MISTIMED_COUNT = "mistimed_message_count"


def stream_packets_by_protocol(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Count packets with a non-null source address per protocol in 10-second windows."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.PACKETS_BY_PROTOCOL)


def stream_tcp_bytes(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Sum TCP bytes in 10-second windows."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.TCP_BYTES)


def stream_packets_per_window(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Count packets with a non-null protocol in 15-second windows."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.PACKETS_PER_WINDOW)


def stream_length_stddev_by_port(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Compute the standard deviation of packet length per source port in 15-second windows."""
    return _replay_jobs(
        spark, data_dir, store, progress_dir, jobs.LENGTH_STDDEV_BY_PORT
    )


def stream_relay_join(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Join every packet a host sent to every packet it received."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.RELAY_JOIN)


def stream_relay_join_within(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Join the packets a host sent and received within 10 seconds of each other."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.RELAY_JOIN_WITHIN)


def stream_unanswered_packets(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Find packets whose sender received nothing in the following 10 seconds."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.UNANSWERED_PACKETS)


def stream_distinct_sources_by_protocol(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Count distinct source addresses per protocol in 10-second windows."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.DISTINCT_SOURCES)


def stream_distinct_protocols(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Count distinct protocols in 15-second windows."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.DISTINCT_PROTOCOLS)


def stream_approx_distinct_sources(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct sources per protocol in 10-second windows without storing addresses."""
    return _replay_jobs(
        spark, data_dir, store, progress_dir, jobs.APPROX_DISTINCT_SOURCES
    )


def stream_top_ports(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Return the top five destination ports by packet count for each minute."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.TOP_PORTS)


def stream_upsert_source_totals(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Upsert running totals, keeping one row per source address."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.SOURCE_TOTALS)


def stream_host_balance(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Sum each host's sent and received traffic per minute."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.HOST_BALANCE)


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Alert when a host's inbound packets in 10 seconds reach 20 and 5x the previous window."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.FLOOD_ALERTS)


def stream_decode_packets(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Decode both topics into one archive table with an ingestion timestamp."""
    return _replay_jobs(spark, data_dir, store, progress_dir, jobs.PACKET_ARCHIVE)


def stream_packet_rejects(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid messages from both topics and count all messages by validation status."""
    stream_jobs = (jobs.VALIDATION_STATUS_COUNTS, jobs.REJECTED_MESSAGES)
    return _replay_jobs(spark, data_dir, store, progress_dir, *stream_jobs)


def stream_event_time_windows(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Aggregate packets and bytes in event-time windows.

    Messages whose send and arrival times differ by more than 10 minutes are quarantined.
    """
    store = store or scratch_store(spark)
    stream_jobs = (jobs.TRAFFIC_BY_SENDING_TIME, jobs.MISTIMED_MESSAGES)
    windowed_df = _replay_jobs(spark, data_dir, store, progress_dir, *stream_jobs)
    store.replace(MISTIMED_COUNT, store.row_counts([jobs.MISTIMED_MESSAGES.table]))
    return windowed_df


def stream_sources_against_history(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
    catalog: CatalogStore | None = None,
) -> DataFrame:
    """Classify each minute's source addresses as known or new using the stored flow history.

    Overwrites the `source_history` table in `catalog` with a summary of that history.
    """
    history_df = store_source_history(
        flow_records(spark, data_dir), catalog or CatalogStore(spark)
    )
    return _replay_jobs(
        spark, data_dir, store, progress_dir, jobs.build_known_sources_job(history_df)
    )


def run_stream_jobs(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Run the five core jobs, restarting them halfway, and return their final row counts."""
    source = build_recorded_feed(spark, data_dir, min_slices=2, folder=progress_dir)
    store = store or scratch_store(spark)
    runner = replay(
        source, jobs.CORE_JOBS, store, replace_tables=True, stops=[source.slices // 2]
    )
    return row_counts({job.table: runner.result(job) for job in jobs.CORE_JOBS})


def stream_wall_clock_windows(
    spark: SparkSession, data_dir: str, store: Store | None = None, num_batches: int = 3
) -> DataFrame:
    """Run the four window jobs live while publishing the recorded source messages in batches.

    Windows use processing time, so results vary between runs. Returns the union of all four
    outputs, with `result_table` identifying the job; columns from other jobs are null.
    """
    source = FileSource(spark, create_scratch_dir(spark, "topics"))
    input_bytes = Location(spark, topic_path(data_dir, "src")).summary()["bytes"]
    settings = StreamSettings.sized_for(spark, input_bytes)
    store = store or scratch_store(spark)
    progress_dir = create_scratch_dir(spark, "progress")
    runner = StreamRunner(source, store, progress_dir, settings, replace_tables=True)
    messages_df = read_recorded_messages(spark, data_dir, "src")
    with runner.running(jobs.WINDOW_JOBS) as queries:
        for batch_index in range(num_batches):
            source.publish(
                "src",
                messages_df.filter(pmod("msg_offset", lit(num_batches)) == batch_index),
            )
            for query in queries:
                query.processAllAvailable()
    return union_all(
        runner.result(job).select(lit(job.table).alias("result_table"), "*")
        for job in jobs.WINDOW_JOBS
    )


def stream_flow_files(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Ingest each CSV export in the landing directory once and return the log of loaded files."""
    store = store or scratch_store(spark)
    progress_dir = progress_dir or create_scratch_dir(spark, "progress")
    landing_dir = f"{progress_dir}/landing"
    exports = flow_exports(spark, data_dir)
    restore_exports(exports, landing_dir)
    watch_landing_folder(
        spark, landing_dir, store, progress_dir, until_idle=True
    ).awaitTermination()
    return with_archived_names(loaded_files(store), exports)


def _replay_jobs(
    spark: SparkSession,
    data_dir: str,
    store: Store | None,
    progress_dir: str | None,
    *stream_jobs: jobs.StreamJob,
) -> DataFrame:
    """Replay the recorded topics through the jobs and return the first job's result."""
    source = build_recorded_feed(
        spark, data_dir, jobs.get_required_topics(stream_jobs), folder=progress_dir
    )
    runner = replay(
        source, stream_jobs, store or scratch_store(spark), replace_tables=True
    )
    return runner.result(stream_jobs[0])
