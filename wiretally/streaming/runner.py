"""Streaming query lifecycle: startup, time limits and graceful shutdown."""

import logging
import time
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiretally.files import Location
from wiretally.session import run_concurrently, temporary_conf
from wiretally.sinks import Store
from wiretally.sources.topics import MessageSource
from wiretally.streaming.jobs import StreamJob, Topics
from wiretally.streaming.outputs import SinkTarget
from wiretally.streaming.settings import StreamSettings

log = logging.getLogger(__name__)

DEFAULT_TIME_LIMIT = 60
DEFAULT_GRACE_PERIOD = 30

_POLL_SECONDS = 0.01
_PROCESSING_STATUS = "Processing new data"
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, renames are atomic and Hadoop already checksums files, so Spark's
# more expensive default safeguards are redundant.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs jobs concurrently from `feed` into `store`, or to the console if `store` is None.

    Each job checkpoints to its own subdirectory of `progress_dir`, which must be shared by all
    executors, and resumes from there on restart. A job without a checkpoint starts at batch ID 0
    and cannot append to a table written by another run. It raises an error if such a table
    exists, or truncates it if `replace_tables` is set.
    """

    feed: MessageSource
    store: Store | None
    progress_dir: str
    settings: StreamSettings = field(default_factory=StreamSettings)
    replace_tables: bool = False

    def run(
        self,
        jobs: Sequence[StreamJob],
        time_limit: float = DEFAULT_TIME_LIMIT,
        until_idle: bool = False,
        grace_period: float = DEFAULT_GRACE_PERIOD,
    ) -> None:
        """Run the jobs for `time_limit` seconds, which may be infinite.

        A micro-batch still running at the limit gets `grace_period` seconds to finish. After that
        it is interrupted and reprocessed on restart. With `until_idle`, each job stops once it has
        processed the messages available at startup. If one job fails, all are stopped and its
        error is raised.
        """
        with self.running(jobs, until_idle) as queries:
            await_queries(self.feed.spark, queries, time_limit, grace_period)

    @contextmanager
    def running(
        self, jobs: Sequence[StreamJob], until_idle: bool = False
    ) -> Iterator[list[StreamingQuery]]:
        """Start the jobs, yield their queries, and stop them when the context exits."""
        with ExitStack() as stack:
            queries = []
            for job in jobs:
                queries.append(self._start(job, until_idle))
                stack.callback(_stop_and_log_late_rows, queries[-1], job.table)
            yield queries

    def folder(self, job: StreamJob) -> str:
        return f"{self.progress_dir}/{job.table}"

    def result(self, job: StreamJob) -> DataFrame:
        """Read a job's current result from its output table."""
        return job.output.result(self.store.read(job.table))

    def _start(self, job: StreamJob, until_idle: bool) -> StreamingQuery:
        spark, job_dir = self.feed.spark, self.folder(job)
        settings = StreamSettings.load(spark, job_dir) or self._begin(job, job_dir)
        stream_df = job.rows(Topics(self.feed, settings, job, job_dir))
        writer = stream_df.writeStream.outputMode(job.output.mode)
        if until_idle:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{job.interval} seconds")
        if self.store is None:
            writer = writer.format("console").option("truncate", False)
        else:
            target = SinkTarget(self.store, job.table, job_dir, settings)
            writer = writer.foreachBatch(partial(job.output.write, target))
        # A query copies the session config at startup, so a temporary override is enough.
        with temporary_conf(
            spark, _build_query_conf(spark, job, settings, job_dir, until_idle)
        ):
            return writer.start(checkpointLocation=f"{job_dir}/checkpoint")

    def _begin(self, job: StreamJob, job_dir: str) -> StreamSettings:
        """Initialize a job's first run, then save and return the settings reused on restart."""
        spark = self.feed.spark
        if self.store and self.store.exists(job.table):
            if not self.replace_tables:
                raise ValueError(
                    f"Table {job.table} exists, but {job_dir} has no progress for it"
                )
            empty_df = spark.createDataFrame([], self.store.read(job.table).schema)
            self.store.replace(job.table, empty_df, job.output.partition_by)
        settings = self.settings.completed(spark)
        settings.save(spark, job_dir)
        return settings


def await_queries(
    spark: SparkSession,
    queries: Sequence[StreamingQuery],
    time_limit: float,
    grace_period: float = DEFAULT_GRACE_PERIOD,
) -> None:
    """Wait until all queries finish or one fails; on timeout, stop each between micro-batches."""
    deadline = time.monotonic() + time_limit
    active_queries = deque(queries)
    while active_queries and time.monotonic() < deadline:
        query = active_queries.popleft()
        if not query.awaitTermination(_POLL_SECONDS):
            active_queries.append(query)
    run_concurrently(
        spark,
        partial(_stop_between_batches, deadline=deadline + grace_period),
        active_queries,
    )


def _build_query_conf(
    spark: SparkSession,
    job: StreamJob,
    settings: StreamSettings,
    job_dir: str,
    until_idle: bool,
) -> dict[str, str]:
    """Build a job's SQL config from required values and defaults the session can override."""
    defaults = _MOUNTED_CHECKPOINT_CONF if Location(spark, job_dir).is_mounted() else {}
    if settings.state_on_disk:
        # Changelog checkpointing speeds up commits at the cost of slower restarts.
        defaults = {
            **defaults,
            **_ROCKSDB_STATE_STORE_CONF,
            _CHANGELOG_CHECKPOINTING_KEY: str(not until_idle),
        }
    conf = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    conf["spark.sql.streaming.noDataMicroBatches.enabled"] = str(job.waits_for_silence)
    conf["spark.sql.streaming.multipleWatermarkPolicy"] = "min"
    if settings.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    return conf


def _stop_between_batches(query: StreamingQuery, deadline: float) -> None:
    while (
        not query.awaitTermination(_POLL_SECONDS)
        and query.status["message"] == _PROCESSING_STATUS
    ):
        if time.monotonic() >= deadline:
            log.warning(
                "A micro-batch was cut off; if that keeps happening, allow more time"
            )
            break
    query.stop()


def _stop_and_log_late_rows(query: StreamingQuery, name: str) -> None:
    query.stop()
    num_dropped = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if num_dropped:
        log.warning(
            "%s ignored %d rows that came later than its lateness allows",
            name,
            num_dropped,
        )
