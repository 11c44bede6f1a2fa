"""Streaming message sources for the two packet topics."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    monotonically_increasing_id,
    unix_micros,
)

from wiretally.files import Location
from wiretally.schemas import MESSAGE_SCHEMA, SIDES
from wiretally.sources.packets import encode_packets, is_publishable

# The topics that the packet capture publishes to.
DEFAULT_TOPICS = {"src": "network-data-src", "dst": "network-data-dst"}

# Per-core limits that cap a live micro-batch at a few seconds of work. The rest is read later.
BATCH_MESSAGES_PER_CORE = 100_000
BATCH_BYTES_PER_CORE = 2 * 2**20

# By default a file stream skips files that are a week older than the newest it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Marker file in a job's directory indicating that its input has permanently ended.
END_OF_INPUT = "clock/end"


class MessageSource(ABC):
    """A streaming source of messages that conform to `MESSAGE_SCHEMA`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def messages(self, side: str, skip_existing_for: str | None = None) -> DataFrame:
        """Stream one topic in order of `received_at`, in micro-batches of bounded size.

        To read only new messages, pass the job's directory as `skip_existing_for`. The source
        then skips messages that were already in the topic when that job first started.
        """

    @abstractmethod
    def clock(self, job_dir: str) -> DataFrame:
        """Stream `received_at` heartbeats that advance the watermark while the topics are idle."""


class LiveSource(MessageSource):
    """Base class for live topics, where `received_at` is the micro-batch start time."""

    topics: Mapping[str, str] = DEFAULT_TOPICS

    @abstractmethod
    def stored(self, side: str) -> DataFrame:
        """Return all messages in a topic as a batch DataFrame."""

    @abstractmethod
    def publish(self, side: str, messages: DataFrame, name: str | None = None) -> None:
        """Publish messages with `sent_at` and `value` columns to one topic.

        When retrying an interrupted call, use the same `name` as the first attempt.
        """

    def publish_packets(self, packets: DataFrame, name: str | None = None) -> DataFrame:
        """Publish each side of a packet to its topic; return `published` and `skipped` counts."""
        for side in SIDES:
            self.publish(side, encode_packets(packets, side), name)
        return packets.agg(
            count_if(is_publishable()).alias("published"),
            count_if(~is_publishable()).alias("skipped"),
        )

    def clock(self, job_dir: str) -> DataFrame:
        if Location(self.spark, f"{job_dir}/{END_OF_INPUT}").exists():
            raise ValueError(
                f"{job_dir} belongs to a finished replay, which cannot go on live"
            )
        heartbeats = (
            self.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        return heartbeats.select(current_timestamp().alias("received_at"))


class KafkaSource(LiveSource):
    """Live topics on Kafka. Requires Spark's Kafka connector on the classpath.

    `options`, including credentials, are passed to the connector and override the defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topics: Mapping[str, str] = DEFAULT_TOPICS,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self._servers = servers
        self.topics = topics
        self._options = dict(options or {})

    def reader_options(self, side: str, new_only: bool = False) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self._servers,
            "subscribe": self.topics[side],
            "startingOffsets": "latest" if new_only else "earliest",
            "maxOffsetsPerTrigger": str(BATCH_MESSAGES_PER_CORE * cores),
            **self._options,
        }

    def messages(self, side: str, skip_existing_for: str | None = None) -> DataFrame:
        options = self.reader_options(side, new_only=skip_existing_for is not None)
        return kafka_records_to_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def stored(self, side: str) -> DataFrame:
        reader = self.spark.read.format("kafka")
        return kafka_records_to_messages(
            reader.options(**self.reader_options(side)).load()
        )

    def publish(self, side: str, messages: DataFrame, name: str | None = None) -> None:
        """Publish to Kafka, which sets the timestamps. Retries may produce duplicates."""
        target = {"kafka.bootstrap.servers": self._servers, "topic": self.topics[side]}
        messages.select("value").write.format("kafka").options(
            **self._options, **target
        ).save()


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using processing time as `received_at`."""
    return records.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        current_timestamp().alias("received_at"),
        "value",
    )


class FileSource(LiveSource):
    """Live topics backed by Parquet message files that land in `<root>/src` and `<root>/dst`.

    Each micro-batch reads up to `batch_bytes` of files, and always at least one file.
    """

    def __init__(self, spark: SparkSession, root: str, batch_bytes: int | None = None):
        super().__init__(spark)
        self._root = root
        cores = spark.sparkContext.defaultParallelism
        self._batch_bytes = batch_bytes or BATCH_BYTES_PER_CORE * cores

    def messages(self, side: str, skip_existing_for: str | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            **MAX_FILE_AGE_OPTIONS
        )
        df = reader.option("maxBytesPerTrigger", self._batch_bytes).parquet(
            self._folder(side)
        )
        if skip_existing_for and (
            existing := self._files_at_first_start(side, skip_existing_for)
        ):
            df = df.filter(~col("_metadata.file_name").isin(existing))
        return df.withColumn("received_at", current_timestamp())

    def stored(self, side: str) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._folder(side))

    def publish(self, side: str, messages: DataFrame, name: str | None = None) -> None:
        """Publish a new partition with the current timestamp as its ID. Idempotent per `name`.

        Files are fully staged in an outbox and then moved, so a retry moves only those remaining.
        """
        publish_id = uuid.uuid5(uuid.NAMESPACE_URL, name) if name else uuid.uuid4()
        outbox = f"{self._root}/outbox/{publish_id}-{side}"
        commit_marker = Location(self.spark, f"{outbox}/written")
        if not commit_marker.read_text():
            attempt_id = uuid.uuid4().hex
            with_offsets = messages.select(
                unix_micros(current_timestamp()).alias("msg_partition"),
                monotonically_increasing_id().alias("msg_offset"),
                "sent_at",
                "value",
            )
            writer = with_offsets.write.option(
                "maxRecordsPerFile", BATCH_MESSAGES_PER_CORE
            )
            writer.parquet(f"{outbox}/{attempt_id}")
            commit_marker.write_text(attempt_id)
        staging_dir = f"{outbox}/{commit_marker.read_text()}"
        topic_dir = self._folder(side)
        for file_name in Location(self.spark, staging_dir).file_names():
            destination = Location(self.spark, f"{topic_dir}/{file_name}")
            Location(self.spark, f"{staging_dir}/{file_name}").move_to(destination)

    def _folder(self, side: str) -> str:
        topic_dir = f"{self._root}/{side}"
        Location(self.spark, topic_dir).make_folder()
        return topic_dir

    def _files_at_first_start(self, side: str, job_dir: str) -> list[str]:
        """Return the names of the files that existed when the job first started.

        Files are tracked by name because one moved in later can have any modification time.
        """
        manifest = Location(self.spark, f"{job_dir}/earlier-{side}.json")
        if not manifest.read_text():
            files = self.spark.read.format("binaryFile").load(self._folder(side))
            rows = files.select("_metadata.file_name").collect()
            manifest.write_text(json.dumps([row.file_name for row in rows]))
        return json.loads(manifest.read_text())
