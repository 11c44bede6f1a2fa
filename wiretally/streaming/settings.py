"""Streaming job settings that are fixed on the first run and must not change across restarts."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace

from pyspark.sql import SparkSession

from wiretally.files import Location

# Target bytes of stored messages per state partition.
_BYTES_PER_TASK = 2**17
# Heap bytes to budget for state per byte of stored messages.
_HEAP_PER_BYTE = 100
_MAX_DEFAULT_SPLIT = 4


@dataclass(frozen=True)
class StreamSettings:
    """State store and output partitioning settings for a streaming job.

    Attributes:
        lateness: Watermark delay in seconds: how far a message's `received_at` may lag behind
            the latest one seen. Older state is evicted.
        state_partitions: Number of state partitions; None uses the session's shuffle partitions.
        state_on_disk: Whether to store state in RocksDB instead of on the executor heap.
        partition_seconds: Time range covered by one output table partition. Each micro-batch
            rewrites the partitions it changes, so this should roughly match a micro-batch's range.
        buckets: Number of partitions for a non-windowed output table.
        join_split: Salt buckets per host on each side of the relay joins. Salting reduces skew
            from hot hosts but multiplies the state. None picks 1 to 4 based on the number of
            state partitions.
        busy_hosts: Higher salt bucket counts for known high-traffic addresses, one for their
            source messages and one for their destination messages.
    """

    lateness: int = 60
    state_partitions: int | None = None
    state_on_disk: bool = True
    partition_seconds: int = 60
    buckets: int = 64
    join_split: int | None = None
    busy_hosts: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def sized_for(cls, spark: SparkSession, input_bytes: int) -> "StreamSettings":
        """Return settings tuned to the input size; small inputs use few tasks and on-heap state."""
        num_partitions = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(input_bytes / _BYTES_PER_TASK),
        )
        executors = spark._jsc.sc().statusTracker().getExecutorInfos()
        min_heap_bytes = min(
            (executor.totalOnHeapStorageMemory() for executor in executors), default=0
        )
        fits_in_heap = input_bytes * _HEAP_PER_BYTE <= min_heap_bytes
        return cls(
            state_partitions=max(1, num_partitions), state_on_disk=not fits_in_heap
        )

    @classmethod
    def load(cls, spark: SparkSession, job_dir: str) -> "StreamSettings | None":
        """Load the settings saved in `job_dir`, or return None if the job has never started."""
        settings_json = Location(spark, f"{job_dir}/settings.json").read_text()
        if not settings_json:
            return None
        # Jobs started before `join_split` was introduced did not salt their joins.
        values = {"join_split": 1} | json.loads(settings_json)
        return cls(**{setting.name: values[setting.name] for setting in fields(cls)})

    def completed(self, spark: SparkSession) -> "StreamSettings":
        """Return a copy with defaults resolved for any unset values."""
        num_partitions = self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        # With this many salt buckets, a host with a third of all messages adds about as much load
        # to a task as all other hosts combined.
        salt_buckets = min(math.ceil(math.sqrt(num_partitions / 3)), _MAX_DEFAULT_SPLIT)
        return replace(
            self,
            state_partitions=num_partitions,
            join_split=self.join_split or salt_buckets,
        )

    def save(self, spark: SparkSession, job_dir: str) -> None:
        Location(spark, f"{job_dir}/settings.json").write_text(json.dumps(asdict(self)))
