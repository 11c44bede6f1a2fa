"""Replay recorded topics as a streaming source, for backfills or testing jobs on known traffic."""

import json
import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiretally.files import Location
from wiretally.operators.combining import union_all
from wiretally.schemas import MESSAGE_SCHEMA
from wiretally.session import temporary_conf
from wiretally.sources.topics import MAX_FILE_AGE_OPTIONS, END_OF_INPUT, MessageSource
from wiretally.workspace import create_scratch_dir

SLICE_BYTES_PER_CORE = 16 * 2**20

_CORES_PER_FILE = 8
# Small row groups let several cores read one file in parallel.
_ROW_GROUP_BYTES = 2 * 2**20
# With Spark's default of 100 samples per partition, range boundaries vary between runs even for
# a short recording.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "2000"
}
_MAX_TIMESTAMP = "9000-01-01 00:00:00Z"


class RecordedFeed(MessageSource):
    """Replays Parquet message tables, one per side, preserving the recorded `received_at`.

    The recording is range-partitioned into files by arrival time. Jobs read them in order, one
    slice of a few files per micro-batch, so neither a batch nor the state has to hold all the data.
    The files are stored in `folder`. A new instance on the same folder resumes the replay. It
    raises if the recording has changed, since the jobs have advanced past the new messages' times.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        min_slices: int = 1,
        folder: str | None = None,
    ):
        super().__init__(spark)
        self.folder = folder or create_scratch_dir(spark, "recording")
        summaries = {
            side: Location(spark, path).summary() for side, path in paths.items()
        }
        self.size = sum(summary["bytes"] for summary in summaries.values())
        plan_file = Location(spark, f"{self.folder}/slices.json")
        if not plan_file.read_text():
            plan_file.write_text(
                json.dumps(self._cut(paths, min_slices) | {"content": summaries})
            )
        self._plan = json.loads(plan_file.read_text())
        if self._plan["content"] != summaries:
            raise ValueError(
                f"The recording has changed since {self.folder} began to play it"
            )

    @property
    def slices(self) -> int:
        return self._plan["slices"]

    def messages(self, side: str, skip_existing_for: str | None = None) -> DataFrame:
        """Stream one recorded topic. Nothing is skipped: replay begins after the job starts."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            **MAX_FILE_AGE_OPTIONS
        )
        rate_limited_reader = reader.option(
            "maxFilesPerTrigger", self._plan["files_per_slice"]
        )
        return rate_limited_reader.parquet(f"{self.folder}/delivered/{side}")

    def clock(self, job_dir: str) -> DataFrame:
        """Stream the `end_input` heartbeat. Until then, only messages advance the watermark."""
        heartbeat_dir = f"{job_dir}/{END_OF_INPUT}".rpartition("/")[0]
        Location(self.spark, heartbeat_dir).make_folder()
        return self.spark.readStream.schema("received_at timestamp").csv(heartbeat_dir)

    def end_input(self, job_dir: str) -> None:
        """Write the end-of-input marker for a job that has read all slices."""
        Location(self.spark, f"{job_dir}/{END_OF_INPUT}").write_text(_MAX_TIMESTAMP)

    def deliver(self, num_slices: int) -> None:
        """Move any staged files of the first `num_slices` slices to the input directories."""
        for side in self._plan["content"]:
            staging_dir = f"{self._plan['waiting']}/side={side}"
            for name in Location(self.spark, staging_dir).file_names():
                index = int(name.split("-")[1])
                if (
                    num_slices >= self.slices
                    or index < num_slices * self._plan["files_per_slice"]
                ):
                    file = Location(self.spark, f"{staging_dir}/{name}")
                    # Spark's file source processes files in order of modification time.
                    file.set_time(index + 1)
                    file.move_to(
                        Location(self.spark, f"{self.folder}/delivered/{side}/{name}")
                    )

    def _cut(self, paths: Mapping[str, str], min_slices: int) -> dict:
        """Stage numbered files, using the same time boundaries to keep all sides aligned."""
        cores = self.spark.sparkContext.defaultParallelism
        num_slices = max(
            min_slices, math.ceil(self.size / (SLICE_BYTES_PER_CORE * cores))
        )
        files_per_slice = math.ceil(cores / _CORES_PER_FILE)
        staging_dir = f"{self.folder}/waiting-{uuid.uuid4().hex}"
        reader = self.spark.read.schema(MESSAGE_SCHEMA)
        side_dfs = (
            reader.parquet(paths[side]).withColumn("side", lit(side)) for side in paths
        )
        with temporary_conf(self.spark, _RANGE_SAMPLING_CONF):
            (
                union_all(side_dfs)
                .repartitionByRange(num_slices * files_per_slice, "received_at")
                .write.option("parquet.block.size", _ROW_GROUP_BYTES)
                .parquet(staging_dir, partitionBy="side")
            )
        for side in paths:
            Location(self.spark, f"{self.folder}/delivered/{side}").make_folder()
            if not Location(self.spark, f"{staging_dir}/side={side}").exists():
                # Write an empty file to trigger the first micro-batch, which creates a job's table.
                reader.parquet(paths[side]).limit(0).write.parquet(
                    f"{staging_dir}/side={side}"
                )
        return {
            "waiting": staging_dir,
            "slices": num_slices,
            "files_per_slice": files_per_slice,
        }
