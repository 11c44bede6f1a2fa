"""Replay recorded topics through streaming jobs."""

import math
from collections.abc import Sequence
from dataclasses import replace

from wiretally.functions.epochs import DAY, MINUTE
from wiretally.sinks import Store
from wiretally.sources.recording import RecordedFeed
from wiretally.streaming.jobs import StreamJob
from wiretally.streaming.runner import StreamRunner
from wiretally.streaming.settings import StreamSettings


def replay(
    source: RecordedFeed,
    jobs: Sequence[StreamJob],
    store: Store | None,
    replace_tables: bool = False,
    stops: Sequence[int] = (),
) -> StreamRunner:
    """Replay a full recording through the jobs and return the runner for reading their results.

    The jobs use the same code and state as in a live run and cannot see future messages. All
    slices are processed in a single run, unless `stops` lists slice counts after which to stop
    and restart the jobs. Checkpoints are stored under the source's directory.
    """
    base_settings = StreamSettings.sized_for(source.spark, source.size)
    partition_seconds = max(DAY // source.slices, MINUTE)
    settings = replace(
        base_settings,
        partition_seconds=partition_seconds,
        buckets=base_settings.state_partitions,
    )
    runner = StreamRunner(
        source, store, f"{source.folder}/jobs", settings, replace_tables
    )
    for num_slices in (*stops, source.slices):
        source.deliver(num_slices)
        runner.run(jobs, time_limit=math.inf, until_idle=True)

    jobs_to_flush = [job for job in jobs if job.waits_for_silence]
    for job in jobs_to_flush:
        source.end_input(runner.folder(job))
    runner.run(jobs_to_flush, time_limit=math.inf, until_idle=True)
    return runner
