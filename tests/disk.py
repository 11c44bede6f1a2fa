"""Helpers for measuring the disk usage of a job's shuffle and checkpoint files."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Event
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")


def measure_peak_disk_usage(
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run `job` and return its result and its peak sampled disk usage in bytes."""
    directories = [
        spark.conf.get(key) for key in ("spark.local.dir", "spark.checkpoint.dir")
    ]
    existing_files = _file_sizes(directories)
    job_done = Event()

    def get_current_usage() -> int:
        return sum(
            size
            for path, size in _file_sizes(directories).items()
            if path not in existing_files
        )

    def poll_peak_usage() -> int:
        peak = 0
        while not job_done.wait(0.1):
            peak = max(peak, get_current_usage())
        return max(peak, get_current_usage())

    with ThreadPoolExecutor(1) as pool:
        peak_future = pool.submit(poll_peak_usage)
        try:
            result = job()
        finally:
            job_done.set()
        return result, peak_future.result()


def _file_sizes(directories: list[str]) -> dict[str, int]:
    sizes = {}
    for directory in directories:
        for parent, _, names in os.walk(directory):
            for path in (os.path.join(parent, name) for name in names):
                with suppress(FileNotFoundError):
                    sizes[path] = os.path.getsize(path)
    return sizes
