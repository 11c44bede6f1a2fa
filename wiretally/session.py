"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column operation costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, *, hive: bool = False) -> SparkSession:
    """Get or create the session for a CLI job; the cluster supplies the master and resources.

    With `hive`, catalog tables are registered in the Hive metastore and outlive the application.
    """
    builder = SparkSession.builder.appName(app_name).config(map=JOB_CONF)
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as `10MB`, in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the SQL config of `spark` and `overrides` applied on top."""
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # Spark rejects changes to application-wide configs, which the clone inherits anyway.
        with suppress(AnalysisException):
            clone.conf.set(key, value)
    for key, value in overrides.items():
        clone.conf.set(key, value)
    return clone


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from a `clone_session` clone to `spark`, keeping its file scan config."""
    return spark.range(0).drop("id").limit(0).unionByName(df, allowMissingColumns=True)


@contextmanager
def temporary_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL config overrides, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `action` on the items concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
