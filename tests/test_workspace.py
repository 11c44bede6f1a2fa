"""Tests for scratch storage of intermediate results and isolation of the caller's Spark session."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, length

from tests.samples import make_df
from wiretally.files import Location
from wiretally.session import clone_session, temporary_conf, get_conf_bytes
from wiretally.workspace import (
    release_scratch_tables,
    create_scratch_dir,
    create_scratch_table,
    get_shared_root,
    materialize_with_stats,
)


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(create_scratch_dir(spark, "test")).parent == Path(checkpoint_dir)


def test_get_shared_root_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    session = clone_session(spark, {})
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    monkeypatch.setattr(session.conf, "get", conf.get)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session)


def test_existing_dir_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make_temporary_folder()


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/own")
    tables = create_scratch_table(spark.range(1)), spark.read.parquet(f"{tmp_path}/own")
    files = [Location(spark, table.inputFiles()[0]) for table in tables]
    release_scratch_tables(*tables)
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert [file.exists() for file in files] == [False, True]


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    df = make_df(spark, [("x" * 5_000,), (None,)], "name string")
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "4kb"}):
        assert materialize_with_stats(
            df.select(length("name").alias("size"))
        ).fits_broadcast()
        assert not materialize_with_stats(df).fits_broadcast()
        assert not materialize_with_stats(
            df.select(array("name").alias("names"))
        ).fits_broadcast()


def test_temporary_conf_restores_values_after_error(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with pytest.raises(ZeroDivisionError), temporary_conf(spark, {key: "3m"}):
        assert get_conf_bytes(spark, key) == 3 * 2**20
        raise ZeroDivisionError
    assert get_conf_bytes(spark, key) == 128 * 2**20


def test_clones_session_with_application_level_conf(spark):
    conf = {
        "spark.executor.memory": "3g",
        "spark.sql.ansi.enabled": "false",
        "fs.own": "kept",
    }
    original = spark.newSession()
    SparkSession(spark.sparkContext, original._jsparkSession, conf)
    assert original.conf.get("spark.executor.memory") == "3g"

    clone = clone_session(original, {"spark.sql.shuffle.partitions": "3"})
    assert (
        clone.conf.get("spark.sql.ansi.enabled") == "false"
        and clone.conf.get("fs.own") == "kept"
    )
    assert clone.conf.get("spark.sql.shuffle.partitions") == "3"
    assert original.conf.get("spark.sql.shuffle.partitions") == "8"
