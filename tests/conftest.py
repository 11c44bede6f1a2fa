import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import samples
from wiretally.session import JOB_CONF, temporary_conf
from wiretally.sinks import CatalogStore, FolderStore, JdbcStore

# Force large-data query plans on small inputs: no auto broadcast joins or partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    # On inputs this small, the JVM's optimising JIT compiler costs more time than it saves.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    conf = {
        **JOB_CONF,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={base_dir}",
        "spark.local.dir": str(base_dir / "local"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        # RocksDB would otherwise preallocate about 70 MB of disk per state partition.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    # Retry failed tasks, as on a cluster.
    session = SparkSession.builder.master("local[*, 2]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the datasets sf0.01 and sf0.1", False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def usual_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"),
        flows=samples.make_edge_case_flows(),
        exports=samples.make_edge_case_exports(),
        src=samples.make_edge_case_messages("src"),
        dst=samples.make_edge_case_messages("dst"),
        captured=samples.make_edge_case_packets(),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def remote_folder(spark, tmp_path) -> Iterator[str]:
    """Yield a ViewFS URI for `tmp_path` that only this session's Hadoop config can resolve."""
    cluster = f"cluster{uuid.uuid4().hex}"
    mount_conf = {f"fs.viewfs.mounttable.{cluster}.link./data": tmp_path.as_uri()}
    with temporary_conf(spark, mount_conf):
        yield f"viewfs://{cluster}/data"


@pytest.fixture
def catalog(spark) -> CatalogStore:
    database = f"db{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return CatalogStore(spark, database)


@pytest.fixture
def jdbc(spark) -> JdbcStore:
    """Return a JDBC store backed by an in-memory database, using the Derby bundled with Spark."""
    # Dummy credentials for tests only.
    credentials = {"user": "tester", "password": "made-up"}
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **credentials}
    return JdbcStore(
        spark, f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true", options
    )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with temporary_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def either_size(spark, request) -> Iterator[None]:
    with temporary_conf(spark, request.param):
        yield
