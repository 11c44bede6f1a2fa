"""Table store backed by Parquet directories."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import StructType

from wiretally.files import Location
from wiretally.sinks.store import Store, validate_table_name, with_batch_id
from wiretally.workspace import create_scratch_dir

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FolderStore(Store):
    """Stores each table in a subdirectory of `root`.

    The schema is saved alongside the data after a successful write. Without it Spark would infer
    the partition value `04` as the integer 4, and could not read an empty table at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root

    def path(self, table: str) -> str:
        return f"{self.root}/{validate_table_name(table)}"

    def exists(self, table: str) -> bool:
        return bool(self._layout(table))

    def is_partitioned(self, table: str, partition_by: Sequence[str]) -> bool:
        return self._layout(table).get("partition_by") == list(partition_by)

    def read(self, table: str) -> DataFrame:
        reader, columns = self._reader(table)
        return reader.parquet(self.path(table)).select(*columns)

    def read_partitions(self, table: str, partitions: Sequence[Row]) -> DataFrame:
        """Read the given partitions by path; a streaming table has too many to list them all."""
        paths = [f"{self.path(table)}/{_partition_path(row)}" for row in partitions]
        existing_paths = [path for path in paths if Location(self.spark, path).exists()]
        reader, columns = self._reader(table)
        return reader.parquet(*existing_paths).select(*columns)

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(table, rows, partition_by, "static")
        self._save_layout(table, rows.schema, partition_by)

    def replace_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Write directly to the partition directory to avoid the sort in a partitioned write."""
        table_exists = self.exists_partitioned(table, ["batch_id"])
        rows.write.mode("overwrite").parquet(
            f"{self.path(table)}/batch_id={batch_id:d}"
        )
        if not table_exists:
            self._save_layout(table, with_batch_id(rows, batch_id).schema, ["batch_id"])

    def _overwrite_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        self._write(table, rows, partition_by, "dynamic")

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
    ) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(self.path(table))

    def _reader(self, table: str) -> tuple[DataFrameReader, list[str]]:
        layout = self._layout(table)
        if not layout:
            raise FileNotFoundError(f"There is no table {table} in {self.root}")
        schema = StructType.fromJson(layout["schema"])
        return (
            self.spark.read.schema(schema).option("basePath", self.path(table)),
            schema.names,
        )

    def _layout(self, table: str) -> dict:
        return json.loads(self._layout_file(table).read_text() or "{}")

    def _save_layout(
        self, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        layout = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        self._layout_file(table).write_text(json.dumps(layout))

    def _layout_file(self, table: str) -> Location:
        return Location(self.spark, f"{self.path(table)}/_layout.json")


def scratch_store(spark: SparkSession) -> FolderStore:
    """Create an empty store in the shared scratch directory, kept until the application exits."""
    return FolderStore(spark, create_scratch_dir(spark, "results"))


def _partition_path(partition: Row) -> str:
    return "/".join(
        f"{name}={_NULL_PARTITION if value is None else value}"
        for name, value in partition.asDict().items()
    )
