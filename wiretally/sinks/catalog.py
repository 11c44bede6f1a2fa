"""Table store backed by the Spark catalog, so other applications can query tables by name."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wiretally.session import temporary_conf
from wiretally.sinks.store import Store, validate_table_name

# For catalog tables the overwrite mode can only be set on the session. Writes are serialized
# because picking up another thread's mode would overwrite too many or too few partitions.
_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
_WRITE_LOCK = threading.Lock()


class CatalogStore(Store):
    """Stores Parquet tables in a catalog database, by default the current one.

    Data files are written under `root`, which defaults to the database location. Tables are
    external because Spark cannot create a managed table over files left by an interrupted write.
    """

    def __init__(
        self, spark: SparkSession, database: str | None = None, root: str | None = None
    ):
        super().__init__(spark)
        self.database = database or spark.catalog.currentDatabase()
        self.root = root or spark.catalog.getDatabase(self.database).locationUri

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def is_partitioned(self, table: str, partition_by: Sequence[str]) -> bool:
        if not self.exists(table):
            return False
        columns = self.spark.catalog.listColumns(self._name(table))
        return [column.name for column in columns if column.isPartition] == list(
            partition_by
        )

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._save(table, rows.sparkSession, rows.write.partitionBy(*partition_by))

    def replace_bucketed(self, table: str, rows: DataFrame, key: str) -> None:
        """Overwrite the table, bucketed and sorted by `key` to avoid a shuffle in joins on it."""
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        self._save(table, rows.sparkSession, writer)

    def _save(self, table: str, session: SparkSession, writer: DataFrameWriter) -> None:
        with _WRITE_LOCK, temporary_conf(session, {_OVERWRITE_MODE_KEY: "static"}):
            path = f"{self.root}/{table}"
            writer.saveAsTable(
                self._name(table), format="parquet", mode="overwrite", path=path
            )

    def _overwrite_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        aligned_df = rows.select(*self.read(table).columns)
        with _WRITE_LOCK, temporary_conf(
            rows.sparkSession, {_OVERWRITE_MODE_KEY: "dynamic"}
        ):
            aligned_df.write.insertInto(self._name(table), overwrite=True)

    def _name(self, table: str) -> str:
        """Qualify the table name so that a temporary view cannot shadow it."""
        return f"{self.database}.{validate_table_name(table)}"
