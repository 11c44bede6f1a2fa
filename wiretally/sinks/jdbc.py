"""Table store backed by a relational database, for serving dashboards."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from wiretally.operators.combining import union_all
from wiretally.sinks.store import (
    Store,
    validate_table_name,
    list_partitions,
    with_batch_id,
)
from wiretally.workspace import cached

# Limit concurrent connections. Spark opens one per task, which would exceed the database's limit.
_MAX_CONNECTIONS = 8
_MAX_KEY_LENGTH = 16_000


class JdbcStore(Store):
    """Stores tables in a JDBC database such as PostgreSQL.

    `options` are Spark JDBC options, including `user` and `password`. The JDBC driver jar must
    be on Spark's classpath. Column names are quoted with ANSI SQL double quotes.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self._url = url
        self._options = {"numPartitions": str(_MAX_CONNECTIONS), **(options or {})}

    def exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as tables:
                while tables.next():
                    if tables.getString("TABLE_NAME") == name:
                        return True
        return False

    def is_partitioned(self, table: str, partition_by: Sequence[str]) -> bool:
        return self.exists(table) and set(partition_by) <= set(
            self._select(validate_table_name(table)).columns
        )

    def read(self, table: str) -> DataFrame:
        """Read a table; streaming tables are read in parallel by `batch_id` range."""
        df = self._select(validate_table_name(table))
        if "batch_id" not in df.columns:
            return df
        (max_id,) = self._select(
            f'(SELECT MAX("batch_id") AS latest FROM {table}) AS t'
        ).first()
        num_partitions = int(self._options["numPartitions"])
        bounds = {
            "lowerBound": 0,
            "upperBound": (max_id or 0) + 1,
            "numPartitions": num_partitions,
        }
        reader = self.spark.read
        return reader.jdbc(
            self._url, table, "batch_id", properties=self._options, **bounds
        )

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Push the counts down to the database to avoid transferring rows."""
        return union_all(
            self._select(
                f"(SELECT COUNT(*) AS n FROM {validate_table_name(table)}) AS t"
            ).select(
                lit(table).alias("result_table"),
                col("n").cast("bigint").alias("row_count"),
            )
            for table in tables
        )

    def read_partitions(self, table: str, partitions: Sequence[Row]) -> DataFrame:
        """Read the given partitions in parallel, with one query per partition."""
        predicates = [_partition_predicate(partition) for partition in partitions] or [
            "1 = 0"
        ]
        df = self.spark.read.jdbc(
            self._url,
            validate_table_name(table),
            predicates=predicates,
            properties=self._options,
        )
        return df.coalesce(int(self._options["numPartitions"]))

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(table, rows, "overwrite")

    def replace_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        if self.exists_partitioned(table, ["batch_id"]):
            self._delete(table, [Row(batch_id=batch_id)])
        self._write(table, with_batch_id(rows, batch_id), "append")

    def update_rows(
        self, table: str, rows: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Upsert rows in a single transaction, using `<table>_changes` as a staging table."""
        changes = with_batch_id(rows, batch_id)
        staging_table = f"{table}_changes"
        # Some databases cannot compare Spark's default JDBC string type, so keys use VARCHAR.
        string_keys = (key for key in keys if (key, "string") in rows.dtypes)
        column_types = (f"{key} VARCHAR({_MAX_KEY_LENGTH})" for key in string_keys)
        write_options = {"createTableColumnTypes": ", ".join(column_types) or None}
        self._write(staging_table, changes, "overwrite", **write_options)
        if not self.exists(table):
            self._write(table, changes.limit(0), "append", **write_options)
        key_match = " AND ".join(
            f'{staging_table}."{key}" = {table}."{key}"' for key in keys
        )
        self._execute(
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {key_match})",
            f"INSERT INTO {table} SELECT * FROM {staging_table}",
        )

    def _overwrite_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        with cached(rows):
            self._delete(table, list_partitions(rows, partition_by))
            self._write(table, rows, "append")

    def _write(
        self, table: str, rows: DataFrame, mode: str, **defaults: str | None
    ) -> None:
        options = {
            key: value for key, value in defaults.items() if value
        } | self._options
        rows.write.jdbc(
            self._url, validate_table_name(table), mode=mode, properties=options
        )

    def _select(self, source: str) -> DataFrame:
        return self.spark.read.jdbc(self._url, source, properties=self._options)

    def _delete(self, table: str, partitions: Sequence[Row]) -> None:
        self._execute(
            *(
                f"DELETE FROM {table} WHERE {_partition_predicate(row)}"
                for row in partitions
            )
        )

    def _execute(self, *sql_statements: str) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in sql_statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        # DriverManager only discovers drivers whose jar was on the classpath at JVM startup.
        driver_class = self._options.get("driver")
        if driver_class:
            connect = getattr(jvm, driver_class)().connect
        else:
            connect = jvm.java.sql.DriverManager.getConnection
        with closing(connect(self._url, properties)) as connection:
            yield connection


def _partition_predicate(partition: Row) -> str:
    def build_condition(name: str, value: int | str | None) -> str:
        if isinstance(value, str):
            value = "'" + value.replace("'", "''") + "'"
        return f'"{name}" IS NULL' if value is None else f'"{name}" = {value}'

    return " AND ".join(
        build_condition(name, value) for name, value in partition.asDict().items()
    )
