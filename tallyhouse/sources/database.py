"""JDBC access to the serving database, which holds copies of the published tables."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` (e.g. user and password) are passed through to Spark's JDBC source.

    `connections` limits the number of concurrent task connections, regardless of cluster size.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _settings(self, table: str) -> dict[str, str | int]:
        defaults = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table}

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Create the table, or drop and recreate it, and load `df`, which should already be materialized.

        Tasks commit independently, so retrying a task that fails right after its commit would insert
        duplicates. The row count is therefore validated, and the load is retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(LOAD_ATTEMPTS):
            df.write.format("jdbc").options(**self._settings(table)).mode(
                "overwrite"
            ).save()
            if self.count_rows(df.sparkSession, table) == expected_count:
                return
        raise RuntimeError(
            f"Table {table} does not hold the {expected_count} rows that were loaded"
        )

    def replace_rows(self, df: DataFrame, table: str, key_column: str) -> None:
        """Upsert `df` into the table, replacing all existing rows that match on `key_column`.

        Loads a staging table, then deletes and inserts in a single transaction, so it is safe to retry.
        """
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self.replace_table(df, staging_table)
        key_column, *columns = map(
            self._dialect(spark).quoteIdentifier, [key_column, *df.columns]
        )
        with self._transaction(spark, table) as statement:
            statement.executeUpdate(
                f"CREATE INDEX {staging_table}_key ON {staging_table} ({key_column})"
            )
            match_sql = f"SELECT 1 FROM {staging_table} WHERE {staging_table}.{key_column} = {table}.{key_column}"
            statement.executeUpdate(f"DELETE FROM {table} WHERE EXISTS ({match_sql})")
            statement.executeUpdate(
                f"INSERT INTO {table} ({', '.join(columns)}) SELECT * FROM {staging_table}"
            )
            statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _transaction(self, spark: SparkSession, table: str) -> Iterator:
        """Yield a JDBC statement using Spark's connection factory. Commit on success, otherwise roll back."""
        settings = spark._jvm.PythonUtils.toScalaMap(
            {key: str(value) for key, value in self._settings(table).items()}
        )
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
        )
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._transaction(spark, table) as statement:
            try:
                statement.execute(self._dialect(spark).getTableExistsQuery(table))
            except Py4JJavaError:
                return False
        return True

    def count_rows(self, spark: SparkSession, table: str) -> int:
        return self.read_table(
            spark, f"(SELECT COUNT(*) AS n FROM {table}) counted"
        ).first()[0]

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_spec: tuple[str, object, object] | None = None,
    ) -> DataFrame:
        """Read a table, in parallel if `partition_spec` gives a numeric or date column and its approximate bounds.

        The bounds only determine the partition stride: rows outside them are still read.
        """
        reader = spark.read.format("jdbc").options(**self._settings(table))
        if partition_spec:
            column, lower_bound, upper_bound = partition_spec
            reader = reader.options(
                partitionColumn=column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
            )
        return reader.load()
