"""JDBC access to a relational database. Executors read and write the rows; only DDL runs on the driver."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.types import DecimalType, IntegralType

from wardline.functions.sql import aliased_columns
from wardline.sources.snapshots import RowCountMismatchError

URL_SETTING = "spark.wardline.jdbc.url"
BATCH_SIZE = 1_000
_PARTITIONING_PRIME = 1_009


def quote_identifier(column: str) -> str:
    """Quote and escape a column name for use in the database's SQL."""
    return '"' + column.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A JDBC database that allows up to `connections` concurrent connections.

    Columns are created with quoted identifiers, so SQL for this database must quote them too.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8

    @staticmethod
    def of_session(spark: SparkSession) -> "Database":
        """Return the database configured in `spark.wardline.jdbc.url`.

        If unset, fall back to a new in-memory Derby database. It is visible only to the process
        that opened it, so it is suitable for trying a job in local mode but not on a cluster.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return Database(spark, url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Stop Derby from writing a log file to the working directory. Errors are still raised as exceptions.
        system_properties = getattr(spark._jvm, "java.lang.System").getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return Database(
            spark, f"jdbc:derby:memory:wardline_{uuid.uuid4().hex};create=true"
        )

    def execute(self, *statements: str) -> None:
        """Run statements that return no rows, in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @property
    def is_derby(self) -> bool:
        """Whether to use Derby's SQL dialect. All other databases are treated as PostgreSQL."""
        return self.url.startswith("jdbc:derby:")

    def drop(self, *names: str) -> None:
        """Drop the given tables and views if they exist. Nothing is dropped if another view depends on one."""
        self.execute(*self.drop_statements(*names))

    def drop_statements(self, *names: str) -> list[str]:
        """Build a DROP statement for each of the given tables and views that exists."""
        object_types = {
            name.lower(): object_type for name, object_type in self._objects()
        }
        return [
            f"DROP {object_types[name.lower()]} {name}"
            for name in names
            if name.lower() in object_types
        ]

    def rename_statement(self, table: str, new_name: str) -> str:
        return (
            f"RENAME TABLE {table} TO {new_name}"
            if self.is_derby
            else f"ALTER TABLE {table} RENAME TO {new_name}"
        )

    def views(self) -> list[str]:
        """Return the sorted view names in the connection's current schema."""
        return sorted(
            name for name, object_type in self._objects() if object_type == "VIEW"
        )

    def fill_table(self, table: str, df: DataFrame) -> int:
        """Batch-insert into a new or empty table, then validate and return its row count.

        The validation also detects duplicates from a task that was retried after committing its rows.
        """
        metrics = Observation()
        partitioned_df = df.repartition(self.connections).observe(
            metrics, *aliased_columns(rows="count(*)")
        )
        partitioned_df.write.option("batchsize", BATCH_SIZE).jdbc(
            self.url, table, mode="append"
        )
        (stored_count,) = self.query(
            f"SELECT COUNT(*) AS stored_rows FROM {table}"
        ).first()
        if stored_count != metrics.get["rows"]:
            raise RowCountMismatchError(
                f"{table}: sent {metrics.get['rows']:,} rows but found {stored_count:,}"
            )
        return stored_count

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database. Intended for small result sets."""
        return self._reader().option("query", sql).load()

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a full table or view, range-partitioned on the integer `partition_column` if given.

        The outer ranges are unbounded and the first includes nulls, so each row is read exactly once.
        """
        reader = self._reader().options(dbtable=table, fetchsize=BATCH_SIZE)
        if partition_column:
            column = quote_identifier(partition_column)
            low, high = self.query(
                f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
            ).first()
            bounds = {"lowerBound": low or 0, "upperBound": (high or 0) + 1}
            reader = reader.options(
                partitionColumn=partition_column,
                numPartitions=self.connections,
                **bounds,
            )
        return reader.load()

    def read_spread(self, table: str) -> DataFrame:
        """Read a full table or view, hash-partitioned on its integer and decimal (precision <= 15) columns.

        No column needs to be evenly distributed. Falls back to a single task if no column qualifies.
        """
        table_df, hash_terms = self.read(table), []
        for column in table_df.schema:
            data_type = column.dataType
            if (
                isinstance(data_type, IntegralType)
                or isinstance(data_type, DecimalType)
                and data_type.precision <= 15
            ):
                unscaled = f"CAST({quote_identifier(column.name)} * {10 ** getattr(data_type, 'scale', 0)} AS BIGINT)"
                hash_terms.append(
                    f"ABS(MOD(COALESCE({unscaled}, 0), {_PARTITIONING_PRIME}))"
                )
        if not hash_terms:
            return table_df
        predicates = [
            f"MOD({' + '.join(hash_terms)}, {self.connections}) = {index}"
            for index in range(self.connections)
        ]
        return (
            self._reader()
            .option("fetchsize", BATCH_SIZE)
            .jdbc(self.url, table, predicates=predicates)
        )

    def _reader(self) -> DataFrameReader:
        # Disable predicate pushdown for Derby: it stores unbounded text as CLOB, which it cannot compare.
        return self.spark.read.format("jdbc").options(
            url=self.url, pushDownPredicate=not self.is_derby
        )

    def _objects(self) -> list[tuple[str, str]]:
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            objects = []
            while result_set.next():
                objects.append(
                    (
                        result_set.getString("TABLE_NAME"),
                        result_set.getString("TABLE_TYPE"),
                    )
                )
        return [
            (name, object_type)
            for name, object_type in objects
            if object_type in ("TABLE", "VIEW")
        ]

    @contextmanager
    def _transaction(self) -> Iterator:
        connection = getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(
            self.url
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
