"""The subscriber registry, backed by either files or a relational database."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Protocol
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from casewire import schemas
from casewire.operators.compare import filter_new_rows
from casewire.operators.ids import distinct_ids
from casewire.storage.journal import Journal
from casewire.workspace.scratch import materialize, materialize_and_count

# SQLSTATE codes for "no such table": PostgreSQL, Derby, Derby (missing schema), MySQL and H2.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "42X05", "42Y07", "42S02"}
# The connection property that enforces TLS for each JDBC driver.
_TLS_PROPERTIES = {
    "postgresql": ("sslmode", "require"),
    "mysql": ("sslMode", "REQUIRED"),
    "mariadb": ("sslMode", "verify-full"),
    "sqlserver": ("encrypt", "true"),
}


class Registry(Protocol):
    """A table of `chat_id` values, which may contain legacy duplicates and nulls."""

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the registry does not exist yet."""

    def append(self, ids_df: DataFrame) -> None:
        """Append the rows atomically."""

    def replace(self, ids_df: DataFrame) -> None:
        """Overwrite the registry atomically, keeping the old contents on failure."""


def register_new_chats(registry: Registry, chats_df: DataFrame) -> int:
    """Append the chats in `chats_df` that are not registered yet, and return their count.

    Nothing is written if there are no new chats, so a rerun is a no-op.
    """
    ids_df = materialize(distinct_ids(chats_df))
    new_df, count = materialize_and_count(
        filter_new_rows(ids_df, registry.read(), ["chat_id"])
    )
    if count:
        registry.append(new_df)
    return count


class FileRegistry(Journal):
    """A registry stored in a shared folder, with support for atomic overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.SUBSCRIBERS)


class DatabaseRegistry:
    """A registry stored in a JDBC table, using at most `max_connections` concurrent connections.

    `properties` holds credentials and options. TLS is required unless they or the URL override it,
    e.g. with `sslmode=disable`. The default connection count is prime, so ids that are all
    multiples of ten are still distributed across connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 7,
    ):
        self.spark = spark
        self.table = table
        self.connections = max_connections
        self._url = url
        self._properties = connection_properties(url, properties or {})

    @classmethod
    def from_environment(cls, spark: SparkSession, table: str) -> "DatabaseRegistry":
        """Connect with `CASEWIRE_JDBC_URL`, and `CASEWIRE_JDBC_USER` and `_PASSWORD` if set."""
        env_vars = {"user": "CASEWIRE_JDBC_USER", "password": "CASEWIRE_JDBC_PASSWORD"}
        credentials = {
            key: os.environ[var] for key, var in env_vars.items() if var in os.environ
        }
        return cls(spark, os.environ["CASEWIRE_JDBC_URL"], table, credentials)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, url: str) -> Iterator["DatabaseRegistry"]:
        """Yield an empty registry for a dry run, backed by a new table that is dropped on exit."""
        registry = cls(spark, url, f"chats_{uuid4().hex}")
        registry._create()
        try:
            yield registry
        finally:
            registry._execute(f"DROP TABLE {registry.table}")

    def read(self) -> DataFrame:
        """Read all rows, with one partition per connection.

        Partitions by modulo: chat ids cluster in a few narrow ranges, which skews range partitions.
        """
        if not self._exists():
            return self.spark.range(0).toDF("chat_id")
        partition_expr = f"ABS(MOD(COALESCE(chat_id, 0), {self.connections}))"
        df = self.spark.read.jdbc(
            self._url,
            self.table,
            predicates=[
                f"{partition_expr} = {index}" for index in range(self.connections)
            ],
            properties={"fetchsize": "10000", **self._properties},
        )
        return df.selectExpr("CAST(chat_id AS bigint) AS chat_id")

    def append(self, ids_df: DataFrame) -> None:
        """Insert the rows atomically."""
        self._insert(ids_df)

    def replace(self, ids_df: DataFrame) -> None:
        """Overwrite the table in one transaction. `ids_df` may be derived from its contents."""
        self._insert(ids_df, f"DELETE FROM {self.table}")

    def _insert(self, ids_df: DataFrame, *pre_statements: str) -> None:
        """Run `pre_statements` and insert the rows in a single transaction.

        Spark commits each task separately and retries failed ones, so tasks write to a staging
        table and one transaction then copies its rows to the target. Each row has a unique number,
        so that transaction can deduplicate retried task output while keeping intended duplicates.
        """
        numbered_df, count = materialize_and_count(
            ids_df.selectExpr("monotonically_increasing_id() AS row_no", "chat_id")
        )
        if not count and not pre_statements:
            return
        if not self._exists():
            self._create()
        staging = f"{self.table}_{uuid4().hex[:12]}"
        self._execute(f"CREATE TABLE {staging} (row_no BIGINT, chat_id BIGINT)")
        try:
            options = {"numPartitions": str(self.connections), "batchsize": "10000"}
            numbered_df.write.jdbc(
                self._url, staging, "append", {**options, **self._properties}
            )
            self._execute(
                *pre_statements,
                f"INSERT INTO {self.table} (chat_id) "
                f"SELECT chat_id FROM {staging} GROUP BY row_no, chat_id",
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _create(self) -> None:
        self._execute(f"CREATE TABLE {self.table} (chat_id BIGINT)")

    def _exists(self) -> bool:
        """Check for the table via Spark, which also loads a JDBC driver supplied with `--jars`."""
        try:
            self.spark.read.jdbc(self._url, self.table, properties=self._properties)
        except Py4JJavaError as error:
            if self._sql_state(error) in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def _sql_state(self, error: Py4JJavaError) -> str | None:
        cause = error.java_exception
        gateway = self.spark.sparkContext._gateway
        while cause and not is_instance_of(gateway, cause, "java.sql.SQLException"):
            cause = cause.getCause()
        return cause and cause.getSQLState()

    def _execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise


def connection_properties(url: str, props: Mapping[str, str]) -> dict[str, str]:
    """Return `props` with TLS required for known drivers, unless `props` or `url` configures it."""
    dialect = url.removeprefix("jdbc:").partition(":")[0].lower()
    if dialect not in _TLS_PROPERTIES:
        return dict(props)
    name, value = _TLS_PROPERTIES[dialect]
    configured = {key.lower() for key in (*props, *re.findall(r"[?&;](\w+)=", url))}
    return (
        dict(props)
        if configured & {name.lower(), "ssl", "usessl"}
        else {name: value, **props}
    )


def embedded_database_url(spark: SparkSession) -> str:
    """Return the URL of an in-memory Derby database for local testing. Derby ships with Spark."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "executors cannot see an embedded database; pass a JDBC URL instead"
        )
    # Prevent Derby from writing its log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return "jdbc:derby:memory:casewire;create=true"
