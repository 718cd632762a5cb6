"""Storage layout for a deployment's tables."""

from pyspark.sql import SparkSession

from casewire import schemas
from casewire.storage.journal import UpsertTable
from casewire.storage.registry import FileRegistry
from casewire.storage.tables import (
    DatePartitionedTable,
    ParquetTable,
    Quarantine,
    RecipientTable,
)
from casewire.workspace.scratch import new_scratch_folder


class Store:
    """The tables under one root folder. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store for dry runs that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_folder(spark, "store"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def quarantine(self, name: str) -> Quarantine:
        return Quarantine(self.spark, self.path(f"quarantine/{name}"))

    def taken_in(self, consumer: str) -> ParquetTable:
        """Return the table of feed files already processed by `consumer`."""
        return ParquetTable(
            self.spark, self.path(f"taken_in/{consumer}"), schemas.FEED_FILES
        )

    @property
    def ingested_snapshots(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path("ingested_snapshots"), schemas.INGESTED_SNAPSHOTS
        )

    @property
    def history(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path("history"), schemas.CASE_SNAPSHOTS
        )

    @property
    def clean_history(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path("clean_history"), schemas.CLEAN_SNAPSHOTS
        )

    @property
    def area_latest(self) -> UpsertTable:
        path = self.path("area_latest")
        return UpsertTable(self.spark, path, schemas.AREA_LATEST, ["combined_key"])

    @property
    def country_growth(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path("country_growth"), schemas.COUNTRY_GROWTH
        )

    @property
    def reports(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path("reports"), schemas.REPORTS)

    @property
    def chat_messages(self) -> ParquetTable:
        return ParquetTable(
            self.spark, self.path("chat_messages"), schemas.CHAT_MESSAGES
        )

    @property
    def update_log(self) -> ParquetTable:
        return ParquetTable(self.spark, self.path("update_log"), schemas.UPDATE_LOG)

    @property
    def registry(self) -> FileRegistry:
        return FileRegistry(self.spark, self.path("registry"))

    @property
    def outbox(self) -> DatePartitionedTable:
        return RecipientTable(self.spark, self.path("outbox"), schemas.OUTBOX)

    @property
    def digest_outbox(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path("digest_outbox"), schemas.DIGESTS
        )

    @property
    def send_attempts(self) -> DatePartitionedTable:
        return RecipientTable(
            self.spark, self.path("send_attempts"), schemas.SEND_ATTEMPTS
        )
