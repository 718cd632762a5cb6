"""Plain Parquet tables with retry-safe writes. Each table assumes a single writer at a time."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from casewire import schemas
from casewire.operators.compare import collect_distinct_days, filter_new_rows
from casewire.operators.partitioning import repartition_by_day
from casewire.workspace.folders import Folder

_REJECT_KEY_COLUMNS = ("source", "reason", "payload")


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet files. With no paths, return an empty relation so Spark can prune its joins."""
    reader = spark.read.schema(schema)
    if not paths:
        return reader.parquet().limit(0)
    return reader.options(**options).parquet(*paths).select(*schema.names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`."""
    return df.select(*schema.names).to(schema)


class ParquetTable:
    """A folder of Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return read_parquet(self.spark, self.schema, paths)

    def append(self, df: DataFrame) -> None:
        """Append rows. Each task's output is visible on commit and remains if the job later fails.

        Spark's default committer would leave it staged, then silently publish it on a later append.
        """
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2"
        )
        writer.mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. A failure loses the old data, so keep `df` stored elsewhere."""
        self._writer(df).mode("overwrite").parquet(self.path)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not in the table yet. A rerun completes an interrupted write.

        `df` is evaluated more than once. If the first key increases over time, as feed ids do,
        filtering on its range lets the comparison skip nearly all existing files.
        """
        min_key, max_key = df.select(F.min(keys[0]), F.max(keys[0])).first()
        existing_df = self.read().where(col(keys[0]).between(min_key, max_key))
        self.append(filter_new_rows(df, existing_df, keys))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write


class DatePartitionedTable(ParquetTable):
    """A table partitioned by `report_date` and updated by overwriting whole partitions."""

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for `days` without listing the files of other partitions."""
        paths = [
            path
            for path in map(self._folder, set(days))
            if Folder(self.spark, path).exists()
        ]
        return read_parquet(self.spark, self.schema, paths, basePath=self.path)

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite every date partition present in `df`, leaving the others unchanged.

        Partitions listed in `days` that have no rows in `df` are truncated.
        """
        self._swap_in(self._spread(df))
        if days:
            for day in set(days).difference(collect_distinct_days(df)):
                self._write_empty(day)

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite one date partition with `df`, even if it is empty, without a shuffle."""
        folder = Folder(self.spark, self._folder(day))
        files_before = set(folder.child_names())
        self._swap_in(df.withColumn("report_date", lit(day)))
        # Every write generates new file names, so an unchanged listing means `df` was empty.
        if set(folder.child_names()) == files_before:
            self._write_empty(day)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance so a small date partition becomes one file and a large one spans many tasks."""
        return df.hint("rebalance", "report_date")

    def _swap_in(self, df: DataFrame) -> None:
        """Overwrite partitions dynamically, replacing them only after all new rows are written."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _write_empty(self, day: date) -> None:
        empty_df = self.read_days([]).drop("report_date")
        empty_df.write.mode("overwrite").parquet(self._folder(day))

    def _folder(self, day: date) -> str:
        return f"{self.path}/report_date={day.isoformat()}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).partitionBy("report_date")


class RecipientTable(DatePartitionedTable):
    """A date-partitioned table of per-recipient rows with highly repetitive text.

    The text compresses to almost nothing in a shuffle, but write tasks sort it uncompressed.
    `replace_days` therefore makes an extra pass over its input to measure partition sizes.
    """

    def _spread(self, df: DataFrame) -> DataFrame:
        return repartition_by_day(conform_to_schema(df, self.schema))


class Quarantine(ParquetTable):
    """Rejected input records, each with its source, reason, payload and occurrence count."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.REJECTS)

    def read(self) -> DataFrame:
        """Read deduplicated rejects, keeping the highest `copies` count from any single load."""
        return (
            super()
            .read()
            .groupBy(*_REJECT_KEY_COLUMNS)
            .agg(F.max("copies").alias("copies"))
        )

    def add(self, df: DataFrame) -> None:
        """Record one load's rejects idempotently. Without `copies`, each row counts as one."""
        copies = F.sum("copies") if "copies" in df.columns else count("*")
        counts_df = conform_to_schema(
            df.groupBy(*_REJECT_KEY_COLUMNS).agg(copies.alias("copies")), self.schema
        )
        new_df = counts_df.subtract(super().read())
        if not Folder(self.spark, self.path).exists() or not new_df.isEmpty():
            self.append(new_df)
