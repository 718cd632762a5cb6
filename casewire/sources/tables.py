"""Readers for the tables in a data folder, each a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from casewire import schemas

TABLES = {
    "case_snapshots": schemas.CASE_SNAPSHOTS,
    "snapshot_lines": schemas.SNAPSHOT_LINES,
    "areas": schemas.AREAS,
    "countries": schemas.COUNTRIES,
    "poll_responses": schemas.POLL_RESPONSES,
    "subscribers": schemas.SUBSCRIBERS,
    "update_log": schemas.UPDATE_LOG,
    "outbox": schemas.OUTBOX,
    "send_attempts": schemas.SEND_ATTEMPTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named `TABLES` in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream one of `TABLES` from Parquet files landing anywhere under `landing_dir`."""
    return landing_reader(spark).schema(TABLES[name]).parquet(landing_dir)


def landing_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age.

    By default, Spark silently skips files more than a week older than the newest one. Lifting that
    limit means a stream tracks every file it has seen. If lateness is bounded, set
    `spark.casewire.landing.maxFileAge` (e.g. `30d`) so that older entries are evicted.
    """
    max_file_age = spark.conf.get("spark.casewire.landing.maxFileAge", "36500d")
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge=max_file_age)
