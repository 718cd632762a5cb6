"""Load snapshot files and keep the derived tables in sync."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, to_json

from casewire.analytics import countries, quality
from casewire.analytics.areas import AREA_KEYS, get_confirmed_counts
from casewire.functions.dates import include_adjacent_days
from casewire.jobs.store import Store
from casewire.operators.compare import (
    collect_distinct_days,
    diff_tables,
    select_days,
    where_present,
)
from casewire.schemas import COUNTS
from casewire.sources.snapshot_files import ALL_COLUMNS, LandedFiles, parse_files
from casewire.workspace.scratch import materialize


def load_files(
    files: LandedFiles,
    store: Store,
    required_days: Sequence[date] = (),
    columns: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Return valid rows from landed files; quarantine bad files and lines in `snapshot_files`."""
    parsed = parse_files(files, required_days, columns)
    store.quarantine("snapshot_files").add(parsed.rejects)
    return parsed.rows


def ingest_files(files: LandedFiles, store: Store) -> None:
    """Load files into `ingested_snapshots`, recording each row's source file path.

    Each date partition is fully overwritten, so pass all files for a date together.
    """
    store.ingested_snapshots.replace_days(load_files(files, store))


def merge_into_history(files: LandedFiles, store: Store) -> list[date]:
    """Add or overwrite `history` partitions from landed files and return the dates written.

    All files are parsed before any partition is overwritten. Dates with no rows are left unchanged.
    """
    snapshots = load_files(files, store)
    store.history.replace_days(snapshots)
    return collect_distinct_days(snapshots)


def rebuild_country_growth(history: DataFrame, store: Store) -> None:
    """Recompute `country_growth` for every day in the history."""
    store.country_growth.replace_days(countries.compute_daily_growth(history))


def refresh_country_growth(
    history: DataFrame, changed_days: Iterable[date], store: Store
) -> DataFrame:
    """Incrementally refresh `country_growth` for the changed days and return the diff.

    A changed day affects its own growth and the next day's. Only those partitions are rewritten,
    and reads are limited to them and the day before each.
    """
    affected_days = include_adjacent_days(changed_days, 1)
    recomputed = countries.compute_daily_growth(
        select_days(history, include_adjacent_days(affected_days, -1))
    )
    recomputed = materialize(select_days(recomputed, affected_days))
    stored = store.country_growth.read_days(affected_days)
    changes = materialize(
        diff_tables(recomputed, stored, countries.COUNTRY_DAY_KEYS).selectExpr(
            *countries.COUNTRY_DAY_KEYS,
            "growth_y AS old_growth",
            "growth_x AS new_growth",
            "change_type",
        )
    )
    store.country_growth.replace_days(recomputed, affected_days)
    return changes


def write_clean_history(snapshots: DataFrame, store: Store) -> None:
    """Deduplicate by area and day into `clean_history`, quarantining rows with a null area key."""
    store.quarantine("unkeyed_rows").add(
        snapshots.where("combined_key IS NULL").select(
            col("report_date").cast("string").alias("source"),
            lit("no_combined_key").alias("reason"),
            to_json(struct("*")).alias("payload"),
        )
    )
    store.clean_history.replace_days(quality.deduplicate_snapshots(snapshots))


def write_area_series(
    snapshots: DataFrame, table: str, n_buckets: int, store: Store
) -> DataFrame:
    """Store each area's daily counts as a catalog table bucketed by area, and return it.

    The per-area functions in `analytics.areas` accept this table in place of the snapshots. Each
    area's rows are already co-located, so the shuffle cost is paid once here for all of them.
    """
    (
        get_confirmed_counts(snapshots)
        .repartition(n_buckets, *AREA_KEYS)
        .write.bucketBy(n_buckets, *AREA_KEYS)
        .sortBy(*AREA_KEYS, "report_date")
        .saveAsTable(table, "parquet", "overwrite", path=store.path("area_series"))
    )
    return store.spark.table(table)


def upsert_area_latest(batch: DataFrame, store: Store) -> None:
    """Upsert a batch of snapshot rows into `area_latest`, writing only the changed areas.

    The merge uses only max and min, so it is idempotent and independent of batch order.
    Stored row versions are filtered to the batch's areas before being shuffled.
    """
    table = store.area_latest
    dated_counts = struct("report_date", *COUNTS)
    incoming = materialize(
        where_present(batch, *AREA_KEYS)
        .groupBy(*AREA_KEYS)
        .agg(
            F.min("report_date").alias("first_date"),
            F.max(dated_counts).alias("figures"),
        )
    )
    matched = table.read(
        narrow=lambda versions: versions.join(incoming, AREA_KEYS, "left_semi")
    )
    stored = matched.select(
        *AREA_KEYS,
        col("first_date").alias("stored_first"),
        dated_counts.alias("stored"),
    )
    table.upsert(
        incoming.join(stored, AREA_KEYS, "left")
        .where("stored IS NULL OR figures > stored OR first_date < stored_first")
        .withColumn("figures", greatest("figures", "stored"))
        .select(
            *AREA_KEYS,
            least("first_date", "stored_first").alias("first_date"),
            "figures.*",
        )
    )
