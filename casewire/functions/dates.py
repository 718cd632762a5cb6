"""Report dates, file name dates, and timestamp arithmetic independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_sub,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    trunc,
    when,
)

# Snapshot file names use month-first dates; report labels use day-first dates.
FILE_DATE_FORMAT = "MM-dd-yyyy"
LABEL_DATE_FORMAT = "dd-MM-yyyy"

_DATED_FILE_PATTERN = r"(?s)\A(?:.*/)?(\d{2})-(\d{2})-(?!0000)(\d{4})\.csv\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
_MONTH_FIRST_TIME_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})\z"


def get_report_days(run_date: date) -> tuple[date, date]:
    """Return the report date for a run and the previous date it is compared with."""
    return run_date - timedelta(days=1), run_date - timedelta(days=2)


def include_adjacent_days(days: Iterable[date], offset_days: int) -> set[date]:
    """Return the given dates plus each date shifted by `offset_days`."""
    return {day + timedelta(days=offset) for day in days for offset in (0, offset_days)}


def file_name(day: date) -> str:
    """Return the snapshot file name for a date."""
    return f"{day:%m-%d-%Y}.csv"


def report_label(day: Column) -> Column:
    """Format a date for display in the report."""
    return date_format(day, LABEL_DATE_FORMAT)


def report_date_columns(run_date: Column) -> dict[str, Column]:
    """Return a run's current and previous file names and its report label, for `withColumns`."""

    def build_file_name(days_back: int) -> Column:
        day = date_sub(run_date, days_back)
        return concat(date_format(day, FILE_DATE_FORMAT), lit(".csv"))

    return {
        "current_file": build_file_name(1),
        "previous_file": build_file_name(2),
        "label": report_label(date_sub(run_date, 1)),
    }


def file_date(path: Column) -> Column:
    """Parse the date from a snapshot file name; return null if the name or date is invalid."""
    as_iso = regexp_replace(path, _DATED_FILE_PATTERN, "$3-$1-$2")
    return when(path.rlike(_DATED_FILE_PATTERN), as_iso).try_cast("date")


def parse_last_update(text: Column) -> Column:
    """Read `2021-03-04 21:05:09`, the same with a `T`, or `3/4/21 21:05`; anything else is null."""
    reordered = regexp_replace(text, _MONTH_FIRST_TIME_PATTERN, "20$3-$1-$2 $4:$5:00")
    as_iso = when(text.rlike(_ISO_TIME_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_TIME_PATTERN), reordered
    )
    return as_iso.try_cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def floor_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a `timestamp_ntz` down to a multiple of `minutes` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    since_midnight = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return timestamp.cast("date").cast("timestamp_ntz") + since_midnight


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two `timestamp_ntz` values as a microsecond-precision decimal."""
    return (end - start).cast("decimal(20,6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`, or null outside the years 1970 to 9999."""
    timestamp = lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(secs=seconds)
    return when(seconds.between(0, 253_402_300_799), timestamp)
