"""Date and time helpers. Timestamps are timezone-naive, so the session time zone never shifts them."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_or_now(now: datetime | None = None) -> Column:
    """Return ``now`` as a literal for reproducible runs, or the current timestamp if it is omitted."""
    return F.lit(now.isoformat()).cast("timestamp_ntz") if now else F.localtimestamp()


def to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def format_year_month(timestamp_col: str) -> Column:
    """Format a timestamp column as year and month, e.g. 2025-03."""
    return F.date_format(to_day(timestamp_col), "yyyy-MM")


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string; return null for any other format or an invalid date."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
