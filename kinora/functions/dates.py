"""Date helpers: strict log-date parsing, date parts, epoch days and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names, spelled as the warehouse has always stored them ("Autum"),
# and the months of each; every other month, and NULL, is winter.
SEASONS = {"spring": "Spring", "summer": "Summer", "autumn": "Autum", "winter": "Winter"}
SEASON_MONTHS = [("spring", 3, 5), ("summer", 6, 8), ("autumn", 9, 11)]


def parse_log_date(text: Column, fmt: str = "MM-dd-yyyy") -> Column:
    """Parse a log date written exactly as two-digit month, day and four-digit year.

    Anything else (another layout, blanks around it, single digits) or an
    impossible date such as 02-30-2021 gives NULL instead of failing the job.
    """
    shape = "^[0-9]{2}-[0-9]{2}-[0-9]{4}$" if fmt == "MM-dd-yyyy" else None
    parsed = F.try_to_date(text, fmt)
    if shape is None:
        return parsed
    return F.when(text.rlike(shape), parsed)


def season(month: Column, labels: dict[str, str] = SEASONS) -> Column:
    """Season of a month number: 3-5 spring, 6-8 summer, 9-11 autumn, else winter.

    NULL and out-of-range months fall through to winter.
    """
    result = None
    for name, first, last in SEASON_MONTHS:
        test = month.between(first, last)
        label = F.lit(labels[name])
        result = F.when(test, label) if result is None else result.when(test, label)
    return result.otherwise(F.lit(labels["winter"]))


def date_parts(date: Column) -> list[Column]:
    """Day of month, month and year of ``date`` as BIGINT columns."""
    return [
        F.dayofmonth(date).cast("long").alias("day"),
        F.month(date).cast("long").alias("month"),
        F.year(date).cast("long").alias("year"),
    ]


def epoch_days_to_date(days: Column) -> Column:
    """Days since 1970-01-01 to a DATE (for dates stored as integers)."""
    return F.date_from_unix_date(days.cast("int"))


def date_to_epoch_days(date: Column) -> Column:
    """A DATE as whole days since 1970-01-01; NULL stays NULL."""
    return F.unix_date(date)
