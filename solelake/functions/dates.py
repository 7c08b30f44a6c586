"""Day-first order dates.

Dates arrive as ``d/M/yyyy`` text: day and month of one or two digits, a
four-digit year, nothing around them, and a real calendar date. Month and
day names are the full English ones, independent of the JVM locale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(col: Column | str) -> Column:
    """The date, or NULL when the text is not a valid day-first date. Never fails."""
    c = _col(col)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))


def is_day_first_date(col: Column | str) -> Column:
    """True for a valid day-first date, False otherwise (NULL for a NULL cell)."""
    c = _col(col)
    return F.when(c.isNotNull(), parse_day_first(c).isNotNull())


def require_day_first(col: Column | str, label: str = "order_date") -> Column:
    """The parsed date; a non-NULL cell that is not a valid date fails the job."""
    c = _col(col)
    parsed = parse_day_first(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {label} (expected d/M/yyyy): "), c)),
    ).otherwise(parsed).cast("date")


def calendar_names(date_col: Column | str) -> dict[str, Column]:
    """Year, full month name and full day name of a date column; NULL with the date."""
    d = _col(date_col)
    return {
        "year": F.year(d),
        "month": F.date_format(d, "MMMM"),
        "day_of_week": F.date_format(d, "EEEE"),
    }


def utc_wall_time(df: DataFrame, column: str) -> Column:
    """The timestamp shifted so that calendar functions read its UTC fields in any session time zone."""
    return F.to_utc_timestamp(F.col(column), df.sparkSession.conf.get("spark.sql.session.timeZone"))
