"""Date and timestamp helpers that are independent of the session's time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    lpad,
    pmod,
    quarter,
    timestamp_micros,
    unix_micros,
)

from lendloom.functions import sql

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_MICROS_PER_HOUR = 3_600_000_000


def parse_month(column: str) -> Column:
    """Parse text like ``Dec-2015`` to the first day of the month, ignoring case; null if invalid."""
    trimmed = f"trim({sql.name(column)})"
    is_valid = rf"{trimmed} RLIKE r'^(?i:{_MONTHS.replace(',', '|')})-[0-9]{{4}}\z'"
    # Valid month names are ASCII, so use translate to avoid Unicode case mapping.
    month_name = f"translate(left({trimmed}, 3), '{_MONTHS.upper()}', '{_MONTHS}')"
    year = f"int(substr({trimmed}, 5))"
    month = f"find_in_set({month_name}, '{_MONTHS}')"
    return expr(f"IF({is_valid}, make_date({year}, {month}, 1), NULL)")


def month_number(date_col: Column | str) -> Column:
    """Return months since year 0. Differences count month boundaries, not elapsed months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label like ``2015Q1``. Labels sort chronologically."""
    return concat_ws("Q", lpad(F.year(date_col), 4, "0"), quarter(date_col))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({sql.name(timestamp_col)})"
    micros_per_day = 24 * _MICROS_PER_HOUR
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"
    )


def utc_hour(timestamp_col: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))
