"""Expressions for date keys, months, ages and age bands. All are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ciranda.settings import AGE_BANDS, CALENDAR_END, CALENDAR_START, MAX_AGE


def _date_key_sql(day: str | date) -> str:
    if isinstance(day, date):
        return f"{day:%Y%m%d}"
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def date_key(day: str) -> Column:
    """Convert a date to the integer ``yyyymmdd`` key of the calendar dimension."""
    return expr(_date_key_sql(day))


def month_label(day: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return expr(
        f"concat(lpad(string(year({day})), 4, '0'), '-', lpad(string(month({day})), 2, '0'))"
    )


def month_label_from_key(key: str) -> Column:
    """Format a ``yyyymmdd`` date key as ``yyyy-MM``."""
    return expr(f"concat(left(string({key}), 4), '-', substring(string({key}), 5, 2))")


def in_month(day: str, month: str) -> Column:
    """Check whether a date is in a ``yyyy-MM`` month, using a range filter to allow Parquet predicate pushdown."""
    month_start = date.fromisoformat(f"{month}-01")
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    return expr(f"{day} >= DATE'{month_start}' AND {day} < DATE'{next_month_start}'")


def in_calendar(day: str) -> Column:
    """Check whether a date is within the range of the calendar dimension."""
    return expr(f"{day} >= DATE'{CALENDAR_START}' AND {day} <= DATE'{CALENDAR_END}'")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ``, used to timestamp the rows that a run writes."""
    return expr(f"TIMESTAMP_NTZ'{day}'")


def age_on(birth_date: str, day: str | date) -> Column:
    """Return the number of complete years from ``birth_date`` to ``day``.

    A 29 February birthday falls on 1 March in non-leap years. A birth date after ``day`` gives the
    negated number of complete years between them.
    """
    return expr(f"int(({_date_key_sql(day)} - {_date_key_sql(birth_date)}) div 10000)")


def _fits_band_sql(age: str, start: str | int, end: str | int) -> str:
    return f"({age} >= {start} AND ({age} < {end} OR ({age} = {end} AND {end} = {MAX_AGE})))"


def fits_class_band(age: str) -> Column:
    """Check whether an age is in the band of the row's class. Only the oldest band has an inclusive upper bound."""
    return expr(_fits_band_sql(age, "faixa_etaria_inicio", "faixa_etaria_fim"))


def age_band_label(age: str) -> Column:
    """Return the standard age band label, such as ``8-10``, or null if no band matches."""
    branches = (
        f"WHEN {_fits_band_sql(age, start, end)} THEN '{start}-{end}'"
        for start, end in AGE_BANDS
    )
    return expr(f"CASE {' '.join(branches)} END")


def class_band_label() -> Column:
    """Return the age band label of the row's class."""
    return expr("concat(faixa_etaria_inicio, '-', faixa_etaria_fim)")
