"""Date and time expressions of the budget reports.

All timestamps in the budget data are naive local times (``timestamp_ntz``); nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_year(stated: Column, version: Column, modified: Column) -> Column:
    """The stated year, else the year of the version date, else that of the modification date."""
    return F.coalesce(stated, F.year(version), F.year(modified)).cast("int")


def transaction_date(modified: Column, version: Column) -> Column:
    """The modification date, else the version date (the reverse order of ``effective_year``)."""
    return F.coalesce(modified, version)


_PLACES = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}


def format_datetime(ts: Column, pattern: str) -> Column:
    """Render ``ts`` as text by a pattern of yyyy, MMM, MM, dd, HH, mm and ss. The fields are
    taken from the naive time's own text, so the session's time zone has no say."""
    text = ts.cast("timestamp_ntz").cast("string")
    parts = []
    for part in re.split(r"(yyyy|MMM|MM|dd|HH|mm|ss)", pattern):
        if part == "MMM":
            parts.append(F.date_format(F.to_date(ts), part))
        elif part:
            parts.append(F.substring(text, *_PLACES[part]) if part in _PLACES else F.lit(part))
    return F.concat(*parts)


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def on_day(ts: Column, day) -> Column:
    """True when ``ts`` falls on the calendar date ``day``; NULL when ``ts`` is NULL."""
    return F.to_date(ts) == as_date(day)


def sent_today_flag(ts: Column, as_of) -> Column:
    """'SI' when ``ts`` falls on ``as_of``, otherwise 'NO' (also for NULL)."""
    return F.when(on_day(ts, as_of), F.lit("SI")).otherwise(F.lit("NO"))


def null_text() -> Column:
    """A text column that is always NULL (the database reads an empty literal as NULL)."""
    return F.lit(None).cast("string")


# Days to subtract from a date, indexed by weekday Monday..Sunday, for the daily report:
# the report date and the three previous weekdays (holidays are not skipped; Monday and
# Sunday report as the Saturday before).
REPORT_DATE_OFFSETS = (2, 0, 0, 0, 0, 0, 1)
PREVIOUS_1_OFFSETS = (3, 1, 1, 1, 1, 1, 2)
PREVIOUS_2_OFFSETS = (4, 4, 2, 2, 2, 2, 3)
PREVIOUS_3_OFFSETS = (5, 5, 5, 3, 3, 3, 4)


def _shift_by_weekday(day: Column, offsets) -> Column:
    table = F.array(*[F.lit(o) for o in offsets])
    return F.date_sub(day, F.element_at(table, F.weekday(day) + 1))


def report_date(day: Column) -> Column:
    """The business report date of ``day``."""
    return _shift_by_weekday(day, REPORT_DATE_OFFSETS)


def previous_weekday_labels(day: Column) -> list[Column]:
    """Labels (``MMM-dd``, English month names) of the three weekdays before ``day``."""
    return [
        F.date_format(_shift_by_weekday(day, offs), "MMM-dd")
        for offs in (PREVIOUS_1_OFFSETS, PREVIOUS_2_OFFSETS, PREVIOUS_3_OFFSETS)
    ]


def spreadsheet_serial_to_date(serial: Column) -> Column:
    """A spreadsheet day serial (days since 1899-12-30) as a date."""
    return F.date_add(F.lit(_dt.date(1899, 12, 30)), serial.cast("int"))

