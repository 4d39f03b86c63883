"""Hourly slot columns of wide count rows and the timestamps they stand for."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A slot column: _<h1>_<m1>_<h2>_<m2><am|pm>, the suffix belonging to the slot's end.
SLOT_NAME = re.compile(r"^_(\d{1,2})_(\d{2})_(\d{1,2})_(\d{2})(am|pm)$")
# The same slot in the header of a delivered file: 11:00-12:00 PM.
SLOT_HEADER = re.compile(r"^\s*(\d{1,2}):(\d{2})\s*-\s*(\d{1,2}):(\d{2})\s*([AP]M)\s*$", re.I)


def slot_name(header: str) -> str:
    """The slot column that a file's header names; other headers stay as they are."""
    match = SLOT_HEADER.match(header)
    return f"_{'_'.join(match.groups()[:4])}{match[5].lower()}" if match else header


def is_slot(name: str) -> bool:
    return SLOT_NAME.match(name) is not None


def slot_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if is_slot(c)]


def slot_end(name: str) -> tuple[int, int]:
    """End of a slot as (hour 0-23, minute) on the row's own date.

    ``_11_00_12_00pm`` ends at 12:00 and ``_11_00_12_00am`` at 00:00 of the same date,
    so the last slot of a day is stamped at that day's start.
    """
    match = SLOT_NAME.match(name)
    if match is None:
        raise ValueError(f"not a slot column: {name!r}")
    hour = int(match.group(3)) % 12 + (12 if match.group(5) == "pm" else 0)
    return hour, int(match.group(4))


def parse_count_date(col: Column | str) -> Column:
    """``MM/dd/yyyy`` text to a date; text that is no such date gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit("MM/dd/yyyy")).cast("date")


def slot_timestamp(date_text: Column | str, name: str) -> Column:
    """The slot's end time on the row's date, as a timestamp without zone."""
    hour, minute = slot_end(name)
    day = parse_count_date(date_text)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(minute), F.lit(0))


def cell_long(col: Column | str) -> Column:
    """A count cell as a whole number; null, empty or non-numeric text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("bigint")


def cell_double(col: Column | str) -> Column:
    """A count cell as a number; null or non-numeric text gives null.

    A cast alone would also take ``12d``, ``NaN`` and ``Infinity``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))


def hour_start(ts: Column | str) -> Column:
    """A timestamp without zone truncated to its hour, without passing through a time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
