"""Log time: epoch milliseconds to UTC day and hour text.

The arithmetic works on the epoch value, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def day_text(ms: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC day holding the instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int")).cast("string")


def hour_text(ms: Column) -> Column:
    """Two-digit UTC hour ``00``..``23`` of the instant."""
    return F.lpad(F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("string"), 2, "0")


def day_start_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC on a ``yyyy-MM-dd`` day."""
    return F.unix_date(F.to_date(day)).cast("long") * F.lit(MS_PER_DAY)


def report_day(day: str | None = None) -> str:
    """The report day: ``day`` as given, or today's UTC date as the live dashboard uses."""
    import datetime as _dt
    return day or _dt.datetime.now(_dt.timezone.utc).date().isoformat()


def previous_day(day: str) -> str:
    """The calendar day before ``day`` (``yyyy-MM-dd``)."""
    import datetime as _dt
    return (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()


HOURS = [f"{h:02d}" for h in range(24)]
