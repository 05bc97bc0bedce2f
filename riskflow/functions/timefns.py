"""Time parsing and calendar features that do not depend on the session time zone.

Every function here states its zone explicitly: text is parsed with an
explicit offset and calendar fields are computed from the epoch, so a job
gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text event time of the three-rule producer: date, space, time, a dot and
# one to six fraction digits.
V1_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}\z"
V1_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# ISO 8601 date-time: optional fraction, optional zone (Z or +hh:mm / -hh:mm).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
_ISO_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_v1_event_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.f`` (1-6 fraction digits) as a UTC instant.

    Text without a fraction, with a ``T`` separator or in any other form gives
    NULL; an impossible date (month 13) also gives NULL, never an error.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(V1_TIME_FORMAT + "X"))
    return F.when(t.rlike(V1_TIME_PATTERN), parsed)


def parse_iso_instant(text: Column | str) -> Column:
    """Parse ISO 8601 date-time text as an instant; text without a zone is UTC."""
    t = _col(text)
    zoned = F.when(t.rlike(_ISO_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def _epoch_units(ts: Column | str, unit_micros: int) -> Column:
    """Whole units (hours, days) since the epoch, floored, in exact integer arithmetic."""
    us = F.unix_micros(_col(ts))
    unit = F.lit(unit_micros).cast("long")
    return ((us - F.pmod(us, unit)) / unit).cast("long")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of an instant read in UTC."""
    return F.pmod(_epoch_units(ts, _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """Day of week of an instant read in UTC: 1 = Sunday to 7 = Saturday."""
    days = _epoch_units(ts, _MICROS_PER_DAY)
    # 1970-01-01 was a Thursday, day 5 in Sunday-first numbering.
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant read in UTC."""
    days = _epoch_units(ts, _MICROS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def local_wall_clock(ts: Column | str, zone: str = "Asia/Singapore") -> Column:
    """Shift a UTC instant so that it reads as ``zone`` wall-clock time in UTC.

    This is the stored ``event_time`` convention: 10:00Z becomes 18:00 for
    Singapore.  Calendar features of the result are then read in UTC.
    """
    return F.from_utc_timestamp(_col(ts), zone)


def calendar_features(ts: Column | str, default: int | None = None) -> dict[str, Column]:
    """``hour_of_day`` and ``day_of_week`` of an instant read in UTC.

    With ``default`` set, a NULL time gives that value instead of NULL.
    """
    hour = utc_hour(ts)
    dow = utc_day_of_week(ts)
    if default is not None:
        hour = F.coalesce(hour, F.lit(default))
        dow = F.coalesce(dow, F.lit(default))
    return {"hour_of_day": hour, "day_of_week": dow}
