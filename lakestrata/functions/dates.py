"""Date and time expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Bucketing of instants (UTC day, UTC hour) is done with
epoch arithmetic rather than through the session time zone, so results do
not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Post and account creation times are written like 2024-01-05T13:45:10.123456+0000.
_LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T| |\z)"
_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{4}\z"
_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def created_date(text) -> Column:
    """The calendar date written at the start of a creation-time text.

    The text must begin with a valid ``yyyy-MM-dd`` date followed by the end
    of the text, a ``T`` or a space.  The offset is ignored, so the date is
    the one written, whatever the zone.  Anything else gives null, never an
    error.
    """
    text = _col(text)
    head = F.regexp_extract(text, _LEADING_DATE, 1)
    return F.when(text.rlike(_LEADING_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def leading_date10(text) -> Column:
    """The date in the first ten characters of a text, null when invalid."""
    text = _col(text)
    head = F.substring(text, 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd")
    )


def created_ts(text) -> Column:
    """The instant of a ``yyyy-MM-ddTHH:mm:ss.SSSSSS+hhmm`` text, null otherwise.

    The offset in the text decides the instant, so the session time zone
    does not matter.
    """
    text = _col(text)
    return F.when(text.rlike(_INSTANT_TEXT), F.try_to_timestamp(text, F.lit(_INSTANT_PATTERN)))


def weekday_label(date) -> Column:
    """English three-letter day name, ``Mon`` to ``Sun``; null for null."""
    return F.date_format(_col(date), "E")


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The start of the UTC hour holding an instant (an instant itself)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_hour_of_day(ts) -> Column:
    """Hour of the day, 0 to 23, of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_midnight(date) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY))


def week_monday(date) -> Column:
    """The Monday that starts the week of a date."""
    return F.date_trunc("week", _col(date)).cast("date")


def iso_bounds_text(date) -> Column:
    """Midnight of a date written ``yyyy-MM-ddTHH:mm:ss.00Z`` (a literal .00Z)."""
    return F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit("T00:00:00.00Z"))


def as_date(value) -> _dt.date:
    """Validate a run date given as text or date on the driver."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def lit_date(value) -> Column:
    """A date literal from a validated run date."""
    return F.lit(as_date(value))


def lit_instant(value) -> Column:
    """An instant literal from ISO text with an offset or ``Z``, or a datetime.

    Naive datetimes are taken as UTC.  The literal is built from epoch
    microseconds so it is the same instant under any session time zone.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
