"""Date and time text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Day, month name, year and time of an RFC 822 date; weekday and zone ignored.
RFC822_CORE = r"([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})"


def date_prefix(col: Column) -> Column:
    """Calendar date of the leading yyyy-MM-dd; anything after it is ignored."""
    return F.when(col.rlike(ISO_DATE_PREFIX), F.substring(col, 1, 10).try_cast("date"))


def strict_date(col: Column) -> Column:
    """Calendar date of text that is exactly yyyy-MM-dd, else null."""
    return F.when(col.rlike(ISO_DATE_ONLY), col.try_cast("date"))


def _wall_clock(text: Column, fmt: str) -> Column:
    """Parse wall-clock text to a zone-less timestamp; null when it does not parse.

    ``try_to_timestamp`` only validates (it tolerates bad text); the value
    comes from ``to_timestamp_ntz``, which applies no time zone, so a session
    zone with daylight-saving gaps cannot shift it.
    """
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(),
                  F.to_timestamp_ntz(text, F.lit(fmt)))


def iso_local_timestamp(col: Column) -> Column:
    """The yyyy-MM-ddTHH:mm:ss part as a zone-less timestamp; offsets ignored."""
    core = F.regexp_extract(col, ISO_DATETIME_PREFIX, 0)
    return F.when(col.rlike(ISO_DATETIME_PREFIX), _wall_clock(core, "yyyy-MM-dd'T'HH:mm:ss"))


def rfc822_local_timestamp(col: Column) -> Column:
    """Day, month, year and time of an RFC 822 text; the offset is not applied."""
    core = F.concat_ws(" ", *[F.regexp_extract(col, RFC822_CORE, i) for i in (1, 2, 3, 4)])
    return F.when(col.rlike(RFC822_CORE), _wall_clock(core, "d MMM yyyy HH:mm:ss"))


def job_minute(job_id: Column) -> Column:
    """The yyyyMMddHHmm stamp at the start of a job id, as a timestamp."""
    return _wall_clock(F.substring(job_id, 1, 12), "yyyyMMddHHmm")


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Computed as a difference of zone-less timestamps, so the session time
    zone does not enter.
    """
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, col.cast("timestamp_ntz"))
