"""UTC time parsing and formatting.

Every expression carries its own zone (an explicit offset when parsing,
integer arithmetic on epoch values when formatting), so results do not
depend on the session time zone. Arguments are column names or SQL
expressions; each function returns one Column built from SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publisher text form of an instant, with and without the 6-digit fraction.
ISO_WITH_FRACTION = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ISO_WITHOUT_FRACTION = "yyyy-MM-dd'T'HH:mm:ssXXX"
# Timestamp text the CSV archive writer produces.
ARCHIVE_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def iso_from_epoch_millis_sql(ms: str) -> str:
    """SQL for epoch milliseconds as `yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00`."""
    mod = f"pmod({ms}, 86400000)"
    return (
        f"CASE WHEN {ms} IS NULL OR {ms} = 0 THEN CAST(NULL AS STRING) ELSE concat("
        f"CAST(date_from_unix_date(CAST(({ms} - {mod}) DIV 86400000 AS INT)) AS STRING), 'T', "
        f"lpad(CAST({mod} DIV 3600000 AS STRING), 2, '0'), ':', "
        f"lpad(CAST(pmod({mod} DIV 60000, 60) AS STRING), 2, '0'), ':', "
        f"lpad(CAST(pmod({mod} DIV 1000, 60) AS STRING), 2, '0'), "
        f"CASE WHEN pmod({ms}, 1000) = 0 THEN '' "
        f"ELSE concat('.', lpad(CAST(pmod({ms}, 1000) AS STRING), 3, '0'), '000') END, '+00:00') END")


def iso_from_epoch_millis(ms: str) -> Column:
    """Epoch milliseconds as publisher text; the fraction is left out when the
    millisecond part is zero; null or zero input gives null."""
    return F.expr(iso_from_epoch_millis_sql(ms))


# Exactly the two publisher forms; Spark's parser alone would also take
# fractions of other lengths.
ISO_FORMS = r"^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{6})?(Z|[+-]\\d{2}:\\d{2})$"


def iso_instant_sql(text: str) -> str:
    return (f"CASE WHEN {text} RLIKE '{ISO_FORMS}' THEN "
            f"coalesce(try_to_timestamp({text}, \"{ISO_WITH_FRACTION}\"), "
            f"try_to_timestamp({text}, \"{ISO_WITHOUT_FRACTION}\")) END")


def iso_instant(text: str) -> Column:
    """Parse publisher instant text: the 6-digit fraction and no-fraction
    forms only; anything else gives null."""
    return F.expr(iso_instant_sql(text))


def archive_instant(text: str) -> Column:
    """Parse the millisecond timestamp text of archive files."""
    return F.expr(f"try_to_timestamp({text}, \"{ARCHIVE_TIMESTAMP}\")")


def midnight_of_date_sql(text: str) -> str:
    return f"try_to_timestamp(concat({text}, ' +00:00'), 'yyyy-MM-dd XXX')"


def midnight_of_date(text: str) -> Column:
    """`yyyy-MM-dd` text as midnight UTC; anything else gives null."""
    return F.expr(midnight_of_date_sql(text))


def fire_acq_datetime_sql(acq_date: str, acq_time: str) -> str:
    t = acq_time
    valid = f"{t} IS NOT NULL AND {t} >= 0 AND {t} <= 9999 AND {t} DIV 100 <= 23 AND pmod({t}, 100) <= 59"
    offset = f"(CAST({t} DIV 100 AS BIGINT) * 3600 + CAST(pmod({t}, 100) AS BIGINT) * 60) * 1000000"
    return (f"CASE WHEN {valid} THEN timestamp_micros(unix_micros({midnight_of_date_sql(acq_date)}) + {offset}) END")


def fire_acq_datetime(acq_date: str, acq_time: str) -> Column:
    """Acquisition instant from the date text and the unpadded HHMM integer.

    5 means 00:05. Null when the date is not a real `yyyy-MM-dd` date or the
    time is null, negative, longer than four digits, or not a valid HHMM.
    """
    return F.expr(fire_acq_datetime_sql(acq_date, acq_time))


def utc_date(ts: str) -> Column:
    """UTC calendar date of an instant."""
    m = f"unix_micros({ts})"
    return F.expr(f"date_from_unix_date(CAST(({m} - pmod({m}, 86400000000)) DIV 86400000000 AS INT))")


def utc_minute(ts: str) -> Column:
    """Instant truncated to its whole UTC minute."""
    m = f"unix_micros({ts})"
    return F.expr(f"timestamp_micros({m} - pmod({m}, 60000000))")
