"""SQL expression builders for timestamps, dates and ages, always in UTC."""

from __future__ import annotations

from carestrata.functions.sql import literal

_YEAR = r"^(?!0000)\d{4}"
_TIMESTAMP_WITH_OFFSET = (
    _YEAR + r"-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)

# ISO 8601 from year to nanosecond precision, plus the "Z" that `parse_iso_timestamp` appends. After an explicit
# offset, "Z" is matched as a literal; otherwise it is the offset, so the session time zone is never used.
_ISO_TIMESTAMP_FORMAT = "yyyy[-MM[-dd['T'HH[:mm[:ss[.SSSSSSSSS]]][XXX'Z'][X'Z']]]][X]"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp; null if invalid. A day, month or year alone resolves to its start.

    The common format uses a cast, which is three times as fast as the pattern but too lenient for other formats.
    """
    return (
        f"CASE WHEN {text} RLIKE {literal(_TIMESTAMP_WITH_OFFSET)} THEN try_cast({text} AS TIMESTAMP)"
        f" WHEN {text} RLIKE {literal(_YEAR)}"
        f" THEN try_to_timestamp(concat({text}, 'Z'), {literal(_ISO_TIMESTAMP_FORMAT)}) END"
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_year(timestamp: str) -> str:
    """Return the UTC year of a timestamp."""
    return f"year({utc_date(timestamp)})"


def truncate_to_minute(timestamp: str) -> str:
    """Truncate a timestamp to the start of its minute."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 60) * 60)"


def minutes_between(start: str, end: str) -> str:
    """Convert the whole seconds from `start` to `end` to minutes, rounded half away from zero to one decimal."""
    return f"round((unix_seconds({end}) - unix_seconds({start})) / 6) / 10"


def age_in_years(birth_date: str, as_of: str) -> str:
    """Return the age in completed years on `as_of`. A 29 February birthday falls on 28 February in non-leap years."""
    return f"floor(months_between({as_of}, {birth_date}) / 12)"
