"""Date and timestamp parsing, independent of the system clock and the session time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    rlike,
    try_to_date,
    unix_seconds,
    upper,
    when,
)

from jobloom.functions.text import SPACE, to_ascii_digits, normalize_whitespace

_YEAR = r"(?!0000)\d{4}"

# Non-ISO absolute date formats in order of precedence, each with a regex the text must match before it is
# parsed. Checking the regex first avoids a parser exception for most rows.
DATE_FORMATS = {
    "d-MMM-yyyy": rf"\d\d?-[A-Z]{{3}}-{_YEAR}",
    "MMM d, yyyy": rf"[A-Z]{{3}} \d\d?, {_YEAR}",
    "yyyyMMdd": rf"{_YEAR}\d{{4}}",
    "M/d/yyyy": rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "MMMM yyyy": rf"[A-Z]{{3,9}} {_YEAR}",
    "yyyy": _YEAR,
}
DAYS_PER_MONTH = 30
MAX_RELATIVE_AGE = 9999

_ISO_PATTERN = rf"\A{SPACE}*({_YEAR}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?){SPACE}*\z"
_LENIENT_ISO_PATTERN = rf"\A({_YEAR}-\d\d-\d\d(?:\z|[T ]\d\d(?::\d\d){{0,2}}))(?:(?<=:\d\d:\d\d)[.,]\d+)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
_SECONDS_PER_DAY = 86_400


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or timestamp, truncating to whole seconds and defaulting to UTC; null if invalid."""
    whole_seconds = regexp_replace(regexp_extract(text, _ISO_PATTERN, 1), r"\.\d+", "")
    # The template supplies defaults for missing trailing components: midnight and UTC.
    return overlay(lit("yyyy-mm-ddT00:00:00Z"), whole_seconds, 1).try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO string that `parse_iso_timestamp` can parse."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssXXX")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def normalize_date_text(text: Column | str) -> Column:
    """Normalize whitespace and uppercase a posting date, as `parse_posted_date` expects."""
    return upper(normalize_whitespace(text))


def parse_posted_date(
    text: Column, as_of: Column, formats: Mapping[str, str] = DATE_FORMATS
) -> Column:
    """Parse an absolute date, or a phrase such as `3 days ago` relative to `as_of`; null if it is neither."""
    absolute_dates = (
        when(rlike(text, lit(rf"\A{pattern}\z")), try_to_date(text, date_format))
        for date_format, pattern in formats.items()
    )
    return coalesce(
        to_utc_date(_parse_lenient_iso_timestamp(text)),
        *absolute_dates,
        date_sub(as_of, _parse_age_days(text)),
    )


def _parse_lenient_iso_timestamp(text: Column) -> Column:
    """Like `parse_iso_timestamp`, but also accept hour or minute precision and offsets such as `+0700` or `+07`."""
    local_time, offset = (
        regexp_extract(text, _LENIENT_ISO_PATTERN, group) for group in (1, 2)
    )
    zoned_time = concat(
        overlay(lit("yyyy-mm-ddT00:00:00"), local_time, 1), overlay(lit("Z"), offset, 1)
    )
    return when(text.rlike(_LENIENT_ISO_PATTERN), zoned_time.try_cast("timestamp"))


def _parse_age_days(text: Column) -> Column:
    days_pattern = r"(\p{Nd}++) DAY"
    months_pattern = r"(\p{Nd}++) MONTH"
    return (
        when(text.rlike(days_pattern), _extract_count(text, days_pattern))
        .when(
            text.rlike(months_pattern),
            _extract_count(text, months_pattern) * DAYS_PER_MONTH,
        )
        .when(text.rlike("TODAY|JUST POSTED"), 0)
        .when(text.contains("YESTERDAY"), 1)
    )


def _extract_count(text: Column, pattern: str) -> Column:
    count = regexp_extract(to_ascii_digits(text), pattern, 1).try_cast("int")
    return when(count <= MAX_RELATIVE_AGE, count)
