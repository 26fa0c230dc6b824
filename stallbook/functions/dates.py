"""Date expressions for the export formats. Invalid dates parse to null, and no result depends on the time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    substring,
    trunc,
)

SECONDS_PER_DAY = 86_400

# Month names as they appear in the sales report.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
_MONTH_NAME = "|".join(SPANISH_MONTHS)
# Capture group for the year. It stays empty for 0000, which is not a valid year.
_YEAR = r"(?:0000|(\d{4}))"


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse a string that exactly matches ``d/M/yyyy H:m:s`` as a ``timestamp_ntz``."""
    pattern = rf"(\d\d?)/(\d\d?)/{_YEAR} (\d\d?:\d\d?:\d\d?)\z"
    return _reorder_regex_groups(text, pattern, "$3-$2-$1 $4").try_cast("timestamp_ntz")


def is_malformed_moment(text: Column | str) -> Column:
    """Check whether `text` is non-null but not a valid ``d/M/yyyy H:m:s`` timestamp."""
    return isnotnull(text) & parse_timestamp_ntz(text).isNull()


def format_time_of_day(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``HH:mm:ss``. Unlike ``date_format``, this never shifts times in a DST gap."""
    return substring(timestamp_ntz.cast("string"), 12, 8)


def epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, treating it as UTC."""
    return (timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`."""
    return datediff(end, start).cast("long")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def date_key(day: Column | str) -> Column:
    """Format `day` as the ``yyyyMMdd`` key used for that day's exports."""
    return date_format(day, "yyyyMMdd")


def compact_date(file_name: Column | str) -> Column:
    """Extract the date from the first ``-yyyyMMddHHmmss-`` in a file name. The time must also be valid."""
    pattern = rf".*?-{_YEAR}(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)-"
    return (
        _reorder_regex_groups(file_name, pattern, "$1-$2-$3 $4:$5:$6")
        .try_cast("timestamp_ntz")
        .cast("date")
    )


def iso_date(file_name: Column | str) -> Column:
    """Extract the first ``-yyyy-MM-d`` date from a file name."""
    return _reorder_regex_groups(
        file_name, rf".*?-{_YEAR}-(\d\d)-(\d\d?)", "$1-$2-$3"
    ).try_cast("date")


def day_first_date(file_name: Column | str) -> Column:
    """Extract the first ``_d-MM-yyyy_`` date from a file name."""
    return _reorder_regex_groups(
        file_name, rf".*?_(\d\d?)-(\d\d)-{_YEAR}_", "$3-$2-$1"
    ).try_cast("date")


def spelled_date(file_name: Column | str) -> Column:
    """Extract the first Spanish date like ``_5_de_octubre_de_2023`` from a file name."""
    return _parse_spanish_date(file_name, rf".*?_(\d\d?)_de_({_MONTH_NAME})_de_{_YEAR}")


def reported_day(sale_date: Column | str) -> Column:
    """The date that starts text like ``5 de octubre de 2023 14:32 hs.``."""
    return _parse_spanish_date(sale_date, rf"(\d\d?) de ({_MONTH_NAME}) de {_YEAR}")


def _parse_spanish_date(text: Column | str, pattern: str) -> Column:
    date_str = _reorder_regex_groups(text, pattern, "$3-$2-$1")
    for month_number, month_name in enumerate(SPANISH_MONTHS, 1):
        date_str = replace(date_str, lit(month_name), lit(str(month_number)))
    return date_str.try_cast("date")


def _reorder_regex_groups(text: Column | str, pattern: str, replacement: str) -> Column:
    """Match `pattern` at the start of `text` and expand `replacement`. All groups are empty if there is no match."""
    return regexp_replace(text, rf"(?s)\A(?:{pattern})?.*", replacement)
