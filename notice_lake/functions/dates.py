"""Free-text dates of the feeds, parsed with built-in expressions.

Feeds write dates in many styles (``2024-03-28``, ``2024.3.28``, ``20240328``,
``202403281400``, ``24-03-28``, ``2024년 3월 28일`` and ranges). :func:`normalize_date`
searches six patterns in priority order; only a pattern's first match is tried, and when it
is not a real date (years 1 to 9999) the search moves on to the next pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import WS, non_empty

_SEP = r"[.\-/]"
_YMD = rf"\d{{4}}{_SEP}\d{{1,2}}{_SEP}\d{{1,2}}"

# (pattern, rewrite, Spark date pattern), in priority order. Group 1 of each pattern holds the
# date text; the rewrite turns it into text the Spark pattern reads strictly, so impossible
# dates such as 2024-02-30 give null and the search moves on to the next pattern.
DATE_PATTERNS: list[tuple[str, str, str]] = [
    (rf"({_YMD}){WS}*~{WS}*\d{{4}}{_SEP}\d{{1,2}}{_SEP}\d{{1,2}}", "separators", "yyyy-M-d"),  # range: its start
    (rf"({_YMD})", "separators", "yyyy-M-d"),  # yyyy-M-d
    (r"(?<!\d)(\d{8})(?!\d)", "as_is", "yyyyMMdd"),  # exactly 8 digits
    (r"(?<!\d)(\d{8})\d{4}(?!\d)", "as_is", "yyyyMMdd"),  # exactly 12 digits, time ignored
    (rf"(\d{{2}}{_SEP}\d{{1,2}}{_SEP}\d{{1,2}})", "century", "yyyy-M-d"),  # yy-M-d, year 2000 + yy
    (rf"(\d{{4}}년{WS}*\d{{1,2}}월{WS}*\d{{1,2}})일", "digit_runs", "yyyy-M-d"),  # yyyy년 M월 d일
]


def _pattern_date(text: Column, pattern: str, rewrite: str, fmt: str) -> Column:
    found = F.regexp_extract(text, pattern, 1)
    if rewrite == "separators":
        found = F.translate(found, "./", "--")
    elif rewrite == "century":
        found = F.concat(F.lit("20"), F.translate(found, "./", "--"))
    elif rewrite == "digit_runs":
        found = F.regexp_replace(found, "[^0-9]+", "-")
    # Only a real match is parsed (a failed parse is costly), and year 0 is not a date.
    usable = (found != "") & ~found.startswith("0000")
    return F.when(usable, F.try_to_date(found, fmt))


def normalize_date(c: Column) -> Column:
    """The first valid date found by the six patterns, else null."""
    text = non_empty(c)
    parsed = F.coalesce(*[_pattern_date(text, p, rw, fmt) for p, rw, fmt in DATE_PATTERNS])
    return F.when(text.rlike("[0-9]"), parsed)


def split_period(c: Column) -> tuple[Column, Column]:
    """(start, end) of a period text.

    The start is :func:`normalize_date` of the whole text; the end is that of the part after
    ``~``, only when the text holds exactly one ``~``.
    """
    parts = F.split(c, "~", -1)
    end = F.when(F.size(parts) == 2, normalize_date(F.get(parts, 1)))
    return normalize_date(c), end


def label_status(end_date: Column, as_of_date: Column) -> Column:
    """``closed`` when the date lies before the as-of day; the same day, null or an
    unparsable date stay ``ongoing``."""
    return F.when(end_date < as_of_date, F.lit("closed")).otherwise(F.lit("ongoing"))


def label_status_text(text: Column, as_of_date: Column, fmt: str | None = None) -> Column:
    """:func:`label_status` of a date text, read with a Spark pattern or by the six patterns."""
    parsed = normalize_date(text) if fmt is None else F.try_to_date(text, fmt)
    return label_status(parsed, as_of_date)
