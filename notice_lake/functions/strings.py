"""String expressions that keep Python's notion of white space on the JVM side.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII-only, while feed values are
compared after Python-style stripping. These helpers spell out the Unicode white-space
class so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true, as a Java regex class.
WS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The same characters as text, for engines that take a character list.
PY_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | c.rlike(f"^{WS}*$")


def non_empty(c: Column) -> Column:
    """Null when the text is null or empty, else the text itself."""
    return F.when(c.isNotNull() & (c != ""), c)


def first_non_empty(*cols: Column) -> Column:
    """The first value that is neither null nor empty, else null."""
    return F.coalesce(*[non_empty(c) for c in cols])


def join_non_empty(sep: str, *cols: Column) -> Column:
    """Join the non-empty parts with ``sep``; null when every part is empty."""
    joined = F.concat_ws(sep, *[non_empty(c) for c in cols])
    return F.when(joined != "", joined)
