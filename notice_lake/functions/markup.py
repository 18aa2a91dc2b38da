"""Markup cleanup of notice text.

``tidy`` decodes entities and turns line-break tags into newlines, keeping other tags.
``plain`` turns an HTML fragment into plain text. Only entity decoding leaves the JVM, as it needs
the full HTML5 table; everything after it is built-in expressions.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .strings import WS, strip

_TAG_END = f"{WS}*/?>"
#: Characters that end a line; a carriage return and newline end one line together.
_LINE_END = r"\r\n|[\n\r\x0B\x0C\x1C-\x1E\x85\u2028\u2029]"


@F.pandas_udf(T.StringType())
def _decoded(texts: pd.Series) -> pd.Series:
    return texts.fillna("").map(html.unescape)


def decode_entities(c: Column) -> Column:
    """The text with HTML entities decoded once; null gives ``""``."""
    ship_package()
    return _decoded(c)


def tidy(c: Column) -> Column:
    """Entities decoded, ``<br>`` tags as newlines, ends stripped; null gives ``""``."""
    return strip(F.regexp_replace(decode_entities(c), f"(?i)<br{_TAG_END}", "\n"))


def plain(c: Column) -> Column:
    """Plain text of an HTML fragment; null or empty gives ``""``.

    Paragraph, division, list item, table row and line-break tags without attributes end a line,
    all other tags vanish. Spaces and tabs shrink to one space and empty lines to one, and every line
    is stripped.
    """
    lines = F.regexp_replace(decode_entities(c), f"(?i)</?(?:p|div|li|tr|br){_TAG_END}", "\n")
    for pattern, put in (("<[^>]+>", ""), ("[ \\t]+", " "), ("\\n{3,}", "\n\n")):
        lines = F.regexp_replace(lines, pattern, put)
    return strip(F.array_join(F.transform(F.split(lines, _LINE_END), strip), "\n"))
