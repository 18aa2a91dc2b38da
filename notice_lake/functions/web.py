"""Per-value helpers for board pages that need Python's codecs, ``re`` dialect and
``urljoin``: transcoding page bodies and resolving list links.

Both run as Arrow-batched pandas UDFs, so values cross into Python a batch at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package


def decode_body(body: bytes | None, charset: str) -> str | None:
    """The body decoded with ``charset``; invalid byte sequences become U+FFFD."""
    if body is None:
        return None
    try:
        return bytes(body).decode(charset, errors="replace")
    except LookupError:
        return bytes(body).decode("utf-8", errors="replace")


@F.pandas_udf(T.StringType())
def _decode_udf(body: pd.Series, charset: pd.Series) -> pd.Series:
    return pd.Series([decode_body(b, c) for b, c in zip(body, charset)], dtype=object)


def decode_text(body: Column | str, charset: Column | str) -> Column:
    """Column form of :func:`decode_body`."""
    ship_package()
    return _decode_udf(body, charset)


@dataclass(frozen=True)
class LinkRules:
    """How one site's links become absolute.

    ``pattern`` finds script links and ``template`` is the address to make of them: ``{id}`` and ``{1}``
    stand for the pattern's first group, ``{2}`` for its second and so on. Other links are read
    relative to ``base``.
    """

    pattern: re.Pattern | None
    template: str
    base: str

    def absolute(self, raw: str | None) -> str | None:
        """The absolute link; ``""`` for a row without one, None for a script link that can't be rewritten."""
        found = self.pattern.search(raw) if raw and self.pattern else None
        if found:
            values = {str(n): value for n, value in enumerate(found.groups(), 1)}
            if not values or None in values.values():
                return None
            values["id"] = values["1"]
            raw = _PLACE.sub(lambda place: values.get(place[1], place[0]), self.template)
        return raw if not raw or _ABSOLUTE.match(raw) else urljoin(self.base, raw)


_PLACE = re.compile(r"\{(id|[1-9][0-9]*)\}")
_ABSOLUTE = re.compile("https?://")


@lru_cache(maxsize=1024)
def link_rules(regex: str | None, template: str | None, link_base: str | None, list_url: str | None) -> LinkRules | None:
    """A site's rules; None if its pattern is not valid, so that none of its links can be trusted."""
    try:
        pattern = re.compile(regex) if regex and template else None
    except re.error:
        return None
    return LinkRules(pattern, template or "", link_base or list_url or "")


@F.pandas_udf(T.StructType([T.StructField("link", T.StringType()), T.StructField("link_ok", T.BooleanType())]))
def _resolved(raw: pd.Series, regex: pd.Series, template: pd.Series, base: pd.Series, list_url: pd.Series) -> pd.DataFrame:
    rules = map(link_rules, regex, template, base, list_url)
    links = pd.Series([(rule.absolute(link) if rule else None) if link else "" for link, rule in zip(raw, rules)], dtype=object)
    return pd.DataFrame({"link": links, "link_ok": links.notna()})


def resolved(raw: Column, regex: Column, template: Column, base: Column, list_url: Column) -> Column:
    """Struct (link, link_ok); rows whose script link can't be rewritten have no link and are not ok."""
    ship_package()
    return _resolved(raw, regex, template, base, list_url)


@lru_cache(maxsize=1024)
def _id_pattern(regex: str | None) -> re.Pattern | None:
    try:
        return re.compile(regex) if regex else None
    except re.error:
        return None


def id_in_link(link: str | None, regex: str | None) -> str | None:
    """What the pattern's first group finds in a link, or its whole match if it has none; None if that is nothing."""
    pattern = _id_pattern(regex)
    found = pattern.search(link) if pattern and link else None
    return (found[1] if pattern.groups else found[0]) or None if found else None


@F.pandas_udf(T.StringType())
def _link_id(links: pd.Series, regexes: pd.Series) -> pd.Series:
    return pd.Series(list(map(id_in_link, links, regexes)), dtype=object)


def link_id(link: Column | str, regex: Column | str) -> Column:
    """Column form of :func:`id_in_link`."""
    ship_package()
    return _link_id(link, regex)
