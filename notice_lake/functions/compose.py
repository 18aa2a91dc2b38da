"""Composite fields of a notice: keys, fallbacks, labels, attachments and extras."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import ATTACHMENT
from .strings import first_non_empty, join_non_empty, non_empty


def or_empty(c: Column) -> Column:
    """The value, or ``""`` when it is null."""
    return F.coalesce(c, F.lit(""))


def fallback(*cols: Column, default: Column | str | None = None) -> Column:
    """First non-empty value, then ``default`` (``""`` when not given)."""
    tail = F.lit("") if default is None else (default if isinstance(default, Column) else F.lit(default))
    return F.coalesce(first_non_empty(*cols), tail)


def label(sep: str, *cols: Column) -> Column:
    """Non-empty parts joined by ``sep``; ``""`` when all are empty."""
    return F.coalesce(join_non_empty(sep, *cols), F.lit(""))


def attachment(name: Column, url: Column) -> Column:
    return F.struct(name.alias("name"), url.alias("url"))


def empty_to_null(c: Column) -> Column:
    """Null for an empty array or map, else the value."""
    return F.when(F.size(c) > 0, c)


def gather(entries: list[Column], keep_empty: bool = False) -> Column:
    """Keep the non-null attachment structs in order; null when none is left (an empty
    array with ``keep_empty``, for callers that finish with :func:`empty_to_null`)."""
    kept = F.array_compact(F.array(*entries))
    return kept if keep_empty else empty_to_null(kept)


def paired(name: Column, url: Column) -> Column:
    """An attachment when both name and URL are non-empty, else null."""
    return F.when(non_empty(name).isNotNull() & non_empty(url).isNotNull(), attachment(name, url)).otherwise(
        F.lit(None).cast(ATTACHMENT)
    )


def zip_files(names: Column, urls: Column, keep_empty: bool = False) -> Column:
    """Pair repeated name and URL values by position after dropping empty ones separately.

    Surplus URLs are named ``첨부파일{n}`` by their 1-based position; surplus names drop; no
    URL gives null.
    """
    kept_names = F.filter(F.coalesce(names, F.array()), lambda x: x.isNotNull() & (x != ""))
    kept_urls = F.filter(F.coalesce(urls, F.array()), lambda x: x.isNotNull() & (x != ""))
    pairs = F.transform(
        kept_urls,
        lambda u, i: attachment(
            F.coalesce(F.get(kept_names, i), F.concat(F.lit("첨부파일"), (i + 1).cast("string"))), u
        ),
    )
    return pairs if keep_empty else empty_to_null(pairs)


def pack(entries: list[tuple[str, Column]], keep_empty: bool = False) -> Column:
    """A map of the entries whose value is neither null nor ``""`` (``"0"`` stays); null
    when no entry is left (an empty map with ``keep_empty``)."""
    args: list[Column] = []
    for key, value in entries:
        args += [F.lit(key), value.cast("string")]
    packed = F.map_filter(F.create_map(*args), lambda k, v: v.isNotNull() & (v != ""))
    return packed if keep_empty else empty_to_null(packed)
