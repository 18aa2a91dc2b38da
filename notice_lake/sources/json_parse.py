"""Task-side parsing of JSON response bodies (a few megabytes of pages at a time).

Values reach Spark as text: strings unchanged, numbers in their shortest decimal form and at full
length, ``true`` and ``false``, null as null, and nested values as compact JSON. Of a repeated key the last
value counts. A body is valid as a whole or not at all: a cut-off one, or one with text after its end,
is malformed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa

from .batches import by_bytes
from .xml_parse import ITEMS_TYPE

#: Exponents beyond this stay as written instead of becoming that many digits.
LONGEST_EXPONENT = 400


class NumberText(str):
    """A JSON number, kept as text."""


def _shortest(text: str) -> NumberText:
    number = Decimal(text)
    if not number.is_finite() or abs(number.adjusted()) > LONGEST_EXPONENT:
        return NumberText(text)
    whole = format(number, "f")
    return NumberText(whole.rstrip("0").rstrip(".") if "." in whole else whole)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_json(body: bytes | None) -> tuple[bool, object]:
    """(valid, document) of a response body; broken UTF-8 becomes U+FFFD."""
    if body is None:
        return False, None
    try:
        return True, json.loads(bytes(body).decode("utf-8-sig", "replace"), parse_int=NumberText, parse_float=_shortest, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False, None


def as_text(value: object) -> str | None:
    """A JSON value as text; null stays None."""
    if value is None:
        return None
    return str(value) if isinstance(value, str) else _compact(value)


def _compact(value: object) -> str:
    if isinstance(value, NumberText):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _whole(text: str | None) -> int:
    try:
        total = int(Decimal(text or "0"))
    except (ArithmeticError, ValueError):
        return 0
    return total if abs(total) < 1 << 63 else 0


def parse_json_page(feed: str, body: bytes | None) -> tuple:
    """(parsed, api_code, api_message, total_count, items) of one program, subsidy or start-up page."""
    valid, page = read_json(body)
    if not valid:
        return False, None, None, None, None
    page = page if isinstance(page, dict) else {}
    listed = page.get("jsonArray" if feed == "program" else "data")
    items = [{"fields": [(k, as_text(v)) for k, v in item.items()] if isinstance(item, dict) else None, "lists": None}
             for item in (listed if isinstance(listed, list) else [])]
    if feed == "program":
        total = dict(items[0]["fields"] or ()).get("totCnt") if items else None
    else:
        total = as_text(page.get("matchCount" if feed == "subsidy" else "totalCount"))
    code = as_text(page.get("code"))
    failed = feed == "subsidy" and _whole(code) < 0
    return True, code if failed else None, as_text(page.get("msg")) if failed else None, _whole(total), items


def parse_json_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: drop ``body`` and append the parse columns."""
    kinds = {"parsed": pa.bool_(), "api_code": pa.string(), "api_message": pa.string(), "total_count": pa.int64(), "items": ITEMS_TYPE}
    for batch in by_bytes(batches, "body"):
        pages = [parse_json_page(*page) for page in zip(batch["feed"].to_pylist(), batch["body"].to_pylist(), strict=True)]
        kept = [n for n in batch.schema.names if n != "body"]
        parsed = [pa.array([page[n] for page in pages], kind) for n, kind in enumerate(kinds.values())]
        yield pa.RecordBatch.from_arrays([*[batch[n] for n in kept], *parsed], names=[*kept, *kinds])


# ------------------------------------------------------------------ board lists

LIST_CONFIG = ["json_list_path", "json_title_key", "json_date_key", "json_link_key", "json_link_prefix", "json_id_key"]
LIST_ROW = pa.struct([("item_pos", pa.int32()), ("item_id", pa.string()), ("title", pa.string()), ("date_text", pa.string()), ("raw_link", pa.string())])


def json_list_rows(body: bytes | None, path: str, title_key: str, date_key: str, link_key: str, prefix: str, id_key: str) -> list[dict] | None:
    """Titled rows of a board's JSON list; None if the body is malformed or holds no list at the path.

    A link is the prefix and the value under ``link_key``, or the id where a board names no such key. Rows
    without that value have no link.
    """
    valid, at = read_json(body)
    for key in path.split(".") if path else []:
        at = at.get(key) if isinstance(at, dict) else None
    if not valid or not isinstance(at, list):
        return None
    rows = []
    for position, item in enumerate(at):
        if isinstance(item, dict):
            title, date, link, own_id = ((as_text(item.get(key)) or "").strip() if key else "" for key in (title_key, date_key, link_key or id_key, id_key))
            if title:
                rows.append({"item_pos": position, "item_id": own_id or None, "title": title, "date_text": date, "raw_link": prefix + link if link else ""})
    return rows


def json_list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: replace ``body`` and the list settings with ``rows``."""
    for batch in by_bytes(batches, "body"):
        rows = [json_list_rows(body, *config) for body, *config in zip(batch["body"].to_pylist(), *[batch[c].to_pylist() for c in LIST_CONFIG], strict=True)]
        kept = [n for n in batch.schema.names if n not in ("body", *LIST_CONFIG)]
        yield pa.RecordBatch.from_arrays([*[batch[n] for n in kept], pa.array(rows, pa.list_(LIST_ROW))], names=[*kept, "rows"])
