"""Task-side parsing of XML response pages (a few megabytes of pages at a time).

Feed items are flat: ``response/body/items/item`` elements whose children carry one value
each, and a few tags repeat. Each item becomes two maps: ``fields`` (tag to the stripped text
of its first occurrence) and ``lists`` (tag to every value in order, unstripped). The
standard library's expat parser decodes entities and rejects bodies that are not
well-formed, such as truncated responses.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa

from .batches import by_bytes

ITEM_TYPE = pa.struct(
    [
        pa.field("fields", pa.map_(pa.string(), pa.string())),
        pa.field("lists", pa.map_(pa.string(), pa.list_(pa.string()))),
    ]
)
ITEMS_TYPE = pa.list_(ITEM_TYPE)


def _number(text: str | None) -> int:
    text = (text or "").strip()
    if not text:
        return 0
    try:
        return int(text)
    except ValueError:
        try:
            return int(float(text))
        except (ValueError, OverflowError):
            return 0


def parse_xml_page(body: bytes | None):
    """(parsed, api_code, api_message, total_count, items) of one response body."""
    if body is None:
        return False, None, None, None, None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, None, None, None, None
    if root.tag != "response":
        return True, None, None, 0, []
    code = (root.findtext("header/resultCode") or "").strip()
    message = root.findtext("header/resultMsg")
    total = _number(root.findtext("body/totalCount"))
    items = []
    for item in root.findall("body/items/item"):
        fields: dict[str, str] = {}
        lists: dict[str, list[str]] = {}
        for child in item:
            if not isinstance(child.tag, str):
                continue
            value = child.text or ""
            if child.tag not in fields:
                fields[child.tag] = value.strip()
                lists[child.tag] = [value]
            else:
                lists[child.tag].append(value)
        items.append({"fields": list(fields.items()), "lists": list(lists.items())})
    return True, code, message, total, items


def parse_xml_batches(batches):
    """mapInArrow body: drop ``body`` and append the parse columns."""
    for batch in by_bytes(batches, "body"):
        names = batch.schema.names
        body_at = names.index("body")
        parsed, codes, messages, totals, items = [], [], [], [], []
        for body in batch.column(body_at).to_pylist():
            p, c, m, t, i = parse_xml_page(body)
            parsed.append(p)
            codes.append(c)
            messages.append(m)
            totals.append(t)
            items.append(i)
        columns = [batch.column(k) for k in range(len(names)) if k != body_at]
        out_names = [n for n in names if n != "body"]
        columns += [
            pa.array(parsed, pa.bool_()),
            pa.array(codes, pa.string()),
            pa.array(messages, pa.string()),
            pa.array(totals, pa.int64()),
            pa.array(items, ITEMS_TYPE),
        ]
        out_names += ["parsed", "api_code", "api_message", "total_count", "items"]
        yield pa.RecordBatch.from_arrays(columns, names=out_names)
