"""Jobs checked against plain-Python versions over the real input tables.

The Python versions read the Parquet files directly, parse bodies with a different XML
reader (minidom) and walk page chains the way a collector does, one page at a time.
"""

import json
import math
import os
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import pytest

from notice_lake.plans import jobs

XML_FEEDS = {"tender", "award", "contract", "prespec", "ministry"}
JSON_FEEDS = {"program", "subsidy", "startup"}
PROCUREMENT = {"tender", "award", "contract", "prespec"}


def _pages(folder):
    return pq.read_table(os.path.join(folder, "raw_pages.parquet")).to_pylist()


def _latest(rows):
    best = {}
    for r in rows:
        key = (r["run_id"], r["bid_type"], r["window_start"], r["page_no"])
        rank = (r["fetched_at"], r["elapsed_ms"], -1 if r["http_status"] is None else r["http_status"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def _text(node):
    return "".join(c.data for c in node.childNodes if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE))


def _children(node, tag):
    return [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == tag]


def _xml(body):
    """(items as lists of (tag, text), total, code, message) or None when not XML."""
    try:
        doc = minidom.parseString(body)
    except ExpatError:
        return None
    root = doc.documentElement
    if root.tagName != "response":
        return [], 0, "", None
    header = (_children(root, "header") or [None])[0]
    code = msg = None
    if header is not None:
        c = _children(header, "resultCode")
        m = _children(header, "resultMsg")
        code = _text(c[0]).strip() if c else ""
        msg = _text(m[0]) if m else None
    body_el = (_children(root, "body") or [None])[0]
    items, total = [], 0
    if body_el is not None:
        t = _children(body_el, "totalCount")
        txt = _text(t[0]).strip() if t else ""
        total = int(float(txt)) if txt else 0
        for its in _children(body_el, "items"):
            for item in _children(its, "item"):
                items.append([(c.tagName, _text(c)) for c in item.childNodes if c.nodeType == c.ELEMENT_NODE])
    return items, total, code or "", msg


def _json(feed, body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return [], 0, None
    if feed == "program":
        arr = doc.get("jsonArray")
        arr = arr if isinstance(arr, list) else []
        total = arr[0].get("totCnt", 0) if arr and isinstance(arr[0], dict) else 0
        return arr, int(total or 0), None
    data = doc.get("data")
    data = data if isinstance(data, list) else []
    code = doc.get("code")
    if feed == "subsidy" and isinstance(code, (int, float)) and code < 0:
        return [], 0, doc.get("msg") or "Unknown error"
    total = doc.get("matchCount" if feed == "subsidy" else "totalCount") or 0
    return data, int(total), None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_xml_page_items(spark, folder):
    answered = [r for r in _pages(folder) if r["feed"] in XML_FEEDS and r["http_status"] == 200 and r["body"] is not None]
    want = set()
    for key, r in _latest(answered).items():
        parsed = _xml(r["body"])
        if parsed is None:
            continue
        items, total, code, _ = parsed
        if code not in ("", "00"):
            continue
        for pos, item in enumerate(items):
            first = {}
            for tag, text in item:
                first.setdefault(tag, text.strip())
            want.add((key[0], key[1], key[2], key[3], pos, total, tuple(sorted(first.items()))))
    got = {
        (r.run_id, r.bid_type, r.window_start, r.page_no, r.item_pos, r.total_count, tuple(sorted(r.fields.items())))
        for r in jobs.xml_page_items_job(spark, folder).collect()
    }
    assert got == want


def _outcome(r):
    if r["http_status"] is None:
        return "transport_error", 0, None
    if r["http_status"] != 200:
        return "http_error", 0, None
    if r["body"] is None:
        return "malformed", 0, None
    if r["feed"] in XML_FEEDS:
        parsed = _xml(r["body"])
        if parsed is None:
            return "malformed", 0, None
        items, total, code, _ = parsed
        if code not in ("", "00"):
            return "api_error", 0, total
    else:
        parsed = _json(r["feed"], r["body"])
        if parsed is None:
            return "malformed", 0, None
        items, total, err = parsed
        if err is not None:
            return "api_error", 0, total
    return ("ok" if items else "empty"), len(items), total


def test_page_stats_and_chain_cut(spark, folder):
    pages = _latest([r for r in _pages(folder) if r["feed"] in XML_FEEDS | JSON_FEEDS])
    stats = {k: (r["feed"], *_outcome(r)) for k, r in pages.items()}
    got = {
        (r.run_id, r.bid_type, r.window_start, r.page_no): (r.feed, r.outcome, r.n_items)
        for r in jobs.page_stats_job(spark, folder).collect()
    }
    assert got == {k: v[:3] for k, v in stats.items()}
    # Walk every chain from page 1 the way a collector does.
    chains = {}
    for (run, bt, ws, no), v in stats.items():
        chains.setdefault((run, bt, ws), {})[no] = v
    want = set()
    for (run, bt, ws), by_no in chains.items():
        no = 1
        while no in by_no:
            feed, outcome, n, total = by_no[no]
            if outcome in ("transport_error", "http_error", "api_error", "malformed"):
                break
            if outcome == "empty" and feed not in PROCUREMENT:
                break
            want.add((run, bt, ws, no, n))
            if no * 100 >= (total or 0):
                break
            no += 1
    cut = {
        (r.run_id, r.bid_type, r.window_start, r.page_no, r.n_items)
        for r in jobs.cut_api_chains_job(spark, folder).collect()
    }
    assert cut == want


def test_api_page_coverage_counts(spark, folder):
    got = jobs.api_page_coverage_job(spark, folder).collect()
    keys = [(r.run_id, r.bid_type, r.window_start, r.page_no) for r in got]
    assert len(keys) == len(set(keys))
    landed = {(r["run_id"], r["bid_type"], r["window_start"], r["page_no"]) for r in _pages(folder)}
    for r in got:
        assert r.landed == ((r.run_id, r.bid_type, r.window_start, r.page_no) in landed)
    runs = {r["run_id"]: r for r in pq.read_table(os.path.join(folder, "runs.parquet")).to_pylist()}
    for r in got:
        feed = runs[r.run_id]["feed"]
        assert feed != "board"
        if feed not in PROCUREMENT:
            assert r.page_no <= (runs[r.run_id]["max_pages"] or 50)


def test_feed_health(spark, folder):
    best = {}
    for r in _pages(folder):
        if r["page_no"] != 1:
            continue
        rank = (r["fetched_at"], r["elapsed_ms"], -1 if r["http_status"] is None else r["http_status"])
        if r["source_key"] not in best or rank > best[r["source_key"]][0]:
            best[r["source_key"]] = (rank, r)
    want = {}
    for key, (_, r) in best.items():
        feed = r["feed"]
        if feed == "board":
            bad = r["http_status"] != 200
        else:
            outcome, _, _ = _outcome(r)
            bad = outcome in ("transport_error", "http_error", "malformed", "api_error") or (
                feed in ("program", "startup") and outcome == "empty"
            )
        want[key] = ("error" if bad else "ok", r["elapsed_ms"])
    got = {r.source_key: (r.status, r.response_time_ms) for r in jobs.feed_health_job(spark, folder).collect()}
    assert got == want


def _as_text(value):
    """A JSON value as the item maps hold it: strings as they are, numbers in shortest
    form, booleans as true/false, null as None, nested values as compact JSON."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def test_json_page_items(spark, folder):
    answered = [r for r in _pages(folder) if r["feed"] in JSON_FEEDS and r["http_status"] == 200 and r["body"] is not None]
    want = set()
    for key, r in _latest(answered).items():
        parsed = _json(r["feed"], r["body"])
        if parsed is None or parsed[2] is not None:
            continue
        items, total, _ = parsed
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            want.add((r["feed"], key[0], key[3], pos, total, tuple(sorted((k, _as_text(v)) for k, v in item.items()))))
    got = {
        ("program", r.run_id, r.page_no, r.item_pos, r.total_count, tuple(sorted(r.item.items())))
        for r in jobs.json_array_page_items_job(spark, folder).collect()
    } | {
        (r.feed, r.run_id, r.page_no, r.item_pos, r.total_count, tuple(sorted(r.item.items())))
        for r in jobs.json_data_page_items_job(spark, folder).collect()
    }
    assert got == want
