"""Small input tables built in tests. All content is made up for the tests."""

from __future__ import annotations

import datetime as dt

RAW_PAGES = (
    "run_id string, feed string, source_key string, bid_type string, window_start date, page_no int, "
    "request_url string, http_status int, content_type string, body binary, error string, "
    "fetched_at timestamp, elapsed_ms long"
)
RUNS = (
    "run_id string, feed string, source_key string, as_of timestamp_ntz, days int, max_pages int, "
    "bid_types array<string>, only_ongoing boolean, only_business boolean"
)
SITE_FIELDS = [
    ("name", "string"), ("source_key", "string"), ("list_url", "string"), ("list_selector", "string"),
    ("title_selector", "string"), ("date_selector", "string"), ("link_base", "string"), ("pagination", "string"),
    ("link_js_regex", "string"), ("link_template", "string"), ("session_init_url", "string"),
    ("page_param_key", "string"), ("grid_selector", "string"), ("link_attr", "string"), ("encoding", "string"),
    ("parser", "string"), ("max_pages", "int"), ("offset_size", "int"), ("post_data", "map<string,string>"),
    ("post_json", "boolean"), ("skip_no_date", "boolean"), ("verify_ssl", "boolean"),
]
SITES = ", ".join(f"{n} {t}" for n, t in SITE_FIELDS)

T0 = dt.datetime(2026, 5, 1, 0, 0, 0)


def page(run_id, feed, page_no, body, *, source_key=None, bid_type=None, window_start=None, status=200,
         content_type="text/xml;charset=UTF-8", error=None, minute=0, elapsed=100):
    data = body.encode("utf-8") if isinstance(body, str) else body
    return (
        run_id, feed, source_key or feed, bid_type, window_start, page_no, f"https://api.example/{feed}?pageNo={page_no}",
        status, content_type, data, error, T0 + dt.timedelta(minutes=minute), elapsed,
    )


def run(run_id, feed, *, source_key=None, as_of=dt.datetime(2026, 5, 1, 9, 0), days=7, max_pages=None,
        bid_types=None, only_ongoing=None, only_business=None):
    return (run_id, feed, source_key or feed, as_of, days, max_pages, bid_types, only_ongoing, only_business)


def site(**values):
    """A made-up board whose notices are entries of a definition-like list; see :func:`board_page`."""
    plain = {
        "name": "테스트 게시판", "source_key": "test_board", "list_url": "https://board.example/news/",
        "list_selector": "ul.news li", "title_selector": "a.subject", "date_selector": "em", "link_attr": "href",
        "pagination": "?from={offset}", "offset_size": 20, "encoding": "utf-8", "parser": "html.parser", "max_pages": 3,
        "post_json": False, "skip_no_date": True, "verify_ssl": True,
    }
    absent = {"map<string,string>": None, "string": ""}
    return tuple((plain | values).get(n, absent.get(kind)) for n, kind in SITE_FIELDS)


def xml_page(items, total, code="00", msg="NORMAL SERVICE."):
    body = "".join("<item>" + "".join(f"<{k}>{v}</{k}>" for k, v in item) + "</item>" for item in items)
    return (
        f"<response><header><resultCode>{code}</resultCode><resultMsg>{msg}</resultMsg></header>"
        f"<body><items>{body}</items><numOfRows>100</numOfRows><pageNo>1</pageNo>"
        f"<totalCount>{total}</totalCount></body></response>"
    )


def board_page(rows):
    """A list page of :func:`site`: (title, date, link) rows after a menu that looks like more of them."""
    entries = "".join(f'<li><em>{date}</em> <a class="subject" href="{link}">{title}</a></li>' for title, date, link in rows)
    return f'<html><body><ul class="menu"><li><a href="/">처음</a></li></ul><ul class="news">{entries}</ul></body></html>'
