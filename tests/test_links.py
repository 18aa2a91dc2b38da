import pytest

from notice_lake.functions.web import decode_body, link_rules

LIST = "https://city.example/news/list.do?board=7"
SCRIPT = r"open\((\d+), '(\w*)'\)"


@pytest.mark.parametrize(
    ("base", "raw", "link"),
    [
        (None, "read.do?no=5", "https://city.example/news/read.do?no=5"),
        ("https://docs.example/a/", "../b?no=5", "https://docs.example/b?no=5"),
        (None, "http://other.example/z", "http://other.example/z"),
        (None, "", ""),
    ],
)
def test_plain_links(base, raw, link):
    assert link_rules(None, None, base, LIST).absolute(raw) == link


def test_script_links():
    rules = link_rules(SCRIPT, "/read/{2}/{id}?again={1}&kept={3}", None, LIST)
    assert rules.absolute("javascript:open(41, 'ab')") == "https://city.example/read/ab/41?again=41&kept={3}"
    assert rules.absolute("javascript:close()") == "javascript:close()"
    # Text that a group puts in is never read as a place of its own.
    assert link_rules(r"go\((.*),(.*)\)", "https://x.example/{1}/{2}", None, LIST).absolute("go({2},b)") == "https://x.example/{2}/b"
    # Without groups, or with one that took no part, there is nothing to fill in.
    assert link_rules("close", "https://x.example/{id}", None, LIST).absolute("close()") is None
    assert link_rules(r"go(\d)?", "https://x.example/{id}", None, LIST).absolute("go()") is None
    assert link_rules("(", "https://x.example/{id}", None, LIST) is None


def test_decode_body():
    text = "공고 안내"
    assert decode_body(text.encode("euc-kr"), "euc-kr") == text
    assert decode_body(text.encode("utf-8"), "utf-8") == text
    assert decode_body(b"ab\xffcd", "utf-8") == "ab�cd"
    assert decode_body(None, "utf-8") is None
    assert decode_body(b"abc", "no-such-charset") == "abc"
