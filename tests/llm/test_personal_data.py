"""Personal data: fixed patterns against plain regular expressions, and the trained model on lines it hasn't seen.

All addresses and numbers are made up for the test.
"""

import hashlib
import random
import re

from notice_lake.llm.personal_data import KINDS, fit_recognizer, labelled_lines, luhn, pattern_spans, personal_spans, span_digests, text_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def spans_by_plain_patterns(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(out)


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(3)
    pieces = ["@", "a", "b1", ".", "-", "+", " ", "(", ")", "1", "23", "255", "4111111111111111", "\n", "é", "%", "1.2.3.4", "a@b.cd", "+1 (202) 555-0143"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == spans_by_plain_patterns(text), text


def test_check_digit():
    assert luhn("4111111111111111") and not luhn("4111111111111112") and luhn("0")


def test_model_finds_unseen_numbers():
    model = fit_recognizer()
    held_out = labelled_lines(600, seed=99)
    found = text_spans([text for text, _ in held_out], model)
    right = sum(len(set(spans) & set(every)) for (_, spans), (_, every) in zip(held_out, found, strict=True))
    assert right / sum(len(spans) for _, spans in held_out) > 0.93
    assert right / sum(len(every) for _, every in found) > 0.93


def test_whole_tables(spark):
    long = "x" * 300_000 + " " + "7" * 300_000 + " call (202)%%% 555-0143%%% now"
    rows = [(1, "mail a.b@c.example.org", "kept"), (2, None, None), (3, "", ""), (None, "no. 12", ""), (5, "tel (202) 555-0143 10.0.0.1", ""),
            (5, "tel (202) 555-0143 10.0.0.1", ""), (6, long, "")]
    table = spark.createDataFrame(rows, "id int, text string, spans string")
    found = personal_spans(table)
    assert found.columns == ["id", "pattern_spans", "spans"]
    got = sorted(((r["id"] or 0, [tuple(s) for s in r["pattern_spans"]], [tuple(s) for s in r["spans"]]) for r in found.collect()), key=lambda r: r[0])
    both = [(4, "phone", 18), (19, "ip", 27)]
    start = long.index("(")
    assert got == [(0, [], []), (1, [(5, "email", 22)], [(5, "email", 22)]), (2, [], []), (3, [], []), (5, both[1:], both), (5, both[1:], both),
                   (6, [], [(start, "phone", len(long) - 7)])]
    assert personal_spans(table.limit(0)).count() == 0


def test_digests(spark):
    table = spark.createDataFrame([(1, "a@b.example.org 10.0.0.1 +1 (202) 555-0143 or (202) 555-0144"), (2, None)], "doc_id int, text string")
    first, second = sorted(tuple(r) for r in span_digests(table).collect())
    base = "email:0:15,ip:16:24,phone:25:42"
    assert first == (1, 1, 1, 0, 1, hashlib.sha256(base.encode()).hexdigest(), base + ",phone:46:60")
    assert second == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
