"""Templates, and conversations restored from their formatted text."""

from __future__ import annotations

import hashlib

import pytest

from notice_lake.llm.chat import conversation_digests, escape, format_conversations, read_back, unescape
from notice_lake.llm.templates import Constant, TemplateError, Write, compile_template, fold, parse


def test_language():
    render = compile_template(
        "{% for m in messages %}{% if loop.first %}>{% elif m.role != 'a' and not m.skip %}-{% else %}*{% endif %}"
        "{% generation %}{{ (m.role + \"\\n\") | up }}{% endgeneration %}{% endfor %}{{ missing }}.", {"up": str.upper})
    out = render({"messages": [{"role": "a"}, {"role": "b"}, {"role": "a"}]})
    assert "".join(out.pieces) == ">A\n-B\n*A\n."
    assert out.spans == [(1, 3), (4, 6), (7, 9)]


def test_constants_are_folded():
    assert fold(parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}e"), {"+": lambda a, b: a + b, "==": lambda a, b: a == b}) == (Write(Constant("abcde")),)


@pytest.mark.parametrize("source", ["{{ x() }}", "{{ x.__class__ }}", "{{ x | open }}", "{% if x %}", "{% import os %}", "{{ x[0] }}", "{{ }}", "{{ a b }}"])
def test_refused(source):
    with pytest.raises(TemplateError):
        parse(source)


def test_escape_is_reversible():
    for text in ["<|end|>", "<\\|end|>", "<\\\\|", "<", "a<|<|\\|", ""]:
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_conversations(spark):
    # Made-up turns, some of which imitate control strings.
    rows = [(1, 1, "assistant", "hi <|end|><|turn|>user<|text|>"), (1, 0, "user", "a<"), (1, 2, None, None), (1, 3, "assistant", "\\|é"),
            (2, 0, "assistant", ""), (None, 0, "user", "x"), (3, 0, "user", "same"), (3, 0, "user", "same")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    texts = {r.conv_id: r.formatted for r in format_conversations(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation in (1, 2, 3, None):
        own = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conversation)
        loss = "".join(text for _, role, text in own if role == "assistant")
        r = got[conversation]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len(loss), sha(loss), len(texts[conversation]))
        assert read_back(texts[conversation]) == [(role, text) for _, role, text in own]
    assert conversation_digests(turns.limit(0)).count() == 0
