"""A small template language for conversations, compiled to Python closures.

``{{ expression }}`` writes a value; ``{% for m in messages %}``, ``{% if e %}``, ``{% elif e %}``,
``{% else %}`` and their ends steer; ``{% generation %}`` ... ``{% endgeneration %}`` marks what a
model learns to write. Expressions know names, fields (``m.role``), strings, whole numbers, ``==``, ``!=``,
``+``, ``not``, ``and``, ``or``, parentheses and filters (``m.text | escape``). There are no calls, no
indexing and no Python attributes, so a template reaches nothing but what it is given.

A template is parsed into a tree, constant parts are worked out once, and every node becomes a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any


class TemplateError(ValueError):
    """The template breaks the rules of the language."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Operation:
    name: str
    parts: tuple[Any, ...]


@dataclass(frozen=True)
class Write:
    value: Any


@dataclass(frozen=True)
class Choice:
    test: Any
    then: tuple[Any, ...]
    other: tuple[Any, ...]


@dataclass(frozen=True)
class Loop:
    name: str
    over: Any
    body: tuple[Any, ...]


@dataclass(frozen=True)
class Learnt:
    body: tuple[Any, ...]


_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z]\w*)|(==|!=|[+|().]))")
_ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str, filters: Iterable[str]):
        self.filters, self.tokens, at = set(filters), [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()

    def _next(self, *symbols: str) -> str | None:
        """Take the next token if it is one of these words or symbols."""
        if self.tokens and (text := self.tokens[0][2] or self.tokens[0][3]) in symbols:
            self.tokens.pop(0)
            return text
        return None

    def whole(self) -> Any:
        out = self._either()
        if self.tokens:
            raise TemplateError("text after the end of an expression")
        return out

    def _either(self) -> Any:
        out = self._both()
        while self._next("or"):
            out = Operation("or", (out, self._both()))
        return out

    def _both(self) -> Any:
        out = self._negated()
        while self._next("and"):
            out = Operation("and", (out, self._negated()))
        return out

    def _negated(self) -> Any:
        return Operation("not", (self._negated(),)) if self._next("not") else self._compared()

    def _compared(self) -> Any:
        out = self._sum()
        while symbol := self._next("==", "!="):
            out = Operation(symbol, (out, self._sum()))
        return out

    def _sum(self) -> Any:
        out = self._filtered()
        while self._next("+"):
            out = Operation("+", (out, self._filtered()))
        return out

    def _filtered(self) -> Any:
        out = self._single()
        while self._next("|"):
            name = self.tokens.pop(0)[2] if self.tokens else None
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            out = Operation(f"|{name}", (out,))
        return out

    def _single(self) -> Any:
        if self._next("("):
            out = self._either()
            if not self._next(")"):
                raise TemplateError("missing )")
            return out
        if not self.tokens:
            raise TemplateError("an expression ends early")
        text, number, name, symbol = self.tokens.pop(0)
        if text:
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if number:
            return Constant(int(number))
        if symbol:
            raise TemplateError(f"unexpected {symbol!r}")
        path = [name]
        while self._next("."):
            if not self.tokens or not self.tokens[0][2]:
                raise TemplateError("a field name is missing")
            path.append(self.tokens.pop(0)[2])
        return Name(tuple(path))


def parse(source: str, filters: Iterable[str] = ()) -> tuple[Any, ...]:
    """The template's tree."""
    parts: list[tuple[str, str]] = []
    at = 0
    for found in _PARTS.finditer(source):
        parts += [("text", source[at : found.start()]), ("write", found[1]) if found[1] is not None else ("tag", found[2].strip())]
        at = found.end()
    parts.append(("text", source[at:]))

    def body(ends: tuple[str, ...]) -> tuple[tuple[Any, ...], str]:
        nodes: list[Any] = []
        while parts:
            kind, text = parts.pop(0)
            word, _, rest = text.partition(" ")
            if kind == "text":
                nodes += [Write(Constant(text))] if text else []
            elif kind == "write":
                nodes.append(Write(_Expression(text, filters).whole()))
            elif word in ends:
                return tuple(nodes), text
            elif word == "if":
                nodes.append(choice(rest))
            elif word == "for" and (found := re.fullmatch(r"([A-Za-z]\w*) in (.+)", rest.strip())):
                nodes.append(Loop(found[1], _Expression(found[2], filters).whole(), body(("endfor",))[0]))
            elif text == "generation":
                nodes.append(Learnt(body(("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected tag {text!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def choice(test: str) -> Choice:
        then, end = body(("elif", "else", "endif"))
        word, _, rest = end.partition(" ")
        other = (choice(rest),) if word == "elif" else body(("endif",))[0] if word == "else" else ()
        return Choice(_Expression(test, filters).whole(), then, other)

    return body(())[0]


_OPERATIONS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(node: Any, functions: dict[str, Callable[..., Any]]) -> Any:
    """The tree with constant expressions worked out, settled choices taken and neighbouring texts joined."""
    if isinstance(node, tuple):
        out: list[Any] = []
        for part in node:
            part = fold(part, functions)
            for one in part if isinstance(part, tuple) else (part,):
                if out and isinstance(one, Write) and isinstance(out[-1], Write) and isinstance(one.value, Constant) and isinstance(out[-1].value, Constant):
                    out[-1] = Write(Constant(f"{out[-1].value.value}{one.value.value}"))
                else:
                    out.append(one)
        return tuple(out)
    if isinstance(node, Operation):
        parts = tuple(fold(part, functions) for part in node.parts)
        if all(isinstance(part, Constant) for part in parts):
            return Constant(functions[node.name](*(part.value for part in parts)))
        return Operation(node.name, parts)
    if isinstance(node, Write):
        return Write(fold(node.value, functions))
    if isinstance(node, Choice):
        test = fold(node.test, functions)
        then, other = fold(node.then, functions), fold(node.other, functions)
        return (then if test.value else other) if isinstance(test, Constant) else Choice(test, then, other)
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.over, functions), fold(node.body, functions))
    return Learnt(fold(node.body, functions)) if isinstance(node, Learnt) else node


@dataclass
class Output:
    """Text written so far, and the (start, stop) character spans that a model learns to write."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    size: int = 0

    def write(self, value: Any) -> None:
        text = "" if value is None else str(value)
        self.pieces.append(text)
        self.size += len(text)


def _value(node: Any, functions: dict[str, Callable[..., Any]]) -> Callable[[dict], Any]:
    if isinstance(node, Constant):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        def look_up(names: dict) -> Any:
            value: Any = names
            for step in node.path:
                value = value.get(step) if isinstance(value, dict) else None
            return value
        return look_up
    parts = [_value(part, functions) for part in node.parts]
    if node.name in ("and", "or"):
        first, second = parts
        return (lambda names: first(names) and second(names)) if node.name == "and" else (lambda names: first(names) or second(names))
    function = functions[node.name]
    return lambda names: function(*(part(names) for part in parts))


def _action(node: Any, functions: dict[str, Callable[..., Any]]) -> Callable[[dict, Output], None]:
    if isinstance(node, tuple):
        steps = [_action(part, functions) for part in node]

        def run_all(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)
        return run_all
    if isinstance(node, Write):
        value = _value(node.value, functions)
        return lambda names, out: out.write(value(names))
    if isinstance(node, Choice):
        test, then, other = _value(node.test, functions), _action(node.then, functions), _action(node.other, functions)
        return lambda names, out: (then if test(names) else other)(names, out)
    body = _action(node.body, functions)
    if isinstance(node, Loop):
        over = _value(node.over, functions)

        def repeat(names: dict, out: Output) -> None:
            for n, item in enumerate(over(names) or ()):
                body({**names, node.name: item, "loop": {"index": n + 1, "first": n == 0}}, out)
        return repeat

    def learn(names: dict, out: Output) -> None:
        start = out.size
        body(names, out)
        out.spans.append((start, out.size))
    return learn


def compile_template(source: str, filters: dict[str, Callable[[Any], Any]] | None = None) -> Callable[[dict], Output]:
    """A function from the template's names to its output."""
    filters = filters or {}
    functions = _OPERATIONS | {f"|{name}": function for name, function in filters.items()}
    action = _action(fold(parse(source, filters), functions), functions)

    def render(names: dict) -> Output:
        out = Output()
        action(names, out)
        return out
    return render
