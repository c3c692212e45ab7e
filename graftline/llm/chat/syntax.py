"""Parser and syntax tree for the chat template language.

Literal text is copied verbatim. ``{{ value }}`` writes a value and ``{# ... #}`` is a comment. The statements are
``{% for x in messages %}``, ``{% if %}`` with ``elif`` and ``else``, ``{% set x = value %}`` and ``{% generation %}``,
which adds its content to the loss mask; blocks close with ``{% endfor %}`` and so on. A dash just inside a tag strips
the whitespace on that side. Expressions are built from strings, integers, ``true``, ``false``, ``none``, lists, names,
``x.field``, ``x | filter(...)``, ``~ + - %``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``.

Templates are sandboxed: they cannot call Python functions or access attributes, and can only loop over the messages.
"""

import re
from collections import deque
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter with its operands."""

    function: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Write:
    value: "Expression"


@dataclass(frozen=True)
class Set:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class For:
    name: str
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Expression = Constant | Name | Apply | Conditional
Statement = Write | Set | If | For | Generation
Block = tuple[Statement, ...]

_STRING_PATTERN = r"""(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')"""
_TAG_PATTERN = re.compile(
    rf"""(\{{\{{(?:{_STRING_PATTERN}|[^"'])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^"'])*?%\}}|\{{#.*?#\}})""",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> Block:
    """Parse template source into a syntax tree."""
    segments = _TAG_PATTERN.split(source)
    for i in range(1, len(segments), 2):
        if segments[i][2] == "-":
            segments[i - 1] = segments[i - 1].rstrip()
        if segments[i][-3] == "-":
            segments[i + 1] = segments[i + 1].lstrip()
    if any(re.search(r"\{[{%#]", text) for text in segments[::2]):
        raise TemplateError("A tag is not closed")
    try:
        return _block(deque(segments))[0]
    except RecursionError:
        raise TemplateError("The template is nested too deeply") from None


def _block(segments: deque[str], *end_keywords: str) -> tuple[Block, "_Tag | None"]:
    """Parse statements up to a tag that starts with one of ``end_keywords``, and return them with that tag."""
    statements = []
    while segments:
        segment = segments.popleft()
        if segment.startswith("{{"):
            statements.append(Write(_Tag(segment).last_expression()))
        elif segment.startswith("{%"):
            tag = _Tag(segment)
            if tag.peek() in end_keywords:
                return tuple(statements), tag
            statements.append(_parse_statement(tag, segments))
        elif segment and not segment.startswith("{#"):
            statements.append(Write(Constant(segment)))
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return tuple(statements), None


def _parse_closed_block(segments: deque[str], end_keyword: str) -> Block:
    body, tag = _block(segments, end_keyword)
    tag.expect(end_keyword, "")
    return body


def _parse_statement(tag: "_Tag", segments: deque[str]) -> Statement:
    if tag.accept("if"):
        return _parse_if(tag, segments)
    if tag.accept("set"):
        name = tag.name()
        tag.expect("=")
        return Set(name, tag.last_expression())
    if tag.accept("for"):
        name = tag.name()
        tag.expect("in", "messages", "")
        return For(name, _parse_closed_block(segments, "endfor"))
    tag.expect("generation", "")
    return Generation(_parse_closed_block(segments, "endgeneration"))


def _parse_if(tag: "_Tag", segments: deque[str]) -> If:
    test = tag.last_expression()
    then, end_tag = _block(segments, "elif", "else", "endif")
    if end_tag.accept("elif"):
        return If(test, then, (_parse_if(end_tag, segments),))
    has_else = end_tag.accept("else", "endif") == "else"
    end_tag.expect("")
    return If(test, then, _parse_closed_block(segments, "endif") if has_else else ())


class _Tag:
    """Recursive descent parser for the tokens in one tag. An empty token marks the end of input."""

    def __init__(self, tag: str):
        self._tag = tag
        self._tokens = deque(
            [*_TOKEN_PATTERN.findall(tag[2:-2].removeprefix("-").removesuffix("-")), ""]
        )

    def peek(self) -> str:
        return self._tokens[0]

    def accept(self, *tokens: str) -> str | None:
        return self._tokens.popleft() if self.peek() in tokens else None

    def expect(self, *expected_tokens: str) -> None:
        for token in expected_tokens:
            if self.accept(token) is None:
                raise TemplateError(f"Unexpected {self.peek() or 'end'} in {self._tag}")

    def name(self) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", self.peek()):
            raise TemplateError(f"Unexpected {self.peek() or 'end'} in {self._tag}")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.expect("")
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        self.expect("else")
        return Conditional(test, value, self._expression())

    def _either(self) -> Expression:
        value = self._both()
        return (
            Conditional(value, Constant(True), Apply("truth", (self._either(),)))
            if self.accept("or")
            else value
        )

    def _both(self) -> Expression:
        value = self._negation()
        return (
            Conditional(value, Apply("truth", (self._both(),)), Constant(False))
            if self.accept("and")
            else value
        )

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),)) if self.accept("not") else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._filtered()
        value = self._binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            value = Apply(operator, (value, self._binary(level + 1)))
        return value

    def _filtered(self) -> Expression:
        value = self._atom()
        while operator := self.accept(".", "[", "|"):
            if operator == "|":
                value = Apply(
                    f"|{self.name()}",
                    (value, *(self._items(")") if self.accept("(") else ())),
                )
            else:
                value = Apply(
                    ".",
                    (
                        value,
                        *(
                            (Constant(self.name()),)
                            if operator == "."
                            else self._items("]")
                        ),
                    ),
                )
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Apply("list", self._items("]"))
        if re.fullmatch(_STRING_PATTERN, self.peek(), re.DOTALL):
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    self._tokens.popleft()[1:-1],
                )
            )
        if self.peek().isdecimal():
            return Constant(int(self._tokens.popleft()))
        name = self.name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)

    def _items(self, closing_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(closing_token):
            self.expect(*[","] * bool(items))
            items.append(self._expression())
        return tuple(items)
