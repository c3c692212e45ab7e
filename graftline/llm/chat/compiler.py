"""Template compiler: validates the syntax tree, folds constants, and compiles the result to closures."""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from graftline.llm.chat.syntax import (
    Apply,
    Block,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Set,
    Statement,
    TemplateError,
    Write,
    parse,
)

# Maps each variable to its compile-time value, or to None if the value is only known at render time.
ConstantBindings = dict[str, Constant | None]

# Limits string growth through concatenation. At render time, four times the message length is added to this limit.
_MAX_BUILT_CHARS = 2**20


class UntrustedText(str):
    """Text from a conversation, which is escaped when written or concatenated with template text."""


class Escaper:
    """Escapes control strings by inserting a backslash after their first character, and doubles existing backslashes."""

    def __init__(self, controls: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise TemplateError(
                "A control string has at least two characters and no backslash"
            )
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._marked = (
            re.compile("|".join([r"\\", *control_patterns])) if controls else None
        )

    def escape(self, text: str) -> str:
        return self._marked.sub(r"\g<0>\\", text) if self._marked else text

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text) if self._marked else text


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans covered by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def mark(self, start: int) -> None:
        """Add everything written since offset ``start`` to the loss mask."""
        while self.loss_spans and self.loss_spans[-1][0] >= start:
            self.loss_spans.pop()
        if start < self.length:
            self.loss_spans.append((start, self.length))


@dataclass(frozen=True)
class Template:
    """A chat template: its source, the control strings to escape in conversation text, and its constants.

    The source must have exactly one loop over ``messages``, outside any block that depends on them. The loop body can
    read the message's ``role`` and ``content`` and ``loop.index``, ``index0``, ``first``, ``last`` and ``length``.
    Variables set in the body are scoped to that message, so each message can be rendered independently of the rest of
    its conversation.
    """

    source: str
    controls: tuple[str, ...] = ()
    constants: Mapping[str, str | int | bool | None] = field(default_factory=dict)


class Renderer:
    """A compiled template. ``tree`` is its syntax tree after constant folding."""

    def __init__(self, template: Template):
        self._escaper = Escaper(template.controls)
        self._constants = dict(template.constants)
        self._max_chars = _MAX_BUILT_CHARS
        self._functions = {**_FUNCTIONS, "~": self._join, "+": self._add}
        bindings = {name: Constant(value) for name, value in self._constants.items()}
        self.tree = self._fold_block(parse(template.source), bindings)
        loop_indices = [
            i for i, statement in enumerate(self.tree) if isinstance(statement, For)
        ]
        if len(loop_indices) != 1:
            raise TemplateError("A template has one loop over the messages")
        loop = self.tree[loop_indices[0]]
        sections = (
            self.tree[: loop_indices[0]],
            loop.body,
            self.tree[loop_indices[0] + 1 :],
        )
        self._message_name, (self._opening, self._body, self._closing) = loop.name, map(
            self._block, sections
        )

    def render(
        self, out: RenderBuffer, role: str, content: str, index: int, n_messages: int
    ) -> None:
        """Render the message at zero-based ``index``, with the template's prefix if first and its suffix if last."""
        self._max_chars = _MAX_BUILT_CHARS + 4 * (len(role) + len(content))
        scope = dict(self._constants)
        is_last = index == n_messages - 1
        self._opening(scope, RenderBuffer() if index else out)
        loop = {
            "index": index + 1,
            "index0": index,
            "first": not index,
            "last": is_last,
            "length": n_messages,
        }
        self._body(
            {
                **scope,
                "loop": loop,
                self._message_name: {
                    "role": UntrustedText(role),
                    "content": UntrustedText(content),
                },
            },
            out,
        )
        if is_last:
            self._closing(scope, out)

    def _text(self, value: object) -> str:
        if isinstance(value, dict | tuple):
            raise TemplateError("Only texts and numbers can be written")
        return (
            str(self._escaper.escape(value))
            if isinstance(value, UntrustedText)
            else "" if value is None else str(value)
        )

    def _join(self, left: object, right: object) -> str:
        joined = self._text(left) + self._text(right)
        if len(joined) > self._max_chars:
            raise TemplateError(
                "The template builds a text far longer than its message"
            )
        return joined

    def _add(self, left: object, right: object) -> str | int:
        return (
            left + right
            if isinstance(left, int) and isinstance(right, int)
            else self._join(left, right)
        )

    def _fold(self, node: Expression, bindings: ConstantBindings) -> Expression:
        match node:
            case Name(name) if name not in bindings:
                raise TemplateError(f"Unknown name {name}")
            case Name(name):
                return bindings[name] or node
            case Apply(function, _) if function not in self._functions:
                raise TemplateError(f"Unknown filter {function}")
            case Apply(function, operands):
                operands = tuple(self._fold(operand, bindings) for operand in operands)
                if not all(isinstance(operand, Constant) for operand in operands):
                    return Apply(function, operands)
                try:
                    return Constant(
                        self._functions[function](
                            *(operand.value for operand in operands)
                        )
                    )
                except (TypeError, ArithmeticError) as error:
                    raise TemplateError(f"Cannot apply {function}: {error}") from None
            case Conditional(test, then, otherwise):
                if isinstance(test := self._fold(test, bindings), Constant):
                    return self._fold(then if test.value else otherwise, bindings)
                return Conditional(
                    test, self._fold(then, bindings), self._fold(otherwise, bindings)
                )
        return node

    def _fold_block(self, block: Block, bindings: ConstantBindings) -> Block:
        """Constant-fold each statement and merge consecutive constant writes."""
        folded = []
        for statement in (
            result
            for original in block
            for result in self._fold_statement(original, bindings)
        ):
            match [*folded[-1:], statement]:
                case [Write(Constant(left)), Write(Constant(right))]:
                    folded[-1] = Write(Constant(self._join(left, right)))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(
        self, statement: Statement, bindings: ConstantBindings
    ) -> Block:
        match statement:
            case Write(value):
                return (Write(self._fold(value, bindings)),)
            case Set(name, value):
                value = self._fold(value, bindings)
                bindings[name] = value if isinstance(value, Constant) else None
                return (Set(name, value),)
            case For(name, body):
                return (
                    For(
                        name,
                        self._fold_block(body, {**bindings, name: None, "loop": None}),
                    ),
                )
            case Generation(body):
                return (Generation(self._fold_block(body, bindings)),)
            case If(test, then, otherwise):
                if isinstance(test := self._fold(test, bindings), Constant):
                    return self._fold_block(then if test.value else otherwise, bindings)
                then_bindings = dict(bindings)
                else_bindings = dict(bindings)
                folded = If(
                    test,
                    self._fold_block(then, then_bindings),
                    self._fold_block(otherwise, else_bindings),
                )
                for name in then_bindings | else_bindings:
                    bindings[name] = (
                        bindings.get(name)
                        if then_bindings.get(name)
                        is else_bindings.get(name)
                        is bindings.get(name)
                        else None
                    )
                return (folded,)

    def _value(self, node: Expression) -> Callable[[dict], object]:
        match node:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                return lambda scope: scope.get(name)
            case Apply(function, operands):
                func = self._functions[function]
                operands = [self._value(operand) for operand in operands]
                return lambda scope: func(*[operand(scope) for operand in operands])
            case Conditional(test, then, otherwise):
                test, then, otherwise = map(self._value, (test, then, otherwise))
                return lambda scope: then(scope) if test(scope) else otherwise(scope)

    def _block(self, block: Block) -> Callable[[dict, RenderBuffer], None]:
        steps = [self._step(statement) for statement in block]

        def render_block(scope: dict, out: RenderBuffer) -> None:
            for step in steps:
                step(scope, out)

        return render_block

    def _step(self, statement: Statement) -> Callable[[dict, RenderBuffer], None]:
        match statement:
            case Write(Constant(value)):
                text = self._text(value)
                return lambda scope, out: out.write(text)
            case Write(value):
                value = self._value(value)
                return lambda scope, out: out.write(self._text(value(scope)))
            case Set(name, value):
                value = self._value(value)
                return lambda scope, out: scope.update({name: value(scope)})
            case If(test, then, otherwise):
                test = self._value(test)
                then = self._block(then)
                otherwise = self._block(otherwise)
                return lambda scope, out: (then if test(scope) else otherwise)(
                    scope, out
                )
            case Generation(body):
                body = self._block(body)

                def render_generation(scope: dict, out: RenderBuffer) -> None:
                    start = out.length
                    body(scope, out)
                    out.mark(start)

                return render_generation
        raise TemplateError(
            "The loop over the messages cannot stand within another block"
        )


def _get_field(record: object, name: object) -> object:
    if not isinstance(record, dict) or name not in record:
        raise TemplateError(f"There is no field {name}")
    return record[name]


def _make_list(*items: object) -> tuple:
    if any(isinstance(item, tuple) for item in items):
        raise TemplateError("A list cannot hold lists")
    return items


def _make_text_filter(transform: Callable[[str], str]) -> Callable[[str], str]:
    """Wrap ``transform`` to preserve the input type, so that ``UntrustedText`` is still escaped afterwards."""
    return lambda text: type(text)(transform(text))


_FUNCTIONS = {
    ".": _get_field,
    "list": _make_list,
    "truth": bool,
    "not": operator.not_,
    "in": lambda item, container: item in container,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "|length": len,
    "|default": lambda value, fallback: value or fallback,
    "|trim": _make_text_filter(str.strip),
    "|lower": _make_text_filter(str.lower),
    "|upper": _make_text_filter(str.upper),
    "|capitalize": _make_text_filter(str.capitalize),
}
