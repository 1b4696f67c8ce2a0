"""Parser and AST for the chat template language, a sandboxed subset of Jinja.

A template is text with ``{{ expression }}``, ``{# comment #}`` and the blocks ``for``, ``if`` with
``elif`` and ``else``, and ``generation``, which marks the text that a model is trained on. A ``-``
inside a tag strips the whitespace on that side.

Expressions support literals, named constants, the loop variable's ``role`` and ``content``,
``loop.index``, ``index0``, ``first``, ``last`` and ``length``, the filters in ``FILTERS``,
comparisons, ``in``, ``+ - % ~``, ``and or not`` and ``a if test else b``. Every name is resolved
at parse time. Calls and other attributes are unsupported, so templates cannot access Python objects.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

Value = str | int | bool

FILTERS: dict[str, Callable[[str], Value]] = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
    "oneline": lambda text: text.replace("%", "%25").replace("\n", "%0A"),
}

_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS = ("index", "index0", "first", "last", "length")

# Binary operators from lowest to highest precedence; ``not`` ranks just below comparisons.
_COMPARISONS = ("==", "!=", "<=", ">=", "<", ">", "in")
_PRECEDENCE = (("or",), ("and",), _COMPARISONS, ("+", "-"), ("~",), ("%",))

_TAG_START = re.compile(r"\s*(\{[{%#])-|(\{[{%#])")
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_TOKEN = re.compile(
    r"""\s*(?:-(?P<trimmed>[%}]\})\s*|(?P<closing>[%}]\})|(?P<number>\d+)"""
    r"""|(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<symbol>\w+|[=!<>]=|\S))""",
    re.DOTALL | re.ASCII,
)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    """A compile-time constant."""

    value: Value


@dataclass(frozen=True)
class Field:
    """A reference to a field of the current message or of the loop."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    function: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A ternary conditional expression."""

    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Emit:
    """A statement that writes a value to the output."""

    value: Expression


@dataclass(frozen=True)
class If:
    """An if/else statement."""

    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    """A block whose output is included in the loss mask."""

    body: Block


@dataclass(frozen=True)
class Loop:
    """A loop that runs its body once per message."""

    body: Block


Expression = Constant | Field | Apply | Conditional
Statement = Emit | If | Generation | Loop
Block = tuple[Statement, ...]


def parse(source: str, constants: Mapping[str, Value]) -> Block:
    """Parse a template into an AST."""
    if not all(isinstance(value, Value) for value in constants.values()):
        raise TemplateError("constants must be strings, integers or booleans")
    return _Parser(source, {"true": True, "false": False, **constants}).block()[0]


def _tokens(source: str) -> Iterator[Emit | Constant | str]:
    """Yield text between tags as ``Emit``, literals as ``Constant`` and other tokens as strings."""
    pos = 0
    while tag_start := _TAG_START.search(source, pos):
        yield Emit(Constant(source[pos : tag_start.start()]))
        delimiter = tag_start[1] or tag_start[2]
        pos = tag_start.end()
        if delimiter == "{#":
            if not (comment_end := _COMMENT_END.search(source, pos)):
                raise TemplateError("a comment is never closed")
            pos = comment_end.end()
            continue
        yield delimiter
        kind = None
        while kind not in ("closing", "trimmed"):
            if not (token := _TOKEN.match(source, pos)):
                raise TemplateError(f"a {delimiter} is never closed")
            kind, pos = token.lastgroup, token.end()
            if kind == "string":
                unquoted = token[kind][1:-1]
                yield Constant(
                    re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), unquoted)
                )
            else:
                yield Constant(int(token[kind])) if kind == "number" else token[kind]
    yield Emit(Constant(source[pos:]))


class _Parser:
    """Recursive descent parser for the template token stream."""

    def __init__(self, source: str, constants: Mapping[str, Value]) -> None:
        self._tokens = deque(_tokens(source))
        self._constants = constants
        self._records: dict[object, tuple[str, ...]] = {}

    def block(self, *end_tags: str) -> tuple[Block, str | None]:
        """Parse up to one of ``end_tags`` and return the statements and the matched tag."""
        statements: list[Statement] = []
        while self._tokens:
            if self._take("{{"):
                statements.append(Emit(self._expression()))
                self._expect("}}")
            elif not self._take("{%"):
                statements.append(self._tokens.popleft())
            elif end_tag := self._take(*end_tags):
                return tuple(statements), end_tag
            else:
                parsers = {
                    "if": self._if,
                    "for": self._loop,
                    "generation": self._generation,
                }
                statements.append(parsers[self._expect(*parsers)]())
                self._expect("%}")
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return tuple(statements), None

    def _body(self, *end_tags: str) -> tuple[Block, str | None]:
        self._expect("%}")
        return self.block(*end_tags)

    def _if(self) -> If:
        test = self._expression()
        then, end_tag = self._body("elif", "else", "endif")
        if end_tag == "elif":
            return If(test, then, (self._if(),))
        return If(test, then, self._body("endif")[0] if end_tag == "else" else ())

    def _generation(self) -> Generation:
        return Generation(self._body("endgeneration")[0])

    def _loop(self) -> Loop:
        if self._records:
            raise TemplateError("loops cannot be nested")
        self._records = {self._tokens.popleft(): _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
        self._expect("in")
        self._expect("messages")
        body, _ = self._body("endfor")
        self._records = {}
        return Loop(body)

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self._take("if"):
            return value
        test = self._binary(0)
        return Conditional(
            test, value, self._expression() if self._take("else") else Constant("")
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            expr = self._operand()
            while self._take("|"):
                expr = Apply(self._expect(*FILTERS), (expr,))
            return expr
        if _PRECEDENCE[level] is _COMPARISONS and self._take("not"):
            return Apply("not", (self._binary(level),))
        expr = self._binary(level + 1)
        while op := self._take(*_PRECEDENCE[level]):
            rhs = self._binary(level + 1)
            short_circuit_ops = {
                "and": Conditional(expr, rhs, expr),
                "or": Conditional(expr, expr, rhs),
            }
            expr = short_circuit_ops.get(op) or Apply(op, (expr, rhs))
        return expr

    def _operand(self) -> Expression:
        token = self._tokens.popleft()
        if isinstance(token, Constant):
            return token
        if token == "(":
            expr = self._expression()
            self._expect(")")
            return expr
        if token in self._records:
            if self._expect(".", "[") == ".":
                return Field(self._expect(*self._records[token]))
            field_name = self._expect(*map(Constant, self._records[token]))
            self._expect("]")
            return Field(field_name.value)
        if token in self._constants:
            return Constant(self._constants[token])
        raise TemplateError(f"unknown name or misplaced symbol {token!r}")

    def _take[T](self, *expected: T) -> T | None:
        return self._tokens.popleft() if self._tokens[0] in expected else None

    def _expect[T](self, *expected: T) -> T:
        if token := self._take(*expected):
            return token
        raise TemplateError(
            f"expected {' or '.join(map(str, expected))}, found {self._tokens[0]!r}"
        )
