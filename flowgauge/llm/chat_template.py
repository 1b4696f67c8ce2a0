"""Chat template compiler: folds constants, then compiles each AST node to a Python closure.

Anything that is constant after folding is trusted template text and is written verbatim. Values
that depend on a message are escaped, so message content cannot inject a fake turn.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from flowgauge.llm.chat_syntax import (
    FILTERS,
    Apply,
    Block,
    Conditional,
    Constant,
    Emit,
    Expression,
    Field,
    Generation,
    If,
    Loop,
    Statement,
    TemplateError,
    Value,
    parse,
)

_FUNCTIONS: dict[str, Callable[..., Value]] = {
    **FILTERS,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda substring, text: substring in text,
    "+": operator.add,
    "-": operator.sub,
    "%": operator.mod,
    "~": lambda left, right: f"{left}{right}",
}


class _TurnContext(NamedTuple):
    """The message and loop fields available inside the loop body."""

    role: str
    content: str
    index0: int
    index: int
    first: bool
    last: bool
    length: int


class ControlStringEscaper:
    r"""Reversibly escapes control strings by inserting a backslash after their first character.

    ``<|end|>`` becomes ``<\|end|>``, which in turn becomes ``<\\|end|>``. Other text is unchanged.
    """

    def __init__(self, control_strings: Sequence[str]) -> None:
        heads = [c[:1] for c in control_strings]
        tails = [c[1:] for c in control_strings]
        if not all(tails) or "\\" in heads or set("".join(tails)) & {"\\", *heads}:
            raise TemplateError(
                "control strings need two or more characters, no backslash, "
                "and first characters that occur nowhere else in them"
            )
        patterns = [
            rf"(?<={re.escape(head)})(?=\\*+{re.escape(tail)})"
            for head, tail in zip(heads, tails, strict=True)
        ]
        self._place = re.compile("|".join(patterns) or "(?!)")
        self._added = re.compile(rf"(?:{self._place.pattern})\\")

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._place.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of :meth:`escape`."""
        return self._added.sub("", text)


class _OutputBuffer:
    """Accumulates rendered text.

    Adjacent values are escaped together, since their concatenation could form a control string.
    """

    def __init__(self, escaper: ControlStringEscaper) -> None:
        self.parts: list[str] = []
        self.values: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self._escape, self._length = escaper.escape, 0

    def write(self, literal: str = "") -> int:
        """Flush the buffered values, append ``literal`` and return the total output length."""
        self.parts.append(
            self._escape("".join(self.values)) + literal if self.values else literal
        )
        self.values.clear()
        self._length += len(self.parts[-1])
        return self._length


_RenderStep = Callable[[_TurnContext, _OutputBuffer], object]


@dataclass(frozen=True)
class ChatTemplate:
    """A compiled template: a constant prologue, a per-turn closure and a constant epilogue."""

    prologue: str
    turn: _RenderStep
    epilogue: str
    escaping: ControlStringEscaper

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        first_turn: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` turns and return the text and its loss mask spans.

        No state is shared between turns, so any chunk of a conversation can be rendered separately
        given ``first_turn`` and ``total_turns``. Concatenating the chunks gives the full text.
        """
        length = len(turns) if total_turns is None else total_turns
        output = _OutputBuffer(self.escaping)
        output.write(self.prologue if first_turn == 0 else "")
        for i, (role, content) in enumerate(turns, first_turn):
            self.turn(
                _TurnContext(role, content, i, i + 1, i == 0, i + 1 == length, length),
                output,
            )
        output.write(self.epilogue if first_turn + len(turns) == length else "")
        return "".join(output.parts), output.loss_spans


def compile_template(
    source: str,
    control_strings: Sequence[str],
    constants: Mapping[str, Value] | None = None,
) -> ChatTemplate:
    """Compile a template (see :mod:`flowgauge.llm.chat_syntax`) with one loop over ``messages``.

    Unknown names and invalid operand types are rejected at compile time, so rendering cannot fail.
    """
    block = list(fold_constants(parse(source, constants or {})))
    prologue = block.pop(0).value.value if block and _is_literal(block[0]) else ""
    epilogue = block.pop().value.value if block and _is_literal(block[-1]) else ""
    match block:
        case [Loop(body)]:
            return ChatTemplate(
                prologue,
                _compile_block(body),
                epilogue,
                ControlStringEscaper(control_strings),
            )
    raise TemplateError(
        "a template needs exactly one loop, with every generation block inside it"
    )


def fold_constants(block: Iterable[Statement]) -> Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded: list[Statement] = []
    statements = (
        simplified for statement in block for simplified in _fold_statement(statement)
    )
    for is_literal, group in groupby(statements, _is_literal):
        if not is_literal:
            folded += group
        elif text := "".join(str(emit.value.value) for emit in group):
            folded.append(Emit(Constant(text)))
    return tuple(folded)


def _is_literal(statement: Statement) -> bool:
    return isinstance(statement, Emit) and isinstance(statement.value, Constant)


def _fold_statement(statement: Statement) -> Iterator[Statement]:
    match statement:
        case Emit(value):
            match _fold_expression(value):
                case Apply("~", operands):
                    yield from fold_constants(map(Emit, operands))
                case Conditional(test, then, otherwise):
                    yield If(
                        test,
                        fold_constants([Emit(then)]),
                        fold_constants([Emit(otherwise)]),
                    )
                case folded:
                    yield Emit(folded)
        case If(test, then, otherwise):
            match _fold_expression(test):
                case Constant(condition):
                    yield from fold_constants(then if condition else otherwise)
                case folded:
                    yield If(folded, fold_constants(then), fold_constants(otherwise))
        case Generation(body) | Loop(body):
            yield type(statement)(fold_constants(body))


def _fold_expression(expression: Expression) -> Expression:
    match expression:
        case Conditional(test, then, otherwise):
            test, then, otherwise = map(_fold_expression, (test, then, otherwise))
            if isinstance(test, Constant):
                return then if test.value else otherwise
            return Conditional(test, then, otherwise)
        case Apply(function, operands):
            operands = tuple(map(_fold_expression, operands))
            function = _resolve_operator(function, operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    _FUNCTIONS[function](*(operand.value for operand in operands))
                )
            return Apply(function, operands)
    return expression


def _resolve_operator(function: str, operands: Sequence[Expression]) -> str:
    """Type-check the operands and return the function to apply. String ``+`` resolves to ``~``."""
    types = set().union(*map(_infer_types, operands))
    if function == "%":
        is_valid = (
            types == {int}
            and isinstance(operands[1], Constant)
            and operands[1].value != 0
        )
    elif function in (*FILTERS, "in", "-"):
        is_valid = types == {int if function == "-" else str}
    else:
        is_valid = len(types) == 1 or function in ("not", "==", "!=", "~")
    if not is_valid:
        raise TemplateError(f"{function} cannot be applied to {operands}")
    return "~" if function == "+" and types == {str} else function


def _infer_types(expression: Expression) -> set[type]:
    """Return the possible result types: ``str``, ``int`` or both. Booleans count as ``int``."""
    match expression:
        case Conditional(_, then, otherwise):
            return _infer_types(then) | _infer_types(otherwise)
        case Constant(str()) | Field("role" | "content") | Apply("~"):
            return {str}
        case Apply(function) if function in FILTERS and function != "length":
            return {str}
    return {int}


def _compile_block(block: Block) -> _RenderStep:
    steps = [_compile_statement(statement) for statement in block]

    def render_block(turn: _TurnContext, output: _OutputBuffer) -> None:
        for step in steps:
            step(turn, output)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(statement: Statement) -> _RenderStep:
    match statement:
        case Emit(Constant(text)):
            return lambda turn, output: output.write(text)
        case Emit(expression):
            value_fn = _compile_expression(expression)
            return lambda turn, output: output.values.append(str(value_fn(turn)))
        case If(test, then, otherwise):
            test_fn = _compile_expression(test)
            then_fn = _compile_block(then)
            else_fn = _compile_block(otherwise)
            return lambda turn, output: (then_fn if test_fn(turn) else else_fn)(
                turn, output
            )
    body_fn = _compile_block(statement.body)

    def render_generation(turn: _TurnContext, output: _OutputBuffer) -> None:
        start = output.write()
        n_prior_spans = len(output.loss_spans)
        body_fn(turn, output)
        output.loss_spans[n_prior_spans:] = [(start, output.write())]

    return render_generation


def _compile_expression(expression: Expression) -> Callable[[_TurnContext], Value]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.attrgetter(name)
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda turn: then_fn(turn) if test_fn(turn) else else_fn(turn)
    function = _FUNCTIONS[expression.function]
    operands = [_compile_expression(operand) for operand in expression.operands]
    return lambda turn: function(*[operand(turn) for operand in operands])
