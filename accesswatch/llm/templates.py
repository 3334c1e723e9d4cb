"""Chat template compiler: folds constants in the syntax tree, then compiles the result to nested closures.

Templates are sandboxed by construction. Values are strings, integers and booleans, names are validated at compile
time, and operations come from an allowlist, so arbitrary Python attributes and calls are unreachable. The only loop
iterates over the turns and accesses one at a time, so any contiguous range of turns can be rendered independently.
"""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from accesswatch.llm.template_syntax import (
    Constant,
    Generation,
    If,
    Loop,
    Name,
    Operation,
    Output,
    TemplateError,
    parse,
)

_OPERATIONS: dict[str, Callable] = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "if": lambda test, then, otherwise: then if test else otherwise,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda substring, text: substring in text,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: divmod(left, right)[1],
    "~": lambda left, right: f"{left}{right}",
    "| trim": lambda text: text.strip(),
    "| lower": lambda text: text.lower(),
    "| upper": lambda text: text.upper(),
    "| title": lambda text: text.title(),
    "| length": len,
}
_LOOP_NAMES = ("loop.index0", "loop.index", "loop.first", "loop.last", "loop.length")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass
class RenderedText:
    """Output buffer that also tracks the half-open code point spans marked as generated."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


def unescape(text: str) -> str:
    """Undo the ``escape`` filter."""
    return _ESCAPED.sub(r"\1", text)


class Template:
    """A compiled template. Its loop exposes ``<name>.role``, ``<name>.content`` and Jinja's ``loop`` counters.

    The ``escape`` filter doubles backslashes and inserts one after the first character of each of ``control_strings``,
    which prevents message content from injecting template delimiters.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        **constants: str | int | bool,
    ):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise TemplateError(
                "a control string needs two or more characters and no backslash"
            )
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        escape_pattern = re.compile("|".join([r"\\", *control_patterns]))
        self._operations = {
            **_OPERATIONS,
            "| escape": lambda text: escape_pattern.sub(r"\g<0>\\", text),
        }
        self._constants = constants
        try:
            self.tree = self._fold_block(parse(source))
        except (ArithmeticError, AttributeError, TypeError) as error:
            raise TemplateError(
                f"a constant expression has no value: {error}"
            ) from error
        loop_indices = [
            index
            for index, statement in enumerate(self.tree)
            if isinstance(statement, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError("a template needs exactly one loop over the messages")
        variable, body = self.tree[loop_indices[0]]
        names = (f"{variable}.role", f"{variable}.content", *_LOOP_NAMES)
        self._opening = self._compile_block(self.tree[: loop_indices[0]], {})
        self._turn = self._compile_block(
            body, {name: slot for slot, name in enumerate(names)}
        )
        self._closing = self._compile_block(self.tree[loop_indices[0] + 1 :], {})

    def render(
        self, turns: Sequence[tuple[str, str]], start: int = 0, total: int | None = None
    ) -> RenderedText:
        """Render ``(role, content)`` turns that begin at index ``start`` in a conversation of ``total`` turns."""
        total = start + len(turns) if total is None else total
        out = RenderedText()
        if start == 0:
            self._opening((), out)
        for index, (role, content) in enumerate(turns, start):
            self._turn(
                (
                    role,
                    content,
                    index,
                    index + 1,
                    index == 0,
                    index == total - 1,
                    total,
                ),
                out,
            )
        if start + len(turns) == total:
            self._closing((), out)
        return out

    def _fold(self, expression: tuple) -> tuple:
        match expression:
            case Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case Operation(name, operands):
                if name not in self._operations:
                    raise TemplateError(f"unknown filter {name!r}")
                operands = tuple(map(self._fold, operands))
                if all(isinstance(operand, Constant) for operand in operands):
                    return Constant(
                        self._operations[name](*(operand.value for operand in operands))
                    )
                if name == "if" and isinstance(operands[0], Constant):
                    return operands[1 if operands[0].value else 2]
                if name in ("and", "or") and isinstance(operands[0], Constant):
                    return operands[
                        1 if bool(operands[0].value) == (name == "and") else 0
                    ]
                return Operation(name, operands)
        return expression

    def _fold_block(self, statements: list) -> list:
        """Fold constant expressions, eliminate dead branches, and merge adjacent constant outputs."""
        folded: list = []
        for statement in (
            node for statement in statements for node in self._fold_statement(statement)
        ):
            match folded[-1:], statement:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous))], Output(Constant(value)):
                    folded[-1] = Output(Constant(f"{previous}{value}"))
                case _:
                    folded.append(statement)
        return folded

    def _fold_statement(self, statement: tuple) -> list:
        match statement:
            case Output(expression):
                return [Output(self._fold(expression))]
            case If(test, body, otherwise):
                if isinstance(test := self._fold(test), Constant):
                    return self._fold_block(body if test.value else otherwise)
                return [If(test, self._fold_block(body), self._fold_block(otherwise))]
        return [statement._replace(body=self._fold_block(statement.body))]

    def _compile(
        self, expression: tuple, slots: Mapping[str, int]
    ) -> Callable[[tuple], object]:
        match expression:
            case Constant(value):
                return lambda scope: value
            case Name(name) if name in slots:
                return operator.itemgetter(slots[name])
            case Operation(name, operands):
                function = self._operations[name]
                arguments = [self._compile(operand, slots) for operand in operands]
                return lambda scope: function(
                    *[argument(scope) for argument in arguments]
                )
        raise TemplateError(f"unknown name {expression.name!r}")

    def _compile_block(
        self, statements: list, slots: Mapping[str, int]
    ) -> Callable[[tuple, RenderedText], None]:
        steps = [self._compile_statement(statement, slots) for statement in statements]

        def render_block(scope: tuple, out: RenderedText) -> None:
            for step in steps:
                step(scope, out)

        return render_block

    def _compile_statement(
        self, statement: tuple, slots: Mapping[str, int]
    ) -> Callable[[tuple, RenderedText], None]:
        match statement:
            case Output(expression):
                evaluate = self._compile(expression, slots)

                def render_output(scope: tuple, out: RenderedText) -> None:
                    out.pieces.append(text := str(evaluate(scope)))
                    out.length += len(text)

                return render_output
            case If(test, body, otherwise):
                condition = self._compile(test, slots)
                then_branch = self._compile_block(body, slots)
                else_branch = self._compile_block(otherwise, slots)
                return lambda scope, out: (
                    then_branch if condition(scope) else else_branch
                )(scope, out)
            case Generation(body):
                render_body = self._compile_block(body, slots)

                def render_generation(scope: tuple, out: RenderedText) -> None:
                    start, span_index = out.length, len(out.generated)
                    render_body(scope, out)
                    out.generated[span_index:] = [(start, out.length)]

                return render_generation
        raise TemplateError(
            "the loop over the messages can't stand inside another statement"
        )
