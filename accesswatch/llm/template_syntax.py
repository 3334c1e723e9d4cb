"""Parser for chat templates, which use a small subset of Jinja syntax.

``{{ expression }}`` outputs a value. ``{% if %}``, ``{% elif %}`` and ``{% else %}`` branch, ``{% generation %}`` marks
text as a training target, and ``{% for name in messages %}`` iterates over the turns. ``{# ... #}`` is a comment,
and a ``-`` just inside a tag strips the whitespace on that side. Expressions support strings, integers, names,
``a.field``, ``a | filter``, ``% + - ~ == != < <= > >= in not and or``, parentheses and ``a if test else b``.
"""

import ast
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Constant(NamedTuple):
    value: str | int | bool


class Name(NamedTuple):
    name: str


class Operation(NamedTuple):
    operator: str
    operands: tuple


class Output(NamedTuple):
    expression: tuple


class If(NamedTuple):
    test: tuple
    body: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Loop(NamedTuple):
    variable: str
    body: list


_STRING = r"""'(?:\\.|[^'\\])*+'|"(?:\\.|[^"\\])*+\""""
_TAG = re.compile(
    rf"\{{#.*?#\}}|\{{(?P<kind>[{{%])-?(?P<code>(?:{_STRING}|[^'\"])*?)-?[}}%]\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\d+|\w+(?:\.\w+)*|[=!<>]=|\S", re.DOTALL)
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)
_COMPARISON_LEVEL = 2


def parse(source: str) -> list:
    """Parse a template into a list of statements."""
    return _Parser(source).block(until=("end of template",))


def _tokenize(source: str) -> Iterator[str | Output]:
    """Yield plain text as ``Output`` nodes, and each tag's tokens followed by ``}``. Expressions start with ``{``."""
    position, strip_leading = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag isn't closed in {text!r}")
        text = text.lstrip() if strip_leading else text
        yield Output(Constant(text.rstrip() if tag and tag[0][2] == "-" else text))
        if tag:
            position = tag.end()
            strip_leading = tag[0][-3] == "-"
            if tag["kind"]:
                yield from [
                    *("{" if tag["kind"] == "{" else ""),
                    *_TOKEN.findall(tag["code"]),
                    "}",
                ]
    yield "end of template"


class _Parser:
    def __init__(self, source: str):
        self.tokens = deque(_tokenize(source))

    def accept(self, *options: str) -> str | None:
        return self.tokens.popleft() if self.tokens[0] in options else None

    def expect(self, *sequence: str) -> None:
        for token in sequence:
            if not self.accept(token):
                raise TemplateError(f"expected {token!r} but found {self.tokens[0]!r}")

    def block(self, until: tuple[str, ...]) -> list:
        statements = []
        while self.tokens[0] not in until:
            statements.append(self.statement())
        return statements

    def body(self, end_tag: str) -> list:
        self.expect("}")
        statements = self.block(until=(end_tag,))
        self.expect(end_tag, "}")
        return statements

    def statement(self) -> tuple:
        match self.tokens.popleft():
            case Output() as text:
                return text
            case "{":
                expression = self.expression()
                self.expect("}")
                return Output(expression)
            case "if":
                return self.branches()
            case "generation":
                return Generation(self.body("endgeneration"))
            case "for":
                variable = self.tokens.popleft()
                self.expect("in", "messages")
                return Loop(variable, self.body("endfor"))
            case token:
                raise TemplateError(f"unexpected {token!r}")

    def branches(self) -> If:
        test = self.expression()
        self.expect("}")
        body = self.block(until=("elif", "else", "endif"))
        if self.accept("elif"):
            return If(test, body, [self.branches()])
        if self.accept("else"):
            return If(test, body, self.body("endif"))
        self.expect("endif", "}")
        return If(test, body, [])

    def expression(self) -> tuple:
        value = self.binary(0)
        if not self.accept("if"):
            return value
        test = self.binary(0)
        self.expect("else")
        return Operation("if", (test, value, self.expression()))

    def binary(self, level: int) -> tuple:
        if level == len(_PRECEDENCE_LEVELS):
            value = self.atom()
            while self.accept("|"):
                value = Operation(f"| {self.tokens.popleft()}", (value,))
            return value
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return Operation("not", (self.binary(level),))
        value = self.binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            value = Operation(operator, (value, self.binary(level + 1)))
        return value

    def atom(self) -> tuple:
        token = self.tokens.popleft()
        if token == "(":
            value = self.expression()
            self.expect(")")
            return value
        if token in ("true", "false"):
            return Constant(token == "true")
        if token.isdecimal():
            return Constant(int(token))
        if token[0] in "'\"":
            return Constant(ast.literal_eval(token.replace("\n", r"\n")))
        if token[0].isalpha():
            return Name(token)
        raise TemplateError(f"unexpected {token!r}")
