"""Extract source code and configuration assignments from anywhere in a text.

One lenient lexer handles all syntaxes. It supports ``name = value`` with the usual operators, quoted and subscripted
names, type annotations, concatenation, ``$NAME`` and ``{name}`` references, setter and ``define`` calls, XML elements,
command-line options, and the credentials in URLs. Values may span lines as triple-quoted or back-quoted strings,
adjacent strings in parentheses, YAML block scalars and here-documents, which is how private keys are usually written.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"
_QUOTE = r"""[rbfuRBFU]{0,2}(?P<quote>(?P<multiline>\"\"\"|'''|`)|["'])"""
_STRING = rf"{_QUOTE}(?P<string>(?:\\(?s:.)|(?!(?P=quote))(?(multiline)[^\\]|[^\\\n]))*+)(?P=quote)"
_ANNOTATION = r"[ ]*+:[ ]*+&?(?i:str|string|bytes)(?=[ ]*+=)"
_OPERATOR = r"(?::=|=>|\+=|<-|=(?!=)|:(?![:/]))"

# Matches the text preceding a value. The last group in each alternative captures the target name.
_TARGET = re.compile(
    rf"""
      <(?P<element>{_NAME})>(?=[^<\n]++</)
    | \([ ]*+["'](?P<argument>{_NAME})["'][ ]*+,[ ]*+
    | (?<![\w-])--(?P<option>{_NAME})(?:=|[ ]++(?!-))
    | (?<![\w.-])(?P<setter>(?:\w++\.)*+(?:set|with)\w++)\([ ]*+(?!["']{_NAME}["'][ ]*+,)
    | (?<![\w.-])[.-]*+(?P<name>{_NAME})["']?\]?(?:{_ANNOTATION})?[ \t]*+{_OPERATOR}[ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    rf"""{_STRING}|(?P<bare>(?:\$\{{[\w.]++\}}|[^\s"'`,;&<>()\[\]{{}}])++)(?P<call>[(\[])?""",
    re.ASCII,
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[ "'$])|\|\|)\s*+|[ \t]*+\\\n\s*+"""
)
_PARENTHESIS = re.compile(rf"\(\s*+(?={_QUOTE})")
_ADJACENCY = re.compile(rf"\s*+(?:\+\s*+)?(?={_QUOTE})")
# End a block where a nested block starts, so no part of the text is scanned more than a few times.
_BLOCK_LINE = r"(?:(?!:[ \t]*+[|>])[^\r\n])++"
_BLOCK_SCALAR = re.compile(
    rf"[|>][+-]?[ \t]*+\r?\n(?P<indent>[ ]++)(?P<body>{_BLOCK_LINE}(?:[\r\n]++(?P=indent){_BLOCK_LINE})*+)"
)
_HERE_DOCUMENT = re.compile(
    r"""<<[<~-]?["']?(?P<tag>\w++)["']?\r?\n[ \t]*+(?P<body>(?:(?!<<).)+?)\r?\n[ \t]*+(?P=tag)\b""",
    re.DOTALL,
)
_PADDED = re.compile(r"[\w.-]++==?(?![^\s,;])")
_REFERENCE = re.compile(
    r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)|%([A-Za-z_]\w*+)%", re.ASCII
)


@dataclass(eq=False)
class Assignment:
    """An assignment whose value consists of ``literals`` (text spans) and ``sources`` (earlier assignments)."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    delimited: bool = False


def read_assignments(text: str) -> Iterator[Assignment]:
    """Yield the text's assignments in order, resolving each reference to the latest assignment of that name.

    A ``value`` that follows a ``name`` or ``key``, as in lists of environment variables, is assigned to that name.
    """
    symbol_table: dict[str, Assignment] = {}
    pending_name, position = None, 0
    while target := _TARGET.search(text, position):
        name = target[target.lastgroup]
        position = target.end()
        assignment = Assignment(
            pending_name if pending_name and name.lower() == "value" else name
        )
        if target["element"]:
            assignment.delimited = True
            _add_literal(
                assignment, text, position, text.index("<", position), symbol_table
            )
        elif block := _block_after(text, target):
            assignment.delimited = True
            _add_literal(assignment, text, *block.span("body"), symbol_table)
        else:
            position = _read_value(assignment, text, position, symbol_table)
        if "+=" in target[0] and name in symbol_table:
            assignment.sources.append(symbol_table[name])
        declares_name = name.lower() in ("name", "key") and assignment.literals
        pending_name = text[slice(*assignment.literals[0])] if declares_name else None
        symbol_table[name] = assignment
        yield assignment
    for url_match in _URL_PASSWORD.finditer(text):
        assignment = Assignment("password", delimited=True)
        _add_literal(assignment, text, *url_match.span(1), symbol_table)
        yield assignment


def _block_after(text: str, target: re.Match) -> re.Match | None:
    """Match a here-document or YAML block scalar after the target. A block scalar must be indented past its key."""
    if target[0].rstrip().endswith(":") and (
        block := _BLOCK_SCALAR.match(text, target.end())
    ):
        key_indent = target.start() - text.rfind("\n", 0, target.start()) - 1
        return block if len(block["indent"]) > key_indent else None
    return _HERE_DOCUMENT.match(text, target.end())


def _read_value(
    assignment: Assignment,
    text: str,
    position: int,
    symbol_table: dict[str, Assignment],
) -> int:
    """Add the concatenated terms at ``position`` to the assignment and return the position to resume scanning from.

    If the last term is a string, it is rescanned, because connection strings and commands also contain assignments.
    """
    if open_paren := _PARENTHESIS.match(text, position):
        position = open_paren.end()
    resume_position = position
    while not _starts_assignment(text, position) and (
        term := _TERM.match(text, position)
    ):
        if term["call"]:
            return term.start("call")
        if term["quote"]:
            assignment.delimited, resume_position = True, term.start()
            _add_literal(assignment, text, *term.span("string"), symbol_table)
        else:
            resume_position = term.end()
            if term["bare"] in symbol_table:
                assignment.sources.append(symbol_table[term["bare"]])
            elif not (assignment.delimited or assignment.sources):
                _add_literal(assignment, text, *term.span("bare"), symbol_table)
        implicit_concat = open_paren and _ADJACENCY.match(text, term.end())
        if not (separator := implicit_concat or _CONCATENATION.match(text, term.end())):
            break
        position = separator.end()
    return resume_position


def _starts_assignment(text: str, position: int) -> bool:
    """Check whether another assignment starts in place of a value, as in ``note: key=1``. Ignores Base64 padding."""
    return bool(_TARGET.match(text, position)) and not _PADDED.match(text, position)


def _add_literal(
    assignment: Assignment,
    text: str,
    start: int,
    end: int,
    symbol_table: dict[str, Assignment],
) -> None:
    """Add a literal span, splitting out variable references. False matches, as in ``pa$word``, stay in the literal."""
    for reference in _REFERENCE.finditer(text, start, end):
        source = symbol_table.get(reference[reference.lastindex])
        if source or reference[0].startswith("${") or reference.span() == (start, end):
            if source:
                assignment.sources.append(source)
            if start < reference.start():
                assignment.literals.append((start, reference.start()))
            start = reference.end()
    if start < end:
        assignment.literals.append((start, end))
