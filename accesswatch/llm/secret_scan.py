"""Detect and redact credentials in text.

Three regex patterns match common credential formats. The text is also parsed as assignments with constant
propagation: a literal is flagged if it flows into a sensitive name and its value is a plausible secret.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from accesswatch.llm.assignments import Assignment, read_assignments
from accesswatch.llm.rows import merge_spans, split_around_spans
from accesswatch.llm.texts import TextBlock, map_text_blocks

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

# For each kind, a pattern whose last group captures the secret, and the minimum length of that group.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}

# Weights by name suffix: how strongly each suffix indicates a secret value.
_SENSITIVITY = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "pwd",
            "secret",
            "credential",
            "credentials",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "secretkey",
            "privatekey",
            "signingkey",
            "encryptionkey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("token", "pass", "authkey", "masterkey", "licensekey", "accountkey"), 0.9
    ),
    **dict.fromkeys(("auth", "authorization", "bearer", "salt"), 0.7),
    "key": 0.55,
}
# Prefilter: a text with none of these substrings has no sensitive name or URL, so lexing can be skipped.
_HINTS = [
    word.encode()
    for word in (*_SENSITIVITY, "://")
    if sum(other in word for other in _SENSITIVITY) <= 1
]
# Trailing qualifiers that are ignored when scoring a name.
_QUALIFIERS = {
    "value",
    "string",
    "str",
    "text",
    "plain",
    "raw",
    "hex",
    "base",
    "b",
    "prod",
    "dev",
    "old",
    "new",
}
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)none|null|nil|true|false|undefined|required|optional|string|password|secret|todo|change_?me|redacted"
    r"|(?:your|example|sample|dummy|insert|enter)[\W_].*|.*[\W_]here|<.*>|\[.*\]|\{.*\}|%s"
)
_SHORTEST_SECRET = 6
_LONG_SECRET = 16
_RESULT_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, value_start: long, score: double>>"


class Secret(NamedTuple):
    """A finding spanning ``[start, end)`` in code points. The secret value itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float


class _Constant(NamedTuple):
    """Scoring features of a folded constant. The value isn't stored, as its length could double per assignment."""

    length: int
    characters: frozenset[str]
    delimited: bool


def secret_spans(text: Column, threshold: float = 0.5) -> Column:
    """Return a text's findings as an array of ``Secret`` structs, sorted by start and then in ``KINDS`` order.

    Pattern matches score 1 and may overlap across kinds. A ``literal`` is added if it scores at least ``threshold``
    and no match covers it. Findings depend only on the text, which is scanned in full. Null or empty text has none.
    """

    def scan(texts: TextBlock) -> dict[str, list]:
        return {"secrets": [find_secrets(data, threshold) for data in texts.each]}

    return map_text_blocks(_RESULT_SCHEMA, scan, text)["secrets"]


def redact_secrets(
    text: Column, mask: str = "[SECRET]", threshold: float = 0.5
) -> Column:
    """Replace each secret value found by ``secret_spans`` with ``mask``. Nulls are preserved."""
    return coalesce(
        map_text_blocks("text string", partial(_redact, mask, threshold), text)["text"],
        text,
    )


def find_secrets(data: bytes, threshold: float = 0.5) -> list[Secret]:
    """Return the findings in a single UTF-8 encoded text."""
    text = data.decode(errors="replace")
    lowered = data.lower()
    has_hints = any(hint in lowered for hint in _HINTS)
    secrets = [
        Secret(kind, *match.span(), match.start(pattern.groups), 1.0)
        for kind, (pattern, min_length) in _PATTERNS.items()
        if has_hints or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    if has_hints:
        covered = bytearray(len(text))
        for secret in secrets:
            covered[secret.value_start : secret.end] = b"\1" * (
                secret.end - secret.value_start
            )
        secrets += [
            secret
            for secret in _secret_literals(text, threshold)
            if 0 in covered[secret.start : secret.end]
        ]
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _redact(mask: str, threshold: float, texts: TextBlock) -> dict[str, list]:
    """Redact a block of texts, returning null for unchanged ones to avoid serializing them back to the JVM."""
    redacted = []
    for data in texts.each:
        spans = merge_spans(
            (secret.value_start, secret.end) for secret in find_secrets(data, threshold)
        )
        redacted.append(
            mask.join(split_around_spans(data.decode(errors="replace"), spans))
            if spans
            else None
        )
    return {"text": redacted}


def _secret_literals(text: str, threshold: float) -> Iterator[Secret]:
    """Score assignments in a forward constant-folding pass, then propagate the scores back to the source literals."""
    constants: dict[Assignment, _Constant] = {}
    scores: dict[Assignment, float] = {}
    for assignment in read_assignments(text):
        assignment.literals = [
            span
            for span in assignment.literals
            if not _PLACEHOLDER.fullmatch(text, *span)
        ]
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        sources = [constants[source] for source in assignment.sources]
        constants[assignment] = constant = _Constant(
            min(
                len(text), len(literal_text) + sum(source.length for source in sources)
            ),
            frozenset(literal_text).union(*(source.characters for source in sources)),
            assignment.delimited or any(source.delimited for source in sources),
        )
        scores[assignment] = _score_sensitivity(assignment.name) * _score_plausibility(
            constant
        )
    literal_scores: dict[tuple[int, int], float] = {}
    for assignment in reversed(constants):
        if (score := scores[assignment]) >= threshold:
            scores.update(
                {source: max(scores[source], score) for source in assignment.sources}
            )
            literal_scores.update(dict.fromkeys(assignment.literals, score))
    return (
        Secret("literal", start, end, start, score)
        for (start, end), score in literal_scores.items()
    )


def _score_sensitivity(name: str) -> float:
    """Score a name by its suffix, so ``dbPassword`` is sensitive but ``password_file`` and ``bypass`` are not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _QUALIFIERS:
        words.pop()
    last = "".join(words[-1:])
    last_two = "".join(words[-2:])
    suffixes = (
        word
        for word in _SENSITIVITY
        if word in (last, last_two) or len(word) > 4 and last.endswith(word)
    )
    return max(map(_SENSITIVITY.get, suffixes), default=0.0)


def _score_plausibility(value: _Constant) -> float:
    """Score a candidate secret from 0 to 1. Length, mixed character classes and quotes raise it; spaces lower it."""
    characters = value.characters
    if value.length < _SHORTEST_SECRET or len(characters) < 4:
        return 0.0
    digits = any(character.isdigit() for character in characters)
    symbols = not characters.isdisjoint("#$%&*+/=@^~")
    mixed_case = any(map(str.isupper, characters)) and any(map(str.islower, characters))
    score = (
        0.2
        + 0.35 * value.delimited
        + 0.4 * digits
        + 0.15 * symbols
        + 0.1 * mixed_case
        - 0.4 * (" " in characters)
    )
    return max(
        0.0, min(1.0, score + 0.2) if value.length >= _LONG_SECRET else min(0.9, score)
    )
