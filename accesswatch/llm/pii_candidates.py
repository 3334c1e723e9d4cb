"""PII candidate generation, with format and context features for each span.

The patterns use possessive quantifiers and lookbehinds that anchor to the start of a run. These don't change what
matches, but they keep matching time linear and stack depth constant on very long runs of letters or digits.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from accesswatch.llm.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 40


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column, fewest_digits: int = 14) -> Column:
    """Check whether the digits in ``value`` have a valid payment card length and Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_digits(value)), ""), weight_digit),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_digits(value)).between(fewest_digits, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


class CandidateGenerator(NamedTuple):
    """A pattern whose leftmost, non-overlapping matches are candidates. Those passing ``certain`` bypass the model."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None


_LOCAL = "[A-Za-z0-9._%+-]"
_WIDE_LOCAL = r"[\p{L}\p{N}._%+-]"
_WIDE_LABEL = r"[\p{L}\p{N}-]++"
_AT = r" ?[\[({<](?i:at)[\])}>] ?| (?i:at|@) |@"
_DOT = r" ?[\[({<](?i:dot)[\])}>] ?| (?i:dot) |\."

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", passes_luhn),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_WIDE_LOCAL}){_WIDE_LOCAL}++(?:{_AT}){_WIDE_LABEL}(?:(?:{_DOT}){_WIDE_LABEL})++(?!@)",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)(?:\d{13,19}+|\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}+))(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3}+[ .-]?|1-)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}+[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator("phone", r"(?<!\d)[+(]?\d(?:[ ()./-]{0,2}+\d){6,14}(?!\d)"),
)

# Context keywords that indicate a span's type: contact details, a card, a network address, or a non-PII number.
_CUES = (
    "call|phone|tel|telephone|telefon|mobile|cell|fax|text|whatsapp|dial|reach",
    "mail|email|contact|write|reply",
    "card|visa|mastercard|amex|credit|debit|cc|payment|paid",
    "ip|ipv6|address|host|client|login|from",
    "order|invoice|isbn|ean|sku|serial|tracking|ticket|ref|reference|part|model|patent|doi|id|version|build|release",
    "timestamp|date|dated|time|total|price|cost|population|count|sum|range|pages|years|install|import|logo|mac",
)
_UNITS = "usd|eur|dollars|euros|bytes|ms|seconds|km|kg|people|views|rows"
_DATE = r"^(?:(?:19|20)\d\d[./-]?[01]\d[./-]?[0-3]\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d)"
_COUNT_PATTERNS = (
    "(?s).",
    r"\d",
    r"\d+",
    r"\p{L}",
    " ",
    r"\.",
    "-",
    "/",
    ":",
    "[()]",
    r"\G\d",
    r"\d(?=\d{0,19}$)",
)
_SHAPE_PATTERNS = (
    r"^\+",
    r"^\(?0",
    "^[3-6]",
    "^97[89]",
    "::",
    "@",
    r"[\[({<]",
    r"\p{L}{2}$",
    r"(?i)\.(?:png|jpg|js)$",
    _DATE,
)


def candidates(text: Column) -> Column:
    """Return all candidate spans as ``(kind, start, end, certain, features)`` structs. ``kind`` indexes ``KINDS``."""

    def find_all_matches(content: Column) -> Column:
        def match_kinds(kinds: tuple[str, ...], prefilter: str) -> Column:
            """Every match contains ``prefilter``. Most texts don't, so they are scanned once, not once per pattern."""
            matches = (
                _find_matches(content, i)
                for i, generator in enumerate(GENERATORS)
                if generator.kind in kinds
            )
            return when(content.rlike(prefilter), concat(*matches)).otherwise(array())

        return concat(
            match_kinds(KINDS[:1], r"@|[tT][\])}>]| (?i:dot) "),
            match_kinds(KINDS[1:], "[0-9]"),
        )

    return transform(
        let(coalesce(text.cast("string"), lit("")), find_all_matches), _build_candidate
    )


def _find_matches(text: Column, generator_index: int) -> Column:
    """Return a generator's matches with their context. Offsets are cumulative sums of match and gap lengths."""
    pattern = GENERATORS[generator_index].pattern

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, i: Column, end: Column) -> Column:
            return struct(
                lit(generator_index).alias("generator"),
                end.alias("end"),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: transform(
                values, lambda value, i: build_match(value, i, ends[i + 1])
            ),
        )

    def locate_if_matched(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def _build_candidate(match: Column) -> Column:
    generator_index, value, before, after = (
        match[field] for field in ("generator", "value", "before", "after")
    )
    checks = (
        when(generator_index == i, generator.certain(value))
        for i, generator in enumerate(GENERATORS)
        if generator.certain
    )
    features = [
        *(generator_index == i for i in range(len(GENERATORS))),
        *(
            least(regexp_count(value, lit(pattern)), lit(_MAX_FEATURE_VALUE))
            for pattern in _COUNT_PATTERNS
        ),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        passes_luhn(value, fewest_digits=13),
        *(
            before.rlike(rf"(?i)\b(?:{cue})\b(?:\W++\p{{L}}++){{0,2}}\W*+$")
            for cue in _CUES
        ),
        after.rlike(rf"(?i)^ ?(?:{_UNITS})\b"),
        before.rlike(r"(?:[\p{L}+(]|\d[.,:/-]|\d\) ?)\z"),
        after.rlike(r"^(?:\p{L}|[.,:/-]\d|\) ?\d)"),
    ]
    return struct(
        lit([KINDS.index(generator.kind) for generator in GENERATORS])[
            generator_index
        ].alias("kind"),
        (match["end"] - length(value)).alias("start"),
        match["end"].alias("end"),
        coalesce(*checks, lit(False)).alias("certain"),
        array(*(feature.cast("int") for feature in features)).alias("features"),
    )
