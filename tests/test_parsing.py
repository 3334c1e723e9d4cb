"""Test parsing of text and bytes into typed events. The malformed messages are synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from accesswatch.functions.addresses import ipv4_number, is_cidr
from accesswatch.functions.documents import flat_object, flat_parts, message_text
from accesswatch.functions.numbers import epoch_second, finite_number, status_code
from accesswatch.functions.periods import epoch_of, floor_to
from accesswatch.functions.statuses import CLIENT_ERROR
from accesswatch.session import settings
from accesswatch.sources.events import decode_records, parse_messages
from tests.support import (
    T0,
    assert_rows_equal,
    make_df,
    make_log_line,
    collect_sorted_rows,
)

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    ".",
    "e5",
    "1e",
    "0,25",
    "1, 2",
    "NaN",
    "Infinity",
    "0x1F",
    "1f",
    "1\n",
    "\t1",
]
INVALID_NUMBERS += ["\N{FULLWIDTH DIGIT TWO}"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def convert_values(spark, convert, inputs, data_type="string"):
    df = make_df(spark, [(item,) for item in inputs], f"input {data_type}")
    return dict(df.select("input", convert("input")).collect())


def test_status_code_truncates_toward_zero_within_int32_range(any_mode):
    expected = {
        "200": 200,
        "200.7": 200,
        " 404 ": 404,
        "000": 0,
        "+2e2": 200,
        "-0.9": 0,
        "2147483647.9": 2147483647,
        "-2147483648.9": -2147483648,
        "2147483648": None,
        "88888888888": None,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert convert_values(any_mode, status_code, expected) == expected


def test_epoch_second_truncates_fractional_seconds(any_mode):
    expected = {
        "1700000000.865323": 1700000000,
        "19.9999999": 19,
        "19." + "9" * 60: 19,
        "-19." + "9" * 60: -19,
        "1.7000000009999999999e9": 1700000000,
        "199999999999999999999999999999e-28": 19,
        "999999999999.9999999": 999999999999,
        "0000000000000007": 7,
        "0e999": 0,
        "1e-999999999": 0,
        "1e12": None,
        "1e400": None,
        "1700000000000": None,
        "2024-01-01T00:00:00Z": None,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert convert_values(any_mode, epoch_second, expected) == expected


def test_epoch_second_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(0)

    def make_digits(chunk_limit):
        return "".join(
            rng.choice(["0", "9", "9" * 9, "0" * 9, "1", "5"])
            for _ in range(rng.randrange(1, chunk_limit))
        )

    def make_numeric_string():
        exponent = rng.choice(["", f"e{rng.randint(-25, 25)}"])
        return f"{rng.choice(['', '-'])}{make_digits(5)}.{make_digits(6)}{exponent}"

    inputs = {make_numeric_string() for _ in range(3_000)}
    expected = {
        text: seconds if abs(seconds := int(Decimal(text))) < 10**12 else None
        for text in inputs
    }
    assert convert_values(spark, epoch_second, inputs) == expected


def test_request_time_parses_to_nearest_finite_float(any_mode):
    expected = {
        "0.28": 0.2800000011920929,
        " -0.5 ": -0.5,
        "25e-2": 0.25,
        ".5": 0.5,
        "1e-60": 0.0,
        "1e39": None,
        "9" * 39: None,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert convert_values(any_mode, finite_number, expected) == expected


def parse_values(spark, values):
    messages = parse_messages(
        make_df(spark, [(value,) for value in values], "value binary")
    )
    return {
        row[0]: row[1:]
        for row in messages.select(
            "value", "is_object", "host", "status", "event_sec"
        ).collect()
    }


def test_json_object_fields_are_parsed_independently(any_mode):
    expected = {
        b'{"host": "a", "status": "200", "@timestamp": "5.9"}': ("a", 200, 5),
        b' {\n"@timestamp":"5",\r\n "extra": {"host": "b"}, "host":"a"}\n': (
            "a",
            None,
            5,
        ),
        b'{"host": "a", "host": "b", "status": "200", "status": null}': (
            "b",
            None,
            None,
        ),
        b'{"Host": "a", "status": 404}': (None, 404, None),
        b'{"host": "caf\\u00e9 \\"x\\""}': ('café "x"', None, None),
        b'{"host": "caf\xff\xe2\x82"}': ("caf��", None, None),
        b'{"host": true, "status": [200]}': ("true", None, None),
        b'{"host": {"a": [1, 2]}}': ('{"a":[1,2]}', None, None),
        b'{"@timestamp": 1700000000.9999999}': (None, None, 1700000000),
        b'{"old": {"@timestamp": 1.5e9}, "@timestamp": "1.7E9"}': (
            None,
            None,
            1700000000,
        ),
        b"{}": (None, None, None),
        b'{"host": 10.10, "status": 399.99999999999999999, "@timestamp": 19.99999999999999999}': (
            "10.10",
            399,
            19,
        ),
        b'{"host": -123456789012345678901234567890}': (
            "-123456789012345678901234567890",
            None,
            None,
        ),
        b'{"host":\n-0}': ("-0", None, None),
        b'{"host":1e3 ,"status":-0}': ("1e3", 0, None),
        b'{"host": {"a": [1.10, "2.50", -0.0\n]}}': (
            '{"a":[1.10,"2.50",-0.0]}',
            None,
            None,
        ),
        b'{"host": "\\": 1.10, \\\\", "status": 2e2}': ('": 1.10, \\', 200, None),
        b'{"old": {"@timestamp": 1.5}, "@timestamp": 1700000000.9999999}': (
            None,
            None,
            1700000000,
        ),
        b'{"@timestamp": 1.5, "@timestamp": 1700000000.9999999}': (
            None,
            None,
            1700000000,
        ),
    }
    assert parse_values(any_mode, expected) == {
        value: (True, *fields) for value, fields in expected.items()
    }


def test_malformed_or_non_object_json_parses_to_nulls(any_mode):
    valid = b'{"host": "a", "status": "200", "@timestamp": "5"}'
    values = [
        None,
        b"",
        b" ",
        b"nope",
        b"null",
        b"7",
        b'""',
        valid[:-1],
        valid[:20],
        valid + b"x",
        valid + valid,
    ]
    values += [
        b"[" + valid + b"]",
        valid + b"," + valid,
        valid + b"]",
        valid.replace(b'"', b"'"),
        b'{"status": NaN}',
    ]
    values += [
        valid + b',{"host":"b"}]',
        valid + b",null] junk",
        valid + b',{"_end":""}]',
        b"{1.5: 2}",
        b"1.5,",
    ]
    values += [
        b'{"status": 0200}',
        b'{"status": 2.}',
        b'{"status": +2.5}',
        b'{"status": 1.5 2.5}',
        b'{"status": --2}',
    ]
    assert parse_values(any_mode, values) == dict.fromkeys(
        values, (False, None, None, None)
    )


def test_flat_messages_bypass_json_parser(spark, monkeypatch):
    monkeypatch.setattr(
        "accesswatch.sources.events.json_object",
        lambda _, data_type: lit(None).cast(data_type),
    )
    expected = {
        make_log_line(5): (True, "a.example", 200, T0 + 5),
        b'{"@timestamp":"5.9","sent":12,"cached":true,"host":"a","host":""}\n': (
            True,
            "",
            None,
            5,
        ),
        b'{"host": "a", "extra": {"host": "b"}}': (False, None, None, None),
    }
    assert parse_values(spark, expected) == expected


def test_fast_path_matches_json_parser(spark, monkeypatch):
    rng = random.Random(0)
    keys = [
        b'"host"',
        b'"status"',
        b'"@timestamp"',
        b'"Host"',
        b'"hosts"',
        b'""',
        b'"_end"',
    ]
    values = [
        *keys,
        b'"a, b: {c}"',
        b'"$1"',
        b'" 1.10"',
        b'"~[]^&&-"',
        b"7",
        b"07",
        b"1.10",
        b"null",
        b"true",
    ]
    mutations = [
        b"",
        *(bytes([code]) for code in b'"\\,:{}[] \n\r\t\x00\x7f\xff0'),
        b"\\u0061",
        "é".encode(),
    ]

    def make_fuzzed_message():
        colon, comma = rng.choice([(b":", b","), (b": ", b", ")])
        members = [
            rng.choice(keys) + colon + rng.choice(values)
            for _ in range(rng.randrange(5))
        ]
        text = b"{" + comma.join(members) + b"}"
        offset = rng.randrange(len(text) + 1)
        return rng.choice(
            [
                text,
                text[:offset]
                + rng.choice(mutations)
                + text[offset + rng.randrange(2) :],
            ]
        )

    messages = make_df(
        spark, [(make_fuzzed_message(),) for _ in range(20_000)], "value binary"
    )
    flat_col = flat_object(flat_parts(col("value").cast("string"), ["host"]), ["host"])
    assert messages.filter(flat_col.isNotNull()).count() > 5_000
    fast_path_df = decode_records(messages)
    monkeypatch.setattr(
        "accesswatch.sources.events.flat_parts", lambda *_: array(lit(""))
    )
    assert_rows_equal(fast_path_df, collect_sorted_rows(decode_records(messages)))


def test_status_prefilter_matches_any_notation_in_raw_messages(spark):
    literals = [
        b"404",
        b'" +0404.9 "',
        b'".4e3"',
        b"0.004e5",
        b'"4990e-1"',
        b'"\\u003404"',
        b'"200", "status": "400"',
    ]
    errors = [b'{"status": %s}' % literal for literal in literals]
    errors += [b'{"st\\u0061tus": "404"}', b'{"host": "\xe2", "status"\r\n:\t404}']
    non_matching = [
        make_log_line(0, host="404"),
        make_log_line(0, status=504),
        b"{}",
        None,
    ]
    messages = make_df(
        spark, [(value,) for value in errors + non_matching], "value binary"
    )
    expected = [(value,) for value in errors]
    assert_rows_equal(
        parse_messages(messages).filter(CLIENT_ERROR.matches()).select("value"),
        expected,
    )
    assert_rows_equal(messages.filter(CLIENT_ERROR.may_be_in(col("value"))), expected)


def test_live_and_archived_messages_parse_to_same_keys(spark):
    values = [
        b'{"host": "a' + invalid_utf8 + b'"}'
        for invalid_utf8 in (b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe0\x80")
    ]
    live_df = make_df(spark, [(value,) for value in values], "value binary")
    archived_df = live_df.select(message_text(col("value")).alias("payload"))
    expected = [(value.decode(errors="replace")[10:-2],) for value in values]
    assert_rows_equal(parse_messages(live_df).select("host"), expected)
    assert_rows_equal(
        parse_messages(archived_df, column="payload").select("host"), expected
    )


def test_message_text_replaces_each_invalid_utf8_sequence(spark):
    values = [
        b"a\xffb",
        b"\xe2\x82",
        b"\xf0\x9f\x98",
        b"\xc0\x80",
        "é\U0001f600".encode(),
        b"",
    ]
    expected = {value: value.decode(errors="replace") for value in values}
    assert (
        convert_values(spark, lambda name: message_text(col(name)), values, "binary")
        == expected
    )


def test_ipv4_and_cidr_validation_is_strict(any_mode):
    addresses = {"0.0.0.0": 0, "255.255.255.255": 2**32 - 1, "10.1.7.9": 0x0A010709}
    addresses |= dict.fromkeys(
        [
            "1.1.7",
            "1.1.7.09",
            "1.1.7.256",
            "1.1.7.9:80",
            "1.1.7.9\n",
            " 1.1.7.9",
            "::1",
            None,
        ]
    )
    assert (
        convert_values(any_mode, lambda name: ipv4_number(col(name)), addresses)
        == addresses
    )
    cidrs = {
        "10.0.0.0/0": True,
        "10.0.0.1/32": True,
        "10.0.0.0/33": False,
        "10.0.0.0/08": False,
        "10.0.0.0": False,
    }
    assert convert_values(any_mode, lambda name: is_cidr(col(name)), cidrs) == cidrs


def test_floor_to_handles_negative_epoch_seconds(spark):
    expected = {-61: -120, -60: -60, -1: -60, 0: 0, 59: 0, 60: 60}
    assert (
        convert_values(spark, lambda second: floor_to(second, 60), expected, "bigint")
        == expected
    )


def test_cutoff_requires_utc_offset():
    assert epoch_of("2024-01-01T01:00:00+01:00") == T0
    with pytest.raises(ValueError, match="offset"):
        epoch_of("2024-01-01T00:00:00")
