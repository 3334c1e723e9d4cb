"""Tests for the template compiler and conversation formatting round trips. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accesswatch.llm.chat import ROLE_TAGS, format_conversations, digest_conversations
from accesswatch.llm.template_syntax import Constant, Loop, Name, Output, TemplateError
from accesswatch.llm.templates import Template, unescape
from tests.llm.corpus import stored_rows
from tests.support import assert_rows_equal, make_df

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"]
TEXT_FRAGMENTS = [*CONTROL_TOKENS, *"<>|\\/s\n é\U0001f600", "assistant", "{{ x }}"]


def make_turn_template(body, **constants):
    return Template(f"{{% for m in messages %}}{body}{{% endfor %}}", **constants)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, keyed_turns in conversations.items():
        turns = [turn[2:] for turn in sorted(keyed_turns)]
        conversation_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        length = ROLE_TAGS.render(turns).length
        yield conv_id, len(turns), conversation_hash, len(assistant_text), sha256(
            assistant_text.encode()
        ).hexdigest(), length


def test_default_template_tags_turns_and_marks_only_assistant_text_as_generated():
    rendered = ROLE_TAGS.render([("user", "a</s>"), ("assistant", "\\[INST]")])
    assert (
        rendered.text == "<s><|user|>\na<\\/s></s>\n<|assistant|>\n\\\\[\\INST]</s>\n"
    )
    assert [rendered.text[start:end] for start, end in rendered.generated] == [
        "\\\\[\\INST]"
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_tokens(text):
    escaped = (
        make_turn_template("{{ m.content | escape }}", control_strings=CONTROL_TOKENS)
        .render([("", text)])
        .text
    )
    assert unescape(escaped) == text and not any(
        token in escaped for token in CONTROL_TOKENS
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ m.role | title + ': ' + m.content | trim | upper }};",
            "User: HI;Bot: }};",
        ),
        (
            "{{ loop.index }}/{{ loop.length }}{{ '' if loop.last else ', ' }}",
            "1/2, 2/2",
        ),
        (
            "{% if loop.first and not m.role == 'bot' %}a{% elif 'o' in m.role %}b{% else %}c{% endif %}",
            "ab",
        ),
        ("{{ 1 + loop.index % 2 - (3 - 1) ~ '}}\\'' }}", "0}}'-1}}'"),
        (" {#- note -#} x {{- m.content | length >= 3 or false }} ", "xTrue xFalse "),
    ],
)
def test_renders_expressions_and_statements(body, expected):
    assert (
        make_turn_template(body).render([("user", " hi "), ("bot", "}}")]).text
        == expected
    )


def test_compiler_folds_constants_and_eliminates_dead_branches():
    body = "[{{ open | upper ~ (1 + 2) }}{% if verbose and m.role %}{{ m.role }}{% else %}]{% endif %}{{ m.content }}"
    expected_tree = [Loop("m", [Output(Constant("[A3]")), Output(Name("m.content"))])]
    assert make_turn_template(body, open="a", verbose=False).tree == expected_tree


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.content.__class__ }}",
        "{{ __import__('os') }}",
        "{{ open('x') }}",
        "{{ m.role | eval }}",
        "{{ messages }}",
    ]
    + [
        "{{ 'a' * 9 }}",
        "{{ 'a' + 1 }}",
        "{{ m.role",
        "{{ }}",
        "{% if true %}",
        "{% include 'x' %}",
        "{% endfor %}",
    ]
    + ["{% for n in messages %}{% endfor %}", "{% endfor %}{% for n in messages %}"],
)
def test_compiler_rejects_malformed_and_unsafe_templates(body):
    with pytest.raises(TemplateError):
        make_turn_template(body)


@pytest.mark.parametrize("turns_per_piece", [3, 256])
def test_sample_and_adversarial_conversations_round_trip(
    spark, sample_dir, turns_per_piece
):
    rng = random.Random(0)

    def random_text():
        return rng.choice(
            [
                None,
                "assistant",
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))),
            ]
        )

    adversarial_rows = [
        (
            rng.choice([None, -1, -2]),
            rng.choice([None, 0, rng.randrange(-50, 900)]),
            random_text(),
            random_text(),
        )
        for _ in range(3_000)
    ]
    rows = [
        *stored_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text"),
        *adversarial_rows,
    ]
    rows += [(-3, 0, "assistant", "</s> long " * 200_000)] * 2
    turns = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS place", "3 AS count"
    )
    assert_rows_equal(
        digest_conversations(
            format_conversations(turns, turns_per_piece=turns_per_piece)
        ),
        reference_digests(rows),
    )


def test_chunks_concatenate_to_full_conversation(spark):
    template = Template(
        "({% for m in messages %}{{ loop.index }}{{ m.content }}{{ '' if loop.last else ' ' }}{% endfor %})"
    )
    turns = make_df(
        spark,
        [(1, turn, "user", text) for turn, text in zip((9, 0, 1, 1, None), "dabce")],
        SCHEMA,
    )
    chunks = format_conversations(turns, template, turns_per_piece=2).select(
        "first_turn", "text"
    )
    assert_rows_equal(chunks, [(0, "(1a 2b "), (2, "3c "), (3, "4d "), (4, "5e)")])


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(
        format_conversations(make_df(spark, [], SCHEMA))
    ).isEmpty()
