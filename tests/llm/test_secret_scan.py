"""Test secret detection against reference regexes and on code snippets. All credentials here are fake."""

import random
import re
import time
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from accesswatch.llm.plans import leaked_secrets
from accesswatch.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, stored_rows, write_corpus
from tests.support import assert_rows_equal

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def values(text):
    return [
        text[secret.value_start : secret.end] for secret in find_secrets(text.encode())
    ]


def test_scan_matches_reference_regexes_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    def build_expected_row(doc_id, text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()

    rng = random.Random(0)
    fragments = [
        *"=: \"'\n+$(){}<>@\\é\U0001f600",
        "TOKEN",
        "to\N{KELVIN SIGN}en",
        "api_Key=",
    ]
    fragments += ["AKIA", "ZZZZZZ", "0123abcd" * 2, "a", "://"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)
    ]
    rows = [
        *stored_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(fuzz_texts, 10**6),
    ]
    secrets_df = leaked_secrets(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(
        secrets_df.drop("spans"), [build_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize(
    "snippet",
    [
        'dbPwd = "{}"',
        '{{"user": "kim", "client_secret": "{}"}}',
        "db:\n  passphrase: {}\n",
        "export SIGNING_KEY={}",
        "config['auth']['pass'] => '{}',",
        'let pwd: &str = "{}";',
        "<credentials>{}</credentials>",
        "mysql --password {} --host db",
        'client.setPassword("{}")',
        "define('DB_PASSWORD', '{}');",
        'url = "postgres://kim:{}@db.example/app"',
        "DATABASE_URL=postgres://kim:{}@db.example/app",
        'dsn = "Server=db;Pwd={};"',
        "see https://api.example/v1?user=kim&access_key={}&page=2",
        "- name: DB_PASSWORD\n  value: {}",
        'pwd = os.getenv("PWD_FILE")\nnote: pwd={}',
        'first = "{}"\nsecond = first\nconnect(password=second)',
        "STORED={}\nPASSWORD=${{STORED}}",
    ],
)
def test_detects_literal_assigned_to_sensitive_name_across_syntaxes(snippet):
    assert values(snippet.format("n0t~Real#77")) == ["n0t~Real#77"]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "snippet",
    [
        'PRIVATE_KEY = """{}"""\nport = 8080',
        "const signingKey = `{}`;",
        "private_key: |\n  {}\nport: 8080",
        "pem: >-\n  {}\n\nsecret: ${{pem}}",
        "private_key = <<-EOT\n  {}\n  EOT\nport = 8080",
        "$privateKey = <<<'PEM'\n{}\nPEM;",
    ],
)
def test_detects_entire_multiline_value(snippet, newline):
    key = "-----BEGIN MADE UP KEY-----\n  bWFkZSB1cCAx+/\n\n  Zm9yIGEgdGVzdA==\n  -----END MADE UP KEY-----"
    assert values(snippet.format(key).replace("\n", newline)) == [
        key.replace("\n", newline)
    ]


def test_detects_assignments_nested_in_multiline_blocks():
    assert values(
        "app.yml: |\n  user: kim\n  pwd: |\n    n0t~Real#77\n  port: 8080"
    ) == ["n0t~Real#77"]
    assert values('script = """\nexport PASS=n0t~Real#77\n"""') == ["n0t~Real#77"]


def test_adjacent_strings_are_concatenated_only_in_parentheses():
    assert values('pwd = (\n    "n0t~"\n    "Real#77"\n)\n"other"') == [
        "n0t~",
        "Real#77",
    ]
    assert values('pwd = "n0t~Real#77"\n"other"') == ["n0t~Real#77"]


def test_constants_are_folded_through_concatenation_and_reassignment():
    assert values('a = "n0t"\nb = a + "~Re"\nb += "al"\npwd = f"{b}#7"') == [
        "n0t",
        "~Re",
        "al",
        "#7",
    ]
    assert values('a = "0ld~value"\na = "n3w~value"\npwd = a') == ["n3w~value"]
    assert values("private_key: bWFkZSB1cDEyMw==\n") == ["bWFkZSB1cDEyMw=="]


@pytest.mark.parametrize(
    "snippet",
    [
        'greeting = "n0t~Real#77"\npwd = other',
        'password_file = "/etc/app/pw2"',
        'bypass = "n0t~Real#77"',
        'pwd = "<your password here>"',
        'pwd = "${DB_PASSWORD}"',
        'pwd = read_password2("prompt")',
        'pwd = "xxxxxxxx"',
        "if pwd == other2024:",
        "The key: remember that it is a secret: nobody knows.",
        'sort_key = "created_at"',
        "db:\n  pwd: |\n  host: db2.example",
        "secret: |\n  Nobody knows what it is,\n  and nobody asks.",
        "pwd = <<EOT\nn3ver closed",
    ],
)
def test_ignores_non_secret_literals(snippet):
    assert values(snippet) == []


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "a",
            "a=",
            'a="',
            "a.",
            "a=a+a\n",
            "${",
            "://a:",
            "<a>",
            "set",
            'a=\\"',
            "-",
            "a=b://",
        ],
        *['a="""\n', "a=`\n", "a=<<A\n", "a: |\n ", "a:>\n ", 'a=("b" ', "a=(\n"],
    ],
)
def test_scans_long_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(("pwd=" + unit * 60_000).encode())
    assert time.process_time() - start_time < 5


def test_redaction_preserves_key_names_and_non_secret_text(spark):
    rows = [(1, f'é token = "{"ab12" * 10}", pwd: n0t~Real#77'), *EDGE_CASE_ROWS]
    redacted_df = documents(spark, rows, clashing=True).select(
        "doc_id", redact_secrets(col("text"))
    )
    assert_rows_equal(
        redacted_df, [(1, 'é token = "[SECRET]", pwd: [SECRET]'), *EDGE_CASE_ROWS]
    )
