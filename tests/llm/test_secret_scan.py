"""Tests for secret detection and redaction. All credentials are synthetic."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from crosstally.llm.secret_scan import find_secrets, redact_secrets, detect_secret_spans
from tests.llm import brute_force
from tests.llm.corpora import make_random_texts, table, with_conflicting_columns


def find_non_base_secrets(text: str) -> list[str]:
    return [
        text[span.start : span.end]
        for span in detect_secret_spans(pa.array([text]), 0.5)[0]
        if not span.is_base
    ]


def test_base_spans_match_reference_patterns():
    fragments = [
        *"=: \"'\n😀+]${}\\",
        "token",
        "Token=",
        "toKen=",
        "API_KEY",
        "ſecret=",
    ]
    fragments += ["AKIA", "abcdef012345", "0123456789"]
    texts = make_random_texts(fragments, 6000, 14)
    actual = [
        [span[:3] for span in spans if span.is_base]
        for spans in detect_secret_spans(pa.array(texts), 0.5)
    ]
    assert actual == [
        brute_force.find_pattern_spans(text, brute_force.SECRET_PATTERNS)
        for text in texts
    ]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            'a = "made"\nb = a + "-up-9"\nunused = "other-77"\ndbPwd = b',
            ["made", "-up-9"],
        ),
        ('x = "stale-111"\nx = "fresh-222"\npwd = x', ["fresh-222"]),
        ('x = "fak"\nx += "e-1"\nself.pwd = f"{x}"', ["fak", "e-1"]),
        ('x = "f4ke#value"\nprint("x=", x, "x: set")\npwd = x', ["f4ke#value"]),
        ("PART=n0t-real\nexport DB_PASS=${PART}", ["n0t-real"]),
        ('{"private_key": "not a real key 42"}', ["not a real key 42"]),
        ("config['credentials'] => 'f4ke#value'", ["f4ke#value"]),
        ('passphrase: str = "f4ke#value"', ["f4ke#value"]),
        ("<pwd>f4ke#value</pwd>", ["f4ke#value"]),
        ("- name: DB_PWD\n  value: f4ke#value", ["f4ke#value"]),
        ('url = "Server=db;Pwd=f4ke#value;Pool=4"', ["f4ke#value"]),
        ('password = "fake12!and-more"', ["fake12!and-more"]),
        (
            'pwd = os.getenv("DB_PWD_NAME")\npwd = settings.db_pwd\npwd = "${FROM_OUTSIDE}"',
            [],
        ),
        (
            'pwd = "changeme123"\npwd_hint = "first-pet-1"\nbypass = "route-66-west"\nsort_key = "created"',
            [],
        ),
        ("It isn't a secret: it's the key = patience, if pwd == 'guess-123'.", []),
    ],
)
def test_literals_are_scored_by_assignment_target_names(text, expected):
    assert find_non_base_secrets(text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('private_key = """n0t\na/real+key"""', ["n0t\na/real+key"]),
        ('"""Connect with\npwd: f4ke#value\n"""', ["f4ke#value"]),
        (
            "tls:\n  private_key: |\n    n0t\n    a/real+key\n  port: 443",
            ["n0t\n    a/real+key"],
        ),
        ("script: |\n  export DB_PASS=f4ke#value\n  run", ["f4ke#value"]),
        ('pwd = (\n  "fak"\n  "e-1"\n)\n"other-77"', ["fak", "e-1"]),
        ('pwd = "fak" +\n  "e-1"\n"other-77"', ["fak", "e-1"]),
        ('pwd = os.getenv("FROM_OUTSIDE", "f4ke#value")', ["f4ke#value"]),
        ('pwd = os.environ.get("DB_PWD", "f4ke#value")', ["f4ke#value"]),
        ('pwd = process.env.X || "f4ke#value"', ["f4ke#value"]),
        ("define('DB_PASSWORD', 'f4ke#value');", ["f4ke#value"]),
        ('x = "f4ke#value"; source.setPassword(x);', ["f4ke#value"]),
        ("postgres://app:f4ke-value@db.invalid:5432/main", ["f4ke-value"]),
        ('x = "f4ke#value"\nurl = f"redis://:{x}@cache.invalid"', ["f4ke#value"]),
        (
            'rows.select("token", "column_1")\ncheck_password("prompt-1")\nsettings_key("theme-1")',
            [],
        ),
        (
            "postgres://user:password@db.invalid and https://host.invalid:8080/@someone1",
            [],
        ),
    ],
)
def test_detects_secrets_in_multiline_values_calls_and_urls(text, expected):
    assert find_non_base_secrets(text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("db.password=n0treal&f4ke;x9\nnext=1", ["n0treal&f4ke;x9"]),
        ("password: f(4)ke-v4lue-long", ["f(4)ke-v4lue-long"]),
        ('var password string = "f4ke#value"', ["f4ke#value"]),
        ('user, password = "bob-1234", "f4ke#value"', ["f4ke#value"]),
        ("ENV DB_PASSWORD f4ke#value", ["f4ke#value"]),
        ("Authorization: Bearer n0t.a-real.t0ken", ["n0t.a-real.t0ken"]),
        (
            'curl -H "Authorization: Basic bm90OnJlYWw5OQ==" host.invalid',
            ["bm90OnJlYWw5OQ=="],
        ),
        ("DB_PASS=madeup2abc", ["madeup2abc"]),
        ("url=https://host.invalid/?pwd=f4ke#value&page=2", ["f4ke#value"]),
        (
            'a="fak"\nb="e-1"\npwd=a+b\nconnect(pwd=read_pwd2(),port=5432)\npwd=settings[2].value',
            ["fak", "e-1"],
        ),
        (
            "Some words of prose come before it, and then pwd = f4ke#value with more words after it too.",
            ["f4ke#value"],
        ),
    ],
)
def test_detects_full_secret_in_unquoted_values_and_declarations(text, expected):
    assert find_non_base_secrets(text) == expected


def test_lexing_long_text_has_bounded_peak_memory():
    text = (
        'x = "f4ke#value"\n'
        + "one two three - four (five) " * 5_000
        + "word " * 200_000
        + "\npwd = x"
    )
    tracemalloc.start()
    actual, (_, peak_bytes) = (
        find_non_base_secrets(text),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert actual == ["f4ke#value"] and peak_bytes < 3 * len(text)


def test_skips_malformed_and_deeply_nested_syntax():
    fragments = [
        *"()=:+,|\n\"'",
        '"""',
        "pwd",
        " ",
        "get",
        "setKey",
        '"a1"',
        "||",
        " or ",
        "://",
        "@",
    ]
    detect_secret_spans(pa.array(make_random_texts(fragments, 20_000, 10)), 0.5)
    assert (
        find_non_base_secrets(" key: |\n" * 20_000)
        == find_non_base_secrets("key = (" * 20_000)
        == find_non_base_secrets("key://a:" * 20_000)
        == []
    )


def test_repeated_self_concatenation_avoids_exponential_growth():
    assert find_non_base_secrets(
        'v = "f4ke"\n' + "v = v + v\n" * 20_000 + "pwd = v"
    ) == ["f4ke"]


def test_handles_edge_case_rows(spark):
    long_text = 'key "' + "filler " * 100_000
    rows = [
        (1, None, 7),
        (2, "", 0),
        (None, "clean", 99),
        (4, long_text + "AKIA" + "X" * 16, 0),
    ]
    rows += [(3, "é token=" + "ab" * 12 + " end", 36)] * 2
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, n_chars long", partitions=1),
        "secrets",
    )
    assert [len(row.secrets) for row in find_secrets(docs).collect()] == [
        0,
        0,
        0,
        1,
        2,
        2,
    ]
    redacted = redact_secrets(docs, length_column="n_chars")
    assert redacted.dtypes == docs.dtypes
    expected = [
        *rows[:3],
        (4, long_text + "[REDACTED]", len(long_text) + 10),
        *[(3, "é [REDACTED] end", 16)] * 2,
    ]
    assert [row[:4] for row in redacted.collect()] == [
        (*row, "theirs") for row in expected
    ]
    assert redact_secrets(table(spark, [])).collect() == []
