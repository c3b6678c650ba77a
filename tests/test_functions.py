import csv
import io
import random
import struct
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crosstally.functions import markup
from crosstally.functions.divergence import divergence_pct, wilson_interval_pct
from crosstally.functions.fields import parse_field, split_fields
from crosstally.functions.json_text import is_object, parse_typed_members
from crosstally.functions.numbers import shortest_decimal, two_decimals
from crosstally.functions.text import clean_prose, words_and_pairs
from tests.builders import apply, table


def test_divergence_handles_zero_negative_and_large_differences():
    cases = {
        (0, 0): 0,
        (0, 3): 100,
        (-50, -25): 50,
        (10, 45): 350,
        (100, 93): 7.000000000000001,
    }
    df = table("source double, target double", cases).select(
        divergence_pct(col("source"), col("target"))
    )
    assert [diff_pct for (diff_pct,) in df.collect()] == list(cases.values())


def test_wilson_interval_matches_published_values():
    df = table("hits bigint, trials bigint", [(81, 263), (0, 20), (29, 29)])
    intervals = df.select(*wilson_interval_pct(col("hits"), col("trials"))).collect()
    assert [(round(low, 2), round(high, 2)) for low, high in intervals] == [
        (25.53, 36.62),
        (0, 16.11),
        (88.3, 100),
    ]


def _generate_doubles() -> list[float]:
    rng = random.Random(1)
    arbitrary_values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    typical_values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-6, 18), rng.randint(0, 9))
        for _ in range(6000)
    ]
    rounding_ties = [n / 1000 for n in range(5, 3000, 10)] + [n / 8 for n in range(40)]
    edge_cases = [
        0.0,
        -0.0,
        1e7,
        1e-3,
        9.99e-4,
        1e15 + 0.125,
        2e23,
        1e22,
        2.0**-44,
        2.0**63,
        1e300,
    ]
    return [
        value
        for value in arbitrary_values + typical_values + rounding_ties + edge_cases
        if np.isfinite(value)
    ]


def test_two_decimals_rounds_the_exact_binary_value():
    values = _generate_doubles()
    assert apply(two_decimals, "double", values) == [f"{value:.2f}" for value in values]


def test_shortest_decimal_has_no_exponent_or_redundant_digits():
    values = _generate_doubles()
    for value, text in zip(values, apply(shortest_decimal, "double", values)):
        expected = np.format_float_positional(value, trim="0")
        assert float(text) == value and len(text.rstrip("0.")) == len(
            expected.rstrip("0.")
        )
        # At magnitudes of 1e17 and above, two shortest strings can round-trip to the same double; either is valid.
        assert text == expected or abs(value) >= 1e17


def test_clean_prose():
    # The stray markup tags are synthetic test data.
    cases = {
        "clean <x>value</x>": "clean value",
        '<a href="x">link</a><br/> <größe k=1>': "link",
        "a < b and c > d, <3": "a < b and c > d, <3",
        "<<b>i>": "<i>",
        "one\n\n<p>\n\ntwo\r\n\r\n\r\nthree": "one\n\ntwo\r\n\r\n\r\nthree",
        "   kept​ \n　": "kept​",
        "a" + " " * 200_000 + "b": "a" + " " * 200_000 + "b",
        "</only>": "",
        None: None,
    }
    assert apply(clean_prose, "string", cases) == list(cases.values())


def test_tokenization_normalizes_case_and_numbers():
    mixed_case_tokens, lowercase_tokens, null_tokens = apply(
        words_and_pairs, "string", ["NO Impact: 12%", "no impact 7%", None]
    )
    assert (
        mixed_case_tokens == lowercase_tokens
        and {"no", "no impact", "0 %"} <= set(mixed_case_tokens)
        and null_tokens == []
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=6), min_size=2, max_size=5),
        min_size=30,
        max_size=30,
    )
)
def test_split_fields_parses_quoted_csv(records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert apply(split_fields, "string", lines) == [
        [field or None for field in record] for record in records
    ]


def test_split_fields_handles_malformed_and_very_long_lines():
    lines = ['a,"open,b', '"a"b,c', 'in"side,c', '"' + 'x""' * 100_000 + '",end']
    assert apply(split_fields, "string", lines) == [
        None,
        None,
        ['in"side', "c"],
        ['x"' * 100_000, "end"],
    ]


@pytest.mark.parametrize(
    "kind, accepted, refused",
    [
        (
            "int",
            {"+7": 7, " -07 ": -7, "0" * 50 + "1": 1},
            ["2.7", "1e3", "2147483648", "٣", "\t1", "1\n", " "],
        ),
        ("bigint", {"-9223372036854775808": -(2**63)}, ["9223372036854775808"]),
        (
            "decimal(15,2)",
            {
                "1.005": Decimal("1.01"),
                "-7.125": Decimal("-7.13"),
                "3": 3,
                "0.004" + "9" * 60: 0,
                "0" * 60 + "5": 5,
            },
            ["12,50", ".5", "5.", "NaN", "9999999999999.995", "9" * 60],
        ),
        (
            "date",
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2026-02-29", "2026-1-5", "2026-01-05 10:00:00", "0000-01-01"],
        ),
        (
            "double",
            {"1.5e-3": 0.0015, "-2": -2.0},
            ["1e999", "Infinity", "NaN", "1d", "0x10", "1,5"],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "1", "yes"]),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:00.1234567",
            ],
        ),
    ],
)
def test_parse_field_enforces_strict_format_per_type(kind, accepted, refused):
    parsed = apply(
        lambda field: parse_field(field, kind, allow_padding=True),
        "string",
        [*accepted, *refused],
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_is_object_accepts_only_a_single_valid_json_object():
    # The malformed documents are synthetic test data.
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"rejected": 1, "pair": 2}',
    ]
    invalid = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 1,}', '{"a": "line\nbreak"}', '{"a": 01}']
    assert apply(is_object, "string", valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_type_mismatch_nulls_only_the_affected_json_member():
    documents = [
        '{"m": {"z": {"n": 1}, "y": 5, "a": {"n": 3}}}',
        '{"m": []}',
        "{}",
        '{"m": {"z": {"n": 1}',
    ]
    parsed = apply(
        lambda text: parse_typed_members(text, "m", "struct<n:int>")["value"]["n"],
        "string",
        documents,
    )
    assert parsed == [[1, None, 3], [], [], None]


def test_bullet_list_escapes_html():
    html_lists = apply(
        markup.bullet_list, "array<string>", [["<b> & \"q\" 'r'", None], []]
    )
    assert html_lists == [
        "<ul><li>&lt;b&gt; &amp; &quot;q&quot; &#x27;r&#x27;</li><li></li></ul>",
        "<p><em>none</em></p>",
    ]
