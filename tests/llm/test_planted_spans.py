"""Precision and recall of the non-base spans detected by the PII and secret scanners.

All names, addresses, numbers and credentials are synthetic. A span counts as a match only if its offsets are exact.
"""

from __future__ import annotations

import random
import string

import pytest

from crosstally.llm.pii import find_pii
from crosstally.llm.secret_scan import find_secrets
from tests.llm.corpora import table

# In a value pattern, # stands for any digit from 2 to 8, and ~ for any letter or digit.
NAMES = ["Maria Garcia", "Peter Quillby", "Ondine Schmidt", "Tavish Orlemont"]
PHONES, DATES, IDS = (
    ["(###) 555-01##", "###-555-01##"],
    ["19##-0#-1#", "1#.0#.19##"],
    ["###-##-####"],
)
# Each case pairs text templates with the value patterns that can replace their ___ placeholder.
PII_CASES = [
    (
        [
            "Dear ___, thank you",
            "signed ___ today",
            "we asked Dr. ___ first",
            "and then ___ left",
        ],
        NAMES,
    ),
    (["call ___ now", "tel: ___", "try me on ___ later"], PHONES),
    (["born ___ in town", "date of birth: ___", "came into the world on ___"], DATES),
    (["ssn ___", "on file as ___"], IDS),
    (
        ["lives at ___ now", "moved to ___ last year"],
        ["## Elm Street", "### Alder Road", "# Heron Crescent"],
    ),
    (
        ["write to ___ soon", "it is ___ again"],
        ["pat [at] example [dot] org", "sam(at)example.org"],
    ),
]
NON_PII_CASES = [
    (
        ["along the ___ we went", "a film about the ___"],
        ["Amber River", "Blue Whale", "National Bank", "Iron Age"],
    ),
    (["order ___ has shipped", "serial ___", "ticket ___ is closed"], PHONES + IDS),
    (["published ___", "the meeting of ___", "due ___"], DATES),
    (
        ["see chapter ___ below", "the top ___"],
        ["## Further Reading", "## Great Songs"],
    ),
]

PASSWORDS = ["~~~!~~~~#~~", "~~~$#~~~~~~~", "~~#@~~~~~~"]
SECRET_CASES = [
    (
        [
            'db_pwd = "___"',
            '{"private_key": "___"}',
            "export DB_PASS=___",
            "<pwd>___</pwd>",
        ],
        PASSWORDS,
    ),
    (
        [
            'x = "___"\ny = x\nself.passphrase = y',
            'source.setPassword("___");',
            "ENV DB_PASSWORD ___",
        ],
        PASSWORDS,
    ),
    (
        [
            'var password string = "___"',
            'user, pwd = "bob", "___"',
            'connect("bob", "___")',
        ],
        PASSWORDS,
    ),
]
NON_SECRET_CASES = [
    (
        [
            'request_id = "___"',
            '{"sort_key": "___"}',
            "export BYPASS=___",
            'x = "___"\nlabel = x',
        ],
        PASSWORDS,
    ),
    (
        ['db_pwd = "___"', "pwd: ___"],
        ["changeme", "${FROM_OUTSIDE}", "<your-password>", "********"],
    ),
    (
        ['author = "___"', 'password_hint = "___"', 'pwd = os.getenv("___")'],
        ["DB_PWD_#", "first-pet-#"],
    ),
]


def make_labeled_documents(
    wanted: list, negative_cases: list
) -> tuple[list[tuple], set[tuple]]:
    """Return documents with one filled template each, and the expected spans for the positive (`wanted`) cases."""
    rng = random.Random(0)
    rows = []
    expected_spans = set()
    wildcard_chars = {"#": "2345678", "~": string.ascii_letters + string.digits}
    for doc_id in range(2000):
        templates, value_patterns = rng.choice(negative_cases if doc_id % 2 else wanted)
        value = "".join(
            rng.choice(wildcard_chars.get(char, char))
            for char in rng.choice(value_patterns)
        )
        prefix, suffix = (
            f"some plain words\n{rng.choice(templates)}\nand some more".split("___")
        )
        rows.append((doc_id, prefix + value + suffix))
        if not doc_id % 2:
            expected_spans.add((doc_id, len(prefix), len(prefix + value)))
    return rows, expected_spans


def precision_and_recall(
    spark, scan, column: str, wanted: list, negative_cases: list
) -> tuple[float, float]:
    rows, expected = make_labeled_documents(wanted, negative_cases)
    scanned = scan(table(spark, rows)).collect()
    detected = {
        (row.doc_id, span.start, span.end)
        for row in scanned
        for span in row[column]
        if not span.is_base
    }
    return len(detected & expected) / len(detected), len(detected & expected) / len(
        expected
    )


def test_non_base_pii_recall(spark):
    assert (
        precision_and_recall(spark, find_pii, "pii", PII_CASES, NON_PII_CASES)[1] >= 0.8
    )


@pytest.mark.xfail(
    strict=True,
    reason="0.79: order and ticket numbers shaped like phone numbers or ids are accepted",
)
def test_non_base_pii_precision(spark):
    assert (
        precision_and_recall(spark, find_pii, "pii", PII_CASES, NON_PII_CASES)[0] >= 0.8
    )


def test_non_base_secret_precision_and_recall(spark):
    precision, recall = precision_and_recall(
        spark, find_secrets, "secrets", SECRET_CASES, NON_SECRET_CASES
    )
    assert precision >= 0.8 and recall >= 0.8
