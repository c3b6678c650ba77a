"""Patterns for candidate PII spans and the labeling functions that vote on them: 1 (PII), -1 (not PII), 0 (abstain)."""

from __future__ import annotations

import ipaddress
from typing import NamedTuple

import regex

from crosstally.llm.spans import SpanPattern

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

# Gazetteers: common person names, words indicating non-person entities, street types and personal email providers.
GIVEN_NAMES = frozenset(
    """ahmed alice ana anna antonio carlos carmen charles claire daniel david elizabeth emily emma francisco hans
    isabel james jane jean jennifer john jose joseph juan julia klaus laura linda lucia luis maria marie mark mary
    michael mohammed nicolas patricia paul peter petra pierre richard robert sarah sophie stefan susan thomas
    wei william""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown chen davis doe dubois fernandez fischer garcia gonzalez johnson jones khan kim
    lee lopez martin martinez meyer miller moreau müller nguyen patel perez rodriguez sanchez schmidt schneider
    singh smith taylor wagner wang weber williams wilson""".split()
)
NON_PERSON_WORDS = frozenset(
    """bank city college company corporation county foundation general inc institute international license ltd
    national new north public river school south states street the united university version""".split()
)
STREET_TYPES = frozenset("avenue boulevard court drive lane road street".split())
MAIL_HOSTS = frozenset("aol gmail gmx hotmail icloud outlook proton yahoo".split())
ROLE_MAILBOXES = frozenset("admin contact info noreply sales support webmaster".split())
CARD_ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
PRIVATE_NETWORKS = ("0.", "10.", "127.", "192.168.", "fe80:")

# Context keywords that precede each PII type, and keywords that precede non-PII numbers or names.
CUES = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("address client from host ip login".split()),
    "card": frozenset("amex card carte credit karte mastercard tarjeta visa".split()),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon teléfono téléphone".split()
    ),
    "national_id": frozenset("id security social ssn taxpayer".split()),
    "account": frozenset("account compte cuenta iban konto transfer".split()),
    "birth_date": frozenset("birth birthday born dob geboren nacido né née".split()),
    "address": frozenset(
        "address adresse deliver dirección lives resides ship".split()
    ),
    "person": frozenset(
        "contact dear name named nom nombre patient regards signed sincerely".split()
    ),
}
TITLES = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)
NEGATIVE_CUES = frozenset(
    "build invoice isbn license licensed order part published release serial sku version".split()
)

WORD = regex.compile(r"\p{L}+")


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(character) for character in match[0] if "0" <= character <= "9"]


def _is_card(match: regex.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv4(match: regex.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(match: regex.Match) -> bool:
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return False
    return True


def _is_phone(match: regex.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_social_security_number(match: regex.Match) -> bool:
    area, group, serial = map(int, match[0].split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(match: regex.Match) -> bool:
    iban = match[0].replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _compile_pattern(
    kind: str, prefilter: str, pattern: str, validator=None
) -> SpanPattern:
    return SpanPattern(kind, prefilter, regex.compile(pattern), validator)


# (*SKIP) resumes the search after a run that failed to match. Retrying from each character would take quadratic time.
BASE_PATTERNS = (
    _compile_pattern(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    _compile_pattern(
        "ip", r"[0-9]\.[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ipv4
    ),
    _compile_pattern(
        "card", r"(?:[0-9][ -]?){12}", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card
    ),
    _compile_pattern("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
LOOSE_PATTERNS = (
    _compile_pattern(
        "email",
        r"(?i)[\[(]at[\])]",
        r"(?i)[\w.+-]++(*SKIP) ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        bool,
    ),
    _compile_pattern(
        "ip",
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    _compile_pattern(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
        _is_phone,
    ),
    _compile_pattern(
        "national_id",
        r"[0-9]-[0-9]{2}-[0-9]",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
    ),
    _compile_pattern(
        "account",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    _compile_pattern(
        "birth_date",
        r"[0-9][./-][0-9]{1,2}[./-][0-9]",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    _compile_pattern(
        "address", r"[0-9] \p{Lu}\p{Ll}", r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,20}){2,4}\b"
    ),
    _compile_pattern(
        "person",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b(?!(?:Dear|Dr|Mrs?|Ms) )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}\b",
    ),
    _compile_pattern(
        "person",
        r"(?:Dr|Mrs?|Ms|Prof)\.? \p{Lu}",
        r"\b(?:Dr|Mrs?|Ms|Prof)\.? \K\p{Lu}\p{Ll}++\b(?! \p{Lu}\p{Ll})",
    ),
)


class Candidate(NamedTuple):
    """A pattern match with its lowercased words and the context words before and after it."""

    shape: SpanPattern
    match: regex.Match
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, pattern: SpanPattern, match: regex.Match) -> Candidate:
        text, (start, end) = match.string, match.span()
        left_context = WORD.findall(text[max(start - CONTEXT_CHARS, 0) : start].lower())
        right_context = WORD.findall(text[end : end + CONTEXT_CHARS].lower())
        return cls(
            pattern,
            match,
            WORD.findall(match[0].lower()),
            left_context[-CONTEXT_WORDS:],
            right_context[:CONTEXT_WORDS],
        )


def well_formed(candidate: Candidate) -> int:
    """Regex labeler: vote 1 if the match passes its pattern's validator and -1 if it fails."""
    if candidate.shape.check is None:
        return 0
    return 1 if candidate.shape.check(candidate.match) else -1


def inside_identifier(candidate: Candidate) -> int:
    """Regex labeler: vote -1 if the match is part of a longer identifier, such as a hash."""
    text, (start, end) = candidate.match.string, candidate.match.span()
    return -bool(
        regex.search(r"\w", text[max(start - 1, 0) : start] + text[end : end + 1])
    )


def filler_digits(candidate: Candidate) -> int:
    """Regex labeler: vote -1 for placeholder numbers with repeated or sequential digits."""
    return -bool(regex.search(r"([0-9])(?:[ .-]?\1){6}|1234567", candidate.match[0]))


def listed_start(candidate: Candidate) -> int:
    """Gazetteer labeler: vote 1 for a known given name or a valid card number with a known issuer prefix."""
    if candidate.shape.kind == "card":
        return int(
            candidate.match[0].startswith(CARD_ISSUER_PREFIXES)
            and _is_card(candidate.match)
        )
    return int(
        candidate.shape.kind in ("person", "email")
        and not GIVEN_NAMES.isdisjoint(candidate.words[:-1])
    )


def listed_end(candidate: Candidate) -> int:
    """Gazetteer labeler: vote 1 for a known surname, street type or personal email provider."""
    gazetteer = {"person": SURNAMES, "address": STREET_TYPES, "email": MAIL_HOSTS}.get(
        candidate.shape.kind, ()
    )
    return int(any(word in gazetteer for word in candidate.words[-2:]))


def listed_impersonal(candidate: Candidate) -> int:
    """Gazetteer labeler: vote -1 for non-person entities, role-based email addresses and private IP addresses."""
    if candidate.shape.kind == "ip":
        return -candidate.match[0].startswith(PRIVATE_NETWORKS)
    if candidate.shape.kind == "email":
        return -(not ROLE_MAILBOXES.isdisjoint(candidate.words[:1]))
    return -(
        candidate.shape.kind == "person"
        and not NON_PERSON_WORDS.isdisjoint(candidate.words)
    )


def announced(candidate: Candidate) -> int:
    """Context labeler: vote 1 if the left context contains a keyword for the span's PII type."""
    return int(not CUES[candidate.shape.kind].isdisjoint(candidate.before))


def titled(candidate: Candidate) -> int:
    """Context labeler: vote 1 for a name that directly follows a title."""
    return int(
        candidate.shape.kind == "person"
        and not TITLES.isdisjoint(candidate.before[-1:] + candidate.words[:1])
    )


def announced_otherwise(candidate: Candidate) -> int:
    """Context labeler: vote -1 if the left context indicates a version, order number or similar non-PII value."""
    return -(not NEGATIVE_CUES.isdisjoint(candidate.before))


LABELERS = (
    well_formed,
    inside_identifier,
    filler_digits,
    listed_start,
    listed_end,
    listed_impersonal,
    announced,
    titled,
    announced_otherwise,
)
