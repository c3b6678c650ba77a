"""A language-agnostic lexer that extracts assignments from source and configuration files.

It recognizes ``name = value`` with ``=``, ``:``, ``:=``, ``=>`` or ``+=``; quoted, subscripted and type-annotated
names; tuple assignments; ``ENV name value``; XML elements; a ``name`` or ``key`` entry followed by a ``value``;
setters; calls that take a name and its value or default; and URL passwords. A value is a concatenation of literals and
variables with optional fallbacks. An unquoted value that does not look like code extends to the next whitespace.
Strings may span lines in triple quotes or YAML block scalars, and may reference variables as ``$NAME`` or ``{name}``.
Everything else, including prose, is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import regex

TOKEN = regex.compile(
    r"""
      <(?P<tag>[\w.-]++)>(?P<element>[^<>\n]++)</(?P=tag)>
    | (?<!\w)[bfru]{0,2}(?P<quotes>"{3}|'{3})(?P<string>(?s:.*?))(?P=quotes)
    | [|>](?<=:[ ].)[+-]?\r?\n(?P<indent>[ ]++)(?P<string>[^\n|>]++(?:\n(?P=indent)[^\n|>]++)*+)(?![|>])
    | (?<!\w)[bfru]{0,2}(?|"(?P<string>(?:[^"\\\n]|\\.)*+)"|'(?P<string>(?:[^'\\\n]|\\.)*+)'|`(?P<string>[^`\n]*+)`)
    | (?<=\w[ ]\w+[ ])(?P<prose>(?:\w++[.,;!?]?[ ]){1,1000})(?=(?:\w++[.,;!?]?[ ]){4})
    | (?:ENV|setenv)[ ]++(?P<variable>\w++)[ ]++(?!=)
    | (?P<comparison>[=!<>]==?)
    | (?P<assign>:=|=>|\+=|[=:])
    | (?P<word>\$\{\w++\}|[\w$/][\w$./@#%^*~!?-]*+)
    | (?P<other>\|\||\?\?|\\.|\S|\n)
    """,
    regex.VERBOSE,
)
# Matches an unquoted value up to whitespace, a quote or the next assignment, skipping any HTTP auth scheme.
UNQUOTED = regex.compile(
    r"""[ \t]*+(?:(?:Bearer|Basic|Token) ++)?((?:(?![;&,]\w++=)[^\s"'`])*+)"""
)
CODE_SYNTAX = regex.compile(
    r"^[(\[{<|>]|[,;()\[\]{}]$|[)\]]\.|\|\||\?\?|^[\w.]++(?:\+[\w.]++)++$"
)
VARIABLE_REFERENCE = regex.compile(r"(?|\$?\{(\w++)\}|(?<!\w)\$([A-Za-z_]\w*+))")
URL_PASSWORD = regex.compile(r"://[^\s:/@]*:([^\s/@]+)@")
SETTER = regex.compile(r"\b(?:set|with)[_A-Z]\w*+$")
KEYED_CALL = regex.compile(
    r"(?i)\b(?:(?:get|put|set)_?(?:env|default|property)?|define|env|fetch)$"
)
ENTRY_NAMES = ("name", "key")
FALLBACK_OPERATORS = ("or", "||", "??")
DECLARATION_KEYWORDS = ("var", "const")
# Maximum lookbehind of any parsing rule, in tokens.
LOOK_BACK = 256


class Token(NamedTuple):
    kind: str
    text: str
    start: int

    @property
    def end(self) -> int:
        return self.start + len(self.text)


LINE_BREAK = Token("other", "\n", 0)


class TokenBuffer:
    """An indexable sliding buffer over a token stream. Out-of-range indices return ``LINE_BREAK``."""

    def __init__(self, source: Iterator[Token]) -> None:
        self._source = source
        self._held = []
        self._first = 0

    def __getitem__(self, at: int) -> Token:
        buffer_index = at - self._first
        if buffer_index >= len(self._held):
            self._held += islice(
                self._source, buffer_index + LOOK_BACK - len(self._held)
            )
        return (
            self._held[buffer_index]
            if 0 <= buffer_index < len(self._held)
            else LINE_BREAK
        )

    def __iter__(self) -> Iterator[Token]:
        for index in count():
            if index - self._first == 2 * LOOK_BACK:
                self._held, self._first = (
                    self._held[LOOK_BACK:],
                    self._first + LOOK_BACK,
                )
            if (token := self[index]) is LINE_BREAK:
                return
            yield token


class Assignment(NamedTuple):
    """A target name, the literals in its value, and the indices of the earlier assignments it references."""

    name: str
    literals: list[Token]
    uses: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the assignments in ``text`` in order, resolving each variable to its most recent assignment."""
    assignments: list[Assignment] = []
    latest_by_name: dict[str, int] = {}
    url_passwords = (
        ("password", [Token("word", match[1], match.start(1))])
        for match in URL_PASSWORD.finditer(text)
    )
    for name, operands in chain(_iter_assignment_pairs(text, 0), url_passwords):
        literals, references = [], []
        for operand in operands:
            if (
                operand.kind == "word"
                and _normalize_variable_name(operand.text) in latest_by_name
            ):
                references.append(
                    latest_by_name[_normalize_variable_name(operand.text)]
                )
                continue
            references += [
                latest_by_name[ref[1]]
                for ref in VARIABLE_REFERENCE.finditer(operand.text)
                if ref[1] in latest_by_name
            ]
            if VARIABLE_REFERENCE.sub("", operand.text):
                literals.append(operand)
        latest_by_name[_normalize_variable_name(name)] = len(assignments)
        assignments.append(Assignment(name, literals, references))
    return assignments


def _normalize_variable_name(name: str) -> str:
    return name.strip("${}").removeprefix("self.").removeprefix("this.")


def _iter_assignment_pairs(
    text: str, offset: int, is_unquoted: bool = False
) -> Iterator[tuple[str, list[Token]]]:
    """Yield (target name, operands) pairs, recursing into values such as connection strings."""
    tokens = TokenBuffer(_tokenize(text, offset, is_unquoted))
    entry_name = None
    for index, token in enumerate(tokens):
        if token.kind in ("string", "word") and (
            "=" in token.text or "\n" in token.text or ": " in token.text
        ):
            # A label such as "x=" or "x: set" must not shadow a constant with the same name.
            nested_pairs = _iter_assignment_pairs(
                token.text, token.start, token.kind == "word"
            )
            is_label = "=" not in token.text and "\n" not in token.text
            yield from (
                (f"'{name}" if is_label else name, operands)
                for name, operands in nested_pairs
                if operands
            )
        if token.text == "(" and _is_keyed_call(tokens, index - 1):
            yield tokens[index + 1].text, _parse_operands(tokens, index + 3)
        elif token.text == "(" and SETTER.search(tokens[index - 1].text):
            yield tokens[index - 1].text, _parse_operands(tokens, index + 1)
        if (
            token.kind != "assign"
            or _is_annotation(tokens, index)
            or not (target := _find_target(tokens, index))
        ):
            continue
        if tuple_pairs := _parse_tuple_assignment(tokens, index):
            yield from tuple_pairs
            continue
        operands = _parse_operands(tokens, index + 1)
        if token.text == "+=":
            operands.insert(
                0,
                Token(
                    "word",
                    f"${{{_normalize_variable_name(target.text)}}}",
                    target.start,
                ),
            )
        yield (
            entry_name if entry_name and target.text == "value" else target.text
        ), operands
        entry_name = (
            operands[0].text if operands and target.text in ENTRY_NAMES else None
        )


def _tokenize(text: str, offset: int, is_unquoted: bool) -> Iterator[Token]:
    position = 0
    code_end = len(text) if is_unquoted else 0
    while match := TOKEN.search(text, position):
        kind, position = match.lastgroup, match.end()
        if kind == "element":
            yield Token("word", match["tag"], offset + match.start("tag"))
            yield Token("assign", "=", offset + match.end("tag"))
            yield Token("string", match[kind], offset + match.start(kind))
        elif kind == "variable":
            yield Token("word", match[kind], offset + match.start(kind))
            yield Token("assign", "=", offset + match.end(kind))
        else:
            yield Token(kind, match[kind], offset + match.start(kind))
        if kind in ("assign", "variable") and position >= code_end:
            value_match = UNQUOTED.match(text, position)
            position, code_end = value_match.span(1)
            if value_match[1] and not (
                CODE_SYNTAX.search(value_match[1])
                or text.startswith(tuple("\"'`"), code_end)
            ):
                yield Token("word", value_match[1], offset + position)
                position = code_end


def _is_annotation(tokens: TokenBuffer, at: int) -> bool:
    """Return whether this token is the colon in ``name: type = value``. Base64 padding does not count as ``=``."""
    colon, type_name, equals, value = (tokens[at + i] for i in range(4))
    is_type = type_name.kind == "word" and not type_name.text.startswith("/")
    return (
        (colon.text, equals.text) == (":", "=")
        and is_type
        and value.kind in ("word", "string")
    )


def _find_target(tokens: TokenBuffer, at: int) -> Token | None:
    if _is_annotation(tokens, at - 2):
        at -= 2
    elif tokens[at - 3].text in DECLARATION_KEYWORDS and tokens[at - 2].kind == "word":
        at -= 1
    target = tokens[at - 2] if tokens[at - 1].text == "]" else tokens[at - 1]
    return target if target.kind in ("word", "string") else None


def _parse_tuple_assignment(
    tokens: TokenBuffer, at: int
) -> list[tuple[str, list[Token]]]:
    """Parse ``a, b = x, y`` into (name, operands) pairs. Return an empty list for any other form."""
    names, values = [tokens[at - 1]], [tokens[at + 1]]
    while tokens[at - 2 * len(names)].text == "," == tokens[at + 2 * len(names)].text:
        values.append(tokens[at + 2 * len(names) + 1])
        names.insert(0, tokens[at - 2 * len(names) - 1])
    is_simple = all(token.kind in ("word", "string") for token in names + values)
    is_complete = len(names) > 1 and tokens[at + 2 * len(names)].text in (
        "\n",
        ";",
        "#",
    )
    return (
        [(name.text, [value]) for name, value in zip(names, values)]
        if is_simple and is_complete
        else []
    )


def _is_keyed_call(tokens: TokenBuffer, at: int) -> bool:
    """Return whether a call such as ``put("name", value)`` or ``getenv("name", default)`` starts at this token."""
    lookahead = (tokens[at + i] for i in range(4))
    pattern = [
        token.text if token.kind == "other" else token.kind for token in lookahead
    ]
    return pattern == ["word", "(", "string", ","] and bool(
        KEYED_CALL.search(tokens[at].text)
    )


def _parse_operands(tokens: TokenBuffer, at: int) -> list[Token]:
    """Parse a value's operands and fallbacks, stopping at a call or subscript because its result is unknown."""
    is_parenthesized = tokens[at][:2] == ("other", "(")
    if is_parenthesized:
        at = _skip_line_continuation(tokens, at + 1)
    if _is_keyed_call(tokens, at):
        at += 4
    operands = []
    while tokens[at].kind == "string" or (
        tokens[at].kind == "word" and tokens[at + 1].text not in ("(", "[")
    ):
        operands.append(tokens[at])
        at = _skip_line_continuation(tokens, at + 1) if is_parenthesized else at + 1
        if tokens[at].text == "+" or (
            tokens[at].text in FALLBACK_OPERATORS and tokens[at + 1].kind == "string"
        ):
            at = _skip_line_continuation(tokens, at + 1)
        elif not (is_parenthesized and tokens[at].kind == "string"):
            break
    return operands


def _skip_line_continuation(tokens: TokenBuffer, at: int) -> int:
    """Skip a line break if it is followed by a string."""
    return at + (tokens[at].text == "\n" and tokens[at + 1].kind == "string")
