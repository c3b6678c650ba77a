"""A byte-pair encoding (BPE) tokenizer compiled into a deterministic transducer from bytes to token counts.

The transducer is the product of two automata. The pre-tokenizer splits lowercased text into pieces: contractions,
runs of letters, single digits and runs of other non-whitespace characters. The merge automaton tracks BPE merges
within a piece. It relies on the fact that a token sequence is the encoding of its text if and only if every adjacent
pair is. Its state is therefore the candidate start positions of the last token, each with the previous token and the
token count up to that position. Token length is bounded, so the state space is finite, but far too large to
enumerate. Transitions are compiled lazily on first use. Operating on bytes keeps the alphabet small, so the
transition cache warms up quickly even for scripts with many characters.
"""

from __future__ import annotations

import json
from itertools import batched

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from crosstally.llm.arrays import GOLDEN

# The normalization and pre-tokenization steps that the transducer models, as serialized in a tokenizer file.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
CONTRACTIONS = frozenset(["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"])
CONTRACTION_PREFIXES = frozenset(["'", "'r", "'v", "'l"])
GAP = "gap"
LETTER = "letter"
DIGIT = "digit"
MARK = "mark"
CLASS_PATTERNS = {GAP: r"\s", LETTER: r"\p{L}", DIGIT: r"\p{N}"}

# Placeholder for a special token in the input. It is a lone surrogate, so it cannot occur in valid UTF-8.
SPECIAL = "\ud800"
# Input symbol layout: ASCII unchanged, then the 128 non-ASCII bytes once for each character class they can belong
# to, and finally the special token.
BYTE_KINDS = (LETTER, DIGIT, MARK)
SPECIAL_SYMBOL = 128 * (len(BYTE_KINDS) + 1)
# Suffix for the last token of a piece. Unambiguous because the byte-level alphabet contains no space.
PIECE_END = " "

START_STATE = 0
SYMBOL_BITS, COUNT_BITS, CACHE_BITS = 10, 16, 21
MIN_LANES = 48


class Alphabet(dict):
    """A ``str.translate`` table that maps characters to their lowercase input symbols, and whitespace to a space.

    Entries are populated lazily from the tokenizer library's own Unicode tables.
    """

    def __init__(self) -> None:
        super().__init__({ord(SPECIAL): chr(SPECIAL_SYMBOL)})
        # Symbol -> (byte-level vocabulary character, character class, whether it is a character's first byte).
        self.meanings: dict[int, tuple[str, str, bool]] = {
            SPECIAL_SYMBOL: (" ", GAP, True)
        }

    def __missing__(self, code_point: int) -> str:
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        symbols = ""
        for lower_char in normalizers.Lowercase().normalize_str(chr(code_point)):
            char_class = _classify_char(lower_char)
            character = " " if char_class == GAP else lower_char
            byte_chars = byte_level.pre_tokenize_str(character)[0][0]
            for index, byte in enumerate(character.encode()):
                symbol = (
                    byte if byte < 128 else byte + 128 * BYTE_KINDS.index(char_class)
                )
                self.meanings[symbol] = (byte_chars[index], char_class, index == 0)
                symbols += chr(symbol)
        self[code_point] = symbols
        return symbols


class BpeMergeAutomaton:
    """Tracks BPE merges within a piece. A state is a flat tuple of (token prefix, previous token, count) triples."""

    def __init__(self, model: dict) -> None:
        suffix = model["end_of_word_suffix"]

        def normalize_suffix(token: str) -> str:
            return (
                token.removesuffix(suffix) + PIECE_END
                if token.endswith(suffix)
                else token
            )

        pairs = [
            tuple(
                map(
                    normalize_suffix, pair.split(" ") if isinstance(pair, str) else pair
                )
            )
            for pair in model["merges"]
        ]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        self.made = {
            symbol + end_marker: (-1, "", "")
            for symbol in alphabet
            for end_marker in ("", PIECE_END)
        }
        if not self.made.keys() <= set(map(normalize_suffix, model["vocab"])):
            raise ValueError("the vocabulary must hold every byte")
        for rank, (left, right) in enumerate(pairs):
            if (
                left in self.made
                and right in self.made
                and self._stay_apart(left, right, rank)
            ):
                self.made[left + right] = (rank, left, right)
        prefixes = {
            token[:length] for token in self.made for length in range(1, len(token) + 1)
        }
        self.beginnings = {prefix: prefix for prefix in prefixes}

    def push(self, state: tuple, symbol: str) -> tuple[tuple, int]:
        """Consume one byte and return the next state and the number of newly finalized tokens."""
        new_candidate = ("", *self._last_token(state, "")) if state else ("", None, 0)
        next_state = []
        for prefix, prev_token, count in batched(state + new_candidate, 3):
            if extended_prefix := self.beginnings.get(prefix + symbol):
                next_state += (extended_prefix, prev_token, count)
        if emitted := min(next_state[2::3]):
            next_state[2::3] = [count - emitted for count in next_state[2::3]]
        return tuple(next_state), emitted

    def finish(self, state: tuple) -> int:
        """Return the number of tokens left to emit if the piece ends in this state."""
        return self._last_token(state, PIECE_END)[1] if state else 0

    def _last_token(self, state: tuple, end_marker: str) -> tuple[str, int]:
        for prefix, prev_token, count in batched(state, 3):
            token = prefix + end_marker
            if token in self.made and (
                prev_token is None
                or self._stay_apart(prev_token, token, len(self.ranks))
            ):
                return token, count + 1
        raise ValueError("the merges are not in an order that training can give")

    def _stay_apart(self, left: str, right: str, rank_limit: int) -> bool:
        """Check that no merge ranked below ``rank_limit`` spans the two tokens, undoing their merges latest first."""
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = (
                self.made[left],
                self.made[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                # Ties go to the leftmost match, so a merge of equal rank also crosses the boundary here.
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
        return False


class Transducer:
    """The combined pre-tokenizer and merge automaton, with integer state ids. Whitespace resets to ``START_STATE``."""

    def __init__(self, tokenizer_json: str, max_states: int = 400_000) -> None:
        """Compile a tokenizer's JSON definition. Above ``max_states``, ``trim`` evicts all compiled transitions."""
        config = json.loads(tokenizer_json)
        _require_supported(config)
        self.special_tokens = [token["content"] for token in config["added_tokens"]]
        self.merges = BpeMergeAutomaton(config["model"])
        self.max_states = max_states
        self.alphabet = Alphabet()
        self._reset()

    def run(
        self,
        states: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each ``symbols[start:end]`` from its state, in lockstep. Return the final states and token counts."""
        order = np.argsort(starts - ends)
        states = states[order]
        positions = starts[order]
        ends = ends[order]
        counts = np.zeros(len(order), np.int64)
        lengths = ends - positions
        for step in range(lengths[MIN_LANES] if len(order) > MIN_LANES else 0):
            lanes = slice(np.count_nonzero(lengths > step))
            transitions = self._moves(
                (states[lanes] << SYMBOL_BITS) | symbols[positions[lanes]]
            )
            states[lanes] = transitions >> COUNT_BITS
            counts[lanes] += transitions & ((1 << COUNT_BITS) - 1)
            positions[lanes] += 1
        for lane in np.flatnonzero(positions < ends):
            states[lane], emitted = self._walk(
                int(states[lane]), symbols[positions[lane] : ends[lane]].tolist()
            )
            counts[lane] += emitted
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def trim(self, state_id: int) -> int:
        """Clear the caches above ``max_states``. Return the given state's current id; other ids may become invalid."""
        if len(self.states) <= self.max_states:
            return state_id
        state = self.states[state_id]
        self._reset()
        return self._number(state)

    def _reset(self) -> None:
        self.states: list[tuple] = [(GAP,)]
        self.numbers = {(GAP,): START_STATE}
        self.transitions: dict[int, int] = {}
        self.recent: np.ndarray | None = None

    def _number(self, state: tuple) -> int:
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def _walk(self, state_id: int, symbols: list[int]) -> tuple[int, int]:
        total = 0
        for symbol in symbols:
            state_id, emitted = divmod(
                self._move(state_id << SYMBOL_BITS | symbol), 1 << COUNT_BITS
            )
            total += emitted
        return state_id, total

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Vectorized ``_move``, backed by a direct-mapped cache of recent transitions."""
        if self.recent is None:
            self.recent = np.full(
                1 << CACHE_BITS, -1, [("key", np.int64), ("move", np.int64)]
            )
        slots = ((keys.view(np.uint64) * GOLDEN) >> (64 - CACHE_BITS)).view(np.int64)
        entries = self.recent.take(slots)
        misses = np.flatnonzero(entries["key"] != keys)
        entries["key"][misses] = keys[misses]
        entries["move"][misses] = [self._move(key) for key in keys[misses].tolist()]
        self.recent.put(slots[misses], entries.take(misses))
        return entries["move"]

    def _move(self, key: int) -> int:
        """Return the bit-packed (next state, emitted count) for a bit-packed (state, symbol) key."""
        transition = self.transitions.get(key)
        if transition is None:
            state_id, symbol = divmod(key, 1 << SYMBOL_BITS)
            next_state, emitted = self._read(
                self.states[state_id], *self.alphabet.meanings[symbol]
            )
            transition = self.transitions[key] = self._number(
                next_state
            ) << COUNT_BITS | (emitted + (symbol == SPECIAL_SYMBOL))
        return transition

    def _read(
        self, state: tuple, byte: str, char_class: str, is_first_byte: bool
    ) -> tuple[tuple, int]:
        """Consume one byte. A state is the current piece's class and merge state, or a buffered contraction prefix."""
        mode, merge_state, total = state[0], state[1:], 0
        if mode in CONTRACTION_PREFIXES:
            buffered = mode + byte
            if buffered in CONTRACTION_PREFIXES:
                return (buffered,), 0
            if buffered in CONTRACTIONS:
                return (GAP,), self._whole_piece(buffered)
            if mode == "'":
                mode, (merge_state, total) = MARK, self._push((), "'")
            else:
                mode, (merge_state, total) = LETTER, self._push((), mode[1:])
                total += self._whole_piece("'")
        if (
            char_class != mode
            or char_class == GAP
            or (char_class == DIGIT and is_first_byte)
        ):
            merge_state, total = (), total + self.merges.finish(merge_state)
            if char_class == GAP:
                return (GAP,), total
            if byte == "'":
                return (byte,), total
        merge_state, emitted = self.merges.push(merge_state, byte)
        return (char_class, *merge_state), total + emitted

    def _push(self, merge_state: tuple, text: str) -> tuple[tuple, int]:
        total = 0
        for symbol in text:
            merge_state, emitted = self.merges.push(merge_state, symbol)
            total += emitted
        return merge_state, total

    def _whole_piece(self, text: str) -> int:
        merge_state, emitted = self._push((), text)
        return emitted + self.merges.finish(merge_state)


def _classify_char(character: str) -> str:
    for char_class, pattern in CLASS_PATTERNS.items():
        if not normalizers.Replace(Regex(pattern), "").normalize_str(character):
            return char_class
    return MARK


def _require_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (
        (config["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != PRE_TOKENIZERS
        or not model.get("end_of_word_suffix")
        or any(unsupported_options)
    ):
        raise ValueError(
            "only lower-casing byte-pair tokenizers with word ends can be compiled"
        )
