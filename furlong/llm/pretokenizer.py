r"""Split texts into pre-tokens for byte-level BPE without using a regular expression.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

An eight-state finite automaton finds them. Each character maps to a state transition function.
Function composition is associative, so a parallel prefix scan computes the state after every
character of a batch in a few array operations.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import tiktoken

from furlong.llm.ragged import Ragged

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Symbol(IntEnum):
    """Character class. The last four also depend on lookahead."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    LAST_WHITE = 4
    LEADING_SPACE = 5
    APOSTROPHE_OF_ONE = 6
    APOSTROPHE_OF_TWO = 7


class State(IntEnum):
    """Automaton state, named for the characters that can extend the current pre-token."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    WHITES = 4
    ANY_RUN = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


_START_STATE_BY_SYMBOL = {
    Symbol.OTHER: State.OTHERS,
    Symbol.LETTER: State.LETTERS,
    Symbol.NUMBER: State.NUMBERS,
    Symbol.WHITE: State.WHITES,
    Symbol.LAST_WHITE: State.NOTHING,
    Symbol.LEADING_SPACE: State.ANY_RUN,
    Symbol.APOSTROPHE_OF_ONE: State.ONE_LETTER,
    Symbol.APOSTROPHE_OF_TWO: State.TWO_LETTERS,
}


def _step(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if symbol == Symbol.LETTER and state == State.TWO_LETTERS:
        return State.ONE_LETTER, False
    if symbol == Symbol.LETTER and state == State.ONE_LETTER:
        return State.NOTHING, False
    if symbol >= Symbol.APOSTROPHE_OF_ONE and state in (State.OTHERS, State.ANY_RUN):
        return State.OTHERS, False
    is_continuation = state != State.NOTHING and state in (
        _START_STATE_BY_SYMBOL[symbol],
        State.ANY_RUN,
    )
    return _START_STATE_BY_SYMBOL[symbol], not is_continuation


@cache
def code_point_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Python's Unicode version differs from the one that rank files are used with, so class
    membership is read from tiktoken once and cached.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, Symbol.OTHER, np.uint8)
    for symbol, pattern in {
        Symbol.LETTER: r"\pL",
        Symbol.NUMBER: r"\pN",
        Symbol.WHITE: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = symbol
    return classes


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


class Pretokenizer:
    """Table-driven implementation of the automaton.

    Transition functions are indexed in this order: one per symbol, then one per symbol at the start
    of a text (ignoring the previous state), then all their compositions.
    """

    def __init__(self):
        transitions = [
            tuple(_step(state, symbol)[0] for state in State) for symbol in Symbol
        ]
        transitions += [
            (transition[State.NOTHING],) * len(State) for transition in transitions
        ]
        base_transitions = list(transitions)
        for first in transitions:
            composed = {
                tuple(second[state] for state in first) for second in base_transitions
            }
            transitions += sorted(composed.difference(transitions))
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }

        self._classes = code_point_classes()
        self._composed = np.zeros((len(transitions), 256), np.uint16)
        self._composed[:, : len(transitions)] = [
            [
                transition_ids[tuple(second[state] for state in first)]
                for second in transitions
            ]
            for first in transitions
        ]
        self._constant_value = np.array(
            [f[0] if len(set(f)) == 1 else -1 for f in transitions], "i1"
        )
        self._begins = np.array(
            [_step(state, symbol)[1] for state in State for symbol in Symbol]
        )

    def slice_offsets(self, texts: Ragged) -> np.ndarray:
        """Return the byte offset of each pre-token in a batch, followed by the final end offset."""
        char_offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
        is_text_start = np.zeros(len(char_offsets) + 2, bool)
        is_text_start[np.searchsorted(char_offsets, texts.offsets)] = True
        symbols = self._symbols(_code_points(texts.values.tobytes()), is_text_start)
        is_boundary = is_text_start[:-2]
        states = self._scan(symbols + is_boundary * np.uint16(len(Symbol)))
        is_boundary[1:] |= self._begins.take(states[:-1] * len(Symbol) + symbols[1:])
        return np.append(char_offsets[np.flatnonzero(is_boundary)], len(texts.values))

    def _symbols(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Classify characters with a lookahead of up to two, without crossing text boundaries."""
        symbols = self._classes.take(code_points)
        is_whitespace = symbols == np.uint8(Symbol.WHITE)
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
        )
        symbols[run_ends] = np.where(
            code_points[run_ends] == ord(" "), Symbol.LEADING_SPACE, Symbol.LAST_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = Symbol.APOSTROPHE_OF_ONE + len(suffix) - 1
        return symbols

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a prefix scan, doubling the span each pass.

        A constant transition is independent of earlier input, so the scan ends once all are constant.
        """
        span = 1
        while True:
            transitions[span:] = self._composed.take(
                transitions[:-span] << 8 | transitions[span:]
            )
            states = self._constant_value.take(transitions)
            if states.min(initial=0) >= 0:
                return states
            span *= 2
