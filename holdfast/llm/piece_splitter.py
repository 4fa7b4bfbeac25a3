"""Byte-level pre-tokenization as a deterministic finite-state transducer, evaluated with a parallel prefix scan.

The pattern splits text into contractions, runs of letters, digits or other characters with an optional leading
space, and runs of whitespace. The transducer reads one class per byte and emits the number of pieces starting there.

Each input chunk defines a state transition map, and these maps compose. An up-sweep composes the maps of adjacent
chunks pairwise, and a down-sweep propagates the entry states, removing the sequential dependency between bytes
(Ladner and Fischer, 1980).
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm.arrays import binary_array, character_classes

# Classes encode lookahead: whitespace is BLANK unless a visible character follows, and an apostrophe is OTHER unless
# a one- or two-letter contraction suffix follows. SKIP marks a UTF-8 continuation byte, and BREAK the end of a text.
(
    LETTER,
    DIGIT,
    OTHER,
    BLANK,
    LAST_SPACE,
    LAST_BLANK,
    CONTRACT_1,
    CONTRACT_2,
    SKIP,
    BREAK,
) = _CLASSES = range(10)
# States 0-3 represent being inside a run of the class with the same number.
*_, _AFTER_SPACE, _BETWEEN, _OWES_1, _OWES_2 = _STATES = range(8)

# Contraction suffixes, which form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = {
    CONTRACT_1: (b"s", b"t", b"m", b"d"),
    CONTRACT_2: (b"re", b"ve", b"ll"),
}


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and the number of pieces that start at this byte."""
    if char_class in (SKIP, BREAK):
        return (state if char_class == SKIP else _BETWEEN), 0
    if state in (_OWES_1, _OWES_2) and char_class == LETTER:
        return (_OWES_1 if state == _OWES_2 else _BETWEEN), 0
    if char_class in (LAST_SPACE, LAST_BLANK):
        return (_AFTER_SPACE if char_class == LAST_SPACE else _BETWEEN), 1
    if char_class in _CONTRACTIONS:
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, 0
        return (_OWES_1 if char_class == CONTRACT_1 else _OWES_2), 1
    return char_class, int(state not in (char_class, _AFTER_SPACE))


class Split(NamedTuple):
    """The ``pieces`` of a text batch, with a NUL placeholder at each index in ``ends`` (text ends) and ``specials``."""

    pieces: pa.Array
    ends: np.ndarray
    specials: np.ndarray
    special_strings: list[bytes]


class PieceSplitter:
    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = b"|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._specials = re.compile(b"(%b)" % (longest_first or b"(?!)"))
        transitions = np.array(
            [
                [_transition(state, char_class) for state in _STATES]
                for char_class in _CLASSES
            ],
            np.uint8,
        )
        # Only 16 distinct maps are reachable, so enumerate them (single-class maps first) and compose by table lookup.
        maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        for prefix_map in maps:
            maps += sorted(
                {
                    tuple(next_map[state] for state in prefix_map)
                    for next_map in maps[: len(_CLASSES)]
                }
                - set(maps)
            )
        self._composed = np.array(
            [[maps.index(tuple(b[state] for state in a)) for b in maps] for a in maps],
            np.uint8,
        )
        self._applied = np.array(maps, np.uint8)
        self._emitted = transitions[:, :, 1].copy()
        self._library = ByteLevel(add_prefix_space=False)
        self._known = {}

    def _class_of(self, character: str) -> int:
        """Classify a character by probing the ``tokenizers`` library, to avoid Unicode version mismatches."""
        if character not in self._known:
            class_matches = [
                len(self._library.pre_tokenize_str(sample + character)) == 1
                for sample in "a1!"
            ]
            self._known[character] = (LETTER, DIGIT, OTHER, BLANK)[
                [*class_matches, True].index(True)
            ]
        return self._known[character]

    def _classes(self, utf8: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        classes = character_classes(utf8, self._class_of)
        classes[np.flatnonzero(utf8 & 0xC0 == 0x80)] = SKIP
        classes[breaks] = BREAK
        is_last_blank = classes == BLANK
        multibyte = np.flatnonzero(is_last_blank & (utf8 >= 0xC0))
        is_last_blank[:-1] &= classes[1:] < BLANK
        is_last_blank[multibyte] = (
            classes[multibyte + 2 + (utf8[multibyte] >= 0xE0)] < BLANK
        )
        # Whitespace is so common that arithmetic on the whole array is cheaper than masked indexing.
        classes += is_last_blank.view(np.uint8) * np.uint8(LAST_BLANK - BLANK)
        classes -= (is_last_blank & (utf8 == ord(" "))).view(np.uint8) * np.uint8(
            LAST_BLANK - LAST_SPACE
        )
        apostrophes = np.flatnonzero(utf8 == ord("'"))
        for char_class, suffixes in _CONTRACTIONS.items():
            width = len(suffixes[0])
            lookahead = utf8.take(
                apostrophes[:, None] + np.arange(1, width + 1), mode="clip"
            )
            classes[
                apostrophes[np.isin(lookahead.view(f"S{width}")[:, 0], suffixes)]
            ] = char_class
        return classes

    def _entry_states(self, maps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with a prefix scan over the transition maps."""
        if len(maps) == 1:
            return np.array([_BETWEEN], np.uint8)
        padded = np.append(maps, np.uint8(SKIP)) if len(maps) % 2 else maps
        states = np.empty_like(padded)
        states[::2] = self._entry_states(
            _look_up(self._composed, padded[::2], padded[1::2])
        )
        states[1::2] = _look_up(self._applied, padded[::2], states[::2])
        return states[: len(maps)]

    def split(self, texts: pa.Array) -> Split:
        """Split texts into pieces, treating the segments on either side of a special token as separate texts."""
        parts = [
            part
            for text in texts.cast(pa.binary()).to_pylist()
            for part in (*self._specials.split(text), b"")
        ]
        segments, delimiters = parts[::2], parts[1::2]
        utf8 = np.frombuffer(b"\0".join([*segments, b""]), np.uint8)
        breaks = np.cumsum([len(segment) + 1 for segment in segments]) - 1
        classes = self._classes(utf8, breaks)
        is_start = np.append(
            _look_up(self._emitted, classes, self._entry_states(classes)).view(bool),
            True,
        )
        is_start[breaks] = True
        offsets = np.flatnonzero(is_start)
        is_special = np.array([bool(delimiter) for delimiter in delimiters])
        piece_indices = np.searchsorted(offsets, breaks)
        return Split(
            binary_array(utf8, offsets),
            piece_indices[~is_special],
            piece_indices[is_special],
            list(filter(None, delimiters)),
        )


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]`` using ``bytes.translate``, which works because no table exceeds 256 cells."""
    flat_indices = rows * np.uint8(table.shape[1]) + columns
    return np.frombuffer(
        flat_indices.tobytes().translate(table.tobytes().ljust(256)), np.uint8
    )
