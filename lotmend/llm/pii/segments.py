"""Tokenization, candidate segment generation and feature extraction for the semi-Markov CRF."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np

from lotmend.llm.pii.lexicon import CONTEXT_CUES, WORD_CLASSES
from lotmend.llm.pii.patterns import fits_a_byte, luhn_sum
from lotmend.llm.words import combine

MAX_TOKENS = 16
FEATURE_BUCKETS = 1 << 18

_TOKEN_PATTERN = re.compile(r"\w+|\S")
_IBAN_PREFIX_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]*")
_WORD_TO_CLASS = {
    word: name
    for name, words in (WORD_CLASSES | CONTEXT_CUES).items()
    for word in words
}
_CUE_IDS = {name: cue_id for cue_id, name in enumerate([*CONTEXT_CUES, "title"], 1)}
_CUE_WINDOW = 4

# A candidate segment must contain an anchor token or follow a name cue. ANCHOR_LINE_PATTERN is a
# prefilter that matches every line that could contain one, so other lines can skip tokenization.
_ANCHOR_CLASSES = ("given", "dot")
_NAME_CUES = ("title", "name_cue")
_ANCHOR_WORDS = [
    word
    for word, name in _WORD_TO_CLASS.items()
    if name in _ANCHOR_CLASSES + _NAME_CUES
]
ANCHOR_LINE_PATTERN = (
    rf"[0-9@]|(?i:(?:^|[^a-z])(?:{'|'.join(_ANCHOR_WORDS)})(?:$|[^a-z]))"
)


class _TokenFeatures(NamedTuple):
    """Token-level features. All fields are zero for the end-of-line sentinel."""

    coarse: int = 0
    fine: int = 0
    is_word: int = 0
    can_start: int = 0
    anchor: int = 0
    cue: int = 0
    digits: int = 0
    luhn: int = 0
    shifted_luhn: int = 0
    over_a_byte: int = 0


@lru_cache(maxsize=1 << 16)
def _traits(token: str) -> _TokenFeatures:
    word_class = _WORD_TO_CLASS.get(token.lower(), "")
    digits = re.sub(r"[^0-9]", "", token)
    is_word = token[0].isalnum() or token[0] == "_"
    if digits == token:
        coarse, detail = "number", min(len(token), 20)
    elif digits:
        coarse = "code"
        detail = _IBAN_PREFIX_PATTERN.fullmatch(token) and len(token) > 4
    elif is_word:
        case = "lower" if token.islower() else "title" if token.istitle() else "other"
        coarse = case + word_class
        detail = len(token) == 1
    else:
        coarse, detail = token, ""
    return _TokenFeatures(
        coarse=crc32(coarse.encode()) + 1,
        fine=crc32(f"{coarse} {detail}".encode()) + 1,
        is_word=is_word,
        can_start=is_word or token in "+(",
        anchor=bool(digits) or token == "@" or word_class in _ANCHOR_CLASSES,
        cue=_CUE_IDS.get(word_class, 0),
        digits=len(digits),
        luhn=luhn_sum(digits),
        shifted_luhn=luhn_sum(digits + "0"),
        over_a_byte=not fits_a_byte(digits),
    )


class _SegmentFeatures(NamedTuple):
    """Segment-level features, accumulated one token at a time."""

    fine: np.ndarray
    coarse: np.ndarray
    inner_kinds: np.ndarray
    digits: np.ndarray
    luhn: np.ndarray
    shifted_luhn: np.ndarray
    over_a_byte: np.ndarray


@dataclass(frozen=True)
class CandidateSegments:
    """Parallel arrays of each segment's first token index, length and hashed feature indices."""

    first: np.ndarray
    length: np.ndarray
    features: np.ndarray


class TokenizedLines:
    """Flattened tokens for a batch of lines, with a sentinel token after each line.

    Attributes:
        line, start, end: Each token's line index and its code point offsets within that line.
        line_starts: The index of each line's first token.
    """

    def __init__(self, lines: Sequence[str]):
        token_features, offsets, token_counts = [], [], []
        for line in lines:
            matches = list(_TOKEN_PATTERN.finditer(line))
            token_features += [
                *(_traits(match[0]) for match in matches),
                _TokenFeatures(),
            ]
            offsets += [*(match.span() for match in matches), (-1, -1)]
            token_counts.append(len(matches) + 1)
        self.count = len(token_features)
        self.line = np.repeat(np.arange(len(lines)), token_counts)
        self.line_starts = np.cumsum(token_counts) - token_counts
        self.start, self.end = np.array(offsets).T
        self._traits = _TokenFeatures(*np.array(token_features, np.int64).T.copy())
        no_space_before = self.start == np.roll(self.end, 1)
        self._coarse = 2 * self._traits.coarse + no_space_before
        self._fine = 2 * self._traits.fine + no_space_before
        self._cue = np.zeros(self.count, np.int64)
        for lag in range(_CUE_WINDOW, 0, -1):
            cue = np.roll(self._traits.cue, lag)
            within_line = np.arange(self.count) - lag >= self.line_starts[self.line]
            self._cue = np.where(within_line & (cue > 0), cue, self._cue)

    def candidates(self, first: np.ndarray) -> CandidateSegments:
        """Return the single-line candidate segments that start at ``first`` and end in a word."""
        token_features = self._traits
        first = first[token_features.can_start[first] > 0]
        anchored = np.isin(self._cue[first], [_CUE_IDS[cue] for cue in _NAME_CUES])
        within_line = np.ones(len(first), bool)
        # Whitespace before the first token is context, so exclude it from the segment's shape.
        segments = _SegmentFeatures(
            token_features.fine[first],
            token_features.coarse[first],
            np.zeros_like(first),
            token_features.digits[first],
            token_features.luhn[first],
            token_features.shifted_luhn[first],
            token_features.over_a_byte[first],
        )
        results = []
        for length in range(1, MAX_TOKENS + 1):
            last = np.minimum(first + length - 1, self.count - 1)
            segments = self._extended(segments, last) if length > 1 else segments
            within_line &= token_features.coarse[last] > 0
            anchored |= token_features.anchor[last] > 0
            idx = np.flatnonzero(
                within_line & anchored & (token_features.is_word[last] > 0)
            )
            features = self._features(
                first[idx],
                last[idx],
                _SegmentFeatures(*(field[idx] for field in segments)),
            )
            results.append((first[idx], np.full(len(idx), length), features))
        return CandidateSegments(*map(np.concatenate, zip(*results)))

    def _extended(
        self, segments: _SegmentFeatures, token_idx: np.ndarray
    ) -> _SegmentFeatures:
        token_features = self._traits
        # Appending an odd number of digits flips which earlier digits the Luhn sum doubles.
        is_odd = token_features.digits[token_idx] % 2 == 1
        return _SegmentFeatures(
            combine(segments.fine, self._fine[token_idx]),
            combine(segments.coarse, self._coarse[token_idx]),
            segments.inner_kinds | (1 << self._coarse[token_idx] % 61),
            segments.digits + token_features.digits[token_idx],
            np.where(is_odd, segments.shifted_luhn, segments.luhn)
            + token_features.luhn[token_idx],
            np.where(is_odd, segments.luhn, segments.shifted_luhn)
            + token_features.shifted_luhn[token_idx],
            segments.over_a_byte | token_features.over_a_byte[token_idx],
        )

    def _features(
        self, first: np.ndarray, last: np.ndarray, segments: _SegmentFeatures
    ) -> np.ndarray:
        """Return hashed feature indices for each segment and its surrounding tokens."""
        fine, coarse, inner_kinds, digit_count, luhn, _, exceeds_byte = segments
        passes_luhn = (digit_count >= 13) & (luhn % 10 == 0)
        token_shapes = self._traits.coarse
        cue = self._cue[first]
        prev_shape = token_shapes[first - 1]
        next_shape = self._coarse[last + 1]
        prev2_shape = token_shapes[first - 2] * (prev_shape > 0)
        next2_shape = self._coarse[(last + 2) % self.count] * (next_shape > 0)
        first_shape = self._coarse[first]
        last_shape = token_shapes[last]
        digit_count = np.minimum(digit_count, 35)
        templates = [
            (last - first,),
            (fine,),
            (coarse,),
            (inner_kinds,),
            (inner_kinds, digit_count, passes_luhn),
            (passes_luhn, digit_count >= 13),
            (coarse, exceeds_byte),
            (fine, cue),
            (coarse, cue),
            (inner_kinds, cue),
            (self._traits.fine[first], self._traits.fine[last]),
            (prev_shape, first_shape),
            (prev2_shape, prev_shape, first_shape),
            (last_shape, next_shape),
            (last_shape, next_shape, next2_shape),
        ]
        hashed = [
            combine(np.full(len(first), i), *parts) for i, parts in enumerate(templates)
        ]
        return (np.column_stack(hashed) % FEATURE_BUCKETS).astype(np.int32)
