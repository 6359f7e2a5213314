"""Tokenize a batch of texts into lowercased, hashed words tagged with their Unicode script."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

# Unicode blocks by script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
SCRIPTS = ("None", "Digits", "Other", *SCRIPT_RANGES)
DIGITS = SCRIPTS.index("Digits")
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Scripts from this index onward are written without spaces, so each character counts as a word.
_FIRST_UNSPACED = SCRIPTS.index("Kana")
_CODE_POINTS = 0x34000
_TYPICAL_CHARACTER_COUNT = 1 << 21


class Words(NamedTuple):
    """The words in a batch of texts, in order. A word is a run of digits or same-script letters.

    Attributes:
        letters: Lowercase code points of the concatenated texts; 0 outside words.
        text_start: Start offset of each text in ``letters``.
        text: Index of the text that contains each word.
        start: Start offset of each word in ``letters``.
        end: Exclusive end offset of each word.
        script: Index of each word's script in ``SCRIPTS``.
        digest: 64-bit hash of each word.
    """

    letters: np.ndarray
    text_start: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    digest: np.ndarray

    def take(self, selection: np.ndarray) -> Words:
        return Words(
            self.letters, self.text_start, *(values[selection] for values in self[2:])
        )

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.text, minlength=len(self.text_start))


def split_words(texts: Sequence[str]) -> Words:
    scripts, lower = _character_tables()
    joined = "\n".join(["", *texts, ""]).encode("utf-32-le")
    chars = np.frombuffer(joined, np.uint32).astype(np.intp)
    script_ids = scripts.take(chars, mode="clip")
    letters = lower.take(chars, mode="clip")

    bounds = (
        np.flatnonzero(
            (script_ids[1:] != script_ids[:-1]) | (script_ids[1:] >= _FIRST_UNSPACED)
        )
        + 1
    )
    start_indices = np.flatnonzero(script_ids[bounds] != 0)
    start = bounds[start_indices]
    end = bounds[start_indices + 1]

    powers, inverses = _hash_powers(max(len(chars), _TYPICAL_CHARACTER_COUNT))
    digest = np.add.reduceat(letters * powers[: len(chars)], start) * inverses[start]

    text_start = offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
    word_counts = np.diff(np.searchsorted(start, text_start), append=len(start))
    text = np.repeat(np.arange(len(texts)), word_counts)
    return Words(letters, text_start, text, start, end, script_ids[start], digest)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(offsets(lengths), lengths)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build script and lowercase lookup tables by code point. Word separators map to 0 in both."""
    characters = list(map(chr, range(_CODE_POINTS)))
    category = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    scripts = np.full(_CODE_POINTS, SCRIPTS.index("Other"), np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            scripts[first : last + 1] = SCRIPTS.index(name)
    scripts[~np.isin(category, ["L", "M"])] = 0
    scripts[category == "N"] = DIGITS
    lower = np.array([ord(character.lower()[0]) for character in characters], np.uint64)
    lower[scripts == 0] = 0
    return scripts, lower


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the polynomial hash base and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))
    return np.cumprod(np.full(count, ODD_MULTIPLIER)), np.cumprod(
        np.full(count, inverse)
    )
