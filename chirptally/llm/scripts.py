"""Unicode script detection by code point range, and script-based word segmentation."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from chirptally.llm.arrays import Ragged

# Inclusive code point ranges of each script's Unicode blocks. Unlisted letters map to "Other".
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}

# Index 0 is reserved for non-word characters.
SCRIPTS = ("", "Other", *SCRIPT_RANGES)

_CODE_POINTS, _BASIC_PLANE = 0x110000, 0x10000


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts: maximal runs of same-script letters and their combining marks."""

    letters: Ragged
    scripts: np.ndarray
    starts: np.ndarray
    by_text: np.ndarray


def find_words(texts: list[str]) -> Words:
    """Return the words of all texts in order, with ``starts`` relative to each word's own text."""
    characters = Ragged.of_code_points(texts)
    scripts = _build_script_table().take(characters.values)
    runs, _ = characters.cut(scripts != np.roll(scripts, 1))
    word_indices = np.flatnonzero(scripts[runs.starts])
    starts = runs.starts[word_indices]
    text_offsets = np.searchsorted(starts, characters.offsets)
    letters = Ragged.of_lengths(
        characters.values[scripts > 0], runs.lengths[word_indices]
    )
    text_starts = np.repeat(characters.starts, np.diff(text_offsets))
    return Words(letters, scripts[starts], starts - text_starts, text_offsets)


def to_lowercase(code_points: np.ndarray) -> np.ndarray:
    """Convert each code point to lowercase."""
    return _build_lowercase_table().take(code_points)


@cache
def _build_script_table() -> np.ndarray:
    is_word_char = np.char.isalpha(np.arange(_CODE_POINTS, dtype=np.uint32).view("U1"))
    table = is_word_char * np.uint8(SCRIPTS.index("Other"))
    is_word_char[:_BASIC_PLANE] |= [
        unicodedata.category(chr(n))[0] == "M" for n in range(_BASIC_PLANE)
    ]
    for script, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            table[first : last + 1] = is_word_char[first : last + 1] * SCRIPTS.index(
                script
            )
    return table


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.arange(_CODE_POINTS, dtype=np.int32)
    table[:_BASIC_PLANE] = [
        ord(chr(code_point).lower()[0]) for code_point in range(_BASIC_PLANE)
    ]
    return table
