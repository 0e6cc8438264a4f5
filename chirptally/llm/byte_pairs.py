"""Encode texts with a ``tokenizers`` file, running BPE once per distinct pre-token in a block."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chirptally.llm.arrays import Ragged
from chirptally.llm.merging import DELETED_ID, MergeRules

# Character classes of the byte-level split pattern, and sample characters for three of them.
_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_SAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}

# English contraction suffixes that the split pattern keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class TextEncoder:
    """Produces the IDs of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Plain byte-level BPE is vectorised, which is several times faster than ``tokenizers``. Other
    tokenizer types, and the rare texts that contain an added token, fall back to the library.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._library: Tokenizer | None = None
        settings = json.loads(self._definition)
        self._added = [token["content"] for token in settings["added_tokens"]]
        self._rules = None
        if _is_plain_byte_level(settings):
            vocab = settings["model"]["vocab"]
            merges = settings["model"]["merges"]
            pairs = (
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in merges
            )
            self._rules = MergeRules(
                (vocab[left], vocab[right], vocab[left + right], rank)
                for rank, (left, right) in enumerate(pairs)
            )
            self._byte_ids = np.array(
                [vocab[char] for char in _bytes_to_unicode()], np.int32
            )
            self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        if self._rules is None:
            return [self._by_library(text) for text in texts]
        ids = self._in_arrays(texts)
        return [
            (
                self._by_library(text)
                if any(token in text for token in self._added)
                else ids[row]
            )
            for row, text in enumerate(texts)
        ]

    def _by_library(self, text: str) -> np.ndarray:
        if self._library is None:
            self._library = Tokenizer.from_str(self._definition)
            self._library.no_truncation()
            self._library.no_padding()
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _in_arrays(self, texts: list[str]) -> Ragged:
        text_bytes = Ragged.of_bytes(pa.array(texts, pa.large_string()))
        is_start = np.zeros(len(text_bytes.values), bool)
        is_start[text_bytes.values & 0xC0 != 0x80] = self._openings(
            Ragged.of_code_points(texts)
        )
        pretokens, text_offsets = text_bytes.cut(is_start)
        distinct, inverse = pretokens.distinct()
        merged = self._rules.apply(
            Ragged(self._byte_ids.take(distinct.values), distinct.offsets)
        )
        tokens = (
            Ragged(merged, distinct.offsets).keep(merged != DELETED_ID).take(inverse)
        )
        return Ragged(tokens.values, tokens.offsets[text_offsets])

    def _openings(self, chars: Ragged) -> np.ndarray:
        """Return a mask of the characters that start a pre-token."""
        code_points = chars.values
        size = len(chars.values)
        classes = self._kinds_of(code_points)
        is_text_boundary = np.zeros(size + 1, bool)
        is_text_boundary[chars.offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:size] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; a plain space prefixes the word.
        is_last_space = (
            (classes[:-1] == _SPACE)
            & (classes[1:] != _SPACE)
            & ~is_text_boundary[1:size]
        )
        is_start[: len(is_last_space)] |= is_last_space
        is_start[1:size] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:size])
        text_ends = chars.offsets[np.searchsorted(chars.offsets, apostrophes, "right")]
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < text_ends]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + len(suffix) + 1] = True
        return is_start[:size]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters, probing the library for unseen ones as Unicode versions differ."""
        classes = self._kinds.take(code_points)
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]):
            matches = (
                char_class
                for char_class, sample in _CHAR_CLASS_SAMPLES.items()
                if len(split(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds.take(code_points)


def _is_plain_byte_level(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and settings["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and model["vocab"].keys() >= {*_bytes_to_unicode()}
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: Latin-1 if visible, otherwise in order from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 0xFF))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]
