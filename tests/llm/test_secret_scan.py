"""Tests for secret scanning. All keys, tokens and passwords here are dummy values."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import settings
from chirptally.llm.randomness import (
    weighted_benjamini_hochberg,
    infer_encoding,
    compute_surprisals,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_other_columns,
    make_documents,
)

FRAGMENTS = [
    "Token",
    "api_KEY",
    "paſſwd",
    "passwd",
    " ",
    "=",
    ":",
    '"',
    "'",
    "AKIA",
    "😀",
    "\n",
]
FRAGMENTS += ["0123456789abcdef", "ABCDEF", "x", "-"]

NON_SECRET_TEXTS = [
    "AbstractSingletonProxyFactoryBean2",
    "Donaudampfschifffahrtsgesellschaft",
    "com/example/app/v2/UserProfileService",
    "quarterly-report-2024-05-14-final",
    "MAX_CONNECTIONS_PER_HOST_DEFAULT",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "000000000000000000000000ff",
    "deadbeefdeadbeefdeadbeef01",
    "123456789012345678901234",
    "------------------------",
]


def _reference_regex_scan(text):
    keywords = "password|passwd|secret|token|api_?key"
    case_insensitive_keywords = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", keywords
    )
    rules = [
        (
            "assign",
            rf"""({case_insensitive_keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("aZ3aaZZa3ZaZZ3aZaa3ZZaZa3aZZaZaa", "symbols"),
        ("73019QZHBXKMDRWTAJqzhbxkmdrwtaje", "runs"),
        ("01234567899abcdeffedcba987654321", "serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    surprisals = compute_surprisals(token, infer_encoding(token))
    assert max(surprisals, key=surprisals.get) == test and surprisals[test] > 10


def test_weighted_benjamini_hochberg_uses_step_up_rule_and_favours_long_tokens():
    assert weighted_benjamini_hochberg([0.04, 0.03, 0.045], [30] * 3, 0.05) == [0, 1, 2]
    assert weighted_benjamini_hochberg([0.04, 0.9, 0.9], [30] * 3, 0.05) == []
    assert weighted_benjamini_hochberg([0.03, 0.9], [400, 20], 0.05) == [0]
    assert weighted_benjamini_hochberg([0.03, 0.9], [20, 400], 0.05) == []
