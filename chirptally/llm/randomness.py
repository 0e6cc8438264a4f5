"""Statistical tests that distinguish randomly generated tokens from natural text."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

# For natural text, each test's surprisal in nats is roughly 1 plus this value per character.
_SURPRISAL_PER_CHARACTER = 0.2

# A token fails the randomness tests if its combined p-value is below this threshold.
_SIGNIFICANCE_LEVEL = 1e-4


@dataclass(frozen=True)
class Encoding:
    """An alphabet, grouped into classes of characters that tend to co-occur in natural text."""

    name: str
    classes: tuple[str, ...]

    @cached_property
    def values(self) -> dict[str, int]:
        return {
            character: value for value, character in enumerate("".join(self.classes))
        }

    @cached_property
    def kinds(self) -> dict[str, int]:
        return {
            character: class_id
            for class_id, members in enumerate(self.classes)
            for character in members
        }


_BASE62 = (string.digits, string.ascii_uppercase, string.ascii_lowercase)

# Candidate alphabets for generated tokens, smallest first.
ENCODINGS = (
    Encoding("hex", (string.digits, "abcdef")),
    Encoding("hex", (string.digits, "ABCDEF")),
    Encoding("base32", ("234567", string.ascii_uppercase)),
    Encoding("base32", ("234567", string.ascii_lowercase)),
    Encoding("base36", (string.digits, string.ascii_uppercase)),
    Encoding("base36", (string.digits, string.ascii_lowercase)),
    Encoding("base62", _BASE62),
    Encoding("base64", (*_BASE62, "+/")),
    Encoding("base64", (*_BASE62, "-_")),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest encoding covering the token, if any; None for numbers and plain words."""
    if token.isdigit() or token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    characters = set(token)
    return next(
        (encoding for encoding in ENCODINGS if encoding.values.keys() >= characters),
        None,
    )


def compute_surprisals(token: str, encoding: Encoding) -> dict[str, float]:
    """Return each test's negative log p-value under the null hypothesis of uniform randomness."""
    length = len(token)
    alphabet_size = len(encoding.values)
    values = [encoding.values[c] for c in token]
    class_ids = [encoding.kinds[c] for c in token]
    class_probs = [len(characters) / alphabet_size for characters in encoding.classes]

    symbol_chi2 = (
        alphabet_size / length * sum(count**2 for count in Counter(values).values())
        - length
    )
    class_chi2 = (
        sum(
            n**2 / (length * class_probs[class_id])
            for class_id, n in Counter(class_ids).items()
        )
        - length
    )

    sum_p2 = sum(p**2 for p in class_probs)
    sum_p3 = sum(p**3 for p in class_probs)
    transitions = sum(left != right for left, right in pairwise(class_ids))
    variance = (length - 1) * sum_p2 * (1 - sum_p2) + 2 * (length - 2) * (
        sum_p3 - sum_p2**2
    )

    mean = sum(values) / length
    sum_squares = sum((value - mean) ** 2 for value in values)
    sum_lag_products = sum(
        (left - mean) * (right - mean) for left, right in pairwise(values)
    )
    correlation = sum_lag_products / sum_squares if sum_squares else 1.0

    return {
        # Two-tailed, since overly even counts (e.g. the alphabet itself) are also non-random.
        "symbols": _two_tailed_surprisal(
            _chi_squared_to_z_score(symbol_chi2, alphabet_size - 1)
        ),
        "classes": _upper_tail_surprisal(
            _chi_squared_to_z_score(class_chi2, len(class_probs) - 1)
        ),
        "runs": _two_tailed_surprisal(
            (transitions - (length - 1) * (1 - sum_p2)) / math.sqrt(variance)
        ),
        "serial": _two_tailed_surprisal((correlation + 1 / length) * math.sqrt(length)),
    }


def natural_text_p_value(token: str, encoding: Encoding) -> float:
    """Return the probability that natural text of this length would look at least this random.

    The tests gain power with length. A short token passes easily, so passing is weak evidence,
    while a long token passes only if it is random. Returns 1 if the token fails the tests.
    """
    surprisals = compute_surprisals(token, encoding)
    total = sum(surprisals.values())
    if _gamma_survival(len(surprisals), total) < _SIGNIFICANCE_LEVEL:
        return 1.0
    return 1 - _gamma_survival(
        len(surprisals), total / (1 + _SURPRISAL_PER_CHARACTER * len(token))
    )


def weighted_benjamini_hochberg(
    p_values: Sequence[float], lengths: Sequence[int], fdr: float
) -> list[int]:
    """Return the indices of the tokens to report at a false discovery rate of at most ``fdr``.

    Uses the weighted Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, 2006). Weights
    increase with length, since a long unbroken token is more likely to be generated.
    """
    weights = [math.log(length) for length in lengths]
    total_weight = sum(weights)
    ranked = sorted(
        (p / weight, index) for index, (p, weight) in enumerate(zip(p_values, weights))
    )
    significant_ranks = (
        rank for rank, (p, _) in enumerate(ranked, 1) if p <= fdr * rank / total_weight
    )
    return sorted(index for _, index in ranked[: max(significant_ranks, default=0)])


def _chi_squared_to_z_score(statistic: float, degrees_of_freedom: int) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return (math.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(
        variance
    )


def _upper_tail_surprisal(z_score: float) -> float:
    return -math.log(max(math.erfc(z_score / math.sqrt(2)) / 2, 1e-300))


def _two_tailed_surprisal(z_score: float) -> float:
    return _upper_tail_surprisal(abs(z_score)) - math.log(2)


def _gamma_survival(shape: int, value: float) -> float:
    """Return ``P(X > value)`` for a gamma distribution with integer ``shape`` and unit scale."""
    return math.exp(-value) * sum(value**k / math.factorial(k) for k in range(shape))
