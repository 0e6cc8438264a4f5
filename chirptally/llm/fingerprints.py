"""Document fingerprinting and comparison using polynomial prefix hashes.

One pass computes the hash of every prefix of a text, modulo two primes. Any span can then be hashed
in constant time, so two spans are compared without scanning them, and the first mismatch between
two texts is found by binary search.

A *fingerprint* is a fixed-size sample of those arrays in 280 hex digits: the text's length, its
hash, and the hashes of 16 prefixes and 16 suffixes. Their lengths come from one fixed sequence, so
stored fingerprints can estimate the common prefix and suffix of two texts. This detects pages that
were truncated, extended or edited in one place. The hashes are not cryptographic.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from chirptally.llm.arrays import Ragged
from chirptally.llm.batches import to_python_strings, to_valid_utf8, with_arrow_columns
from chirptally.plans.columns import quoted

# Two (prime, base) pairs, with both primes below 2**31.
_HASH_PARAMS = ((2_147_483_647, 742_938_285), (2_147_483_629, 1_101_592_370))

# This many products of a code point and a power can be summed without overflowing uint64.
_STRIDE = 2048

_NUM_PREFIX_HASHES = 16

# Prefix and suffix lengths sampled in fingerprints: four per power of two. Fingerprints of short
# texts are padded with zero-length entries.
_PREFIX_LENGTHS = np.array(
    [0] * _NUM_PREFIX_HASHES
    + [1, 2, 3]
    + [step << shift for shift in range(30) for step in (4, 5, 6, 7)]
)

_FINGERPRINT_WORDS = 3 + 2 * _NUM_PREFIX_HASHES

_BLOCK_BYTES = 2 << 20


def fingerprint_texts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a deterministic ``fingerprint`` of each full text. Nulls are treated as empty."""
    return compare_texts(documents, [], text_col)


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add the text's ``fingerprint`` and, for each column ``NAME`` in ``other_cols``:

    - ``NAME_fingerprint``, and ``near_NAME`` as computed by :func:`compare_fingerprints`;
    - ``NAME_prefix`` and ``NAME_suffix``: the exact lengths, in code points, of the two texts'
      longest common prefix and suffix.

    Null texts are treated as empty. Rows are independent, so duplicate rows get equal results.
    """

    def compare(texts: pa.Array, *other_texts: pa.Array) -> list:
        hashes = PrefixHashes(to_python_strings(texts))
        fingerprints = hashes.fingerprints()
        outputs = [_to_hex(fingerprints)]
        for other in (
            PrefixHashes(to_python_strings(column)) for column in other_texts
        ):
            other_fingerprints = other.fingerprints()
            outputs += [
                _to_hex(other_fingerprints),
                _fingerprint_similarity(fingerprints, other_fingerprints),
            ]
            outputs += [
                hashes.common_extension(0, other, 0),
                hashes.common_suffix(other),
            ]
        return outputs

    schema = "fingerprint STRING" + "".join(
        f", {quoted(f'{name}_fingerprint')} STRING, {quoted(f'near_{name}')} DOUBLE"
        f", {quoted(f'{name}_prefix')} BIGINT, {quoted(f'{name}_suffix')} BIGINT"
        for name in other_cols
    )
    inputs = [to_valid_utf8(name) for name in (text_col, *other_cols)]
    return with_arrow_columns(df, inputs, compare, schema, _BLOCK_BYTES)


def compare_fingerprints(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add ``likeness``, the similarity of two fingerprints from 0 to 1; null if either is invalid.

    It is 1 only for equal texts. Otherwise it is the estimated fraction of the longer text covered
    by the common prefix and suffix. Each is rounded down to a sampled length, by at most a fifth,
    and counts as zero below about a sixteenth of the text.
    """

    def compare(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        null_mask = left.is_null().to_numpy(False) | right.is_null().to_numpy(False)
        return [
            pa.array(
                _fingerprint_similarity(_from_hex(left), _from_hex(right)),
                mask=null_mask,
            )
        ]

    def null_if_invalid(name: str) -> Column:
        column = col(quoted(name))
        return when(column.rlike(rf"\A[0-9a-f]{{{8 * _FINGERPRINT_WORDS}}}\z"), column)

    return with_arrow_columns(
        df,
        [null_if_invalid(left_col), null_if_invalid(right_col)],
        compare,
        "likeness DOUBLE",
    )


def compute_common_extensions(
    df: DataFrame,
    left_col: str,
    left_start_col: str,
    right_col: str,
    right_start_col: str,
) -> DataFrame:
    """Add ``extension``: two texts' longest common extension from given offsets, in code points.

    Spans of length ``n`` at those offsets are equal if it is at least ``n``. Null texts are treated
    as empty, and a null or out-of-bounds offset gives 0.
    """

    def compute_extension(
        left: pa.Array, start: pa.Array, right: pa.Array, other_start: pa.Array
    ) -> list:
        hashes = PrefixHashes(to_python_strings(left))
        other = PrefixHashes(to_python_strings(right))
        return [
            hashes.common_extension(start.to_numpy(), other, other_start.to_numpy())
        ]

    def to_offset(name: str) -> Column:
        return coalesce(col(quoted(name)).cast("long"), lit(-1))

    inputs = [to_valid_utf8(left_col), to_offset(left_start_col)]
    inputs += [to_valid_utf8(right_col), to_offset(right_start_col)]
    return with_arrow_columns(
        df, inputs, compute_extension, "extension BIGINT", _BLOCK_BYTES
    )


class PrefixHashes:
    """Prefix hashes for a block of texts. Method arguments are scalars or one value per text."""

    def __init__(self, texts: list[str]) -> None:
        code_points = Ragged.of_code_points(texts)
        self.lengths = code_points.lengths
        self._origins = code_points.starts
        digits = np.zeros((len(code_points.values) // _STRIDE + 1, _STRIDE), np.uint64)
        digits.ravel()[1 : len(code_points.values) + 1] = code_points.values + 1
        self._fields = [
            _PrefixSums(digits, prime, base) for prime, base in _HASH_PARAMS
        ]

    def span_hashes(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return a position-independent 62-bit hash of each span."""
        offset = self._origins + start
        high, low = (sums.between(offset, offset + length) for sums in self._fields)
        return (high << 32) | low

    def common_extension(
        self,
        start: np.ndarray | int,
        other: "PrefixHashes",
        other_start: np.ndarray | int,
    ) -> np.ndarray:
        """Return each text pair's longest common extension from ``start`` and ``other_start``."""
        limit = np.minimum(self.lengths - start, other.lengths - other_start)
        in_bounds = (limit > 0) & (np.minimum(start, other_start) >= 0)
        start, other_start = start * in_bounds, other_start * in_bounds
        return _find_longest_match(
            limit * in_bounds,
            lambda n: self.span_hashes(start, n) == other.span_hashes(other_start, n),
        )

    def common_suffix(self, other: "PrefixHashes") -> np.ndarray:
        """Return the length of each text pair's longest common suffix."""
        limit = np.minimum(self.lengths, other.lengths)
        return _find_longest_match(
            limit, lambda n: self._suffix_hashes(n) == other._suffix_hashes(n)
        )

    def fingerprints(self) -> np.ndarray:
        """Return each text's fingerprint as a row of 32-bit words."""
        span_lengths = _PREFIX_LENGTHS[
            _count_prefix_lengths(self.lengths)
            + np.arange(-_NUM_PREFIX_HASHES, 0)[:, None]
        ]
        full_hash = self.span_hashes(0, self.lengths)
        parts = (
            full_hash >> 32,
            full_hash,
            self.span_hashes(0, span_lengths),
            self._suffix_hashes(span_lengths),
        )
        return np.vstack([self.lengths.astype(np.uint64), *parts]).astype(np.uint32).T

    def _suffix_hashes(self, length: np.ndarray) -> np.ndarray:
        return self.span_hashes(self.lengths - length, length)


class _PrefixSums:
    """Prefix sums of ``digit * base ** position``, reduced mod ``prime`` per stride and on read."""

    def __init__(self, digits: np.ndarray, prime: int, base: int) -> None:
        self._prime, inverse = prime, pow(base, -1, prime)
        partial_sums = digits * _modular_powers(base, _STRIDE, prime)
        self._inside = np.cumsum(partial_sums, axis=1, out=partial_sums)
        self._scales = _modular_powers(pow(base, _STRIDE, prime), len(digits), prime)
        totals = partial_sums[:, -1] % prime * self._scales % prime
        self._before = (np.cumsum(totals) - totals) % prime
        self._near = _modular_powers(inverse, _STRIDE, prime)
        self._far = _modular_powers(pow(inverse, _STRIDE, prime), len(digits), prime)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        stride, offset = np.divmod(start, _STRIDE)
        shift = self._far[stride] * self._near[offset] % self._prime
        return (
            (self._up_to(end) + self._prime - self._up_to(start)) * shift % self._prime
        )

    def _up_to(self, position: np.ndarray) -> np.ndarray:
        stride, offset = np.divmod(position, _STRIDE)
        partial_sum = self._inside[stride, offset] % self._prime
        return (self._before[stride] + partial_sum * self._scales[stride]) % self._prime


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers[:count]


def _find_longest_match(
    limit: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Binary search for the largest value up to each ``limit`` that satisfies ``predicate``."""
    low, high = np.zeros_like(limit), limit
    while (low < high).any():
        middle = (low + high + 1) // 2
        is_match = predicate(middle) | (low == high)
        low = np.where(is_match, middle, low)
        high = np.where(is_match, high, middle - 1)
    return low


def _count_prefix_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(_PREFIX_LENGTHS, lengths, "right")


def _fingerprint_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    lengths = np.stack([left[:, 0], right[:, 0]]).astype(np.int64)
    end_indices = _count_prefix_lengths(lengths)
    rows = np.arange(len(left))
    max_end = end_indices.max(axis=0)
    num_comparable = np.maximum(
        _NUM_PREFIX_HASHES - max_end + end_indices.min(axis=0), 0
    )

    def estimate_match_length(word_offset: int) -> np.ndarray:
        def hashes_match(count: np.ndarray) -> np.ndarray:
            indices = word_offset + np.clip(
                max_end - end_indices + count - 1, 0, _NUM_PREFIX_HASHES - 1
            )
            return left[rows, indices[0]] == right[rows, indices[1]]

        count = _find_longest_match(num_comparable, hashes_match)
        return np.where(
            count > 0, _PREFIX_LENGTHS[max_end - _NUM_PREFIX_HASHES + count - 1], 0
        )

    min_length = lengths.min(axis=0)
    max_length = np.maximum(lengths.max(axis=0), 1)
    overlap = np.minimum.reduce(
        [
            estimate_match_length(3) + estimate_match_length(3 + _NUM_PREFIX_HASHES),
            min_length,
            max_length - 1,
        ]
    )
    return np.where((left == right).all(axis=1), 1.0, overlap / max_length)


def _to_hex(fingerprints: np.ndarray) -> list[str]:
    return [words.tobytes().hex() for words in fingerprints.astype(">u4", order="C")]


def _from_hex(fingerprints: pa.Array) -> np.ndarray:
    data = bytes.fromhex(
        "".join(fingerprints.fill_null("0" * 8 * _FINGERPRINT_WORDS).to_pylist())
    )
    return np.frombuffer(data, ">u4").reshape(-1, _FINGERPRINT_WORDS)
