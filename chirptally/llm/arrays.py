"""Ragged arrays: variable-length sequences in flat NumPy arrays, for vectorised processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all the values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @classmethod
    def of_code_points(cls, texts: list[str]) -> "Ragged":
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        return cls.of_lengths(
            code_points, np.fromiter(map(len, texts), np.int64, len(texts))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def cut(self, is_start: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split the rows before each value where ``is_start`` is true. May mutate ``is_start``.

        Returns the segments, all non-empty, and the offsets that group them by original row.
        """
        is_start[self.starts[self.lengths > 0]] = True
        starts = np.flatnonzero(is_start)
        segments = Ragged(self.values, np.append(starts, len(self.values)))
        return segments, np.searchsorted(starts, self.offsets)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            self.values, self.starts[nonempty], axis=0, dtype=dtype
        )
        return totals

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row. Values must be below 2**32."""
        packed = ((self.places() + 1) << 32) | self.values
        return Ragged(mix64(packed), self.offsets).sums(np.uint64)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and the inverse indices that map each original row to them."""
        encoded = self.to_binary().dictionary_encode()
        raw = Ragged.of_bytes(encoded.dictionary)
        rows = Ragged(
            raw.values.view(self.values.dtype), raw.offsets // self.values.itemsize
        )
        return rows, encoded.indices.to_numpy().astype(np.intp)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as one Arrow binary value."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    totals = prefix_sums(lengths)
    return np.repeat(starts - totals[:-1], lengths) + np.arange(totals[-1])


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``; an oversized item gets its own."""
    totals, start = prefix_sums(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(totals, totals[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, so that every bit affects every other."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
