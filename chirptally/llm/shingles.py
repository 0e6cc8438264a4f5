"""Word shingles: n-grams of lowercased, whitespace-delimited words.

A text shorter than the shingle size yields one shingle of all its words, or none if it has no words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chirptally.llm.arrays import Ragged, concat_ranges, mix64, iter_weighted_slices

_SHINGLE_BATCH_SIZE = 1 << 16


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as small, collision-free integer ids."""
    word_ids, starts, _ = _build_shingle_windows(texts, shingle_size)
    windows = np.stack(
        [word_ids[starts.values + offset] for offset in range(shingle_size)], axis=1
    )
    distinct, shingle_ids = Ragged.of_lengths(
        windows.ravel(), np.full(len(windows), shingle_size)
    ).distinct()
    base = max(len(distinct), 1)
    pair_keys = np.sort(starts.owners() * base + shingle_ids)
    return Ragged(pair_keys % base, starts.offsets).keep(
        np.diff(pair_keys, prepend=-1) != 0
    )


def compute_jaccard_similarities(
    left_texts: pa.Array, right_texts: pa.Array, shingle_size: int
) -> np.ndarray:
    """Compute the exact row-wise Jaccard similarity of two text arrays; 0 if there are no words."""
    right_encoded = right_texts.dictionary_encode()
    sets = build_shingle_sets(
        pa.concat_arrays([left_texts, right_encoded.dictionary]), shingle_size
    )
    left_sets = sets.take(np.arange(len(left_texts)))
    right_indices = len(left_texts) + right_encoded.indices.to_numpy().astype(np.int64)
    sorted_keys = sets.owners() * len(sets.values) + sets.values
    probe_keys = (
        np.repeat(right_indices, left_sets.lengths) * len(sets.values)
        + left_sets.values
    )
    is_match = (
        sorted_keys.take(np.searchsorted(sorted_keys, probe_keys), mode="clip")
        == probe_keys
    )
    intersections = Ragged(is_match, left_sets.offsets).sums()
    return intersections / np.maximum(
        left_sets.lengths + sets.lengths[right_indices] - intersections, 1
    )


def compute_minhash_signatures(
    texts: pa.Array, shingle_size: int, num_hashes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count (including duplicates) and MinHash signature.

    A signature has ``num_hashes`` bytes. Two texts share a minimum hash with probability equal to
    their Jaccard similarity; otherwise the corresponding bytes collide with probability 1/256.
    """
    word_ids, starts, vocab = _build_shingle_windows(texts, shingle_size)
    word_hashes = np.append(Ragged.of_bytes(vocab).hashes(), np.uint64(0)).take(
        word_ids
    )
    rolling_hashes = np.zeros(max(len(word_ids) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + word_hashes[offset : offset + len(rolling_hashes)]
        )
    keys = mix64(np.arange(num_hashes + 1) + (seed << 32) + 1)
    hashes = mix64(rolling_hashes.take(starts.values) ^ keys[-1]).astype(np.uint32)
    multipliers = keys[:-1].astype(np.uint32) | 1

    non_empty = np.flatnonzero(starts.lengths)
    min_hashes = np.zeros((num_hashes, len(non_empty)), np.uint32)
    for batch in iter_weighted_slices(starts.lengths[non_empty], _SHINGLE_BATCH_SIZE):
        text_starts = starts.offsets[non_empty[batch]]
        batch_hashes = hashes[text_starts[0] : starts.offsets[non_empty[batch][-1] + 1]]
        text_starts = text_starts - text_starts[0]
        permuted = np.empty_like(batch_hashes)
        for hash_index, multiplier in enumerate(multipliers):
            np.multiply(batch_hashes, multiplier, out=permuted)
            min_hashes[hash_index, batch] = np.minimum.reduceat(permuted, text_starts)
    signatures = np.zeros((len(texts), num_hashes), np.uint8)
    signatures[non_empty] = ((min_hashes * np.uint32(0x9E3779B1)) >> 24).T
    return starts.lengths, signatures


def _build_shingle_windows(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, Ragged, pa.Array]:
    """Return the padded word ids, each text's shingle start offsets, and the vocabulary."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    word_ids = word_ids.keep(word_ids.values != encoded.dictionary.index("").as_py())
    pad_lengths = np.where(
        word_ids.lengths > 0, np.maximum(shingle_size - word_ids.lengths, 0), 0
    )
    padded_ids = np.insert(
        word_ids.values,
        np.repeat(word_ids.offsets[1:], pad_lengths),
        len(encoded.dictionary),
    )
    padded = Ragged.of_lengths(padded_ids, word_ids.lengths + pad_lengths)
    counts = np.maximum(padded.lengths - shingle_size + 1, 0)
    return (
        padded_ids,
        Ragged.of_lengths(concat_ranges(padded.starts, counts), counts),
        encoded.dictionary,
    )
