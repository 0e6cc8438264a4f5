"""Vectorized scoring of a fitted word classifier over Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from chirptally.plans.shipping import ship_package

# HashingTF indexes a term by its 32-bit MurmurHash3 with this seed. A null hashes to the seed.
_SEED = 42

_TAIL_BYTE_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)


def predict_class(
    spark: SparkSession, model: PipelineModel, words: Column | str
) -> Column:
    """Return the class that ``model.transform`` would predict for ``words`` plus the empty term.

    ``model.transform`` builds several vectors per row; this only sums the row's feature weights.
    The weights take 8 bytes per class and feature, regardless of the training set size.
    """
    _, mask, naive_bayes = model.stages
    weights = spark.sparkContext.broadcast(
        naive_bayes.theta.toArray() * mask.getScalingVec().toArray()
    )
    log_priors = naive_bayes.pi.toArray()

    def predict_batch(batch: pa.Array) -> pa.Array:
        row_indices, feature_indices = _get_active_features(
            batch, weights.value.shape[1]
        )
        scores = [
            np.bincount(row_indices, class_weights.take(feature_indices), len(batch))
            for class_weights in weights.value
        ]
        return pa.array(
            (np.column_stack(scores) + log_priors).argmax(axis=1), pa.int32()
        )

    ship_package(spark)
    return arrow_udf(predict_batch, "INT")(words)


def hash_terms(terms: pa.Array, num_features: int) -> np.ndarray:
    """Hash each term to a feature index below ``num_features``, matching ``HashingTF.indexOf``."""
    hashes = _murmur3(terms.cast(pa.large_binary()))
    hashes[terms.is_null().to_numpy(zero_copy_only=False)] = _SEED
    return hashes.view(np.int32) % num_features


def _get_active_features(
    words: pa.Array, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of each row's distinct features.

    Indices are sorted in ascending order so that floating-point sums round as the model's do.
    """
    row_offsets = np.arange(len(words)) * num_features
    word_counts = pc.list_value_length(words).fill_null(0).to_numpy()
    word_indices = np.repeat(row_offsets, word_counts) + hash_terms(
        words.flatten(), num_features
    )
    flat_indices = np.sort(
        np.append(word_indices, row_offsets + hash_terms(pa.array([""]), num_features))
    )
    return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], num_features)


def _murmur3(terms: pa.LargeBinaryArray) -> np.ndarray:
    _, offsets, data = terms.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(terms) + 1, 8 * terms.offset)
    starts, lengths = bounds[:-1], np.diff(bounds)
    block_at = np.ndarray(
        data.size + 1, "<u4", data.to_pybytes() + bytes(4), strides=(1,)
    )
    hashes = np.full(len(terms), _SEED, np.uint32)
    active_indices = np.arange(len(terms))
    block_offset = 0
    while len(
        active_indices := active_indices[lengths[active_indices] >= block_offset + 4]
    ):
        mixed = hashes[active_indices] ^ _mix_k1(
            block_at[starts[active_indices] + block_offset]
        )
        hashes[active_indices] = _rotate_left(mixed, 13) * 5 + 0xE6546B64
        block_offset += 4
    tail = block_at[starts + (lengths & ~3)] & _TAIL_BYTE_MASKS[lengths & 3]
    hashes ^= _mix_k1(tail) ^ lengths.astype(np.uint32)
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return hashes ^ hashes >> 16


def _mix_k1(blocks: np.ndarray) -> np.ndarray:
    return _rotate_left(blocks * 0xCC9E2D51, 15) * 0x1B873593


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (32 - bits)
