"""SentencePiece encoding with seeded merge dropout, and the corresponding decoding.

Dropout (Provilkov et al., "BPE-Dropout", 2020) exposes a model to many segmentations of the same
word. A keyed hash replaces the random number generator, so segmentations are reproducible across
task retries, partitionings and runs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from chirptally.llm.arrays import Ragged, concat_ranges, mix64
from chirptally.llm.batches import to_python_strings, to_valid_utf8, with_arrow_columns
from chirptally.llm.merging import SkipFn
from chirptally.llm.piece_model import PieceModel
from chirptally.plans.columns import quoted


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, skipping merges with probability ``dropout``.

    When a merge reaches the front of the priority queue, a hash of ``seed``, the row's id, the
    merge's position and the resulting piece decides whether it is dropped. Use one seed per epoch.
    With ``dropout=0`` the ids match the SentencePiece library's, except that the character U+2581
    is encoded as bytes, because the library's conversion of it to a space is lossy.

    A null text gives null and an empty text gives an empty array. A null id is a valid key.
    Duplicate rows get identical token ids, while the same text under different document ids is
    segmented differently.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        PieceModel(model_path)
    )

    def encode(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        characters = broadcast_model.value.characters(to_python_strings(texts))
        ids = broadcast_model.value.encode(
            characters, make_dropout_fn(characters, keys.to_numpy(), dropout)
        )
        return [
            pa.LargeListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
        ]

    key = xxhash64(lit(seed).cast("long"), col(quoted(id_col)).cast("string"))
    return with_arrow_columns(
        documents, [to_valid_utf8(text_col), key], encode, "ids ARRAY<INT>"
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text reconstructed from the token ids, regardless of segmentation.

    A null list gives null. Control ids, null ids and out-of-vocabulary ids are ignored, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        PieceModel(model_path)
    )

    def decode(ids: pa.Array) -> list[list[str | None]]:
        return [decode_block(broadcast_model.value, ids)]

    return with_arrow_columns(encoded, [col(quoted(ids_col))], decode, "decoded STRING")


def make_dropout_fn(characters: Ragged, keys: np.ndarray, dropout: float) -> SkipFn:
    """Build the merge dropout predicate for a block of texts, each with a 64-bit key."""
    salts = concat_ranges(keys, characters.lengths)
    threshold = int(dropout * (1 << 32))

    def should_skip(positions: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return mix64(salts[positions] + (piece_ids << 40)) >> 32 < threshold

    return should_skip


def decode_block(model: PieceModel, id_lists: pa.Array) -> list[str | None]:
    """Decode each list of token ids, removing the leading space added during encoding."""
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    ids = Ragged.of_lengths(id_lists.flatten().fill_null(-1).to_numpy(), lengths)
    ids = ids.keep((ids.values >= 0) & (ids.values < model.size))
    token_bytes = Ragged.of_bytes(model.spellings.take(ids.values))
    contents = (
        Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        .to_binary()
        .to_pylist()
    )
    return [
        content.decode(errors="replace").removeprefix(" ") if is_valid else None
        for content, is_valid in zip(contents, id_lists.is_valid().to_pylist())
    ]
