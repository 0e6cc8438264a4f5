"""Exact token counts using vectorised BPE merges, without materialising each text's token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chirptally.llm.arrays import Ragged
from chirptally.llm.batches import to_python_strings, to_valid_utf8, with_arrow_columns
from chirptally.llm.merging import DELETED_ID
from chirptally.llm.piece_model import SPACE_MARK, PieceModel, utf8_widths

# Larger blocks have a higher share of duplicate pre-tokens, which are merged only once.
_BLOCK_BYTES = 2 << 20


def count_tokens(
    documents: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the SentencePiece token count of each full text.

    The distinct pre-tokens in a block of texts are stored in one ragged array. Each step merges the
    lowest-ranked pair in all of them at once, and the remaining symbols are counted.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null
    or empty text has 0 tokens. Rows are processed independently, so duplicates get the same count.
    The model is loaded on the driver and broadcast; its size depends only on its vocabulary.
    """
    model = documents.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [count_block_tokens(model.value, to_python_strings(texts))]

    return with_arrow_columns(
        documents,
        [to_valid_utf8(text_col)],
        count_batch,
        "n_tokens BIGINT",
        _BLOCK_BYTES,
    )


def count_block_tokens(model: PieceModel, texts: list[str]) -> np.ndarray:
    """Return the token count of each text."""
    characters = model.characters([text.replace(SPACE_MARK, " ") for text in texts])
    pretokens, text_offsets = model.pretokens(characters)
    distinct, inverse_indices = pretokens.distinct()
    symbol_counts = Ragged(
        model.rules.apply(distinct) != DELETED_ID, distinct.offsets
    ).sums()
    # An out-of-vocabulary character is counted once above but encodes to one token per byte.
    oov_chars = characters.keep(pretokens.values == model.unknown)
    extra_byte_counts = Ragged(
        utf8_widths(oov_chars.values) - 1, oov_chars.offsets
    ).sums()
    return (
        Ragged(symbol_counts[inverse_indices], text_offsets).sums() + extra_byte_counts
    )
