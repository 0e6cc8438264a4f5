"""Pack tokenised documents into training sequences using a histogram of chunk lengths.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The packing plan uses only the number of chunks of each length,
so its size depends on the sequence length rather than the corpus size. Chunks are then assigned to
slots in the plan by their rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from chirptally.llm.arrays import Ragged, concat_ranges
from chirptally.llm.batches import map_blocks, to_python_strings, to_valid_utf8
from chirptally.llm.byte_pairs import TextEncoder
from chirptally.plans.columns import quoted, unique_column_name
from chirptally.plans.joins import broadcast_if_small, join_lookup
from chirptally.plans.ranking import rank_all
from chirptally.plans.staging import FIELD_BYTES, stage

# The lengths of the chunks in a sequence, in order.
Pattern = tuple[int, ...]

_ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 2 << 20

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "run",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the tokens into chunks.

    Returns rows of ``(<id_col>, start, length, doc_tokens, ids)``. Only documents longer than
    ``sequence_length`` are split, into full-length chunks plus a remainder. ``ids`` holds
    little-endian unsigned 32-bit integers. Null or empty text yields only ``end_id``. Every row is
    treated as a document, including duplicates and rows with a null id.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    input_df = documents.select(
        col(quoted(id_col)).alias("id"), to_valid_utf8(text_col).alias("text")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            encoded = encoder.value.encode(to_python_strings(batch["text"]))
            doc_tokens = np.array([len(ids) + 1 for ids in encoded])
            ids = np.insert(
                np.concatenate(encoded).astype(_ID_TYPE),
                np.cumsum(doc_tokens - 1),
                end_id,
            )
            chunk_counts = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * sequence_length
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
            chunk_bytes = Ragged.of_lengths(ids, lengths).to_binary()
            yield [
                batch["id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                chunk_bytes,
            ]

    id_field = f"{quoted(id_col)} {input_df.schema['id'].dataType.simpleString()}"
    schema = f"{id_field}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_blocks(input_df, chunk_batches, schema, _BLOCK_BYTES)


def pack_pieces(
    chunks: DataFrame, sequence_length: int, id_col: str = "doc_id"
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (consecutive from 0) and an ``offset`` in that sequence.

    ``chunks`` must have id, ``start`` and ``length`` columns. A chunk whose length is null or not
    between 1 and ``sequence_length`` gets nulls. Chunks of equal length are assigned in order of id
    and start. Remaining ties are broken by content, and each tied chunk gets its own slot.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    row_id_col = unique_column_name(chunks, "piece")
    hash_col = unique_column_name(chunks, "content")
    staged = stage(
        chunks.withColumns(
            {
                row_id_col: monotonically_increasing_id(),
                hash_col: xxhash64(
                    *(col(quoted(c)).cast("string") for c in chunks.columns)
                ),
            }
        )
    )
    keys = staged.frame.select(
        col(quoted(id_col)).alias("id"),
        "start",
        col("length").cast("long"),
        hash_col,
        row_id_col,
    ).filter(col("length").between(1, sequence_length))

    histogram = dict(keys.groupBy("length").count().collect())
    slots = _slots(shortest_pack_first(histogram, sequence_length))
    ranked = rank_all(keys, ["length"], ["id", "start", hash_col, row_id_col])
    slot_bytes = slots.num_rows * slots.num_columns * FIELD_BYTES
    assignments = (
        join_lookup(ranked, spark.createDataFrame(slots), ["length"], slot_bytes)
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            row_id_col,
            expr("first_sequence + (rank - first_rank) DIV run AS sequence_id"),
            expr("first_offset + (rank - first_rank) % run * length AS offset"),
        )
    )
    assignments = broadcast_if_small(
        assignments, staged.rows * len(assignments.columns) * FIELD_BYTES
    )
    return staged.frame.join(assignments, row_id_col, "left").drop(row_id_col, hash_col)


def assemble_sequences(
    packed_chunks: DataFrame, sequence_length: int, pad_id: int, id_col: str = "doc_id"
) -> DataFrame:
    """Build ``(sequence_id, ids, pieces)`` rows with padded token ids and each chunk's position."""
    chunk = struct("offset", "length", col(quoted(id_col)), "start", "ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, _ID_TYPE).tobytes())
    return sequences.filter("sequence_id IS NOT NULL").select(
        "sequence_id",
        rpad(token_ids, sequence_length * _ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, sequence count)`` pairs that pack a histogram of chunk lengths.

    Lengths are processed longest first, and each is added to the currently shortest sequences if it
    fits. Sequences that share a pattern are extended in a single step.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            num_extended = min(count, remaining)
            heapq.heappush(
                packs, (pack_length + length, (*pattern, length), num_extended)
            )
            if num_extended < count:
                heapq.heappush(packs, (pack_length, pattern, count - num_extended))
            remaining -= num_extended
        # Only a new sequence has room for this length, so fill each before starting the next.
        chunks_per_pack = capacity // length
        for num_chunks, count in (
            (chunks_per_pack, remaining // chunks_per_pack),
            (remaining % chunks_per_pack, 1),
        ):
            if num_chunks and count:
                heapq.heappush(
                    packs, (num_chunks * length, (length,) * num_chunks, count)
                )
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _slots(patterns: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a table of the rank range and position of each run of equal lengths in each pattern."""
    slots, next_rank, sequence_id = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length, group in groupby(pattern):
            run_length = len(list(group))
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + run_length * count
            slots.append(
                (length, first_rank, next_rank[length], run_length, sequence_id, offset)
            )
            offset += run_length * length
        sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
