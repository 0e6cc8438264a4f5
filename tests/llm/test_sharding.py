"""Tests that the external shuffle is lossless, balanced across shards, uniform and reproducible."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from chirptally.llm.queries import shuffled_shards
from chirptally.llm.sharding import fisher_yates, shuffle_into_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_documents,
    read_texts,
)


def _get_sharded_order(docs_df, num_shards, **options):
    sharded_df = shuffle_into_shards(docs_df, num_shards, **options)
    rows = collect_sorted_rows(sharded_df.select("shard", "slot", "doc_id"))
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    return [row[2] for row in rows]


def test_every_permutation_is_equally_likely():
    permutation_counts = Counter()
    for seed in range(12_000):
        fisher_yates(items := [0, 1, 2, 3], random.Random(seed))
        permutation_counts[tuple(items)] += 1
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for count in permutation_counts.values()
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(
        spark, [(doc_id, "the same text") for doc_id in range(1003)]
    )
    order = _get_sharded_order(docs_df, 7, bucket_bytes=5000)
    assert sorted(order) == list(range(1003))
    assert abs(np.corrcoef(order, range(1003))[0, 1]) < 0.1
    assert _get_sharded_order(docs_df.repartition(5), 7, bucket_bytes=5000) == order
    assert _get_sharded_order(docs_df, 7, seed=1, bucket_bytes=5000) != order


def test_duplicate_rows_are_distributed_evenly(shuffling_spark):
    docs_df = make_documents(
        shuffling_spark, [(n if n % 3 else None, "text") for n in range(900)]
    )
    order = _get_sharded_order(docs_df, 3, bucket_bytes=3000)
    assert all(
        70 < order[start : start + 300].count(None) < 130 for start in (0, 300, 600)
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    sharded_df = shuffle_into_shards(edge_case_df, 40)
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "text")
    ) == collect_sorted_rows(edge_case_df.select("doc_id", "text"))
    assert collect_sorted_rows(sharded_df.select("shard", "slot")) == [
        (shard, 0) for shard in range(edge_case_df.count())
    ]
    assert_preserves_other_columns(sharded_df, "shard", "slot")


def test_sample_corpus_is_written_in_slot_order(spark, sample_dir, tmp_path):
    manifest_df = shuffled_shards(spark, sample_dir, str(tmp_path / "shards"))
    contents = sorted(
        (doc_id, text.encode()) for doc_id, text in read_texts(sample_dir).items()
    )
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert (
        collect_sorted_rows(manifest_df.select("doc_id", "size", "text_crc32"))
        == expected
    )
    for shard in range(40):
        slots = pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist()
        assert slots == list(range(len(contents) // 40))
