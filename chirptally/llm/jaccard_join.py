"""A self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. An LSH forest generates candidate pairs from the rest, and
each is verified against the actual shingles, so there are no false positives. Links are counted and
merged into local components in the task that verifies them, so pairs are only materialized as rows
on request. In a large cluster of near duplicates, texts close to the centre are verified against
the centre only (see ``cliques``), and the rest are distributed across many tasks.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
    zeroifnull,
)

from chirptally.graph.components import connected_components
from chirptally.llm.arrays import Ragged
from chirptally.llm.batches import map_blocks, to_valid_utf8
from chirptally.llm.cliques import find_cliques, get_intra_clique_links
from chirptally.llm.lsh_forest import (
    Candidates,
    Forest,
    ForestSettings,
    Tiles,
    group_into_tiles,
    with_labels,
)
from chirptally.llm.shingles import build_shingle_sets
from chirptally.plans.columns import quoted, unique_column_name
from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import StagedResult, stage, staging_scope


class JaccardJoin:
    """A self-join that links ``documents`` that are identical or meet the similarity threshold.

    A null text has no links, and a text without words is linked only to its exact duplicates. Every
    row is a document, so duplicate rows are linked to each other. Ids do not affect matching: a row
    with a null id is linked like any other, but a class id is null only if all its members' ids are.

    The constructor runs the candidate search eagerly. ``depth`` is the prefix length at which it
    stopped, and ``recall`` is the estimated fraction of links between distinct texts that it found.
    ``compared_in_pairs`` is the total number of text-to-tile assignments needed for verification.
    """

    def __init__(
        self,
        documents: DataFrame,
        settings: ForestSettings = ForestSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        self._documents = documents
        self._settings = settings
        self._id_name = id_col
        self._id = col(quoted(id_col))
        self._digest = _hash_text(to_valid_utf8(text_col))
        self._rows = documents.select(
            self._id.alias("id"),
            to_valid_utf8(text_col).alias("text"),
            self._digest.alias("digest"),
        )
        distinct_texts = (
            with_labels(self._rows.filter("text IS NOT NULL"), settings)
            .groupBy("digest", "shingles", "labels")
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        )
        self._texts = stage(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        ).frame
        self._forest = Forest(self._texts, settings)
        self._cliques = find_cliques(self._forest, self._rows.drop("id"))
        self._candidates = self._forest.find_candidates(self._cliques)
        self.depth, self.recall = self._candidates.depth, self._candidates.recall
        self.compared_in_pairs = self._candidates.members.rows

    def classes(self) -> DataFrame:
        """Return each document's id, ``class_id`` and ``n_links`` (its number of linked documents).

        A class is a connected component of the link graph, identified by its minimum id.
        """
        groups = self._groups
        joined = join_lookup(
            self._rows.drop("text"), groups.frame, ["digest"], groups.size, "left"
        )
        return joined.select(
            col("id").alias(self._id_name),
            coalesce("class_id", "id").alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return ``(left_id, right_id, jaccard)`` for each linked pair of distinct texts.

        Each text is represented by its minimum id. A cluster of near duplicates has a quadratic
        number of pairs, which :meth:`classes` counts without materializing them.
        """
        id_type = self._texts.schema["first_id"].dataType.simpleString()
        candidates = (
            self._candidates
            if self._cliques is None
            else self._forest.find_candidates()
        )
        links = self._verified(
            candidates, _list_links, f"one {id_type}, other {id_type}, jaccard DOUBLE"
        )
        ordered = links.selectExpr("sort_array(array(one, other)) AS ids", "jaccard")
        return ordered.selectExpr("ids[0] AS left_id", "ids[1] AS right_id", "jaccard")

    def one_per_class(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the minimum id in each class."""
        digest_col, first_id_col, keep_col = (
            unique_column_name(self._documents, n) for n in ("digest", "first", "kept")
        )
        groups = self._groups
        lookup = groups.frame.select("digest", "first_id", "stays").toDF(
            digest_col, first_id_col, keep_col
        )
        hashed = self._documents.withColumn(digest_col, self._digest)
        deduped = join_lookup(hashed, lookup, [digest_col], groups.size, "left").filter(
            col(keep_col).isNull()
            | (col(keep_col) & self._id.eqNullSafe(col(first_id_col)))
        )
        if not self._rows.groupBy("id").count().filter("count > 1").isEmpty():
            singletons = deduped.filter(col(keep_col).isNull())
            deduped = singletons.union(
                deduped.filter(col(keep_col)).dropDuplicates([digest_col])
            )
        return deduped.select(*map(quoted, self._documents.columns))

    @cached_property
    def _groups(self) -> StagedResult:
        """Class assignments, with one row per distinct text that has a duplicate or a link."""
        with staging_scope() as keep:
            return keep(stage(self._connect()))

    def _connect(self) -> DataFrame:
        tile_links = self._verified(
            self._candidates, _aggregate_links, "node LONG, leader LONG, links LONG"
        )
        linked_nodes = stage(
            tile_links
            if self._cliques is None
            else tile_links.union(get_intra_clique_links(self._cliques))
        )
        edges = (
            linked_nodes.frame.filter("node != leader")
            .select("node", "leader")
            .distinct()
        )
        components = connected_components(edges.toDF("source", "target"))
        link_counts = linked_nodes.frame.groupBy("node").agg(
            F.sum("links").alias("links")
        )
        members = stage(
            self._texts.join(components.join(link_counts, "node"), "node", "left")
            .filter("copies > 1 OR links > 0")
            .selectExpr(
                "digest",
                "first_id",
                "coalesce(component, node) AS component",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        representatives = (
            members.frame.groupBy("component")
            .agg(expr("min(struct(first_id IS NULL, first_id, digest)) AS head"))
            .selectExpr("component", "head.first_id AS class_id", "head.digest AS head")
        )
        return join_lookup(
            members.frame, representatives, ["component"], members.size
        ).selectExpr(
            "digest", "first_id", "class_id", "n_links", "digest = head AS stays"
        )

    def _verified(
        self,
        candidates: Candidates,
        verify_fn: Callable[..., Iterator[list]],
        schema: str,
    ) -> DataFrame:
        """Join the candidates to their texts, group them into tiles and apply ``verify_fn``."""
        members = candidates.members.frame
        candidate_keys = stage(
            self._texts.join(members, "node", "left_semi").select("digest", "node")
        )
        candidate_texts = join_lookup(
            self._rows.drop("id"), candidate_keys.frame, ["digest"], candidate_keys.size
        )
        enriched = (
            candidate_texts.drop("digest")
            .dropDuplicates(["node"])
            .join(self._texts, "node")
        )
        tiles = group_into_tiles(
            members.join(enriched, "node"), "first_id", "copies", "text"
        )
        verify = partial(verify_fn, settings=self._settings, depth=candidates.depth)
        return map_blocks(tiles, verify, schema)


def _hash_text(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _iter_links(
    tiles: Tiles, settings: ForestSettings, depth: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each linked member, its higher-indexed neighbours and their exact similarities."""
    shingle_sets = build_shingle_sets(
        tiles.members.field("text"), settings.shingle_words
    )
    shingle_mask = np.zeros(len(shingle_sets.values), bool)
    for left, right, _ in tiles.candidate_pairs(settings, depth):
        members, first_indices = np.unique(left, return_index=True)
        for member, neighbours in zip(members, np.split(right, first_indices[1:])):
            neighbour_sets = shingle_sets.take(neighbours)
            shingle_mask[shingle_sets[member]] = True
            overlap = Ragged(
                shingle_mask.take(neighbour_sets.values), neighbour_sets.offsets
            ).sums(np.int32)
            shingle_mask[shingle_sets[member]] = False
            similarity = overlap / (
                shingle_sets.lengths[member] + neighbour_sets.lengths - overlap
            )
            if (is_linked := similarity >= settings.threshold).any():
                yield member, neighbours[is_linked], similarity[is_linked]


def _aggregate_links(
    blocks: Iterator[pa.RecordBatch], settings: ForestSettings, depth: int
) -> Iterator[list]:
    """Yield each linked node, the minimum node connected to it in the tile, and its link count."""
    for batch in blocks:
        tiles = Tiles(batch)
        nodes, copies = tiles.column("node"), tiles.column("copies")
        leaders, link_counts = nodes.copy(), np.zeros(len(nodes), np.int64)
        tile_offsets = np.searchsorted(tiles.tile_of, np.arange(len(batch) + 1))
        for member, neighbours, _ in _iter_links(tiles, settings, depth):
            link_counts[member] += copies[neighbours].sum()
            link_counts[neighbours] += copies[member]
            leaders_to_merge = np.append(leaders[neighbours], leaders[member])
            if leaders_to_merge.min() < leaders_to_merge.max():
                tile = tiles.tile_of[member]
                tile_leaders = leaders[tile_offsets[tile] : tile_offsets[tile + 1]]
                tile_leaders[np.isin(tile_leaders, leaders_to_merge, kind="sort")] = (
                    leaders_to_merge.min()
                )
        yield [column[link_counts > 0] for column in (nodes, leaders, link_counts)]


def _list_links(
    blocks: Iterator[pa.RecordBatch], settings: ForestSettings, depth: int
) -> Iterator[list]:
    for batch in blocks:
        tiles = Tiles(batch)
        if links := list(_iter_links(tiles, settings, depth)):
            members, neighbours, similarities = zip(*links)
            ids = tiles.members.field("first_id")
            left_ids = ids.take(
                np.repeat(members, [len(indices) for indices in neighbours])
            )
            yield [
                left_ids,
                ids.take(np.concatenate(neighbours)),
                np.concatenate(similarities),
            ]
