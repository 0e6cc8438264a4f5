"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), partitioned for a self-join.

Every text has a *label* of eight MinHash digits in each tree. A tree stores its labels in sorted
order, so a node of the prefix trie is a contiguous range. Texts under the same node are candidates;
matching on a shorter prefix increases recall at the cost of more comparisons.

The trees are stored as *tiles*. A tile is a whole subtree or, if the subtree is too large for one
task, a pair of the blocks that it is hash-partitioned into. Subtrees with a single text are not
stored, nor are the tiles within a clique, whose texts are already known to be linked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    zeroifnull,
)

from chirptally.llm.arrays import Ragged, concat_ranges, iter_weighted_slices
from chirptally.llm.batches import map_blocks, with_arrow_columns
from chirptally.llm.shingles import compute_minhash_signatures
from chirptally.plans.joins import broadcast_if_small, join_lookup
from chirptally.plans.staging import FIELD_BYTES, StagedResult, stage

DEPTH = 8

SUBTREE_KEYS = ["tree", "prefix"]
TILE_KEYS = [*SUBTREE_KEYS, "low_block", "high_block"]

# A text's weight is its shingle count plus this overhead, which bounds blocks in bytes and members.
_MEMBER_WEIGHT = 512

_PAIR_BATCH_SIZE = 1 << 13

_CANDIDATES_SCHEMA = """
    tree INT, prefix LONG, low_block INT, high_block INT, node LONG, block INT, clique LONG
"""


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters, including the similarity threshold and target recall."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 1 - 1e-8
    trees: int = 48
    seed: int = 0
    block_weight: int = 1 << 19

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < target_recall < 1 and shingle_words > 0"
            )
        if self.recall_at(1, self.threshold) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach that recall at that threshold"
            )

    def recall_at(
        self, depth: int, similarity: float | np.ndarray
    ) -> float | np.ndarray:
        """Return the minimum probability that a pair shares a ``depth``-digit prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def clique_threshold(self) -> float:
        """The similarity to a common centre that guarantees two texts meet the threshold."""
        return (1 + self.threshold) / 2

    @cached_property
    def least_depth(self) -> int:
        """The longest prefix at which pairs exactly at the threshold meet the target recall."""
        depths = range(1, DEPTH + 1)
        return max(
            d for d in depths if self.recall_at(d, self.threshold) >= self.target_recall
        )

    @cached_property
    def least_agreement(self) -> int:
        """The most matching digits that can be required within 1% of the false negative budget."""
        num_digits = self.trees * DEPTH
        match_prob = min(self.threshold, 1 - 1e-12)
        binomial_pmf = (
            math.exp(
                math.log(math.comb(num_digits, num_matches))
                + num_matches * math.log(match_prob)
                + (num_digits - num_matches) * math.log1p(-match_prob)
            )
            for num_matches in range(num_digits)
        )
        return sum(
            cdf <= (1 - self.target_recall) / 100 for cdf in accumulate(binomial_pmf)
        )


@dataclass(frozen=True)
class Candidates:
    """The result of a candidate search.

    ``members`` holds the ``node``, ``block`` and ``clique`` of texts in a candidate pair, per tile.
    """

    members: StagedResult
    depth: int
    recall: float


def with_labels(texts: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add the number of ``shingles`` of each ``text`` and its ``labels``, one for each tree."""

    def compute_labels(batch: pa.Array) -> list:
        num_digits = settings.trees * DEPTH
        counts, signatures = compute_minhash_signatures(
            batch, settings.shingle_words, num_digits, settings.seed
        )
        offsets = np.arange(len(batch) + 1) * settings.trees
        return [
            counts,
            pa.LargeListArray.from_arrays(offsets, signatures.view(np.int64).ravel()),
        ]

    return with_arrow_columns(
        texts, [col("text")], compute_labels, "shingles BIGINT, labels ARRAY<BIGINT>"
    )


class Forest:
    """An LSH forest over ``texts`` with a non-negative ``node`` id, ``shingles`` and ``labels``."""

    def __init__(self, texts: DataFrame, settings: ForestSettings) -> None:
        self.texts, self.settings = texts, settings
        self._overflows = col("weight") > settings.block_weight
        self._subtrees = stage(
            self.leaves(texts)
            .groupBy(*SUBTREE_KEYS)
            .agg(count("*").alias("texts"), F.sum("weight").alias("weight"))
            .filter("texts > 1")
            .drop("texts"),
            crowded=count_if(self._overflows),
        )
        self.is_crowded = bool(self._subtrees.metrics["crowded"])

    def leaves(self, texts: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode ``texts`` into ``(node, tree, prefix, weight)`` rows, one per text and tree."""
        weight = least(
            col("shingles") + _MEMBER_WEIGHT, lit(self.settings.block_weight)
        )
        labelled = texts.filter("shingles > 0").select(
            "node",
            weight.alias("weight"),
            *extra_cols,
            posexplode("labels").alias("tree", "label"),
        )
        prefix = shiftrightunsigned("label", 8 * (DEPTH - self.settings.least_depth))
        return labelled.withColumn("prefix", prefix).drop("label")

    def crowded_subtrees(self) -> DataFrame:
        """Return ``(tree, prefix, weight)`` for the subtrees that are too large for one tile."""
        return self._subtrees.frame.filter(self._overflows)

    def find_candidates(self, cliques: StagedResult | None = None) -> Candidates:
        """Find candidates, shortening the matched prefix until estimated recall meets the target.

        Recall is estimated by inverse probability weighting: each similar pair found so far counts
        as ``1 / p`` pairs, where ``p`` is its probability of being found. A pseudocount of one pair
        at the threshold prevents an empty result from ending the search early. On a corpus of very
        close duplicates the search therefore stops near the leaves, avoiding the skewed nodes that
        common passages cause at shorter prefixes. Texts that share a clique in the
        ``(node, clique)`` rows of ``cliques`` are not paired.
        """
        settings = self.settings
        tiles = stage(self._tiles(cliques))
        for depth in range(DEPTH, settings.least_depth - 1, -1):
            count_pairs = partial(_count_similar_pairs, settings=settings, depth=depth)
            pair_counts = map_blocks(
                tiles.frame, count_pairs, "met DOUBLE, implied DOUBLE"
            )
            observed, estimated = pair_counts.groupBy().sum().fillna(0).first()
            recall = (observed + settings.recall_at(depth, settings.threshold)) / (
                estimated + 1
            )
            if recall >= settings.target_recall:
                break
        find_members = partial(
            _find_members_with_candidates, settings=settings, depth=depth
        )
        members = stage(map_blocks(tiles.frame, find_members, _CANDIDATES_SCHEMA))
        tiles.release()
        return Candidates(members, depth, recall)

    def _tiles(self, cliques: StagedResult | None) -> DataFrame:
        """Hash-partition each subtree into *closed* blocks for its highest-weight clique and *open*
        blocks for the rest, then pair every block with every open block.
        """
        texts, subtrees = self._marked(cliques)
        capacity = self.settings.block_weight
        block_counts = subtrees.filter("weight > closed_weight").selectExpr(
            *SUBTREE_KEYS,
            "heaviest",
            f"int(ceil((weight - closed_weight) / {capacity})) AS open",
            f"int(ceil(closed_weight / {capacity})) AS closed",
        )
        size_bytes = self._subtrees.rows * len(block_counts.columns) * FIELD_BYTES
        leaves = join_lookup(
            self.leaves(self.texts).drop("weight"),
            block_counts,
            SUBTREE_KEYS,
            size_bytes,
        )
        block_expr = "IF(inside, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open))"
        tile_members = (
            leaves.join(texts.select("node", "labels", "clique"), "node")
            .withColumn("inside", expr("clique <=> heaviest"))
            .withColumn("block", expr(block_expr).cast("int"))
            .withColumn(
                "other", expr("explode(sequence(0, open - 1 + IF(inside, 0, closed)))")
            )
            .withColumn("low_block", least("block", "other"))
            .withColumn("high_block", greatest("block", "other"))
        )
        return group_into_tiles(tile_members)

    def _marked(self, cliques: StagedResult | None) -> tuple[DataFrame, DataFrame]:
        """Return texts with their ``clique``, and subtrees with their top clique and its weight.

        A text that is in no clique gets a singleton clique with a negative id.
        """
        singleton_id = -1 - col("node")
        if cliques is None:
            default_cols = {"heaviest": lit(None).cast("long"), "closed_weight": lit(0)}
            subtrees = self._subtrees.frame.withColumns(default_cols)
            return self.texts.withColumn("clique", singleton_id), subtrees
        clique_lookup = broadcast_if_small(
            cliques.frame.select("node", "clique"), cliques.size
        )
        top_cliques = (
            self.leaves(self.texts.join(clique_lookup, "node"), "clique")
            .groupBy(*SUBTREE_KEYS, "clique")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*SUBTREE_KEYS)
            .agg(expr("max(struct(weight, clique)) AS top"))
        )
        subtrees = self._subtrees.frame.join(
            top_cliques, SUBTREE_KEYS, "left"
        ).withColumns(
            {"heaviest": col("top.clique"), "closed_weight": zeroifnull("top.weight")}
        )
        texts = self.texts.join(clique_lookup, "node", "left")
        return texts.withColumn("clique", coalesce("clique", singleton_id)), subtrees


def group_into_tiles(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per tile, with its ``members`` sorted by their label in that tile's tree."""
    label = get("labels", "tree").alias("label")
    member = struct(label, "node", "block", "clique", "labels", *extra_cols)
    return members.groupBy(*TILE_KEYS).agg(
        sort_array(collect_list(member)).alias("members")
    )


class Tiles:
    """A batch of :func:`group_into_tiles` rows, with their members flattened and indexed from 0."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        self._sorted = Ragged.of_lengths(self.column("label").view(np.uint64), sizes)
        self.tile_of = self._sorted.owners()
        self._trees = batch["tree"].to_numpy()[self.tile_of]
        is_single_block = (
            batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        )
        # Only members on different sides are paired. In a single-block tile, each is its own side.
        member_indices = np.arange(len(self.members))
        self._sides = np.where(
            is_single_block[self.tile_of], member_indices, self.column("block")
        )
        self._cliques = self.column("clique")

    def column(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy()

    def candidate_pairs(
        self, settings: ForestSettings, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of ``(left, right, fraction of matching digits)``, ordered by ``left``.

        A pair is emitted only for the first tree in which it shares a ``depth``-digit prefix, so it
        appears once across the forest. Pairs within a clique are skipped.
        """
        labels = self.members.field("labels").flatten().to_numpy().view(np.uint64)
        labels = labels.reshape(-1, settings.trees)
        shift = 8 * (DEPTH - depth)
        prefixes = self._sorted.values >> shift
        buckets, _ = self._sorted.cut(prefixes != np.roll(prefixes, 1))
        members = np.arange(len(prefixes))
        pair_counts = np.repeat(buckets.offsets[1:], buckets.lengths) - members - 1
        for chunk in iter_weighted_slices(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(members[chunk], pair_counts[chunk])
            right = concat_ranges(members[chunk] + 1, pair_counts[chunk])
            is_eligible = self._sides[left] != self._sides[right]
            is_eligible &= self._cliques[left] != self._cliques[right]
            left = left[is_eligible]
            right = right[is_eligible]
            differences = labels.take(left, axis=0) ^ labels.take(right, axis=0)
            digit_matches = (differences.view(np.uint8) == 0).view(np.uint64)
            agreement = np.bitwise_count(digit_matches).sum(axis=1, dtype=np.uint16)
            similar = np.flatnonzero(agreement >= settings.least_agreement)
            first_tree = (differences[similar] >> shift == 0).argmax(axis=1)
            selected = similar[first_tree == self._trees[left[similar]]]
            yield left[selected], right[selected], agreement[selected] / (
                settings.trees * DEPTH
            )


def _count_similar_pairs(
    blocks: Iterator[pa.RecordBatch], settings: ForestSettings, depth: int
) -> Iterator[list]:
    """Yield a task's count of pairs with similar signatures, and the estimated total it implies."""
    observed = estimated = 0.0
    for batch in blocks:
        for _, _, similarity in Tiles(batch).candidate_pairs(settings, depth):
            probs = settings.recall_at(
                depth, similarity[similarity >= settings.threshold]
            )
            observed = observed + len(probs)
            estimated = estimated + (1 / probs).sum()
    yield [[observed], [estimated]]


def _find_members_with_candidates(
    blocks: Iterator[pa.RecordBatch], settings: ForestSettings, depth: int
) -> Iterator[list]:
    for batch in blocks:
        tiles = Tiles(batch)
        is_paired = np.zeros(len(tiles.members), bool)
        for left, right, _ in tiles.candidate_pairs(settings, depth):
            is_paired[left] = is_paired[right] = True
        keys = [batch[name].take(tiles.tile_of[is_paired]) for name in TILE_KEYS]
        yield [
            *keys,
            *(tiles.column(name)[is_paired] for name in ("node", "block", "clique")),
        ]
