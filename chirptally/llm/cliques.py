"""Find large cliques of near-duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality. All texts within half the maximum distance of a
*centre* are therefore near-duplicates of each other, which one exact comparison per text verifies.
The cost of such a *clique* is linear in its size rather than quadratic.

The choice of centres only affects performance: texts outside any clique are compared pairwise.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from chirptally.llm.batches import with_arrow_columns
from chirptally.llm.lsh_forest import SUBTREE_KEYS, Forest
from chirptally.llm.shingles import compute_jaccard_similarities
from chirptally.plans.joins import broadcast_if_small, join_lookup
from chirptally.plans.staging import StagedResult, stage, staging_scope

# Prevents floating-point rounding from admitting a text just outside the clique radius.
_MARGIN = 1e-9


def find_cliques(forest: Forest, contents: DataFrame) -> StagedResult | None:
    """Return ``(node, clique, copies)`` rows for oversized subtrees; ``None`` if no candidates.

    The forest's texts must have ``digest`` and ``copies`` columns. ``contents`` maps each digest to
    its ``text`` and may contain duplicates. A clique's ID is the node ID of its centre.
    """
    if not forest.is_crowded:
        return None
    settings = forest.settings
    nodes = forest.texts.select("node", "digest", "copies")

    def compute_similarity(texts: pa.Array, centre_texts: pa.Array) -> list:
        return [
            compute_jaccard_similarities(texts, centre_texts, settings.shingle_words)
        ]

    with staging_scope() as keep:
        proposed = stage(_propose_centres(forest))
        if not proposed.rows:
            return None
        assignments = broadcast_if_small(proposed.frame, proposed.size)
        candidates = stage(nodes.join(assignments, "node"))
        centres = nodes.join(
            assignments.select(col("clique").alias("node")), "node", "left_semi"
        )
        centre_texts = stage(
            join_lookup(contents, centres, ["digest"], candidates.size)
            .selectExpr("node AS clique", "text AS centre_text")
            .distinct()
        )
        candidate_texts = join_lookup(
            contents, candidates.frame, ["digest"], candidates.size
        )
        pairs = join_lookup(
            candidate_texts, centre_texts.frame, ["clique"], centre_texts.size
        )
        inputs = [col("text"), col("centre_text")]
        scored = with_arrow_columns(
            pairs, inputs, compute_similarity, "similarity DOUBLE"
        )
        members = scored.filter(
            col("similarity") >= settings.clique_threshold + _MARGIN
        )
        return keep(stage(members.select("node", "clique", "copies").distinct()))


def get_intra_clique_links(cliques: StagedResult) -> DataFrame:
    """Return ``(node, leader, links)``: each member, its centre and its peers' document count."""
    totals = cliques.frame.groupBy("clique").agg(F.sum("copies").alias("documents"))
    with_totals = join_lookup(cliques.frame, totals, ["clique"], cliques.size)
    return with_totals.filter("documents > copies").selectExpr(
        "node", "clique AS leader", "documents - copies AS links"
    )


def _propose_centres(forest: Forest) -> DataFrame:
    """Return ``(node, clique)`` rows with the most common centre of each text's oversized subtrees.

    A subtree's centre is its text with the highest total subtree weight, since the most
    representative text of a group falls in the highest-weight subtrees.
    """
    settings = forest.settings
    oversized = stage(forest.crowded_subtrees())
    leaves = forest.leaves(forest.texts).select("node", *SUBTREE_KEYS)
    weighted = stage(
        join_lookup(leaves, oversized.frame, SUBTREE_KEYS, oversized.size).withColumn(
            "weight", F.sum("weight").over(Window.partitionBy("node"))
        )
    ).frame
    centres = weighted.groupBy(*SUBTREE_KEYS).agg(
        expr("max(struct(weight, node)).node AS clique")
    )
    # Half the subtrees that a text on the clique boundary is expected to share with its centre.
    min_votes = settings.trees * settings.clique_threshold**settings.least_depth / 2
    return (
        join_lookup(weighted, centres, SUBTREE_KEYS, oversized.size)
        .groupBy("node", "clique")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= min_votes)
        .groupBy("node")
        .agg(expr("max(struct(votes, clique)).clique AS clique"))
    )
