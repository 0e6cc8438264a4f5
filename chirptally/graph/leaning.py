"""Infer each account's party leaning from shortest paths in the retweet graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chirptally.operators.dictionary import EntityDictionary
from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import StagedResult, union_staged, stage

# Prune the edges of visited nodes at this interval to keep later BFS iterations cheap.
_HOPS_PER_PRUNING = 5


def find_anchor_accounts(tweets: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Return ``(node, entity)`` for verified accounts whose screen names match a single entity."""
    verified = tweets.filter("user_id IS NOT NULL AND user.verified")
    names = verified.selectExpr("user_id AS node", "lower(user.screen_name) AS name")
    return (
        dictionary.find(names, "name")
        .groupBy("node")
        .agg(expr("min(entity) AS entity"), expr("max(entity) AS rival"))
        .filter("entity = rival")
        .drop("rival")
    )


def find_nearest_anchors(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the nearest anchor's ``entity`` and ``hops`` for each ``node`` that can reach one.

    Run a multi-source breadth-first search from all anchors, propagating the minimum and maximum
    entity among the nearest ones. A node is ``contested`` if the two differ.
    """
    remaining_edges = stage(edges.select("source", "target"))
    levels = [
        stage(anchors.selectExpr("node", "entity", "entity AS rival", "0L AS hops"))
    ]
    pruned_depth = 0
    while (frontier := levels[-1]).rows:
        targets = frontier.frame.withColumnRenamed("node", "target")
        reached = (
            join_lookup(remaining_edges.frame, targets, ["target"], frontier.size)
            .groupBy("source")
            .agg(F.min("entity"), F.max("rival"), expr("min(hops) + 1"))
        )
        levels.append(
            stage(
                _filter_unvisited(reached, levels[pruned_depth:]).toDF(
                    *frontier.frame.columns
                )
            )
        )
        if len(levels) - pruned_depth > _HOPS_PER_PRUNING:
            previous_edges = remaining_edges
            remaining_edges = stage(
                _filter_unvisited(remaining_edges.frame, levels[pruned_depth:])
            )
            previous_edges.release()
            pruned_depth = len(levels) - 1
    remaining_edges.release()
    visited = union_staged(levels)
    return visited.selectExpr("node", "entity", "hops", "entity != rival AS contested")


def _filter_unvisited(df: DataFrame, levels: list[StagedResult]) -> DataFrame:
    visited = union_staged(levels).selectExpr("node AS source")
    return join_lookup(
        df, visited, ["source"], sum(level.size for level in levels), "anti"
    )
