"""Community detection on weighted graphs using a parallel Louvain algorithm.

Based on Blondel et al., "Fast Unfolding of Communities in Large Networks" (2008). Nodes move to the
neighbouring community with the highest modularity gain, then communities are aggregated into
supernodes. This repeats until modularity stops improving. Unlike label propagation, modularity
optimization prevents an account that retweets everyone from merging all communities into one.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import StagedResult, stage, staging_scope

# Neighbours that move simultaneously can oscillate forever, so only a subset is active in each
# iteration. Every node is active at least once per pair of iterations.
_ACTIVE_NODE_PERCENT = 65

# Convergence threshold for the total potential gain, as a fraction of the inter-community edge
# weight. Fully merged components have no such edges, so they do not affect it.
_TOLERANCE = 0.01


@dataclass(frozen=True)
class _Level:
    """One level of the Louvain hierarchy: non-isolated nodes and symmetrized ``edges``.

    ``volume`` is the total edge weight, including that of pruned nodes. ``singletons`` assigns each
    node to its own community. ``pulls`` holds the edges used for local moving, with the source
    degree attached and a self-loop for every node.
    """

    edges: DataFrame
    singletons: StagedResult
    pulls: DataFrame
    volume: float

    @classmethod
    def of(cls, edges: DataFrame, volume: float | None = None) -> "_Level":
        summed = edges.groupBy("source", "target").agg(
            expr("double(sum(weight)) AS weight")
        )
        staged = stage(summed, volume=F.sum("weight"))
        edges = staged.frame
        volume = volume or staged.metrics["volume"] or 1.0
        degrees = edges.groupBy("source").agg(
            expr("sum(weight) AS degree"), expr("bool_or(source != target) AS linked")
        )
        non_isolated = degrees.filter("linked")
        nodes = stage(
            non_isolated.selectExpr("source AS node", "degree", "source AS community")
        )
        degrees = nodes.frame.selectExpr("node AS source", "degree")
        out_edges = join_lookup(
            edges.filter("source != target"), degrees, ["source"], nodes.size
        )
        # The self-loop cancels a node's contribution to its own community's volume penalty.
        self_loops = degrees.selectExpr(
            "*", "source AS target", f"degree * degree / {volume}D AS weight"
        )
        return cls(edges, nodes, stage(out_edges.unionByName(self_loops)).frame, volume)


def louvain(edges: DataFrame) -> StagedResult:
    """Return ``(node, degree, community)`` for undirected edges ``(source, target, weight)``.

    The input must not contain self-loops.
    """
    with staging_scope() as retain:
        base_level = _Level.of(symmetrize_edges(edges))
        return retain(_run_local_moving(base_level, _optimize_hierarchy(base_level))[0])


def _optimize_hierarchy(level: _Level) -> StagedResult:
    """Recursively cluster and coarsen the graph while modularity improves."""
    initial = _reassign_nodes(level, level.singletons, None)
    if not initial.metrics["promise"]:
        return level.singletons
    assignment, quality = _run_local_moving(level, initial)
    if quality <= initial.metrics["quality"]:
        assignment, quality = _run_local_moving(level, level.singletons)
    if quality <= initial.metrics["quality"]:
        return level.singletons
    with staging_scope() as retain:
        coarse_level = _Level.of(
            _get_community_edges(level.edges, assignment), level.volume
        )
        return retain(
            _compose_assignments(assignment, _optimize_hierarchy(coarse_level))
        )


def _run_local_moving(
    level: _Level, initial: StagedResult
) -> tuple[StagedResult, float]:
    """Reassign nodes until gains are small or stall; return the best assignment and its quality."""
    best = initial
    best_quality = None
    current = initial
    stalled_iterations = 0
    for iteration in count():
        updated = _reassign_nodes(level, current, iteration)
        metrics = updated.metrics
        if best_quality is None or metrics["quality"] > best_quality:
            obsolete = best
            best = current
            best_quality = metrics["quality"]
            stalled_iterations = 0
        else:
            obsolete = current
            stalled_iterations = stalled_iterations + 1
        if obsolete is not initial:
            obsolete.release()
        if (
            metrics["promise"] <= _TOLERANCE * metrics["between"]
            or stalled_iterations == 2
        ):
            updated.release()
            return best, best_quality
        current = updated


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each weighted edge in both directions."""
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return edges.selectExpr(both_directions, "weight")


def _reassign_nodes(
    level: _Level, current: StagedResult, iteration: int | None
) -> StagedResult:
    """Move nodes to the neighbouring community with the highest modularity gain.

    ``iteration`` selects the active nodes. If it is None, all nodes are active but may only move
    towards higher-degree nodes (ties broken by ID), which is safe for singleton communities.

    The returned metrics describe ``current``. ``quality`` is modularity times volume, up to a
    per-level constant. ``promise`` is the sum of the gains each node could make by moving alone.
    ``between`` is the total inter-community edge weight.
    """
    volumes = current.frame.groupBy("community").agg(expr("sum(degree) AS volume"))
    targets = join_lookup(
        current.frame, volumes, ["community"], current.size
    ).selectExpr("node AS target", "community", "volume")
    edges = join_lookup(level.pulls, targets, ["target"], current.size)
    if iteration is None:
        edges = edges.filter(
            "volume > degree OR volume = degree AND community >= source"
        )
        is_active = "true"
    else:
        sampling_hash = (
            f"bigint(hash(source, degree, '{iteration // 2}')) + {50 * (iteration % 2)}"
        )
        is_active = f"pmod({sampling_hash}, 100) < {_ACTIVE_NODE_PERCENT}"
    gains = edges.groupBy("source", "degree", "community", "volume").agg(
        expr("sum(weight) AS weight"),
        expr(f"sum(weight) - degree * volume / {level.volume}D AS gain"),
        expr("bool_or(source = target) AS own"),
    )
    reassigned = gains.groupBy(expr("source AS node"), "degree").agg(
        expr(
            f"max_by(community, struct(IF({is_active}, gain, 0), own, community)) AS community"
        ),
        expr("sum(IF(own, gain, 0)) AS kept"),
        expr("max(gain) AS offered"),
        expr("sum(IF(own, 0, weight)) AS leaving"),
    )
    return stage(
        reassigned,
        # Round so that floating-point summation order cannot produce a spurious improvement.
        quality=expr("round(coalesce(sum(kept), 0), 3)"),
        promise=expr("coalesce(sum(offered - kept), 0)"),
        between=expr("coalesce(sum(leaving), 0)"),
    )


def _compose_assignments(
    assignment: StagedResult, coarse_assignment: StagedResult
) -> StagedResult:
    """Propagate supernode communities to their members. Pruned communities keep their label."""
    label_mapping = coarse_assignment.frame.selectExpr(
        "node AS community", "community AS merged"
    )
    joined = join_lookup(
        assignment.frame, label_mapping, ["community"], coarse_assignment.size, "left"
    )
    return stage(
        joined.selectExpr("node", "degree", "coalesce(merged, community) AS community")
    )


def _get_community_edges(edges: DataFrame, assignment: StagedResult) -> DataFrame:
    return with_communities(edges, assignment).selectExpr(
        "source_community AS source", "target_community AS target", "weight"
    )


def with_communities(edges: DataFrame, assignment: StagedResult) -> DataFrame:
    """Add the ``source_community`` and ``target_community`` of each edge."""
    for endpoint in ("source", "target"):
        lookup = assignment.frame.selectExpr(
            f"node AS {endpoint}", f"community AS {endpoint}_community"
        )
        edges = join_lookup(edges, lookup, [endpoint], assignment.size)
    return edges
