"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of steps grows with the logarithm of a component's size, not with its
diameter.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import StagedResult, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size, degree)``, labelling each component by its minimum node.

    ``edges`` must have one ``(source, target)`` row per undirected edge and no self-loops.
    """
    ordered_endpoints = [
        "greatest(source, target) AS high",
        "least(source, target) AS low",
    ]
    canonical_edges = stage(edges.selectExpr(*ordered_endpoints))
    stars = _contract_to_stars(canonical_edges)
    sizes = stars.frame.groupBy("low").agg(expr("count(1) + 1 AS size"))
    members = join_lookup(stars.frame, sizes, ["low"], stars.size).select(
        "high", "low", "size"
    )
    labelled = members.union(sizes.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )
    endpoints = canonical_edges.frame.selectExpr("explode(array(high, low)) AS node")
    return labelled.join(
        endpoints.groupBy("node").agg(expr("count(1) AS degree")), "node"
    )


def _contract_to_stars(initial_edges: StagedResult) -> StagedResult:
    """Rewire edges until every node links directly to the minimum node of its component."""
    steps = cycle((_large_star, _small_star))
    edges, unchanged_steps = initial_edges, 0
    while unchanged_steps < 2:
        rewired = (
            next(steps)(edges)
            .groupBy("high", "low")
            .agg(expr("bool_or(moved) AS moved"))
        )
        previous = edges
        edges = stage(rewired, moved=count_if("moved"))
        unchanged_steps = 0 if edges.metrics["moved"] else unchanged_steps + 1
        if previous is not initial_edges:
            previous.release()
    return edges


def _large_star(edges: StagedResult) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_least_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: StagedResult) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return _with_least_neighbour(edges, "high").selectExpr(
        "IF(low = least, high, low) AS high", "least AS low", "low != least AS moved"
    )


def _with_least_neighbour(edges: StagedResult, endpoint: str) -> DataFrame:
    pairs = edges.frame.select("high", "low")
    min_neighbours = pairs.groupBy("high").agg(F.min("low")).toDF(endpoint, "least")
    return join_lookup(pairs, min_neighbours, [endpoint], edges.size, "left")
