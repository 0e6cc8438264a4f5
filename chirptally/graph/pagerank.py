"""PageRank with a fixed number of iterations.

Each iteration propagates scores along the edges, then redistributes the remaining mass uniformly
so that scores sum to one. Both operations are linear, so the result is a weighted sum of *flows*:
the mass reaching each node after k steps when every node starts with one. The weights depend only
on the total of each flow, so no step blocks on a global sum, and each flow contains only the nodes
it still reaches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lit

from chirptally.plans.joins import JoinSalter, fits_broadcast, join_lookup
from chirptally.plans.staging import StagedResult, cached, union_staged, stage


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute ``(node, score, in_degree)`` from distinct ``(source, target)`` edges."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    staged_edges = stage(edges)
    nodes = stage(
        staged_edges.frame.selectExpr(
            "stack(2, source, 1, 0, target, 0, 1) AS (node, leaves, enters)"
        )
        .groupBy("node")
        .agg(expr("sum(leaves) AS out_degree"), expr("sum(enters) AS in_degree"))
    )
    shares = nodes.frame.filter("out_degree > 0").selectExpr(
        "node AS source", f"{damping}D / out_degree AS share"
    )
    weighted_edges = stage(
        join_lookup(staged_edges.frame, shares, ["source"], nodes.size)
    )
    initial_flow = nodes.frame.selectExpr(
        "node", "1D AS flow", "0 AS step", "in_degree"
    )
    flows = _compute_flows(weighted_edges.frame, initial_flow, nodes.size, iterations)
    staged_edges.release()
    weighted_edges.release()

    totals = [max(nodes.rows, 1), *(flow.metrics["total"] or 0.0 for flow in flows)]
    weight = get(lit(_compute_flow_weights(totals)), "step")
    return (
        initial_flow.unionByName(union_staged(flows), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum(weight * col("flow")).alias("score"),
            expr("max(in_degree) AS in_degree"),
        )
    )


def _compute_flow_weights(totals: list[float]) -> list[float]:
    """Return, for each k, the score redistributed to every node k iterations before the end."""
    weights: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, totals[1:], strict=False)
        )
        weights.insert(0, (1 - propagated_mass) / totals[0])
    return weights


def _compute_flows(
    edges: DataFrame, initial_flow: DataFrame, flow_size: float, steps: int
) -> list[StagedResult]:
    """Compute the flows for steps 1 through ``steps``.

    Broadcast the flows if they fit; otherwise salt, repartition and cache the edges so that they
    are shuffled only once.
    """
    if fits_broadcast(edges.sparkSession, flow_size):
        return _propagate_flow(
            initial_flow, steps, lambda flow: edges.join(broadcast(flow), "source")
        )
    salter = JoinSalter(edges, ["source"])
    partitioned_edges = salter.scatter(edges).repartition(*salter.keys)
    with cached(partitioned_edges.sortWithinPartitions(*salter.keys)) as cached_edges:
        return _propagate_flow(
            initial_flow,
            steps,
            lambda flow: cached_edges.join(salter.copy(flow), salter.keys),
        )


def _propagate_flow(
    flow: DataFrame, steps: int, join_edges: Callable[[DataFrame], DataFrame]
) -> list[StagedResult]:
    agg_exprs = expr("sum(flow * share) AS flow"), expr("max(step) + 1 AS step")
    flows = []
    for _ in range(steps):
        contributions = join_edges(flow.withColumnRenamed("node", "source"))
        flows.append(
            stage(
                contributions.groupBy(expr("target AS node")).agg(*agg_exprs),
                total=F.sum("flow"),
            )
        )
        flow = flows[-1].frame
    return flows
