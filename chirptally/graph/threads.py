"""Reconstruct conversation threads using pointer jumping.

Each iteration replaces a reply's known ancestor with that ancestor's ancestor, doubling the
distance covered. A chain of a million replies takes twenty iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from chirptally.plans.joins import fits_broadcast, join_lookup
from chirptally.plans.staging import FIELD_BYTES, union_staged, stage

# Every lookup table in this module has at most one four-field row per reply.
_REPLY_BYTES = 4 * FIELD_BYTES

# Once the ancestors are broadcast, extra jumps in the same iteration have negligible cost.
_BROADCAST_JUMPS = 5


def reply_threads(tweets: DataFrame) -> DataFrame:
    """Return each tweet id's thread root, depth, thread size and whether the root was captured.

    A parent reference is ignored unless the parent has a smaller id, which prevents cycles.
    """
    parent = expr(
        "min(IF(in_reply_to_status_id < id, in_reply_to_status_id, NULL)) AS parent"
    )
    posts = stage(tweets.groupBy("id").agg(parent), replies=count("parent"))
    lookup_bytes = posts.metrics["replies"] * _REPLY_BYTES
    replies = _resolve_roots(posts.frame.filter("parent IS NOT NULL"), lookup_bytes)

    root_ids = posts.frame.filter("parent IS NULL").selectExpr(
        "id AS root_id", "true AS starts"
    )
    threads = stage(
        root_ids.union(replies.selectExpr("root_id", "false"))
        .groupBy("root_id")
        .agg(expr("bool_or(starts) AS root_captured"), expr("count(1) AS thread_size"))
    ).frame
    threads_with_replies = threads.filter("thread_size > int(root_captured)")
    roots = threads.filter("root_captured").selectExpr(
        "root_id AS id", "root_id", "0L AS depth", "root_captured", "thread_size"
    )
    return roots.unionByName(
        join_lookup(replies, threads_with_replies, ["root_id"], lookup_bytes)
    )


def _resolve_roots(replies: DataFrame, lookup_bytes: int) -> DataFrame:
    """Return ``(id, root_id, depth)`` for each reply. Resolved replies are not staged again."""
    pointers = replies.selectExpr(
        "id", "parent AS root_id", "1L AS depth", "false AS settled"
    )
    pending = pointers
    pending_bytes = lookup_bytes
    iterations = []
    while True:
        advanced = _jump_to_ancestors(pending, pending_bytes, pointers, lookup_bytes)
        iterations.append(stage(advanced, climbing=expr("count_if(NOT settled)")))
        resolved = union_staged(iterations).filter("settled")
        pending_bytes = iterations[-1].metrics["climbing"] * _REPLY_BYTES
        if not pending_bytes:
            return resolved.drop("settled")
        pending = iterations[-1].frame.filter("NOT settled")
        pointers = resolved.union(pending)


def _jump_to_ancestors(
    pending: DataFrame, pending_bytes: int, pointers: DataFrame, lookup_bytes: int
) -> DataFrame:
    """Run one pointer-jumping iteration, picking the join strategy that moves the least data."""
    ancestors = pointers.toDF("root_id", "further", "distance", "ends")
    jumps = 1
    if fits_broadcast(pointers.sparkSession, lookup_bytes):
        jumps = _BROADCAST_JUMPS
    elif fits_broadcast(pointers.sparkSession, pending_bytes):
        lookup_bytes = pending_bytes
        ancestors = join_lookup(ancestors, pending, ["root_id"], lookup_bytes, "semi")
    for _ in range(jumps):
        pending = join_lookup(
            pending, ancestors, ["root_id"], lookup_bytes, "left"
        ).selectExpr(
            "id",
            "coalesce(further, root_id) AS root_id",
            "depth + coalesce(distance, 0) AS depth",
            "coalesce(ends, true) AS settled",
        )
    return pending
