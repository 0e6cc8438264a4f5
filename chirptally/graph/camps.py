"""Detect retweet communities (camps) and their distinctive hashtags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from chirptally.functions.text import is_retweet
from chirptally.graph.communities import symmetrize_edges, louvain, with_communities
from chirptally.operators.hashtags import explode_hashtags
from chirptally.plans.joins import join_lookup
from chirptally.plans.ranking import top_per_group
from chirptally.plans.staging import StagedResult, stage, staging_scope


def describe_camps(
    tweets: DataFrame, edges: DataFrame, hashtag_limit: int
) -> DataFrame:
    """Return each account's camp, its within-camp retweet share and the camp's hashtags.

    A camp is labelled by its minimum account ID. ``inside_share`` is the fraction of the account's
    incoming and outgoing retweets that are within its camp.
    """
    inside_share_expr = (
        "sum(IF(source_community = target_community, weight, 0)) / sum(weight)"
    )
    with staging_scope() as retain:
        edges = stage(edges).frame
        members = louvain(edges)
        camps = members.frame.groupBy("community").agg(
            expr("min(node) AS camp"), expr("count(1) AS camp_size")
        )
        camp_hashtags = _get_distinctive_hashtags(tweets, members, camps, hashtag_limit)
        camps = retain(stage(camps.join(camp_hashtags, "community", "left")))
        account_stats = (
            with_communities(symmetrize_edges(edges), members)
            .groupBy(expr("source AS user_id"), expr("source_community AS community"))
            .agg(
                expr("sum(weight) AS retweets"),
                expr(f"{inside_share_expr} AS inside_share"),
            )
        )
        accounts = retain(stage(account_stats))
    return join_lookup(accounts.frame, camps.frame, ["community"], camps.size).select(
        "user_id", "camp", "camp_size", "retweets", "inside_share", "typical_hashtags"
    )


def _get_distinctive_hashtags(
    tweets: DataFrame, members: StagedResult, camps: DataFrame, limit: int
) -> DataFrame:
    """Return each community's most overrepresented hashtags by share of users.

    Count distinct users and exclude retweets, so that a single prolific account or viral tweet
    cannot dominate a camp's results.
    """
    original_posts = tweets.filter(~is_retweet("text")).selectExpr(
        "user_id AS node", "text"
    )
    user_hashtags = explode_hashtags(original_posts).drop("text").distinct()
    member_hashtags = join_lookup(
        stage(user_hashtags).frame, members.frame, ["node"], members.size
    )
    user_counts = stage(member_hashtags.groupBy("community", "hashtag").count())
    overall_counts = user_counts.frame.groupBy("hashtag").agg(
        expr("sum(count) AS overall")
    )
    hashtag_stats = join_lookup(
        user_counts.frame, overall_counts, ["hashtag"], user_counts.size
    )
    hashtag_stats = join_lookup(hashtag_stats, camps, ["community"], members.size)
    expected_count = f"double(overall) * camp_size / {max(members.rows, 1)}"
    scored = hashtag_stats.withColumn(
        "score", expr(f"count * ln(count / ({expected_count}))")
    )
    order = [desc("score"), desc("count"), "hashtag"]
    top_hashtags = top_per_group(
        scored.filter("score >= 0"), ["community"], order, limit
    )
    hashtag_list_expr = (
        "array_join(sort_array(collect_list(struct(rank, hashtag))).hashtag, ' ')"
    )
    return top_hashtags.groupBy("community").agg(
        expr(f"{hashtag_list_expr} AS typical_hashtags")
    )
