"""Match retweets to their original posts.

A retweet mentions an author and quotes a post in full or truncated. To avoid comparing it with
every post by that author, both sides use a hash of the quoted text as the join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_replace, rlike

from chirptally.functions.text import RETWEET_PREFIX, is_retweet
from chirptally.plans.joins import join_lookup
from chirptally.plans.ranking import rank_all
from chirptally.plans.running import with_preceding_max
from chirptally.plans.staging import StagedResult, stage, staging_scope

_RETWEET_HEADER_PATTERN = rf"\A{RETWEET_PREFIX}[A-Za-z0-9_]+: "

# Sentinel length indicating that the full text is quoted.
_FULL_TEXT_LENGTH = -1

# IDs are sparse, so the running maximum over them uses nested blocks.
_ID_BLOCKS = [1 << 22, 1 << 42]


def retweet_cascades(tweets: DataFrame) -> DataFrame:
    """Return ``original_id``, ``position``, ``cascade_size`` and ``delay_ms`` for each retweet ID.

    The original is the latest earlier post by the first mentioned account whose full text matches
    the quote. ``position`` is the rank among the original's retweets and ``cascade_size`` is their
    count. ``delay_ms`` is the time between the first arrivals of the original and the retweet.
    All four columns are null if no original is found.
    """
    with staging_scope() as retain:
        quotes = stage(_extract_quotes(tweets))
        matches = _find_latest_prior_posts(
            quotes, stage(_get_candidate_originals(tweets, quotes))
        )
        all_retweets = matches.union(quotes.frame.selectExpr("id", "bigint(NULL)"))
        latest_matches = all_retweets.groupBy("id").agg(
            F.max("original_id").alias("original_id")
        )
        retweets = retain(stage(latest_matches))
    arrivals = tweets.groupBy("id").agg(
        expr("unix_millis(min(received_at)) AS arrived")
    )
    matched = retweets.frame.filter("original_id IS NOT NULL")
    sizes = matched.groupBy("original_id").agg(expr("count(1) AS cascade_size"))
    originals = stage(sizes.join(arrivals.toDF("original_id", "began"), "original_id"))
    ranked = rank_all(matched, ["original_id"], ["id"])
    enriched = (
        join_lookup(ranked, originals.frame, ["original_id"], originals.size)
        .join(arrivals, "id")
        .selectExpr(
            "id",
            "original_id",
            "rank AS position",
            "cascade_size",
            "arrived - began AS delay_ms",
        )
    )
    unmatched = retweets.frame.filter("original_id IS NULL")
    return enriched.unionByName(unmatched, allowMissingColumns=True)


def _extract_quotes(tweets: DataFrame) -> DataFrame:
    """Return ``(id, author, length, quote)`` with the length and hash of each retweet's quote."""
    bodies = tweets.filter(
        is_retweet("text") & rlike("text", lit(_RETWEET_HEADER_PATTERN))
    ).select(
        "id",
        expr("get(entities.user_mentions.id, 0) AS author"),
        regexp_replace("text", _RETWEET_HEADER_PATTERN, "").alias("content"),
    )
    length = expr(
        f"IF(endswith(content, '…'), length(content) - 1, {_FULL_TEXT_LENGTH})"
    )
    return _with_quote_hash(bodies.withColumn("length", length)).drop("content")


def _get_candidate_originals(tweets: DataFrame, quotes: StagedResult) -> DataFrame:
    """Return ``(quote, id)``, hashing each post at every length at which its author is quoted."""
    posts = tweets.filter(~is_retweet("text")).selectExpr(
        "id", "user_id AS author", "coalesce(extended_tweet.full_text, text) AS content"
    )
    lengths = stage(quotes.frame.select("author", "length").distinct())
    candidates = join_lookup(posts, lengths.frame, ["author"], lengths.size)
    return _with_quote_hash(candidates.filter("length <= length(content)")).select(
        "quote", "id"
    )


def _with_quote_hash(df: DataFrame) -> DataFrame:
    quoted_text = f"IF(length = {_FULL_TEXT_LENGTH}, content, left(content, length))"
    digest = f"unhex(sha2(concat(author, ' ', length, ' ', {quoted_text}), 256))"
    return df.withColumn("quote", expr(digest))


def _find_latest_prior_posts(quotes: StagedResult, posts: StagedResult) -> DataFrame:
    """Return ``(id, original_id)`` with each retweet's latest matching post that has a lower ID."""
    id_ranges = posts.frame.groupBy("quote").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    joined = stage(
        join_lookup(
            quotes.frame.select("quote", "id"), id_ranges, ["quote"], posts.size
        ),
        between=expr("count_if(first < id AND id <= last)"),
    )
    direct_matches = joined.frame.filter("last < id").selectExpr(
        "id", "last AS original_id"
    )
    if not joined.metrics["between"]:
        return direct_matches
    # The author reposted the same text after the retweet, so use a running max as an as-of join.
    unresolved = joined.frame.filter("first < id AND id <= last").select("quote", "id")
    candidates = join_lookup(
        posts.frame,
        unresolved.select("quote").distinct(),
        ["quote"],
        joined.size,
        "semi",
    )
    events = candidates.selectExpr("*", "id AS posted", "false AS asked").union(
        unresolved.selectExpr("*", "NULL", "true")
    )
    timeline = events.groupBy("quote", "id").agg(
        expr("max(posted) AS posted"), expr("bool_or(asked) AS asked")
    )
    as_of = with_preceding_max(
        stage(timeline).frame, ["quote"], "id", "posted", "original_id", _ID_BLOCKS
    )
    return direct_matches.union(as_of.filter("asked").select("id", "original_id"))
