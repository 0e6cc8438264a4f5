"""Suggest new keywords and aliases: terms that occur in the same contexts as a tracked name.

Each name has a context vector of the terms it co-occurs with more often than expected by chance
(positive pointwise mutual information, PPMI). A text's *fit* to a name is its cosine similarity
with that vector. A term's similarity is the correlation, over all texts, between the presence of
the term and the fit of the remaining terms. This finds a nickname even if it never appears in the
same tweet as the name. Terms are only paired with names, never with each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, collect_list, desc, explode, expr

from chirptally.functions.text import extract_content_terms
from chirptally.operators.tracking import Subscriptions
from chirptally.plans.joins import join_lookup
from chirptally.plans.ranking import top_per_group
from chirptally.plans.staging import StagedResult, stage, staging_scope

# Added to both observed and expected counts to limit the effect of a single chance co-occurrence.
_SMOOTHING = 2

_KEYWORD_KEYS = ["profile", "keyword"]


def find_similar_terms(posts: StagedResult, names: StagedResult) -> DataFrame:
    """Return ``(name, term, similarity, texts)`` rows from distinct posts and their ``terms``."""
    occurrences = posts.frame.select("terms", explode("terms").alias("term"))
    frequencies = stage(occurrences.groupBy("term").agg(expr("count(1) AS texts")))
    context_vectors = _build_context_vectors(posts, names, frequencies)
    by_text = join_lookup(
        occurrences, context_vectors.frame, ["term"], context_vectors.size
    ).groupBy("terms", "name")
    fit_scores = by_text.agg(expr("sum(weight) / sqrt(size(terms)) AS fit"))
    # Append an empty term to every text, so that its group holds the totals over all texts.
    term_stats = stage(
        fit_scores.selectExpr("*", "explode(array_append(terms, '')) AS term")
        .groupBy("name", "term")
        .agg(
            expr("sum(fit) AS fit"),
            expr("sum(fit * fit) AS squares"),
            expr("sum(1 / sqrt(size(terms))) AS own_part"),
        )
    ).frame
    overall_stats = term_stats.filter("term = ''").selectExpr(
        "name",
        f"fit / {posts.rows} AS mean",
        f"squares - fit * fit / {posts.rows} AS spread",
    )
    joined_stats = term_stats.join(context_vectors.frame, ["name", "term"], "left")
    joined_stats = join_lookup(joined_stats, overall_stats, ["name"], names.size)
    co_moment = "fit - own_part * coalesce(weight, 0) - texts * mean"
    correlation = f"try_divide({co_moment}, sqrt(abs(spread) * texts * (1 - texts / {posts.rows})))"
    return (
        join_lookup(joined_stats, frequencies.frame, ["term"], frequencies.size)
        .selectExpr("name", "term", f"round({correlation}, 6) AS similarity", "texts")
        .filter("similarity > 0")
    )


def _build_context_vectors(
    posts: StagedResult, names: StagedResult, frequencies: StagedResult
) -> StagedResult:
    """Build an L2-normalized PPMI vector for each name, as ``(name, term, weight)`` rows."""
    mentions = posts.frame.select(explode("terms").alias("name"), "terms")
    mentions = join_lookup(mentions, names.frame, ["name"], names.size, "semi")
    pairs = mentions.select("name", explode("terms").alias("term")).filter(
        "name != term"
    )
    cooccurrences = stage(pairs.groupBy("name", "term").count()).frame
    name_probabilities = frequencies.frame.selectExpr(
        "term AS name", f"texts / {max(posts.rows, 1)} AS share"
    )
    cooccurrences = join_lookup(
        cooccurrences, name_probabilities, ["name"], frequencies.size
    )
    cooccurrences = join_lookup(
        cooccurrences, frequencies.frame, ["term"], frequencies.size
    )
    # Leave one co-occurrence out, or rare terms alone would make any text fit the name it contains.
    pmi = expr(f"ln((count - 1 + {_SMOOTHING}) / ((texts - 1) * share + {_SMOOTHING}))")
    ppmi_weights = stage(
        cooccurrences.select("name", "term", pmi.alias("weight")).filter("weight > 0")
    )
    norms = ppmi_weights.frame.groupBy("name").agg(
        expr("sqrt(sum(weight * weight)) AS length")
    )
    weights_with_norms = join_lookup(ppmi_weights.frame, norms, ["name"], names.size)
    return stage(
        weights_with_norms.selectExpr("name", "term", "weight / length AS weight")
    )


def suggest_keywords(
    tweets: DataFrame, entities: DataFrame, subscriptions: Subscriptions, limit: int
) -> DataFrame:
    """Return each tracked name's ``limit`` most similar terms that its profile does not track.

    ``entity`` is the entity that has the name as an alias. ``new_texts`` counts the distinct texts
    that the term would add to the profile's feed as a keyword. ``new_alias`` indicates whether the
    term would add mentions as an alias, and is false if it already contains an existing alias.
    """
    with staging_scope() as keep:
        posts = stage(
            tweets.select(extract_content_terms("text").alias("terms")).distinct()
        )
        subscribed_names = subscriptions.keywords.selectExpr(
            "profile", "lower(keyword) AS name"
        )
        names = stage(subscribed_names.distinct())
        tracked = names.frame.toDF(*_KEYWORD_KEYS)
        candidates = join_lookup(
            find_similar_terms(posts, names), names.frame, ["name"], names.size
        )
        candidates = candidates.withColumn("keyword", expr("replace(term, '#')"))
        untracked = join_lookup(candidates, tracked, _KEYWORD_KEYS, names.size, "anti")
        order = [desc("similarity"), "term"]
        suggestions = stage(top_per_group(untracked, ["profile", "name"], order, limit))
        new_text_counts = _count_untracked_texts(posts, suggestions, names)
        enriched = keep(
            stage(suggestions.frame.join(new_text_counts, _KEYWORD_KEYS, "left"))
        ).frame
    alias_lookup = entities.selectExpr(
        "profile", "entity", "aliases", "explode(aliases) AS name"
    )
    return enriched.join(
        alias_lookup.distinct(), ["profile", "name"], "left"
    ).selectExpr(
        "profile",
        "name",
        "entity",
        "rank",
        "term AS suggestion",
        "IF(startswith(term, '#'), 'hashtag', 'word') AS kind",
        "similarity",
        "texts",
        "coalesce(count, 0) AS new_texts",
        "NOT coalesce(exists(aliases, alias -> contains(term, alias)), true) AS new_alias",
    )


def _count_untracked_texts(
    posts: StagedResult, suggestions: StagedResult, names: StagedResult
) -> DataFrame:
    """Count matching texts per profile and suggested keyword, excluding texts already tracked."""
    keyword_lookup = suggestions.frame.selectExpr(
        *_KEYWORD_KEYS, "false AS tracked"
    ).distinct()
    keyword_lookup = keyword_lookup.union(names.frame.selectExpr("*", "true"))
    keyword_expr = "explode(array_distinct(transform(terms, term -> replace(term, '#')))) AS keyword"
    lookup_bytes = suggestions.size + names.size
    return (
        join_lookup(
            posts.frame.selectExpr("terms", keyword_expr),
            keyword_lookup,
            ["keyword"],
            lookup_bytes,
        )
        .groupBy("terms", "profile")
        .agg(
            bool_or("tracked").alias("tracked"),
            collect_list("keyword").alias("keywords"),
        )
        .filter("NOT tracked")
        .select("profile", explode("keywords").alias("keyword"))
        .groupBy(*_KEYWORD_KEYS)
        .count()
    )
