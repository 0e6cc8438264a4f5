"""Keyword subscriptions that determine which tweets each profile receives.

A tweet is *tracked* if one of its words matches a keyword, ignoring case and accents. It is an
*exact* match if, after stripping accents and ``#``, one of its tokens matches a keyword
case-sensitively. Exact matches are only reported and are not used for filtering.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    lower,
    sha2,
)

from chirptally.functions.text import normalize_text, extract_words_from_normalized
from chirptally.plans.joins import fits_broadcast, join_lookup
from chirptally.plans.staging import stage

KEYWORD_PATTERN = "[A-Za-z0-9_]+"

# Up to this many keywords are inlined into an expression; longer lists use a join.
MAX_INLINE_KEYWORDS = 1000

# Up to this many keywords, searching for each one is faster than tokenizing the text.
_MAX_SEARCHED_KEYWORDS = 24


class Subscriptions:
    """The ``(keyword, profile)`` rows for the given profiles, or for all profiles by default."""

    def __init__(self, keywords: DataFrame, *profiles: str) -> None:
        self.keywords = (
            keywords.filter(col("profile").isin(*profiles)) if profiles else keywords
        )
        keyword_rows = self.keywords.take(MAX_INLINE_KEYWORDS + 1)
        self._few = len(keyword_rows) <= MAX_INLINE_KEYWORDS
        is_invalid = rf"NOT coalesce(keyword RLIKE r'\A{KEYWORD_PATTERN}\z', false)"
        for row in (
            keyword_rows if self._few else self.keywords.filter(is_invalid).take(1)
        ):
            if not re.fullmatch(KEYWORD_PATTERN, row.keyword or ""):
                raise ValueError(
                    f"keyword {row.keyword!r} must be one word without accents"
                )
        self._spellings: dict[str, set[str]] = defaultdict(set)
        for row in keyword_rows:
            self._spellings[row.profile].add(row.keyword)
        self._size = sum(len(row.keyword) + len(row.profile) for row in keyword_rows)

    def hits(self, df: DataFrame) -> DataFrame:
        """Add ``profile`` and its sorted, lowercase ``keywords`` and ``exact`` matches in ``text``.

        Every input row is returned at least once, and at most once per profile. The arrays are
        empty or null when nothing matches. Streams are matched per micro-batch.
        """
        if self._few and fits_broadcast(df.sparkSession, self._size):
            return self._compiled_hits(df)
        return self._joined_hits(df)

    def tracked(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and profile that tracks it, with the matched ``keywords``."""
        return self.hits(df).filter("size(keywords) > 0").drop("exact")

    def _compiled_hits(self, df: DataFrame) -> DataFrame:
        """Match each text once against all inlined keywords, then split the matches by profile."""
        keyword_sets = list(self._spellings.values()) or [set()]
        all_keywords = set().union(*keyword_sets)
        matches_df = df.withColumn("_folded", normalize_text("text")).withColumn(
            "_lower", lower("_folded")
        )
        exact_sql = f"array_intersect(split(replace(_folded, '#'), ' '), {_literal_array_sql(all_keywords)})"
        matches_df = matches_df.withColumns(
            {
                "_words": _candidate_words("_lower", _distinct_lowercase(all_keywords)),
                "_tokens": expr(exact_sql),
            }
        )

        profiles = lit(list(self._spellings)).cast("array<string>")
        profile_index_sql = f"explode(IF(text IS NULL, array(NULL), sequence(0, {len(keyword_sets) - 1})))"
        profile_keywords_sql = ", ".join(
            _literal_array_sql(_distinct_lowercase(keywords))
            for keywords in keyword_sets
        )
        profile_exact_sql = f"array_intersect(get(array({', '.join(map(_literal_array_sql, keyword_sets))}), _at), _tokens)"
        return matches_df.withColumn("_at", expr(profile_index_sql)).select(
            *df.columns,
            get(profiles, "_at").alias("profile"),
            expr(
                f"array_intersect(get(array({profile_keywords_sql}), _at), _words) AS keywords"
            ),
            expr(
                f"sort_array(array_distinct(transform({profile_exact_sql}, t -> lower(t)))) AS exact"
            ),
        )

    def _joined_hits(self, df: DataFrame) -> DataFrame:
        """Join the tokens of each distinct text to the keywords, then join the matches to ``df``."""
        normalized_df = (
            df.select("text").distinct().withColumn("folded", normalize_text("text"))
        )
        candidates_df = normalized_df.withColumns(
            {
                "_text_key": sha2("text", 256),
                "words": extract_words_from_normalized(lower("folded")),
                "tokens": expr("split(replace(folded, '#'), ' ')"),
            }
        ).selectExpr(
            "_text_key",
            """inline(array_union(
                transform(words, word -> named_struct('form', word, 'spelled', false)),
                transform(tokens, token -> named_struct('form', token, 'spelled', true))
            ))""",
        )
        staged_keywords = stage(
            self.keywords.selectExpr(
                "profile",
                "lower(keyword) AS keyword",
                "stack(2, lower(keyword), false, keyword, true) AS (form, spelled)",
            ).distinct()
        )
        matches_df = join_lookup(
            stage(candidates_df).frame,
            staged_keywords.frame,
            ["form", "spelled"],
            staged_keywords.size,
        )
        staged_matches = stage(
            matches_df.groupBy("_text_key", "profile").agg(
                expr("sort_array(collect_set(IF(spelled, NULL, keyword))) AS keywords"),
                expr("sort_array(collect_set(IF(spelled, keyword, NULL))) AS exact"),
            )
        )
        keyed_df = df.withColumn("_text_key", sha2("text", 256))
        joined_df = join_lookup(
            keyed_df, staged_matches.frame, ["_text_key"], staged_matches.size, "left"
        )
        return joined_df.drop("_text_key")


def keyword_yield(tweets: DataFrame, subscriptions: Subscriptions) -> DataFrame:
    """Count tracked tweets, sole-keyword matches and exact matches per profile and keyword."""
    matches_df = subscriptions.hits(tweets.select("text"))
    flags_df = matches_df.withColumn(
        "keyword", explode(array_union("keywords", "exact"))
    ).selectExpr(
        "profile",
        "keyword",
        "array_contains(keywords, keyword) AS tracked",
        "keywords = array(keyword) AS sole",
        "array_contains(exact, keyword) AS flagged",
    )
    keywords_df = subscriptions.keywords.selectExpr(
        "profile", "lower(keyword) AS keyword"
    )
    return (
        flags_df.unionByName(keywords_df, allowMissingColumns=True)
        .groupBy("profile", "keyword")
        .agg(*(count_if(name).alias(name) for name in ("tracked", "sole", "flagged")))
    )


def _candidate_words(text_col: str, keywords: list[str]) -> Column:
    """Return words from ``text_col``, including all that match ``keywords``. May contain nulls."""
    if len(keywords) > _MAX_SEARCHED_KEYWORDS:
        return extract_words_from_normalized(text_col)
    # The substring check rules out most texts before the slower regex runs.
    match_exprs = (
        rf"IF(contains({text_col}, '{word}') AND {text_col} RLIKE r'{word}(?<!\w{word})(?!\w)', "
        f"'{word}', NULL)"
        for word in keywords
    )
    return expr(_string_array_sql(match_exprs))


def _distinct_lowercase(words: Iterable[str]) -> list[str]:
    return sorted({word.lower() for word in words})


def _string_array_sql(exprs: Iterable[str]) -> str:
    return f"CAST(array({', '.join(exprs)}) AS ARRAY<STRING>)"


def _literal_array_sql(words: Iterable[str]) -> str:
    return _string_array_sql(f"'{word}'" for word in sorted(words))
