"""Entity dictionaries and alias matching in text.

An entity gets one mention for each normalized token that contains any of its aliases as a
substring. A token counts once per entity, and can count for several entities.
"""

import re
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    contains,
    explode,
    expr,
    format_string,
    get,
    isnull,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    when,
)

from chirptally.functions.text import normalize_for_matching
from chirptally.plans.columns import with_column_once
from chirptally.plans.joins import broadcast_if_small, fits_broadcast, join_lookup

ALIAS_PATTERN = "[a-z]+"

# Matches any alias and consumes the rest of the token, so that no token is counted twice.
_MENTION_PATTERN = "(?:%s)[^ ]*"

# Up to this many aliases, checking each one against every text is faster than a join.
MAX_INLINE_ALIASES = 64

# Larger dictionaries use alias prefixes of up to this length as the join key.
_PREFIX_LENGTH = 6

# Estimated memory overhead per (entity, alias) pair, excluding string contents.
_ENTRY_BYTES = 128

# Large dictionaries are sharded for the join with summary rows, to avoid a single hot join key.
_ENTITIES_PER_SHARD = 1000


class EntityDictionary(ABC):
    """Base class for matching entity aliases in text.

    ``entries`` has rows ``(entity, profile, aliases)``; ``size`` bounds their size in bytes.
    """

    def __init__(self, entries: DataFrame, size: int) -> None:
        self.entries = entries
        self.size = size

    def mentions(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``entity`` in its ``text``, with ``mentions``."""
        matches = self.find(
            df.withColumn("_form", normalize_for_matching("text")), "_form"
        )
        return matches.select(*df.columns, "entity", "mentions")

    @abstractmethod
    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        """Match entities in the already normalized column ``text_col``.

        Like :meth:`mentions`, but also adds ``profile`` and ``aliases``. It is stateless and
        needs no key in ``df``, so it also works on streaming DataFrames.
        """

    def find_and_keep(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the rows of :meth:`find`, plus every input row with a null ``entity``."""
        return self.find(df, text_col).unionByName(df, allowMissingColumns=True)

    @abstractmethod
    def for_each_entity(self, df: DataFrame, entity_col: str = "entity") -> DataFrame:
        """Repeat each summary row once per entity, so reports include unmentioned entities."""

    def share_out(self, df: DataFrame) -> DataFrame:
        """Expand summary rows with a null ``entity`` to one per entity; pass others through."""
        expanded = self.for_each_entity(df.filter("entity IS NULL").drop("entity"))
        return df.filter("entity IS NOT NULL").unionByName(expanded)


class InlineDictionary(EntityDictionary):
    """A small dictionary compiled into one expression, which avoids tokenization and joins."""

    def __init__(
        self, entries: DataFrame, size: int, collected_entries: list[Row]
    ) -> None:
        super().__init__(entries, size)
        self._listed = collected_entries

    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        return self.find_and_keep(df, text_col).filter("entity IS NOT NULL")

    def find_and_keep(self, df: DataFrame, text_col: str) -> DataFrame:
        predicates, count_cases, alias_arrays = [], [], []
        for index, entry in enumerate(self._listed):
            quoted = [f"'{alias}'" for alias in entry.aliases]
            predicates.append(
                " OR ".join(f"contains(`{text_col}`, {alias})" for alias in quoted)
            )
            pattern = _MENTION_PATTERN % "|".join(entry.aliases)
            count_cases.append(
                f"WHEN {index} THEN regexp_count(`{text_col}`, '{pattern}')"
            )
            alias_arrays.append(f"array({', '.join(quoted)})")
        match_flags = f"array({', '.join(predicates)}, true)"
        exploded = df.selectExpr("*", f"posexplode({match_flags}) AS (_index, _named)")
        match_cols = {
            "entity": get(lit([entry.entity for entry in self._listed]), "_index"),
            "profile": get(lit([entry.profile for entry in self._listed]), "_index"),
            "aliases": expr(f"get(array({', '.join(alias_arrays)}), _index)"),
            "mentions": expr(f"bigint(CASE _index {' '.join(count_cases)} END)"),
        }
        return (
            exploded.filter("_named").withColumns(match_cols).drop("_index", "_named")
        )

    def for_each_entity(self, df: DataFrame, entity_col: str = "entity") -> DataFrame:
        return df.withColumn(
            entity_col, explode(lit([entry.entity for entry in self._listed]))
        )

    def share_out(self, df: DataFrame) -> DataFrame:
        all_entities = when(
            isnull("entity"), lit([entry.entity for entry in self._listed])
        )
        return df.withColumn("entity", explode(all_entities.otherwise(array("entity"))))


class JoinedDictionary(EntityDictionary):
    """A dictionary of any size, matched by joining character n-grams to alias prefixes.

    The cost per text depends on its length and its matches, not on the size of the dictionary.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._index = entries.withColumn("_alias", explode(array_distinct("aliases")))
        self._index = self._index.withColumn(
            "_piece", left("_alias", lit(_PREFIX_LENGTH))
        )
        stats = self._index.selectExpr(
            "count(1) AS aliases",
            f"sum({_ENTRY_BYTES} + octet_length(concat_ws('', entity, profile, aliases))) AS size",
            "collect_set(length(_piece)) AS lengths",
            rf"min(IF(_alias RLIKE r'\A{ALIAS_PATTERN}\z', NULL, _alias)) AS invalid",
        ).first()
        if stats.invalid is not None:
            raise _invalid_alias_error(stats.invalid)
        super().__init__(entries, stats.size or 0)
        self._lengths = sorted(stats.lengths) or [_PREFIX_LENGTH]
        self._shards = stats.aliases // _ENTITIES_PER_SHARD + 1

    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        ngrams = [
            regexp_extract_all(text_col, lit(f"(?=([a-z]{{{length}}}))"), 1)
            for length in self._lengths
        ]
        # Evaluate ``text_col`` once, or the join's null check would normalize every text again.
        normalized = with_column_once(df, text_col, col(text_col))
        probes = normalized.withColumn(
            "_piece", explode(array_distinct(concat(*ngrams)))
        )
        candidates = join_lookup(probes, self._index, ["_piece"], self.size)
        matches = candidates.filter(contains(text_col, "_alias"))
        # Keep only each entity's first matching alias. This deduplicates to one row per text and
        # entity without a shuffle.
        is_first_alias = first_matching_alias(text_col) == col("_alias")
        pattern = format_string(_MENTION_PATTERN, array_join("aliases", "|"))
        mentions = regexp_count(text_col, pattern).cast("bigint").alias("mentions")
        deduplicated = with_column_once(matches, "_speaks", is_first_alias).filter(
            "_speaks"
        )
        return deduplicated.select(
            *df.columns, "entity", "profile", "aliases", mentions
        )

    def for_each_entity(self, df: DataFrame, entity_col: str = "entity") -> DataFrame:
        entities = self.entries.selectExpr(
            f"entity AS `{entity_col}`", f"pmod(hash(entity), {self._shards}) AS _shard"
        )
        sharded = df.withColumn(
            "_shard", expr(f"explode(sequence(0, {self._shards - 1}))")
        )
        return sharded.join(broadcast_if_small(entities, self.size), "_shard").drop(
            "_shard"
        )


def load_dictionary(entities: DataFrame, *profiles: str) -> EntityDictionary:
    """Load the given profiles' entities, choosing a matching strategy by dictionary size."""
    entries = entities.filter(col("profile").isin(*profiles))
    entries = entries.select("entity", "profile", "aliases")
    collected = entries.take(MAX_INLINE_ALIASES + 1)
    aliases = [alias for entry in collected for alias in entry.aliases]
    for alias in aliases:
        if not re.fullmatch(ALIAS_PATTERN, alias or ""):
            raise _invalid_alias_error(alias)
    size = _ENTRY_BYTES * len(aliases) + sum(
        len(entry.entity.encode()) for entry in collected
    )
    can_inline = 0 < len(aliases) <= MAX_INLINE_ALIASES and all(
        entry.aliases for entry in collected
    )
    if can_inline and fits_broadcast(entities.sparkSession, size):
        return InlineDictionary(entries, size, collected)
    return JoinedDictionary(entries)


def first_matching_alias(text_col: str) -> Column:
    """Return the first of a row's ``aliases`` that occurs in ``text_col``."""
    return expr(
        f"get(filter(aliases, spelling -> contains(`{text_col}`, spelling)), 0)"
    )


def _invalid_alias_error(alias: str | None) -> ValueError:
    return ValueError(
        f"alias {alias!r} must be made of the letters a-z, without accents"
    )
