"""SQL fragments shared by the DuckDB reference queries.

They do not reuse the library's lookup tables or regex patterns, so they can expose bugs in them.
"""


def fold_text_sql(text: str) -> str:
    """Build an expression that strips accents and normalizes punctuation in ``text``."""
    base_letter = (
        "if(strip_accents(letter) SIMILAR TO '[A-Za-z]', strip_accents(letter), letter)"
    )
    unaccented = f"list_aggregate([{base_letter} FOR letter IN string_split({text}, '')], 'string_agg', '')"
    normalized = f"""translate({unaccented}, '‘’“”', '''''""')"""
    return rf"replace(replace(regexp_replace({normalized}, '\pM', '', 'g'), 'ß', 'ss'), '…', '...')"


def window_start_sql(window_seconds: int) -> str:
    """Build an expression for the start of the window containing ``received_at``."""
    return f"(epoch_us(received_at) // {window_seconds * 1_000_000} * {window_seconds})"


def entities_sql(profile: str) -> str:
    """Build a subquery that selects a profile's entities and their aliases."""
    return f"(SELECT entity, aliases FROM tracked_entities WHERE profile = '{profile}')"


def hashtag_uses_sql(source: str) -> str:
    """Build a subquery that explodes ``source`` into one row per ``hashtag`` occurrence."""
    tokens_sql = f"SELECT *, unnest(string_split(text, ' ')) AS hashtag FROM {source}"
    return f"(SELECT * FROM ({tokens_sql}) WHERE starts_with(hashtag, '#'))"


def entity_matches_sql(source: str, profile: str) -> str:
    """Build a subquery that counts ``tokens`` and ``mentions`` for each text and entity pair."""
    return f"""(
        SELECT posts.*, entity, len(clean) AS tokens,
               len([token FOR token IN clean IF {CONTAINS_ALIAS}]) AS mentions
        FROM (SELECT *, {CLEAN_TOKENS} AS clean FROM {source} WHERE text IS NOT NULL) posts,
             {entities_sql(profile)}
    )"""


def mentions_sql(source: str, profile: str) -> str:
    """Build a subquery with one row per ``source`` row and mentioned entity."""
    return f"(SELECT * FROM {entity_matches_sql(source, profile)} WHERE mentions > 0)"


def tracked_rows_sql(source: str, profile: str) -> str:
    """Build a subquery that filters ``source`` to rows matching any of a profile's keywords."""
    keywords_sql = (
        f"SELECT list(lower(keyword)) FROM track_keywords WHERE profile = '{profile}'"
    )
    return f"(SELECT * FROM {source} WHERE list_has_any({WORDS}, ({keywords_sql})))"


def timeline_sql(window_seconds: int) -> str:
    """Build a subquery with the ``cycle`` and ``window_start`` of every window in the archive."""
    window_start = window_start_sql(window_seconds)
    return f"""(
        SELECT row_number() OVER (ORDER BY window_start) AS cycle, window_start
        FROM (SELECT unnest(generate_series(min({window_start}), max({window_start}), {window_seconds}))
              AS window_start FROM tweets)
    )"""


def mention_series_sql(profile: str, window_seconds: int) -> str:
    """Build a subquery with zero-filled ``mentions`` for every entity and archive window."""
    return f"""(
        SELECT entity, cycle, window_start, coalesce(mentions, 0) AS mentions
        FROM (SELECT * FROM {timeline_sql(window_seconds)}, {entities_sql(profile)})
        LEFT JOIN (
            SELECT {window_start_sql(window_seconds)} AS window_start, entity, sum(mentions)::BIGINT AS mentions
            FROM {mentions_sql("tweets", profile)} GROUP BY ALL
        ) USING (window_start, entity)
    )"""


def json_integer_sql(path: str) -> str:
    """Build an expression for the JSON value at ``path`` in ``document``, null unless an integer."""
    is_integer = f"json_type(document, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(document ->> '{path}' AS BIGINT) END"


CLEAN_TOKENS = (
    f"""string_split(lower({fold_text_sql("translate(text, '#'',.', '')")}), ' ')"""
)

WORDS = f"regexp_extract_all(lower({fold_text_sql('text')}), '[a-z0-9_]+')"

FLAG_TOKENS = f"string_split(replace({fold_text_sql('text')}, '#', ''), ' ')"

CONTAINS_ALIAS = "list_bool_or([contains(token, spelling) FOR spelling IN aliases])"

EVENT_MS = r"""CASE
    WHEN regexp_full_match(timestamp_ms, '[0-9]{13}') THEN try_cast(timestamp_ms AS BIGINT)
    WHEN regexp_full_match(created_at, '([A-Z][a-z][a-z] ){2}\d\d \d\d:\d\d:\d\d [-+]\d{4} \d{4}')
        THEN epoch_ms(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y'))
END"""

TWEETS_WITH_EVENT_TIME = (
    f"(FROM (SELECT *, {EVENT_MS} AS event_ms FROM tweets) WHERE event_ms IS NOT NULL)"
)

PARSED_LINES = """(
    SELECT *, document ->> '$.text' AS text,
           CASE WHEN document IS NULL THEN 'malformed'
                WHEN text IS NULL THEN 'no_text' END AS reason
    FROM (
        SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\\s*[{]') THEN value END
            AS document
        FROM feed_lines
    )
)"""

ACCEPTED_LINES = f"""(
    SELECT *, {EVENT_MS} AS event_ms
    FROM (
        SELECT line_id, received_at, value, text,
               {json_integer_sql("$.id")} AS id,
               {json_integer_sql("$.user.followers_count")} AS followers,
               document ->> '$.created_at' AS created_at,
               document ->> '$.timestamp_ms' AS timestamp_ms,
               CASE WHEN json_type(document, '$.entities.hashtags') = 'ARRAY'
                    THEN [item ->> '$.text'
                          FOR item IN json_extract(document, '$.entities.hashtags[*]')]
               END AS hashtags
        FROM {PARSED_LINES} WHERE reason IS NULL
    )
)"""
