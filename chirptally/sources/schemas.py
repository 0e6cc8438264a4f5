"""Explicit schemas for the input tables. Schema inference is never used."""

_ENTITIES_TYPE = """STRUCT<
    hashtags: ARRAY<STRUCT<text: STRING, indices: ARRAY<INT>>>,
    user_mentions: ARRAY<STRUCT<screen_name: STRING, id: BIGINT, indices: ARRAY<INT>>>,
    urls: ARRAY<STRUCT<url: STRING, expanded_url: STRING, indices: ARRAY<INT>>>
>"""

_USER_TYPE = """STRUCT<
    screen_name: STRING, name: STRING, location: STRING, verified: BOOLEAN,
    followers_count: BIGINT, friends_count: BIGINT, statuses_count: BIGINT
>"""

TWEETS_SCHEMA = f"""
    id BIGINT, received_at TIMESTAMP, created_at STRING, timestamp_ms STRING,
    text STRING, truncated BOOLEAN, source STRING, lang STRING,
    user_id BIGINT, user {_USER_TYPE},
    in_reply_to_status_id BIGINT, in_reply_to_user_id BIGINT,
    entities {_ENTITIES_TYPE},
    extended_tweet STRUCT<full_text: STRING, entities: {_ENTITIES_TYPE}>
"""

FEED_LINES_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, value STRING"

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "tracked_entities": "entity STRING, profile STRING, list_order INT, aliases ARRAY<STRING>",
    "track_keywords": "keyword STRING, profile STRING",
    "tone_labels": "tweet_id BIGINT, rater_id BIGINT, tone STRING",
}
