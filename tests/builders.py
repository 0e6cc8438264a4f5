"""Row builders for small input tables. All names and texts in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Epoch seconds aligned to a window, report and hour boundary in every profile.
ORIGIN = 1_715_724_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ENTITIES_TYPE = pa.struct(
    {
        "hashtags": pa.list_(pa.struct({"text": pa.string()})),
        "user_mentions": pa.list_(pa.struct({"id": pa.int64()})),
    }
)
_USER_TYPE = pa.struct(
    {"screen_name": pa.string(), "verified": pa.bool_(), "followers_count": pa.int64()}
)
_SCHEMAS = {
    "tweets": {
        "id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "created_at": pa.string(),
        "timestamp_ms": pa.string(),
        "text": pa.string(),
        "lang": pa.string(),
        "user_id": pa.int64(),
        "user": _USER_TYPE,
        "in_reply_to_status_id": pa.int64(),
        "entities": _ENTITIES_TYPE,
        "extended_tweet": pa.struct({"full_text": pa.string()}),
    },
    "feed_lines": {
        "line_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "value": pa.string(),
    },
    "tracked_entities": {
        "entity": pa.string(),
        "profile": pa.string(),
        "aliases": pa.list_(pa.string()),
    },
    "track_keywords": {"keyword": pa.string(), "profile": pa.string()},
    "tone_labels": {
        "tweet_id": pa.int64(),
        "rater_id": pa.int64(),
        "tone": pa.string(),
    },
}

ALIASES = {
    "candidates": [["almar"], ["brenes"], ["cossio"], ["nunca"]],
    "parties": [
        ["faro", "almar"],
        ["uu", "brenes"],
        ["olmo", "cossio"],
        ["nadie", "nunca"],
    ],
    "watchlist": [
        ["mar", "almar", "a"],
        ["brenesvive", "brenesvence"],
        ["ossi", "almar", "ossi"],
    ],
}

KEYWORDS = {
    "candidates": ["almar", "Almar", "Brenes", "cossio", "nunca"],
    "parties": ["faro", "Faro", "UU", "uu", "olmo", "almar", "almar"],
}

_DEFAULT_ROWS = {
    "tracked_entities": [
        {"entity": aliases[0], "profile": profile, "aliases": aliases}
        for profile, entities in ALIASES.items()
        for aliases in entities
    ],
    "track_keywords": [
        {"keyword": keyword, "profile": profile}
        for profile, keywords in KEYWORDS.items()
        for keyword in keywords
    ],
}


def at(seconds: float) -> datetime:
    """Return the UTC datetime ``seconds`` after ``ORIGIN``."""
    return datetime.fromtimestamp(ORIGIN, UTC) + timedelta(seconds=seconds)


def timestamp_ms_at(seconds: float) -> str:
    """Return the ``timestamp_ms`` value for ``seconds`` after ``ORIGIN``."""
    return str(ORIGIN * 1000 + round(seconds * 1000))


def tweet(tweet_id: int, seconds: float, text: str | None, **fields: object) -> dict:
    """Build a ``tweets`` row with event and arrival times ``seconds`` after ``ORIGIN``."""
    timestamps = {"received_at": at(seconds), "timestamp_ms": timestamp_ms_at(seconds)}
    return {"id": tweet_id, "text": text, "user_id": 1} | timestamps | fields


def retweet(tweet_id: int, user_id: int, author_id: int) -> dict:
    """Build a ``tweets`` row in which ``user_id`` retweets ``author_id``."""
    entities = {"user_mentions": [{"id": author_id}]}
    return tweet(
        tweet_id, 0, f"RT @u{author_id}: hola", user_id=user_id, entities=entities
    )


def line(line_id: int, seconds: float, payload: str | dict) -> dict:
    """Build a ``feed_lines`` row, encoding a dict payload as JSON."""
    encoded = (
        payload
        if isinstance(payload, str)
        else json.dumps(payload, ensure_ascii=line_id % 2 == 0)
    )
    return {"line_id": line_id, "received_at": at(seconds), "value": encoded}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for the two lookup tables."""
    for table_name in _SCHEMAS:
        append_rows(
            data_dir,
            table_name,
            tables.get(table_name, _DEFAULT_ROWS.get(table_name, [])),
        )
    return str(data_dir)


def append_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a file to a table so that a running stream never reads a partial write."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_incoming"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table_name])), temp_path
    )
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
