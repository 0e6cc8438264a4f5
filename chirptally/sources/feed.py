"""Streaming sources for the raw feed and parsing of its JSON lines into typed tweets."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    exists,
    expr,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from chirptally.functions.times import event_ms
from chirptally.plans.columns import with_column_once
from chirptally.sources.tables import stream_files

MALFORMED = "malformed"
NO_TEXT = "no_text"

# The declared schema of a line. STRING accepts any JSON value and returns it as text. Hashtags are
# also read as strings, so that one invalid element does not null out the whole array.
_MEMBER_TYPES = {
    "id": "BIGINT",
    "created_at": "STRING",
    "timestamp_ms": "STRING",
    "text": "STRING",
    "user": "STRUCT<followers_count: BIGINT>",
    "entities": "STRUCT<hashtags: ARRAY<STRING>>",
    "limit": "STRING",
    "delete": "STRUCT<status: STRUCT<id: BIGINT>>",
}

# Maps each optional output field to the JSON members it is read from.
_FIELD_MEMBERS = {
    "id": ("id",),
    "created_at": ("created_at",),
    "timestamp_ms": ("timestamp_ms",),
    "event_ms": ("timestamp_ms", "created_at"),
    "followers": ("user",),
    "hashtags": ("entities",),
    "limit_notice": ("limit",),
    "deleted_id": ("delete",),
}

# A random JSON key, so that input lines cannot spoof it.
_SENTINEL = f"seal{uuid.uuid4().hex[:16]}"

# Matches numbers that Spark's parser may have normalized from a different form in the input.
_NORMALIZED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
_MAX_NORMALIZED_NUMBER_LENGTH = 26

_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def stream_file_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed lines from a folder of text files, adding an ingestion timestamp."""
    lines = stream_files(spark, path, "text", "value STRING", files_per_batch)
    return _as_feed_lines(lines, current_timestamp())


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream feed lines from a TCP socket, adding an arrival timestamp.

    The socket source uses a single connection and is not replayable, so it suits short live
    sessions. Use the file source when data loss is unacceptable.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return _as_feed_lines(reader.load(), col("timestamp"))


def _as_feed_lines(lines: DataFrame, received_at: Column) -> DataFrame:
    line_id = lit(None).cast("bigint")
    return lines.select(
        line_id.alias("line_id"), received_at.alias("received_at"), "value"
    )


def decode_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Add ``text``, ``reason`` and the requested ``fields`` to every line, valid or not.

    ``reason`` is null for a JSON object with non-null text, ``no_text`` for any other JSON object
    and ``malformed`` otherwise. ``fields`` may include ``id``, ``created_at``, ``timestamp_ms``,
    ``event_ms``, ``followers``, ``hashtags``, ``limit_notice`` and ``deleted_id``. Missing values
    and type mismatches yield null. JSON members that no field needs are skipped during parsing.
    """
    members = {"text"}.union(*(_FIELD_MEMBERS[field] for field in fields))
    parsed = with_column_once(lines, "_line", _parse_json(members))
    is_valid = _is_parsed_cleanly(col("_line"))
    if any(_MEMBER_TYPES[member] != "STRING" for member in members):
        # Spark marks both type mismatches and malformed JSON as corrupt records. Reparse only
        # those few lines without the typed members to distinguish the two cases.
        is_valid = is_valid | exists(array(_parse_json({"text"})), _is_parsed_cleanly)
    parsed = with_column_once(
        parsed, "_tweet", when(is_valid, get(f"_line.{_SENTINEL}", 0))
    )
    reason = when(isnull("_tweet"), MALFORMED).when(isnull("_tweet.text"), NO_TEXT)
    columns = {"text": _extract_raw_string("text"), "reason": reason}
    columns |= {field: _extract_field(field) for field in fields}
    return parsed.withColumns(columns).drop("_line", "_tweet")


def _parse_json(members: set[str]) -> Column:
    """Parse ``value`` inside an envelope, since Spark ignores content after a top-level object.

    The envelope wraps the line and a sentinel in an array. The sentinel is the second element only
    if the line is exactly one JSON value, and a line cannot spoof it or start a new envelope.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), "value", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    members_ddl = ", ".join(
        f"`{member}`: {_MEMBER_TYPES[member]}" for member in sorted(members)
    )
    schema = f"{_SENTINEL} ARRAY<STRUCT<{members_ddl}, {_SENTINEL}: BOOLEAN>>, corrupt STRING"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_parsed_cleanly(line: Column) -> Column:
    return get(line[_SENTINEL], 1)[_SENTINEL] & isnull(line["corrupt"])


def _extract_raw_string(member: str) -> Column:
    """Extract a JSON member as a string, preserving number formatting such as ``1.50``.

    Only the rare lines whose value looks like a normalized number are reparsed, with numbers quoted.
    """
    parsed_col = f"_tweet.{member}"
    quoted_json = f"""regexp_replace(value, r'{_STRING_OR_NUMBER_PATTERN}', '"$1$2"')"""
    needs_reparse = f"octet_length({parsed_col}) <= {_MAX_NORMALIZED_NUMBER_LENGTH} AND {parsed_col} RLIKE r'{_NORMALIZED_NUMBER_PATTERN}'"
    return expr(
        f"IF({needs_reparse}, get_json_object({quoted_json}, '$.{member}'), {parsed_col})"
    )


def _extract_field(name: str) -> Column:
    match name:
        case "event_ms":
            return event_ms("_tweet.timestamp_ms", "_tweet.created_at")
        case "created_at" | "timestamp_ms":
            return _extract_raw_string(name)
        case "followers":
            return col("_tweet.user.followers_count")
        case "hashtags":
            hashtags = col("_tweet.entities.hashtags")
            return transform(
                hashtags, lambda element: get_json_object(element, "$.text")
            )
        case "limit_notice":
            return isnotnull("_tweet.limit")
        case "deleted_id":
            return col("_tweet.delete.status.id")
        case _:
            return col(f"_tweet.{name}")


def get_accepted_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the lines that contain a valid tweet, with ``text`` and the requested ``fields``."""
    return decode_lines(lines, *fields).filter("reason IS NULL").drop("reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that contain no valid tweet, with their rejection ``reason``."""
    return decode_lines(lines).filter("reason IS NOT NULL").drop("text")


def without_accepted_values(decoded_lines: DataFrame) -> DataFrame:
    """Null out the raw ``value`` of accepted lines to reduce the size of a cached feed."""
    return decoded_lines.withColumn("value", expr("IF(reason IS NULL, NULL, value)"))
