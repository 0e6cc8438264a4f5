"""A census of the fields in the raw feed, for noticing schema drift before it spoils decoding."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chirptally.plans.shipping import ship_package
from chirptally.plans.staging import stage
from chirptally.sources.feed import MALFORMED, decode_lines

ROOT = "$"

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_FIELD_STATS_SCHEMA = """
    kind STRING, path STRING, json_type STRING,
    occurrences BIGINT, lines BIGINT, first BIGINT, last BIGINT
"""


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Per ``kind`` of line, ``path`` and ``json_type``: how often it occurs, and since when.

    A JSON object with a text is a ``tweet`` and any other is ``other``; the rest is left out. Paths
    are written like ``$.entities.hashtags[].text``. ``share`` is of the lines of that kind.
    """
    ship_package(lines.sparkSession)
    objects = decode_lines(lines).filter(f"reason IS DISTINCT FROM '{MALFORMED}'")
    tallies = objects.selectExpr(
        "IF(reason IS NULL, 'tweet', 'other') AS kind",
        "unix_micros(received_at) AS time",
        "make_valid_utf8(value) AS value",
    ).mapInArrow(_tally, _FIELD_STATS_SCHEMA)
    fields = stage(
        tallies.groupBy("kind", "path", "json_type").agg(
            expr("sum(occurrences) AS occurrences"),
            expr("sum(lines) AS lines"),
            expr("timestamp_micros(min(first)) AS first_seen"),
            expr("timestamp_micros(max(last)) AS last_seen"),
        ),
        # No field is in more lines than the root, which every line has.
        tweet=expr("coalesce(max(IF(kind = 'tweet', lines, NULL)), 1)"),
        other=expr("coalesce(max(IF(kind = 'other', lines, NULL)), 1)"),
    )
    share = "lines / IF(kind = 'tweet', {tweet}, {other}) AS share".format(
        **fields.metrics
    )
    return fields.frame.filter(col("path") != ROOT).selectExpr(
        "kind",
        "path",
        "json_type",
        "occurrences",
        "lines",
        share,
        "first_seen",
        "last_seen",
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each batch by field. No built-in function walks JSON of any shape and depth."""
    names = [field.split()[0] for field in _FIELD_STATS_SCHEMA.split(",")]
    for batch in batches:
        occurrences, times = Counter(), defaultdict(list)
        for kind, time, value in zip(*(column.to_pylist() for column in batch.columns)):
            fields = [
                (kind, *field) for field in _fields(json.loads(value, parse_int=float))
            ]
            occurrences.update(fields)
            for field in set(fields):
                times[field].append(time)
        rows = [
            (*it, occurrences[it], len(at), min(at), max(at))
            for it, at in times.items()
        ]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), names)


def _fields(document: dict) -> Iterator[tuple[str, str]]:
    """The path and type of every value, the document itself included."""
    pending = [(ROOT, document)]
    while pending:
        path, value = pending.pop()
        # A key may hold half of a surrogate pair, which no table can store.
        storable = path if path.isascii() else path.encode(errors="replace").decode()
        yield storable, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            pending += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            pending += [(f"{path}[]", element) for element in value]
