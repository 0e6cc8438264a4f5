"""Tests for feed line decoding. All lines are synthetic, and some are intentionally malformed."""

import json
import random

from pyspark.sql.functions import col

from chirptally.functions.times import event_ms, utc_date
from chirptally.queries import feed
from chirptally.sources.feed import (
    MALFORMED,
    NO_TEXT,
    decode_lines,
    stream_socket_lines,
)
from chirptally.sources.schemas import FEED_LINES_SCHEMA
from tests.builders import line, write_tables
from tests.compare import collect_sorted_rows

EXPECTED_REASONS = {
    '{"text":"a"}': None,
    '{"text":""}': None,
    '{"text":5}': None,
    ' {"text" : "a"}\t': None,
    '{"text":"a","user":{"followers_count":"x"}}': None,
    '{"user":{"name":"a","name":"b"},"entities":7,"id":[],"text":"a"}': None,
    '{"text":null}': NO_TEXT,
    '{"limit":{"track":3}}': NO_TEXT,
    '{"warning":{"text":"a"}}': NO_TEXT,
    '{"Text":"a"}': NO_TEXT,
    "": MALFORMED,
    "null": MALFORMED,
    '[{"text":"a"}]': MALFORMED,
    '{"text":"cut': MALFORMED,
    '{"text":"a","user":{"followers_count":5}': MALFORMED,
    '{"text":"a"} more': MALFORMED,
    '{"text":"a"},"geo":null}': MALFORMED,
    '{"text":"a",}': MALFORMED,
    '{"text":"#a Almar"},"x":1': MALFORMED,
    'null,"tweet":{"text":"#b Almar"}': MALFORMED,
    '{"text":"#c Almar"},"complete":true} junk': MALFORMED,
    '{"limit":1},"x":2': MALFORMED,
    '{"text":"a"},{"text":"b"}': MALFORMED,
    '{"text":"a"},{}],"x":[0': MALFORMED,
    '{"text":"a"}]}': MALFORMED,
    '{"text":"a","x":[0': MALFORMED,
    '{"text":"a","geo":NaN}': MALFORMED,
    '{"text":"a","geo":"\\q"}': MALFORMED,
}

EXPECTED_FIELDS = {
    '{"text":"a","id":9007199254740993}': (9007199254740993, None, None),
    '{"text":"a","id":"12","user":{"followers_count":3}}': (None, 3, None),
    '{"user":{"followers_count":"3"},"id":1.0,"text":"a"}': (None, None, None),
    '{"user":[],"entities":{"hashtags":[]},"text":"a","id":-4}': (-4, None, []),
    '{"entities":{"hashtags":[{"text":"\\u00f1"},2]},"text":"a"}': (
        None,
        None,
        ["ñ", None],
    ),
    '{"entities":{"hashtags":[{},null]},"text":"a"}': (None, None, [None, None]),
    '{"entities":{"hashtags":{"text":"x"}},"text":"a","id":2}': (2, None, None),
}


def _decode(spark, values, *fields):
    lines_df = spark.createDataFrame([(value,) for value in values], "value STRING")
    return decode_lines(lines_df, *fields)


def test_rejection_reasons_are_independent_of_requested_fields(spark):
    for fields in [(), ("id", "event_ms", "followers", "hashtags", "limit_notice")]:
        assert (
            dict(
                collect_sorted_rows(
                    _decode(spark, EXPECTED_REASONS, *fields).select("value", "reason")
                )
            )
            == EXPECTED_REASONS
        )


def test_every_line_is_either_decoded_or_rejected(spark, tmp_path):
    lines = [line(line_id, 0, value) for line_id, value in enumerate(EXPECTED_REASONS)]
    data_dir = write_tables(tmp_path, feed_lines=lines)
    rejected = dict(
        collect_sorted_rows(
            feed.reject_bad_records(spark, data_dir).select("line_id", "reason")
        )
    )
    decoded = {
        row.line_id: None for row in feed.decode_tweets(spark, data_dir).collect()
    }
    assert sorted([*rejected.items(), *decoded.items()]) == list(
        enumerate(EXPECTED_REASONS.values())
    )


def test_preserves_numeric_literal_formatting(spark, tmp_path):
    numbers = [
        "12345678.9",
        "1e3",
        "1.50",
        "-0",
        "0",
        "1E+400",
        "-2.5e-7",
        "7",
        "9" * 30,
    ]
    user_json = json.dumps({"text": 2.5, "name": '"text":3.5\\' * 20_000})
    values = [
        f'{{"user":{user_json},"text": {literal},"timestamp_ms":{literal}}}'
        for literal in [*numbers, '"1.0"']
    ]
    data_dir = write_tables(
        tmp_path, feed_lines=[line(n, 0, value) for n, value in enumerate(values)]
    )
    decoded_df = feed.decode_tweets(spark, data_dir).select(
        "line_id", "text", "timestamp_ms"
    )
    assert collect_sorted_rows(decoded_df) == [
        (n, literal, literal) for n, literal in enumerate([*numbers, "1.0"])
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    decoded_df = _decode(spark, EXPECTED_FIELDS, "id", "followers", "hashtags").drop(
        "text", "reason"
    )
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(decoded_df)
    } == EXPECTED_FIELDS


def _random_json(rng, depth):
    """Generate a random JSON value that uses tweet field names as keys at every nesting level."""
    scalars = [None, True, 7, -(2**63), 2**63, 0.5, "", "7", 'a"\\\n', "ñ🔥"]
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(scalars)
    if rng.random() < 0.3:
        return [_random_json(rng, depth - 1) for _ in range(rng.randrange(3))]
    keys = rng.sample(
        ["id", "text", "user", "entities", "followers_count", "hashtags"], 4
    )
    return {key: _random_json(rng, depth - 1) for key in keys}


def _decode_in_python(value):
    def get_nested_field(node, *path):
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        return node

    def as_bigint(node):
        return node if type(node) is int and node < 2**63 else None

    try:
        parsed = json.loads(value)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return MALFORMED, None, None, None
    hashtags = get_nested_field(parsed, "entities", "hashtags")
    return (
        NO_TEXT if get_nested_field(parsed, "text") is None else None,
        as_bigint(get_nested_field(parsed, "id")),
        as_bigint(get_nested_field(parsed, "user", "followers_count")),
        len(hashtags) if isinstance(hashtags, list) else None,
    )


def test_fuzzed_json_decoding_matches_python_reference(spark):
    rng = random.Random(9)
    values = set()
    for _ in range(3000):
        payload = json.dumps(_random_json(rng, depth=3))
        offset = rng.randrange(len(payload))
        values |= {
            payload,
            payload[:offset],
            payload[offset:],
            payload[:offset] + payload[offset + 1 :],
        }
    decoded_df = _decode(spark, values, "id", "followers", "hashtags")
    rows = collect_sorted_rows(
        decoded_df.selectExpr(
            "value", "reason", "id", "followers", "array_size(hashtags)"
        )
    )
    assert [row for row in rows if row[1:] != _decode_in_python(row[0])] == []
    assert len(rows) == len(values)


def test_event_time_falls_back_to_created_at(spark):
    cases = [
        ("1715731199999", "junk", 1715731199999, "2024-05-14"),
        ("1715731200", "Wed May 15 00:00:00 +0000 2024", 1715731200000, "2024-05-15"),
        ("1.71573E+12", "Wed May 15 01:00:00 +0200 2024", 1715727600000, "2024-05-14"),
        (None, "Wed Dec 31 23:59:59 +0000 1969", -1000, "1969-12-31"),
        ("1715731199999\n", "Fri Feb 30 00:00:00 +0000 2024", None, None),
        ("", None, None, None),
    ]
    schema = "timestamp_ms STRING, created_at STRING"
    parsed_df = spark.createDataFrame([case[:2] for case in cases], schema).withColumn(
        "ms", event_ms()
    )
    result_df = parsed_df.withColumn("day", utc_date(col("ms")).cast("string"))
    assert set(collect_sorted_rows(result_df)) == set(cases)


def test_socket_source_matches_feed_schema(spark):
    # The stream is only defined, never started, so no connection is made.
    lines_df = stream_socket_lines(spark, "localhost", 9992)
    assert lines_df.isStreaming
    assert lines_df.dtypes == spark.createDataFrame([], FEED_LINES_SCHEMA).dtypes
