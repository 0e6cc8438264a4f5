"""Tests for delete notices, reconciliation and bot detection on synthetic tweets."""

import random

from chirptally.jobs.reconciliation import Reconciliation
from chirptally.queries import audience, feed_streams, maintenance
from chirptally.queries.inputs import load_entity_dictionary
from chirptally.streaming.withdrawals import DeletionTracker
from tests.builders import append_rows, line, tweet, write_tables
from tests.compare import collect_sorted_rows


def _make_delete_notice(tweet_id):
    return line(0, 0, {"delete": {"status": {"id": tweet_id}}})


def test_delete_notice_applies_once_regardless_of_arrival_order(spark, tmp_path):
    initial_tables = {
        "tweets": [tweet(1, 0, "#a Faro"), tweet(2, 0, "#a")],
        "feed_lines": [_make_delete_notice(3)],
    }
    data_dir = write_tables(tmp_path / "data", **initial_tables)
    job_dir = str(tmp_path / "job")
    totals_df = feed_streams.apply_delete_notices(spark, data_dir, job_dir)
    assert collect_sorted_rows(totals_df) == [
        ("hashtag", "#a", 2, 0),
        ("mention", "faro", 1, 0),
    ]
    append_rows(data_dir, "tweets", [tweet(3, 0, "#a #a"), tweet(1, 9, "#a")])
    for _ in range(2):
        append_rows(
            data_dir,
            "feed_lines",
            [
                _make_delete_notice(1),
                _make_delete_notice(1),
                _make_delete_notice("2"),
                _make_delete_notice(2.0),
            ],
        )
        totals_df = feed_streams.apply_delete_notices(spark, data_dir, job_dir)
        assert collect_sorted_rows(totals_df) == [
            ("hashtag", "#a", 1, 4),
            ("mention", "faro", 0, 1),
        ]
    tracker = DeletionTracker(
        spark, job_dir, load_entity_dictionary(spark, data_dir, "parties")
    )
    assert collect_sorted_rows(tracker.tweets().select("id", "text")) == [(2, "#a")]


def test_reconciliation_findings_include_ids_without_event_time(spark, tmp_path):
    tweets = [tweet(1, 0, "a"), tweet(2, 0, "a"), tweet(3, 0, "a", timestamp_ms=None)]
    payloads = [
        {"id": 1, "text": "a"},
        {"id": 2, "text": "b"},
        {"id": 4, "text": "a"},
        {"text": "a"},
    ]
    lines = [line(line_id, 0, payload) for line_id, payload in enumerate(payloads)]
    data_dir = write_tables(tmp_path / "data", tweets=tweets, feed_lines=lines)
    for _ in range(2):
        maintenance.capture_reconciliation(spark, data_dir, str(tmp_path / "job"))
    job = Reconciliation(spark, str(tmp_path / "job"))
    findings = collect_sorted_rows(job.findings.read().drop("event_ms"))
    assert findings == [(2, "conflict"), (3, "archive_only"), (4, "feed_only")]
    assert collect_sorted_rows(job.quarantine.read().select("line_id", "reason")) == [
        (3, "no_id")
    ]


def test_flags_high_rate_periodic_and_repetitive_accounts(spark, tmp_path):
    rng = random.Random(3)
    posts = [(1, rng.uniform(0, 3600), f"Faro {n}") for n in range(100)]
    posts += [(2, 900 * n, f"Olmo {n}") for n in range(48)]
    posts += [(3, rng.uniform(0, 40_000), f"@u{n} vota Olmo") for n in range(60)]
    posts += [(4 + n % 20, rng.uniform(0, 40_000), f"Faro {n}") for n in range(400)]
    posts += [(None, 0, "Olmo")]
    tweets = [
        tweet(n, seconds, text, user_id=user_id)
        for n, (user_id, seconds, text) in enumerate(posts)
    ]
    result_df = audience.automated_accounts(
        spark, write_tables(tmp_path, tweets=tweets * 2)
    )
    accounts_df = result_df.filter("kind = 'account'")
    assert accounts_df.count() == 23
    suspects_df = accounts_df.filter("suspect").selectExpr(
        "name", "n_tweets", "pace > 0.8", "rhythm > 0.8", "repetition > 0.8"
    )
    assert collect_sorted_rows(suspects_df) == [
        ("1", 100, True, False, False),
        ("2", 48, False, True, False),
        ("3", 60, False, False, True),
    ]
    parties = collect_sorted_rows(
        result_df.filter("kind = 'party'").select(
            "name", "mentions", "without_suspects"
        )
    )
    assert parties == [
        ("faro", 1000, 800),
        ("nadie", 0, 0),
        ("olmo", 218, 2),
        ("uu", 0, 0),
    ]
