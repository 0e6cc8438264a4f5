"""Test sketch-based estimates against exact results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from chirptally.jobs.audience import AudienceSketches
from chirptally.queries import audience, tweet_streams
from chirptally.queries.hashtags import HASHTAG_TOTALS_SQL
from chirptally.queries.inputs import load_entity_dictionary
from chirptally.queries.sql_parts import mentions_sql, window_start_sql
from chirptally.sources.tables import stream_table
from chirptally.streaming.totals import HeavyHashtags
from tests.builders import ORIGIN, append_rows, tweet
from tests.compare import collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def naming(data_dir):
    """Map each party to the ``(hour, user_id, followers)`` of every tweet that mentions it."""
    statement = f"""SELECT entity, {window_start_sql(3600)}, user_id, named.user.followers_count
                    FROM {mentions_sql("tweets", "parties")} named"""
    rows_by_entity = defaultdict(list)
    for entity, *fields in collect_sorted_rows(run_reference_sql(statement, data_dir)):
        rows_by_entity[entity].append(fields)
    return rows_by_entity


def _distinct_accounts(rows, first_hour=0, last_hour=float("inf")):
    return {
        user
        for hour, user, _ in rows
        if user is not None and first_hour <= hour <= last_hour
    }


def test_hourly_and_cumulative_audience_within_tolerance(spark, data_dir, naming):
    estimates = collect_sorted_rows(audience.approx_audience(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (hour, entity)
        for entity in naming
        for hour, user, _ in naming[entity]
        if user is not None
    }
    for hour, entity, authors, cumulative_authors in estimates:
        assert authors == pytest.approx(
            len(_distinct_accounts(naming[entity], hour, hour)), rel=0.05, abs=2
        )
        assert cumulative_authors == pytest.approx(
            len(_distinct_accounts(naming[entity], 0, hour)), rel=0.05, abs=2
        )


def test_audience_overlap_within_tolerance(spark, data_dir, naming):
    estimates = collect_sorted_rows(audience.approx_audience_overlap(spark, data_dir))
    num_parties = load_entity_dictionary(spark, data_dir, "parties").entries.count()
    assert len(estimates) == num_parties * (num_parties - 1) // 2
    for party_a, party_b, union_size, intersection_size in estimates:
        a = _distinct_accounts(naming[party_a])
        b = _distinct_accounts(naming[party_b])
        tolerance = max(2, 0.05 * len(a | b))
        assert (
            abs(union_size - len(a | b)) <= tolerance
            and abs(intersection_size - len(a & b)) <= tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_stored_sketches_merge_at_high_cardinality(spark, empty_dir, tmp_path):
    sketches = AudienceSketches(
        spark, str(tmp_path), load_entity_dictionary(spark, empty_dir, "parties")
    )
    for start_id, end_id, text in [
        (0, 150_000, "faro"),
        (100_000, 200_000, "faro olmo"),
    ]:
        received_at_expr = f"timestamp_seconds({ORIGIN}) AS received_at"
        sketches.add(
            spark.range(start_id, end_id).selectExpr(
                "id AS user_id", f"'{text}' text", received_at_expr
            )
        )
    [(_, _, faro, _), (_, _, olmo, _)] = collect_sorted_rows(sketches.growth())
    assert (faro, olmo) == pytest.approx((200_000, 100_000), rel=0.03)
    overlaps = {row[:2]: row[2:] for row in collect_sorted_rows(sketches.overlap())}
    assert overlaps["faro", "olmo"] == pytest.approx((200_000, 100_000), rel=0.03)


def test_follower_quantiles_within_rank_tolerance(spark, data_dir, naming):
    estimates = collect_sorted_rows(audience.approx_follower_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(naming)
    for entity, percentile, followers, n in estimates:
        values = sorted(value for _, _, value in naming[entity] if value is not None)
        min_rank = bisect.bisect_left(values, followers) + 1
        max_rank = bisect.bisect(values, followers)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - n / 200 - 1 <= n * percentile / 100 <= max_rank + n / 200 + 1


def test_heavy_hitter_hashtags_within_tolerance(spark, data_dir):
    exact = {
        row[0]: row[1]
        for row in collect_sorted_rows(run_reference_sql(HASHTAG_TOTALS_SQL, data_dir))
    }
    total = sum(exact.values())
    estimates = collect_sorted_rows(
        tweet_streams.approx_heavy_hashtags(spark, data_dir)
    )
    assert {tag for tag in exact if exact[tag] >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for hashtag, estimate, reported_total in estimates:
        assert reported_total == total and exact[hashtag] >= 0.003 * total
        assert 0 <= exact[hashtag] - estimate <= 0.001 * total


def test_heavy_hitter_summary_respects_capacity_and_error_bound(spark, tmp_path):
    rng = random.Random(3)
    exact = Counter()
    capacity = 20
    for batch in range(4):
        # Each batch has a different heavy hitter, forcing the summary to evict earlier entries.
        hashtags = [f"#t{int(rng.paretovariate(0.4))}" for _ in range(500)] + [
            f"#b{batch}"
        ] * 90
        exact.update(hashtags)
        append_rows(tmp_path, "tweets", [tweet(0, 0, hashtag) for hashtag in hashtags])
        job = HeavyHashtags(spark, str(tmp_path / "job"), capacity)
        job.run(stream_table(spark, str(tmp_path), "tweets"))
        summary = dict(collect_sorted_rows(job.summary()))
        assert summary.pop(None) == exact.total() and len(summary) <= capacity
        for hashtag, count in exact.items():
            assert (
                0 <= count - summary.get(hashtag, 0) <= exact.total() / (capacity + 1)
            )
