"""Test each query against its DuckDB reference SQL."""

import pytest

from chirptally.queries.catalog import all_queries
from tests.background import run_ahead
from tests.compare import assert_results_equal, run_reference_sql, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]

# Together, these queries cover every code path that only runs when data is too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    *(
        "track_filter",
        "keyword_yield",
        "match_aliases",
        "watchlist_mentions",
        "zero_fill",
    ),
    *(
        "candidate_comentions",
        "party_context_terms",
        "top_authors_by_party",
        "feed_gaps",
    ),
    *(
        "arrival_lag",
        "copy_paste_campaigns",
        "party_mention_report",
        "stream_running_totals",
    ),
    *("stream_reply_pairs", "reply_threads", "hashtag_clusters", "account_influence"),
    *("account_leaning", "retweet_cascades", "apply_delete_notices", "party_histogram"),
    *("relay_tracked_feed", "truncation_loss"),
]


def _prefetch_results(request, spark, data_dir):
    with run_ahead(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from _prefetch_results(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    yield from _prefetch_results(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def without_broadcasts(request, shuffling_spark, awkward_dir):
    yield from _prefetch_results(request, shuffling_spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    yield from _prefetch_results(request, spark, empty_dir)


def _assert_matches_reference(name, results, data_dir):
    expected = run_reference_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    assert_results_equal(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_sample_tables(name, on_sample, sample_dir):
    _assert_matches_reference(name, on_sample, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_edge_cases(name, on_awkward, awkward_dir):
    _assert_matches_reference(name, on_awkward, awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_reference_with_broadcast_disabled(
    name, without_broadcasts, awkward_dir
):
    _assert_matches_reference(name, without_broadcasts, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(name, on_empty, empty_dir):
    result = on_empty[name].result()
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_results_equal(
            result, run_reference_sql(get_reference_sql(QUERIES[name]), empty_dir)
        )
    elif name == "approx_audience_overlap":
        assert set(result["either_authors"].to_pylist()) == {0}
    elif name == "automated_accounts":
        assert set(result["mentions"].to_pylist()) == {0}
    else:
        assert result.num_rows == 0
