"""Tests for graph algorithms on graphs whose expected results are known by construction."""

import random
from collections import defaultdict

import pytest

from chirptally.graph.components import connected_components
from chirptally.graph.leaning import find_nearest_anchors
from chirptally.graph.threads import reply_threads
from chirptally.operators import cooccurrence as pairing
from chirptally.operators.cooccurrence import count_cooccurrences
from chirptally.plans.joins import BROADCAST_SETTING
from chirptally.queries.graphs import account_communities
from chirptally.queries.hashtags import HASHTAG_COOCCURRENCE_SQL, hashtag_cooccurrence
from chirptally.queries.inputs import read_tweets
from tests.builders import retweet, tweet, write_tables
from tests.compare import assert_results_equal, collect_sorted_rows, run_reference_sql


def test_resolves_thread_with_thousands_of_replies(spark):
    chain_df = spark.range(1, 3001).selectExpr("id", "id - 1 AS in_reply_to_status_id")
    assert collect_sorted_rows(reply_threads(chain_df)) == [
        (n, 0, n, False, 3000) for n in range(1, 3001)
    ]


def test_resolves_deep_replies_when_input_exceeds_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")
    posts_df = session.range(1000).selectExpr(
        "id", "IF(id <= 12, id - 1, 0) AS in_reply_to_status_id"
    )
    depths = [
        (tweet_id, -1, tweet_id + 1 if tweet_id <= 12 else 2)
        for tweet_id in range(1000)
    ]
    assert collect_sorted_rows(reply_threads(posts_df)) == [
        (*row, False, 1000) for row in depths
    ]


def test_connected_components_separates_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(400, 450)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    )
    assert collect_sorted_rows(components_df.groupBy("component", "size").count()) == [
        (0, 100, 100),
        (400, 51, 51),
    ]


def test_nearest_anchor_search_handles_long_chains_and_cycles(spark):
    chain = [(node + 1, node) for node in range(2, 20)]
    edges = [(2, 0), (2, 1), (0, 20), (30, 31), (31, 30), *chain]
    result_df = find_nearest_anchors(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT"),
        spark.createDataFrame([(0, "olmo"), (1, "faro")], "node BIGINT, entity STRING"),
    )
    anchors = [(0, "olmo", 0, False), (1, "faro", 0, False)]
    assert collect_sorted_rows(result_df) == anchors + [
        (node, "faro", node - 1, True) for node in range(2, 21)
    ]


@pytest.mark.parametrize("narrow_hashtags", [0, 3])
def test_cooccurrences_are_exact_regardless_of_wide_tweet_threshold(
    spark, awkward_dir, narrow_hashtags
):
    pairs_df = count_cooccurrences(
        read_tweets(spark, awkward_dir), narrow_hashtags
    ).with_lift()
    assert_results_equal(
        pairs_df, run_reference_sql(HASHTAG_COOCCURRENCE_SQL, awkward_dir)
    )


def test_detects_synthetic_communities_despite_hub_account(spark, tmp_path):
    rng = random.Random(5)
    communities = {
        "#faro": range(100, 130),
        "#olmo": range(200, 230),
        "#uu": range(300, 330),
    }
    all_accounts = [account for members in communities.values() for account in members]
    edges = [(999, account) for account in all_accounts] + [
        (None, 100),
        (100, None),
        (100, 100),
    ]
    posts = []
    for hashtag, members in communities.items():
        for account in members:
            edges += [(account, target) for target in rng.choices(members, k=8)]
            edges.append((account, rng.choice(all_accounts)))
            posts.append(tweet(account, 0, f"#hoy {hashtag}", user_id=account))
    posts += [retweet(1000 + i, *edge) for i, edge in enumerate(edges)]

    detected = defaultdict(set)
    for row in account_communities(
        spark, write_tables(tmp_path, tweets=posts)
    ).collect():
        if row.user_id != 999:
            assert row.inside_share > 0.5
            detected[row.camp, row.typical_hashtags.split()[0]].add(row.user_id)
    assert detected == {
        (members[0], hashtag): set(members) for hashtag, members in communities.items()
    }


def test_isolated_account_pairs_do_not_fragment_communities(spark, tmp_path):
    rng = random.Random(5)
    communities = [range(start, start + 300) for start in (0, 1000, 2000)]
    edges = [
        (source, target)
        for members in communities
        for source in members
        for target in rng.choices(members, k=4)
    ]
    edges += [(10_000 + i, 20_000 + i) for i in range(1000)]
    data_dir = write_tables(
        tmp_path, tweets=[retweet(n, *edge) for n, edge in enumerate(edges)]
    )
    sizes = collect_sorted_rows(
        account_communities(spark, data_dir).groupBy("camp").count()
    )
    assert sizes == [(members[0], 300) for members in communities] + [
        (10_000 + n, 2) for n in range(1000)
    ]


def test_hashtags_used_in_only_one_tweet_are_pruned_before_pairing(
    spark, tmp_path, monkeypatch
):
    texts = [
        " ".join(f"#{tweet_id}_{tag}" for tag in range(1000)) for tweet_id in range(20)
    ]
    data_dir = write_tables(
        tmp_path, tweets=[tweet(n, 0, text) for n, text in enumerate(texts)]
    )
    count_pairs = pairing._count_within_tweets
    input_counts = []
    monkeypatch.setattr(
        pairing,
        "_count_within_tweets",
        lambda df: input_counts.append(df.count()) or count_pairs(df),
    )
    assert hashtag_cooccurrence(spark, data_dir).isEmpty() and input_counts == [0]


def test_sample_communities_have_high_coverage_and_modularity(spark, sample_dir):
    accounts = account_communities(spark, sample_dir).toPandas()
    total_degree = accounts.retweets.sum()
    internal_share = (accounts.retweets * accounts.inside_share).sum() / total_degree
    random_baseline = (
        (accounts.groupby("camp").retweets.sum() / total_degree) ** 2
    ).sum()
    assert accounts.user_id.is_unique
    assert internal_share > 0.7 and internal_share - random_baseline > 0.55


def test_community_metrics_match_python_reference(spark, awkward_dir):
    reference_sql = """SELECT DISTINCT id, user_id, entities.user_mentions[1].id AS author
                   FROM tweets WHERE starts_with(text, 'RT @') AND user_id != author"""
    neighbours = defaultdict(list)
    for _, account, author in collect_sorted_rows(
        run_reference_sql(reference_sql, awkward_dir)
    ):
        neighbours[account].append(author)
        neighbours[author].append(account)
    accounts = account_communities(spark, awkward_dir).collect()
    assert sorted(row.user_id for row in accounts) == sorted(neighbours)
    for row in accounts:
        members = {other.user_id for other in accounts if other.camp == row.camp}
        is_internal = [neighbour in members for neighbour in neighbours[row.user_id]]
        assert (row.camp, row.camp_size, row.retweets) == (
            min(members),
            len(members),
            len(is_internal),
        )
        assert row.inside_share == pytest.approx(sum(is_internal) / len(is_internal))
