"""Query tests on small synthetic datasets with ties and window boundaries, checked by hand.

Timestamps in the expected rows are relative to ORIGIN.
"""

import pytest

from chirptally.queries.catalog import all_queries
from tests.background import run_ahead
from tests.builders import (
    ORIGIN,
    at,
    line,
    retweet,
    tweet,
    write_tables,
    timestamp_ms_at,
)
from tests.compare import collect_sorted_rows

DICTIONARIES = {
    "tracked_entities": [
        {"entity": "almar", "profile": "candidates", "aliases": ["almar"]},
        {"entity": "brenes", "profile": "candidates", "aliases": ["brenes"]},
        {"entity": "faro", "profile": "parties", "aliases": ["faro", "almar"]},
        {"entity": "uu", "profile": "parties", "aliases": ["uu", "brenes"]},
    ],
    "track_keywords": [
        *({"keyword": word, "profile": "candidates"} for word in ("almar", "Brenes")),
        *({"keyword": word, "profile": "parties"} for word in ("faro", "UU")),
    ],
}

SAMPLE_POSTS = [
    (1, 0, "Álmar #b #a"),
    (2, 14.999, "Brenes/almar  calmar"),
    (3, 15, "#a Brenes"),
    (4, 45, None),
    (5, 299.999, "faro #g #f #e #d #c #b"),
    (6, 300, "U.U. #g #g #Faro"),
]

TWEET_DETAILS = {
    "user": {"followers_count": 7},
    "entities": {"hashtags": [{"text": "b"}, {"text": None}, {"text": "a"}]},
}

# The feed has the same posts, plus a limit notice, a malformed line and a duplicate of post 3.
MAIN_TABLES = {
    "tweets": [
        tweet(*SAMPLE_POSTS[0], **TWEET_DETAILS),
        *(tweet(*post) for post in SAMPLE_POSTS[1:]),
    ],
    "feed_lines": [
        *(
            line(line_id, seconds, {"text": text})
            for line_id, seconds, text in SAMPLE_POSTS
        ),
        line(7, 299, {"limit": {"track": 3}}),
        line(8, 300, '{"text":"#a'),
        line(9, 300, {"text": "#a Brenes"}),
    ],
}

FIRST_MINUTE_TABLES = {"tweets": MAIN_TABLES["tweets"][:4]}

LATE_ARRIVAL_TABLES = {
    "tweets": [
        tweet(1, 14.999, "#a Faro", received_at=at(15)),
        tweet(2, 15, "#a"),
        tweet(3, 307, "#a Almar", received_at=at(306)),
        tweet(4, 0, "#a UU #a", received_at=at(3600)),
        tweet(5, 20, "#a Faro", timestamp_ms="soon"),
        tweet(6, 299.999, "Faro", received_at=at(306)),
    ]
}

EXPECTED_HASHTAG_COUNTS = {
    "#Faro": 1,
    "#a": 2,
    "#b": 2,
    "#c": 1,
    "#d": 1,
    "#e": 1,
    "#f": 1,
    "#g": 3,
}


def _make_tweet_tables(*timed_texts):
    return {
        "tweets": [tweet(tweet_id, *post) for tweet_id, post in enumerate(timed_texts)]
    }


def _make_mention_tweet(user_id, *mentioned_ids):
    entities = {
        "user_mentions": [{"id": mentioned_id} for mentioned_id in mentioned_ids]
    }
    return tweet(1, 0, "", user_id=user_id, entities=entities)


def _sides(window_start, entity, unmatched_count, matched_count):
    return [
        (window_start, entity, False, unmatched_count, 1),
        (window_start, entity, True, matched_count, 2),
    ]


# PageRank of two accounts linking to a dangling node: each iteration maps a to 1/3 - a * 1.7/3.
_SPOKE_SCORE = 1 / 4.7 + (1 / 3 - 1 / 4.7) * (1.7 / 3) ** 20

CASES = {
    "raw_landing": (
        MAIN_TABLES,
        [(n, MAIN_TABLES["feed_lines"][n - 1]["value"]) for n in (1, 2, 3, 5, 6, 9)],
    ),
    "batch_preview": (
        {
            "feed_lines": [
                *(line(line_id, 14.999, {"text": "late"}) for line_id in range(10)),
                line(10, 0, {"text": "first"} | TWEET_DETAILS),
                line(11, 0, "broken"),
                *(line(line_id, 15, {"text": 5}) for line_id in range(20, 30)),
            ]
        },
        [
            (0, 1, 10, "first", "b a", 7, True),
            *((0, i + 2, i, "late", None, None, True) for i in range(9)),
            *((15, i + 1, i + 20, "5", None, None, False) for i in range(10)),
        ],
    ),
    "project_tweets": (
        MAIN_TABLES,
        [
            (1, 7, SAMPLE_POSTS[0][2], "b a", True),
            *((n, None, text, None, False) for n, _, text in SAMPLE_POSTS[1:]),
        ],
    ),
    "select_fields": (
        MAIN_TABLES,
        [(tweet_id, text) for tweet_id, _, text in SAMPLE_POSTS],
    ),
    "tokenize": (
        FIRST_MINUTE_TABLES,
        [
            *[(1, 1, "Álmar", False), (1, 2, "#b", True), (1, 3, "#a", True)],
            *[
                (2, 1, "Brenes/almar", False),
                (2, 2, "", False),
                (2, 3, "calmar", False),
            ],
            *[(3, 1, "#a", True), (3, 2, "Brenes", False)],
        ],
    ),
    "hashtag_tokens": (FIRST_MINUTE_TABLES, [(1, 2, "#b"), (1, 3, "#a"), (3, 1, "#a")]),
    "match_keyword": (
        MAIN_TABLES,
        [
            (1, 1, "almar"),
            (2, 1, "almar"),
            (2, 1, "brenes"),
            (2, 3, "almar"),
            (3, 2, "brenes"),
        ],
    ),
    "match_aliases": (
        _make_tweet_tables((0, "almar-faro  U.U.")),
        [
            (0, 1, "candidates", "almar", "almar"),
            (0, 1, "parties", "faro", "faro"),
            (0, 3, "parties", "uu", "uu"),
        ],
    ),
    "zero_fill": (
        FIRST_MINUTE_TABLES,
        [
            (entity, cycle + 1, 15 * cycle, mentions)
            for entity, series in (("almar", [3, 0, 0, 0]), ("brenes", [1, 1, 0, 0]))
            for cycle, mentions in enumerate(series)
        ],
    ),
    "cycle_index": (
        FIRST_MINUTE_TABLES,
        [(1, 0, 2, 1), (2, 15, 1, 0), (3, 30, 0, 0), (4, 45, 1, 0)],
    ),
    "merge_counts": (
        FIRST_MINUTE_TABLES | {"feed_lines": MAIN_TABLES["feed_lines"][5:]},
        [("#Faro", 0, 1, 1), ("#a", 2, 1, 3), ("#b", 1, 0, 1), ("#g", 0, 2, 2)],
    ),
    "candidate_histogram": (
        FIRST_MINUTE_TABLES,
        [
            *_sides(0, "almar", 3, 3),
            *_sides(0, "brenes", 5, 1),
            (15, "almar", False, 2, 1),
            *_sides(15, "brenes", 1, 1),
        ],
    ),
    "party_histogram": (
        _make_tweet_tables((299.999, "faro-almar Faro UU"), (300, "uu")),
        [
            *[
                (0, "faro", False, 1, 2),
                (0, "faro", True, 2, 1),
                *_sides(0, "uu", 2, 1),
            ],
            *[(300, "faro", False, 1, 1), (300, "uu", True, 1, 1)],
        ],
    ),
    "ranked_histogram": (
        MAIN_TABLES,
        [
            *_sides(0, "almar", 16, 3),
            *_sides(0, "brenes", 17, 2),
            *_sides(0, "faro", 14, 5),
            *_sides(0, "uu", 16, 3),
        ],
    ),
    "top_hashtags": (
        MAIN_TABLES,
        [
            *[
                (0, "#a", 2, 1),
                (0, "#b", 2, 2),
                (0, "#c", 1, 3),
                (0, "#d", 1, 4),
                (0, "#e", 1, 5),
            ],
            *[(300, "#Faro", 1, 2), (300, "#g", 2, 1)],
        ],
    ),
    "top_hashtag_totals": (
        MAIN_TABLES,
        [
            *[("#Faro", 1, 1, 1), ("#a", 2, 1, 2), ("#b", 2, 1, 2), ("#c", 1, 1, 1)],
            *[("#d", 1, 1, 1), ("#e", 1, 1, 1), ("#g", 2, 1, 3)],
        ],
    ),
    "cumulative_mentions": (
        MAIN_TABLES,
        [
            ("faro", 1, 0, 4, 4),
            ("faro", 2, 300, 1, 5),
            ("uu", 1, 0, 2, 2),
            ("uu", 2, 300, 1, 3),
        ],
    ),
    "mention_frames": (
        MAIN_TABLES,
        [
            (0, entity, frame, cycle, initial_count + (cycle > 1))
            for entity, initial_count in (("faro", 4), ("uu", 2))
            for frame in range(1, 6)
            for cycle in range(1, frame + 1)
        ],
    ),
    "stream_hashtag_counts": (
        LATE_ARRIVAL_TABLES,
        [(0, "#a", 3), (15, "#a", 1), (300, "#a", 1)],
    ),
    "stream_mention_counts": (
        LATE_ARRIVAL_TABLES,
        [(0, "faro", 2), (0, "uu", 1), (300, "faro", 1)],
    ),
    "stream_running_totals": (
        MAIN_TABLES,
        [
            *(
                ("hashtag", *hashtag_count)
                for hashtag_count in EXPECTED_HASHTAG_COUNTS.items()
            ),
            *[("mention", "almar", 3), ("mention", "brenes", 2)],
        ],
    ),
    "stream_report": (
        MAIN_TABLES,
        [
            *(
                (0, "hashtag", f"#{name}", 2 if name in "ab" else 1)
                for name in "abcdefg"
            ),
            *[(0, "mention", "faro", 4), (0, "mention", "uu", 2)],
            *[
                (300, "hashtag", "#Faro", 1),
                (300, "hashtag", "#a", 1),
                (300, "hashtag", "#g", 2),
            ],
            *[(300, "mention", "faro", 1), (300, "mention", "uu", 2)],
        ],
    ),
    "live_cycle_totals": (
        {
            "feed_lines": [
                line(1, 59.999, {"text": "#a Almar"}),
                line(2, 60, {"text": "#a #a"}),
            ]
        },
        sorted(
            [
                *[(0, 4, "hashtag", "#a", 1, 1), (0, 5, "hashtag", "#a", 2, 3)],
                *(
                    (0, n, "mention", "almar", int(n == 4), int(n >= 4))
                    for n in range(1, 6)
                ),
                *((0, n, "mention", "brenes", 0, 0) for n in range(1, 6)),
            ]
        ),
    ),
    "candidate_mention_report": (
        MAIN_TABLES,
        [
            *[(0, "almar", 3, 3, 3, 3, 3), (0, "brenes", 1, 2, 2, 2, 2)],
            *[(300, "almar", 0, 0, 0, 0, 0), (300, "brenes", 1, 1, 1, 1, 1)],
        ],
    ),
    "candidate_hashtag_report": (
        MAIN_TABLES,
        [(0, "#a", 2, 2), (0, "#b", 1, 1), (300, "#a", 1, 1)],
    ),
    "party_mention_report": (
        MAIN_TABLES,
        [(0, "faro", 1, 2, 2, 2, 2), (0, "uu", 0, 1, 1, 1, 1)],
    ),
    "party_hashtag_report": (
        MAIN_TABLES,
        [
            (0, "#Faro", 1, 1),
            *((0, f"#{name}", 1, 1) for name in "bcdef"),
            (0, "#g", 2, 1),
        ],
    ),
    "share_of_voice": (
        MAIN_TABLES,
        [
            *[(0, "faro", 4, 2 / 3, 1, None), (0, "uu", 2, 1 / 3, 2, None)],
            *[(300, "faro", 1, 0.5, 1, 2 / 3), (300, "uu", 1, 0.5, 1, 1 / 3)],
        ],
    ),
    "lead_spells": (
        _make_tweet_tables(
            (14.999, "Almar"),
            (15, "Almar Almar Brenes"),
            (30, "Almar Brenes"),
            (45, "Almar"),
        ),
        [(0, 30, "almar", 2, 3), (45, 60, "almar", 1, 1)],
    ),
    "trending_hashtags": (
        _make_tweet_tables(
            (-0.001, "#a"), (0, "#c"), (3600, "#b #b #a #a #c #c #c #c #d")
        ),
        [
            (3600, "#a", 2, 0, 2.0, 2),
            (3600, "#b", 2, 0, 2.0, 3),
            (3600, "#c", 4, 1, 2.0, 1),
        ],
    ),
    "feed_health": (MAIN_TABLES, [(0, 6, 4, 2, 0, 1, 0), (300, 3, 2, 0, 1, 0, 1)]),
    "arrival_lag": (
        LATE_ARRIVAL_TABLES,
        [(0, 4, 0, 6001, 6001, 2), (3600, 1, *[3_600_000] * 3, 1)],
    ),
    "lateness_loss_audit": (
        LATE_ARRIVAL_TABLES,
        [
            *[
                (15, 0, 5, 1),
                (15, 7, 5, 1),
                (15, 60, 5, 1),
                (15, 300, 5, 0),
                (15, 3600, 5, 0),
            ],
            *[
                (300, 0, 5, 1),
                (300, 7, 5, 1),
                (300, 60, 5, 0),
                (300, 300, 5, 0),
                (300, 3600, 5, 0),
            ],
        ],
    ),
    "stream_author_sessions": (
        {
            "tweets": [
                *[
                    tweet(1, 3600.001, "ya"),
                    tweet(2, 0, "ya"),
                    tweet(3, 1800, "RT @eva: ya"),
                ],
                *[tweet(4, 5, None, user_id=2)] * 2,
                tweet(5, 5, "ya", user_id=None),
            ]
        },
        [
            (1, 0, 1_800_000, 2, 1),
            (1, 3_600_001, 3_600_001, 1, 0),
            (2, 5000, 5000, 2, 0),
        ],
    ),
    "capture_reconciliation": (
        {
            "tweets": [tweet(n, 300, "a") for n in range(5)] + [tweet(1, 300, "b")],
            "feed_lines": [
                line(
                    0,
                    0,
                    {"id": 0, "text": "b", "timestamp_ms": timestamp_ms_at(299.999)},
                ),
                line(1, 0, {"id": 1, "text": "b"}),
                line(
                    2, 0, {"id": 7, "text": "a", "timestamp_ms": timestamp_ms_at(300)}
                ),
                line(3, 0, {"id": 8, "text": "a"}),
            ],
        },
        [(0, 0, 0, 1, 1, 1.0), (300, 3, 1, 1, 0, 6.5)],
    ),
    "retweet_cascades": (
        {
            "tweets": [
                tweet(1, 5, "ho…", extended_tweet={"full_text": "hola"}),
                retweet(2, 7, 1) | {"text": "RT @u1: hol…"},
                *[retweet(3, 8, 1) | {"received_at": at(6.0019)}] * 2,
                tweet(4, 0, "hola"),
                retweet(5, 7, 1),
                retweet(6, 7, 1) | {"text": "RT @u1: hol"},
                retweet(7, 7, 2),
            ]
        },
        [
            *[(2, 1, 1, 2, -5000), (3, 1, 2, 2, 1001), (5, 4, 1, 1, 0)],
            *[(6, None, None, None, None), (7, None, None, None, None)],
        ],
    ),
    "feed_schema_census": (
        {
            "feed_lines": [
                line(1, 5, '{"text":"a","x":1,"\\u0078":[[],2,3.5]}'),
                line(2, 9, '{"text":"7"}'),
                *[
                    line(3, 1, "{}"),
                    line(4, 2, '{"text":null}'),
                    line(5, 0, '[{"y":1}]'),
                ],
            ]
        },
        [
            ("other", "$.text", "null", 1, 1, 0.5, 2, 2),
            ("tweet", "$.text", "string", 2, 2, 1.0, 5, 9),
            ("tweet", "$.x", "array", 1, 1, 0.5, 5, 5),
            ("tweet", "$.x[]", "array", 1, 1, 0.5, 5, 5),
            ("tweet", "$.x[]", "number", 2, 1, 0.5, 5, 5),
        ],
    ),
    "account_influence": (
        {
            "tweets": [
                _make_mention_tweet(1, 3),
                _make_mention_tweet(2, 3, 3, None),
                _make_mention_tweet(3, 3),
                _make_mention_tweet(None, 1),
            ]
        },
        [(1, _SPOKE_SCORE, 0), (2, _SPOKE_SCORE, 0), (3, 1 - 2 * _SPOKE_SCORE, 2)],
    ),
}


def _relative_to_origin_sql(name):
    if name.endswith("_seen"):
        return f"unix_seconds({name}) - {ORIGIN}"
    if name.endswith(("_start", "_end")):
        return f"{name} - {ORIGIN}"
    return f"{name} - {ORIGIN * 1000}" if name in ("start_ms", "end_ms") else name


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run_query(name):
        data_dir = write_tables(base_dir / name, **DICTIONARIES, **CASES[name][0])
        result_df = all_queries()[name](spark, data_dir)
        return collect_sorted_rows(
            result_df.selectExpr(*map(_relative_to_origin_sql, result_df.columns))
        )

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(name, results):
    assert results[name].result() == [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in CASES[name][1]
    ]
