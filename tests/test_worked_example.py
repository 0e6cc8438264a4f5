"""End-to-end tests on six synthetic tweets with manually calculated expected counts."""

import pytest

from chirptally.functions.times import arrival_window
from chirptally.operators.mentions import count_mentions
from chirptally.operators.reports import mention_report
from chirptally.profiles import Profile
from chirptally.queries import hashtags, text
from chirptally.queries.inputs import load_entity_dictionary, read_tweets
from chirptally.sources.tables import stream_table
from chirptally.streaming.event_time import watermarked_hashtag_counts
from tests.builders import ORIGIN, append_rows, tweet, write_tables
from tests.compare import collect_sorted_rows

TWEETS = [
    tweet(1, 1, "Téjarez y Ventado, hoy #14M #14m"),
    tweet(2, 5, "RT @ana: #VotaPDUX  pdux-tejarez #14M"),
    tweet(3, 14.999, "inventado innato N.N. (#14M)"),
    tweet(4, 15, "Ventado/Orvane #Debate, # ya\n#Debate"),
    tweet(5, 20, "Orvane\nOrvane ZURBELO #14M #…"),
    tweet(6, 45, "Maldrique"),
]

PARTIES = {
    "ruz": "zurbelo",
    "remamos": "maldrique",
    "pdux": "tejarez",
    "nn": "ventado",
    "caminantes": "orvane",
}

FIRST_WINDOW = [(0, "#14M", 2), (0, "#14m", 1), (0, "#VotaPDUX", 1)]
SECOND_WINDOW = [(15, "#", 1), (15, "#14M", 1), (15, "#Debate,", 1), (15, "#…", 1)]
LATE_HASHTAG = [(0, "#tarde", 1)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    entities, keywords = [], []
    for party, name in PARTIES.items():
        entities.append({"entity": name, "profile": "candidates", "aliases": [name]})
        entities.append(
            {"entity": party, "profile": "parties", "aliases": [party, name]}
        )
        keywords += [
            {"keyword": word, "profile": "candidates"} for word in (name, name.title())
        ]
    base_dir = tmp_path_factory.mktemp("example")
    return write_tables(
        base_dir, tweets=TWEETS, tracked_entities=entities, track_keywords=keywords
    )


def test_tokenization_splits_on_single_spaces_only(spark, data_dir):
    token_counts = text.clean_tokens(spark, data_dir).groupBy("id").count()
    assert collect_sorted_rows(token_counts) == [
        (1, 6),
        (2, 6),
        (3, 4),
        (4, 4),
        (5, 4),
        (6, 1),
    ]


def test_keyword_filter_matches_whole_words_and_flag_matches_whole_tokens(
    spark, data_dir
):
    flags = text.keyword_flag(spark, data_dir).drop("profile")
    assert collect_sorted_rows(flags) == [
        (1, True),
        (2, False),
        (4, False),
        (5, False),
        (6, True),
    ]


def test_hashtags_preserve_case_and_punctuation(spark, data_dir):
    expected = [
        (ORIGIN + offset, hashtag, count, rank)
        for window in (FIRST_WINDOW, SECOND_WINDOW)
        for rank, (offset, hashtag, count) in enumerate(window, start=1)
    ]
    assert collect_sorted_rows(hashtags.ranked_hashtags(spark, data_dir)) == expected


def test_hashtag_totals_count_each_window_once(spark, data_dir):
    assert ("#14M", 3, 2, 1) in collect_sorted_rows(
        hashtags.hashtag_totals(spark, data_dir)
    )


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (
            "candidates",
            [
                ("maldrique", 0, 0, 0, 1, 1),
                ("orvane", 0, 2, 2, 2, 2),
                ("tejarez", 2, 2, 2, 2, 2),
                ("ventado", 2, 3, 3, 3, 3),
                ("zurbelo", 0, 1, 1, 1, 1),
            ],
        ),
        (
            "parties",
            [
                ("caminantes", 0, 2, 2, 2, 2),
                ("nn", 4, 5, 5, 5, 5),
                ("pdux", 3, 3, 3, 3, 3),
                ("remamos", 0, 0, 0, 1, 1),
                ("ruz", 0, 1, 1, 1, 1),
            ],
        ),
    ],
)
def test_cumulative_mentions_over_five_windows(spark, data_dir, profile, expected):
    dictionary = load_entity_dictionary(spark, data_dir, profile)
    counts = count_mentions(
        read_tweets(spark, data_dir), dictionary, arrival_window(15)
    )
    report = mention_report(
        counts, counts, dictionary, Profile(profile, window_seconds=15)
    )
    assert collect_sorted_rows(report) == [(ORIGIN, *row) for row in expected]


@pytest.mark.parametrize(
    ("mode", "delay_seconds", "expected"),
    [
        ("append", 0, FIRST_WINDOW + SECOND_WINDOW),
        ("append", 20, FIRST_WINDOW),
        ("append", 40, []),
        ("complete", 0, FIRST_WINDOW + LATE_HASHTAG + SECOND_WINDOW),
    ],
)
def test_watermark_finalizes_windows_in_append_mode(
    spark, tmp_path, mode, delay_seconds, expected
):
    append_rows(tmp_path, "tweets", TWEETS)
    stream = stream_table(spark, str(tmp_path), "tweets")
    writer = watermarked_hashtag_counts(stream, 15, delay_seconds).writeStream.format(
        "memory"
    )
    query = writer.start(
        outputMode=mode,
        queryName="emitted",
        checkpointLocation=str(tmp_path / "checkpoint"),
    )
    try:
        query.processAllAvailable()
        append_rows(tmp_path, "tweets", [tweet(7, 2, "#tarde")])
        query.processAllAvailable()
    finally:
        query.stop()
    emitted = spark.table("emitted").selectExpr(
        f"window_start - {ORIGIN}", "hashtag", "count"
    )
    assert collect_sorted_rows(emitted) == expected
