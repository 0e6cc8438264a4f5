"""Test streaming jobs with out-of-order input, mid-batch failures and restarts."""

import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from chirptally.profiles import CANDIDATES, PARTIES, Profile
from chirptally.queries import feed, feed_streams, tweet_streams
from chirptally.queries.catalog import all_queries
from chirptally.queries.inputs import load_entity_dictionary, load_subscriptions
from chirptally.sources.feed import stream_file_lines
from chirptally.sources.stored import StoredTable
from chirptally.sources.tables import stream_table
from chirptally.streaming.event_time import ClosedWindows, HashtagCounts
from chirptally.streaming.landing import IngestJob, RelayJob
from chirptally.streaming.live import run_live_report
from chirptally.streaming.receiver import Receiver
from tests.awkward import build_edge_case_tables
from tests.background import run_ahead
from tests.builders import ORIGIN, append_rows, at, line, tweet, write_tables
from tests.compare import (
    assert_results_equal,
    collect_sorted_rows,
    run_reference_sql,
    get_reference_sql,
)

QUERIES = all_queries()
STREAMS_WITH_REFERENCE_SQL = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (feed_streams.__name__, tweet_streams.__name__)
    and get_reference_sql(query)
]


def _append_input_batch(data_dir, batch_index, num_batches):
    """Append one of ``num_batches`` batches of edge-case rows, each spanning the full time range."""
    for name in ("tweets", "feed_lines"):
        append_rows(
            data_dir, name, build_edge_case_tables()[name][batch_index::num_batches]
        )


def _delete_checkpoint_commit(job_folder, batch_id):
    """Delete a batch's commit log entry to simulate a crash between its write and its commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_folder / "checkpoint" / "commits" / name).unlink()


def _run_incrementally(spark, query, folder):
    data_dir = write_tables(folder / "data")
    job_folder = folder / "job"
    for batch_index in range(3):
        _append_input_batch(data_dir, batch_index, 3)
        result = query(spark, data_dir, str(job_folder))
        if batch_index == 1:
            _delete_checkpoint_commit(job_folder, 1)
    return result.toArrow()


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("restarts")

    def run_query(name):
        return _run_incrementally(spark, QUERIES[name], folder / name)

    with run_ahead(request, run_query) as results:
        yield results


@pytest.mark.parametrize("name", STREAMS_WITH_REFERENCE_SQL)
def test_results_match_reference_after_restarts_and_batch_replay(
    name, restarted, awkward_dir
):
    assert_results_equal(
        restarted[name].result(),
        run_reference_sql(get_reference_sql(QUERIES[name]), awkward_dir),
    )


def test_tweets_are_deduplicated_across_restarts(spark, awkward_dir, tmp_path):
    deduplicated = collect_sorted_rows(
        _run_incrementally(spark, feed_streams.stream_unique_tweets, tmp_path)
    )
    sql = (
        f"SELECT id, line_id, text FROM ({feed.DECODE_TWEETS_SQL}) WHERE id IS NOT NULL"
    )
    source_rows = collect_sorted_rows(run_reference_sql(sql, awkward_dir))
    assert set(deduplicated) <= set(source_rows)
    assert [row[0] for row in deduplicated] == sorted({row[0] for row in source_rows})


@pytest.mark.parametrize(
    ("query", "failing_table"),
    [
        (feed_streams.stream_report, "counts"),
        (feed_streams.party_hashtag_report, "hashtag_report"),
        (feed_streams.live_cycle_totals, "mention_report"),
        (tweet_streams.stream_hashtag_milestones, "alerts"),
        (tweet_streams.stream_reply_pairs, "pairs"),
    ],
)
def test_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, query, failing_table
):
    data_dir = write_tables(tmp_path / "data")
    job_folder = str(tmp_path / "job")
    _append_input_batch(data_dir, 0, 2)
    query(spark, data_dir, job_folder)
    _append_input_batch(data_dir, 1, 2)
    original_add = StoredTable.add

    def add_or_fail(table, rows, load):
        if table.path.endswith(failing_table):
            raise OSError("a failure made up for the test")
        return original_add(table, rows, load)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StoredTable, "add", add_or_fail)
        query(spark, data_dir, job_folder)
    assert_results_equal(
        query(spark, data_dir, job_folder),
        run_reference_sql(get_reference_sql(query), data_dir),
    )


def test_receiver_stops_gracefully_mid_batch(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    job_folder = str(tmp_path / "job")
    for batch_index in range(3):
        _append_input_batch(data_dir, batch_index, 3)
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    receiver = Receiver(spark, job_folder, PARTIES, dictionary=dictionary)
    query = receiver.start(
        stream_table(spark, data_dir, "feed_lines", files_per_batch=1)
    )
    while query.isActive and not list(tmp_path.glob("job/counts/period=*/load=*1")):
        time.sleep(0.01)
    receiver.stop()
    assert query.exception() is None and 2 <= receiver.counts.next_load() < 4
    resumed = feed_streams.stream_report(spark, data_dir, job_folder)
    assert_results_equal(
        resumed, run_reference_sql(feed_streams.STREAM_REPORT_SQL, data_dir)
    )


def test_resuming_tables_without_checkpoint_raises(spark, empty_dir, tmp_path):
    job = HashtagCounts(spark, str(tmp_path), window_seconds=15)
    job.counts.add(spark.createDataFrame([(0, "#a", 1)], job.counts.schema), 0)
    with pytest.raises(ValueError, match="no checkpoint"):
        job.run(stream_table(spark, empty_dir, "tweets"))


def test_views_are_queryable_while_running_and_restored_in_new_session(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", feed_lines=[line(0, 1, {"text": "#a #a #b Faro"})]
    )

    def make_receiver(session):
        dictionary = load_entity_dictionary(session, data_dir, PARTIES.name)
        job_folder = str(tmp_path / "job")
        return Receiver(
            session, job_folder, PARTIES, dictionary=dictionary, view_prefix="now"
        )

    def read_views(session):
        hashtags = session.sql("SELECT hashtag, count, rank FROM now_hashtags")
        popularity = session.sql(
            "SELECT entity, count FROM now_popularity WHERE matched"
        )
        return collect_sorted_rows(hashtags), collect_sorted_rows(popularity)

    query = make_receiver(spark).start(
        stream_table(spark, data_dir, "feed_lines"), interval_seconds=0.1
    )

    def ingest_and_read_views(*lines):
        append_rows(data_dir, "feed_lines", list(lines))
        query.processAllAvailable()
        return read_views(spark)

    try:
        assert ingest_and_read_views() == ([("#a", 2, 1), ("#b", 1, 2)], [("faro", 1)])
        same_window = line(1, 299, {"text": "#b #b Almar"})
        assert ingest_and_read_views(same_window) == (
            [("#a", 2, 2), ("#b", 3, 1)],
            [("faro", 2)],
        )
        assert ingest_and_read_views(
            line(2, 300, {"text": "Olmo"}), line(3, 900, "")
        ) == ([], [("olmo", 1)])
        assert ingest_and_read_views(line(4, 5, {"text": "#late Faro"})) == (
            [],
            [("olmo", 1)],
        )
    finally:
        query.stop()

    new_session = spark.newSession()
    make_receiver(new_session).run(stream_table(new_session, data_dir, "feed_lines"))
    assert read_views(new_session) == ([], [("olmo", 1)])


def test_cumulative_tables_can_be_read_after_every_cycle(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", feed_lines=[line(0, 14.9, {"text": "#a Almar"})]
    )
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name)
    job_folder = str(tmp_path / "job")
    receiver = Receiver(
        spark, job_folder, CANDIDATES, dictionary=dictionary, view_prefix="so_far"
    )
    query = receiver.start(
        stream_table(spark, data_dir, "feed_lines"), interval_seconds=0.1
    )

    def ingest_and_read_totals(*lines):
        append_rows(data_dir, "feed_lines", list(lines))
        query.processAllAvailable()
        assert_results_equal(
            spark.table("so_far_mention_report"), receiver.mention_report.read()
        )
        sql = """
            SELECT hashtag, cum_1, cum_2 FROM so_far_hashtag_report UNION ALL
            SELECT entity, cum_1, cum_2 FROM so_far_mention_report WHERE cum_5 > 0"""
        return collect_sorted_rows(spark.sql(sql))

    try:
        assert ingest_and_read_totals() == [("#a", 1, 1), ("almar", 1, 1)]
        second_cycle = line(1, 15, {"text": "#a #b Almar Almar"})
        assert ingest_and_read_totals(second_cycle) == [
            ("#a", 1, 2),
            ("#b", 0, 1),
            ("almar", 1, 3),
        ]
        assert query.isActive
    finally:
        receiver.stop()


def test_report_drops_hashtag_that_falls_out_of_top_n(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    job_folder = str(tmp_path / "job")
    for text in ("faro #a #b #c #d #e", "faro #f #f"):
        append_rows(data_dir, "feed_lines", [line(1, 299, {"text": text})])
        report = feed_streams.party_hashtag_report(spark, data_dir, job_folder)
    assert collect_sorted_rows(report) == [
        (ORIGIN, f"#{name}", 1 + (name == "f"), 1) for name in "abcdf"
    ]


def test_relay_handles_thousands_of_keywords_across_restarts(spark, tmp_path):
    keywords = [{"keyword": f"Clave{n}", "profile": f"p{n % 2}"} for n in range(5000)]
    initial_lines = [
        line(1, 0, {"text": "#Clave4999 ¡CLÁVE0!"}),
        line(2, 0, {"text": "clave5000"}),
    ]
    data_dir = write_tables(
        tmp_path / "data", feed_lines=initial_lines, track_keywords=keywords
    )
    feed_streams.relay_tracked_feed(spark, data_dir, str(tmp_path / "job"))
    _delete_checkpoint_commit(tmp_path / "job", 0)
    append_rows(
        data_dir, "feed_lines", [line(3, 0, {"text": "Clave2 clave4"}), line(4, 0, "{")]
    )
    relayed = feed_streams.relay_tracked_feed(spark, data_dir, str(tmp_path / "job"))
    assert collect_sorted_rows(relayed.drop("value")) == [
        (1, "p0", False),
        (1, "p1", True),
        (3, "p0", True),
    ]
    assert collect_sorted_rows(
        RelayJob(spark, str(tmp_path / "job")).rejected().select("line_id")
    ) == [(4,)]

    append_rows(
        data_dir, "track_keywords", [{"keyword": "dos palabras", "profile": "p0"}]
    )
    with pytest.raises(ValueError, match="dos palabras"):
        feed_streams.relay_tracked_feed(spark, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_report",
        "view_sql",
        "stream_sliding_top_hashtags",
        "stream_hashtag_milestones",
        "stream_reply_pairs",
    ],
)
def test_batch_does_not_read_unaffected_hourly_partitions(name, without_history):
    assert_results_equal(*without_history[name].result())


@pytest.fixture(scope="module")
def without_history(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("history")

    def run_query(name):
        query = QUERIES[name]
        job_folder = root / name / "job"
        data_dir, text = write_tables(root / name / "data"), "Almar " + "#a " * 40

        def ingest_hours(*hours):
            tweets = [tweet(2 * hour, hour * 3600, text) for hour in hours]
            tweets += [
                parent | {"id": parent["id"] + 1, "in_reply_to_status_id": parent["id"]}
                for parent in tweets
            ]
            append_rows(data_dir, "tweets", tweets)
            append_rows(
                data_dir,
                "feed_lines",
                [line(n, n * 3600, {"text": text}) for n in hours],
            )
            return query(spark, data_dir, str(job_folder))

        ingest_hours(0, 1, 2, 3)
        original_files = {
            path: path.read_bytes() for path in job_folder.rglob("*.parquet")
        }
        ingest_hours(6)
        # Deliberately corrupt the older files so that any read of them fails. Skip the report
        # tables, because their view schemas are inferred from one of their files at startup.
        for path in original_files:
            if "_report/" not in str(path.relative_to(job_folder)):
                path.write_bytes(bytes(len(original_files[path])))
        result = ingest_hours(7, 8, 9, 10, 11, 12, 13, 14)
        for path, content in original_files.items():
            path.write_bytes(content)
        return result.toArrow(), run_reference_sql(get_reference_sql(query), data_dir)

    with run_ahead(request, run_query) as results:
        yield results


def test_deduplication_uses_single_state_store(spark, awkward_dir, tmp_path):
    feed_streams.stream_unique_tweets(spark, awkward_dir, str(tmp_path))
    assert [path.name for path in (tmp_path / "checkpoint" / "state").iterdir()] == [
        "0"
    ]


def test_receiver_consumes_relay_output(spark, awkward_dir, tmp_path):
    relay = RelayJob(
        spark, str(tmp_path / "relay"), load_subscriptions(spark, awkward_dir)
    )
    relay.run(stream_table(spark, awkward_dir, "feed_lines"))
    rejected = relay.rejected().select("line_id", "reason", "value")
    assert_results_equal(
        rejected, run_reference_sql(feed.REJECT_BAD_RECORDS_SQL, awkward_dir)
    )

    receiver = Receiver(spark, str(tmp_path / "receiver"), CANDIDATES)
    report = receiver.run(relay.follow(CANDIDATES.name)).hashtag_report.read()
    expected = run_reference_sql(feed_streams.CANDIDATE_HASHTAG_REPORT_SQL, awkward_dir)
    assert_results_equal(report.select(*expected.column_names), expected)


def test_ingest_processes_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    ingest = IngestJob(spark, str(tmp_path / "job"))
    dated_line = '{"id":1,"text":"sí","timestamp_ms":"1715731199999"}'
    for name, content in [
        ("a", f"{dated_line}\n\n{dated_line}\n"),
        ("b", '{"text":"ya"}\n{"limit":1}\n'),
    ]:
        (input_dir / name).write_text(content, encoding="utf-8")
        ingest.run(stream_file_lines(spark, str(input_dir)))
    tweets = collect_sorted_rows(
        ingest.tweets().selectExpr("text", "string(event_date)")
    )
    assert Counter(tweets) == {("sí", "2024-05-14"): 2, ("ya", None): 1}
    assert collect_sorted_rows(ingest.rejected()) == [
        ("malformed", ""),
        ("no_text", '{"limit":1}'),
    ]
    assert (tmp_path / "job/ingested/area=tweets/event_date=2024-05-14").is_dir()


def test_tweets_are_quarantined_when_late_or_missing_event_time(spark, tmp_path):
    tweets = [
        tweet(1, 0, "Faro", received_at=at(359.999999)),
        tweet(2, 0, "Faro Faro", received_at=at(360)),
        tweet(3, 0, "Faro", timestamp_ms="n/a"),
    ]
    data_dir = write_tables(tmp_path / "data", tweets=tweets)
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    job = ClosedWindows(spark, str(tmp_path / "job"), dictionary, 300, grace_seconds=60)
    job.run(stream_table(spark, data_dir, "tweets"))
    assert collect_sorted_rows(job.counts.read()) == [(ORIGIN, "faro", 1)]
    assert collect_sorted_rows(job.set_aside.read().select("id", "reason")) == [
        (2, "late"),
        (3, "no_time"),
    ]


def test_live_report_stops_after_configured_cycles(spark, empty_dir, tmp_path):
    (tmp_path / "lines").write_text(
        '{"text":"#ya Almar"}\nnot a tweet\n', encoding="utf-8"
    )
    profile = Profile(CANDIDATES.name, window_seconds=1, cycles=3)
    dictionary = load_entity_dictionary(spark, empty_dir, profile.name)
    receiver = Receiver(spark, str(tmp_path / "job"), profile, dictionary=dictionary)
    start_time = time.time()
    result = collect_sorted_rows(
        run_live_report(receiver, stream_file_lines(spark, str(tmp_path / "lines")))
    )

    zero_rows = [
        ("mention", name, 0, 0, 0, 0) for name in ("brenes", "cossio", "nunca")
    ]
    assert result == [
        ("hashtag", "#ya", 1, 1, 1, 1),
        ("mention", "almar", 1, 1, 1, 1),
        *zero_rows,
    ]
    [(report_start, *hashtag_row)] = collect_sorted_rows(receiver.hashtag_report.read())
    assert int(start_time) <= report_start <= time.time() - profile.report_seconds
    assert hashtag_row == ["#ya", 1, 1, 1, 1, 1]
    assert (report_start, "almar", 1, 1, 1) in collect_sorted_rows(
        receiver.mention_report.read()
    )
    assert collect_sorted_rows(receiver.quarantine.read().select("value")) == [
        ("not a tweet",)
    ]
    assert not spark.streams.active


def test_live_report_on_empty_feed_ends_with_empty_tables(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    receiver = Receiver(
        spark, str(tmp_path / "job"), Profile("any", window_seconds=1, cycles=1)
    )
    run_live_report(receiver, stream_file_lines(spark, str(tmp_path / "lines")))
    assert collect_sorted_rows(receiver.hashtag_report.read()) == []


def test_live_report_on_unbounded_feed_counts_complete_cycles(
    spark, empty_dir, tmp_path
):
    rate_stream = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    value_expr = "to_json(named_struct('text', 'Almar')) AS value"
    lines = rate_stream.selectExpr(
        "value AS line_id", "timestamp AS received_at", value_expr
    )
    profile = Profile(CANDIDATES.name, window_seconds=1)
    dictionary = load_entity_dictionary(spark, empty_dir, profile.name)
    receiver = Receiver(spark, str(tmp_path), profile, dictionary=dictionary)
    run_live_report(receiver, lines)
    assert ("almar", 1, 2, 3, 4, 5) in collect_sorted_rows(
        receiver.mention_report.read().drop("report_start")
    )
