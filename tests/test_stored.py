"""Test stored tables, exports and the batch jobs that maintain them."""

import csv

import pytest
from pyspark.errors import SparkRuntimeException

from chirptally.jobs.archive import NO_ID, TweetArchive
from chirptally.jobs.backfill import BackfilledCounts
from chirptally.queries import maintenance
from chirptally.queries.inputs import (
    load_entity_dictionary,
    read_feed_lines,
    read_tweets,
)
from chirptally.sources.exports import FORMATS, TableExport
from chirptally.sources.feed import MALFORMED, NO_TEXT
from chirptally.sources.stored import StoredTable, TimePartitionedTable, sum_by
from tests.builders import ORIGIN, append_rows, line, tweet, write_tables
from tests.compare import (
    assert_results_equal,
    collect_sorted_rows,
    run_reference_sql,
    get_reference_sql,
)


def _table(spark, folder):
    return StoredTable(spark, str(folder), "key BIGINT, count BIGINT", sum_by("key"))


def _make_unit_counts(spark, num_keys):
    return spark.range(num_keys, numPartitions=1).selectExpr("id AS key", "1L AS count")


def test_loads_are_idempotent_in_any_order(spark, tmp_path):
    assert collect_sorted_rows(_table(spark, tmp_path).read()) == []
    loads = [
        _table(spark, tmp_path).add(_make_unit_counts(spark, load_id + 1), load_id)
        for load_id in (1, 0, 1, 0)
    ]
    assert [len(load.made) for load in loads] == [1, 1, 0, 0]
    assert collect_sorted_rows(_table(spark, tmp_path).read()) == [(0, 2), (1, 1)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (0, 1, 0),
        (0, 1, 1),
        (1, 1, 1),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.add(_make_unit_counts(spark, 1), 0)
    with pytest.raises(SparkRuntimeException):
        table.add(
            spark.range(1).selectExpr(
                "id AS key", "bigint(raise_error('no')) AS count"
            ),
            1,
        )
    assert collect_sorted_rows(table.read()) == [(0, 1)]
    table.add(_make_unit_counts(spark, 1), 1)
    assert collect_sorted_rows(table.read()) == [(0, 2)]


def test_retry_completes_partial_load(spark, tmp_path):
    table = TimePartitionedTable(spark, str(tmp_path), "window_start BIGINT")
    df = spark.range(-3600, 7200, 1800).toDF("window_start")
    table.add(df.filter("window_start < 0"), 0)
    assert table.periods(table.add(df, 0)) == [-3600, 0, 3600]
    assert_results_equal(table.read(), df)
    assert collect_sorted_rows(table.read_spans([(3599, 3599), (9000, 9001)])) == [
        (0,),
        (1800,),
    ]


def test_export_round_trips_values_and_overwrites_previous_write(spark, tmp_path):
    values = [
        '#"a"',
        "#a\\",
        '#\\"',
        "#a\nb",
        "#a\r\nb\r",
        "#a\t",
        "#a ",
        "#a,b",
        "#\0",
        "#🔥",
    ]
    export = TableExport(spark, str(tmp_path), "hashtag STRING")
    export.write(spark.createDataFrame([("#earlier",)], "hashtag STRING"))
    export.write(
        spark.createDataFrame([(value,) for value in values], "hashtag STRING")
    )
    for file_format in FORMATS:
        assert collect_sorted_rows(export.read(file_format)) == [
            (value,) for value in sorted(values)
        ]

    csv_values = []
    for path in tmp_path.glob("csv/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_values += [row["hashtag"] for row in csv.DictReader(file)]
    assert sorted(csv_values) == sorted(values)


@pytest.mark.parametrize(
    "query",
    [maintenance.merge_counts, maintenance.archive_upsert, maintenance.report_sink],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, query):
    query(spark, awkward_dir, str(tmp_path))
    num_files = len(list(tmp_path.glob("*/*/*.parquet")))
    rerun_result = query(spark, awkward_dir, str(tmp_path))
    assert_results_equal(
        rerun_result, run_reference_sql(get_reference_sql(query), awkward_dir)
    )
    assert len(list(tmp_path.glob("*/*/*.parquet"))) == num_files


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (maintenance.merge_counts, [("#a", 1, 1, 2), ("#b", 0, 2, 2), ("#c", 1, 0, 1)]),
        (
            maintenance.archive_upsert,
            [(1, "feed", "#b"), (2, "feed", "#b"), (3, "archive", "#c")],
        ),
    ],
)
def test_second_run_ingests_new_rows(spark, tmp_path, query, expected):
    initial_tables = {
        "tweets": [tweet(1, 0, "#a")],
        "feed_lines": [line(0, 0, {"id": 1, "text": "#a"})],
    }
    data_dir = write_tables(tmp_path / "data", **initial_tables)
    job_folder = str(tmp_path / "job")
    query(spark, data_dir, job_folder)
    append_rows(
        data_dir, "feed_lines", [line(n, 5, {"id": n, "text": "#b"}) for n in (1, 2)]
    )
    append_rows(data_dir, "tweets", [tweet(3, 0, "#c")])
    assert (
        collect_sorted_rows(
            query(spark, data_dir, job_folder).drop("received_at", "followers")
        )
        == expected
    )


def test_external_readers_see_only_latest_export(spark, tmp_path):
    for text in ("#first", "#second"):
        data_dir = write_tables(tmp_path / text[1:], tweets=[tweet(1, 0, text)])
        maintenance.report_sink(spark, data_dir, str(tmp_path / "out"))
    for file_format in FORMATS:
        reader = spark.read.options(header=True, recursiveFileLookup=True).format(
            file_format
        )
        for folder, hashtag in (
            (file_format, "#second"),
            (f"_earlier/1/{file_format}", "#first"),
        ):
            exported = reader.load(f"{tmp_path}/out/hashtags/{folder}")
            assert collect_sorted_rows(exported.select("hashtag")) == [(hashtag,)]


def test_archive_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    archive = TweetArchive(spark, str(tmp_path))
    archive.merge_feed(read_feed_lines(spark, awkward_dir))
    archive.merge_tweets(read_tweets(spark, awkward_dir))
    assert_results_equal(
        archive.table.read(),
        run_reference_sql(maintenance.ARCHIVE_UPSERT_SQL, awkward_dir),
    )
    reasons = collect_sorted_rows(archive.quarantine.read().select("reason").distinct())
    assert reasons == [(MALFORMED,), (NO_ID,), (NO_TEXT,)]


def test_backfill_handles_duplicate_partial_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    tweets = read_tweets(spark, awkward_dir)
    dictionary = load_entity_dictionary(spark, awkward_dir, "parties")
    backfill = BackfilledCounts(spark, str(tmp_path), dictionary, window_seconds=300)
    for start, end in [(0, 600), (7200, 10800), (0, 3600), (3600, 7200), (3600, 7200)]:
        offset_expr = f"unix_seconds(received_at) - {ORIGIN}"
        backfill.apply(
            tweets.filter(f"{offset_expr} >= {start} AND {offset_expr} < {end}")
        )
    assert_results_equal(
        backfill.counts(),
        run_reference_sql(maintenance.LATE_COUNT_BACKFILL_SQL, awkward_dir),
    )
