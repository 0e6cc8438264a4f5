"""Tests for the CLI commands, run in the test suite's SparkSession."""

import pytest

from chirptally.cli import main
from chirptally.profiles import PARTIES
from chirptally.queries.catalog import all_queries
from chirptally.queries.feed_streams import (
    PARTY_HASHTAG_REPORT_SQL,
    PARTY_MENTION_REPORT_SQL,
)
from chirptally.queries.hashtags import TOP_HASHTAGS_SQL
from chirptally.streaming.receiver import Receiver
from tests.compare import assert_results_equal, run_reference_sql


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "top")
    main(
        ["query", "top_hashtags", "--data", awkward_dir, "--output", output_dir], spark
    )
    assert_results_equal(
        spark.read.parquet(output_dir), run_reference_sql(TOP_HASHTAGS_SQL, awkward_dir)
    )


def test_query_without_persisted_tables_rejects_tables_option(capsys):
    with pytest.raises(SystemExit):
        main(["query", "top_hashtags", "--data", "data", "--tables", "tables"])
    assert "keeps no tables" in capsys.readouterr().err


def test_relay_then_report(spark, awkward_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    report_dir = str(tmp_path / "report")
    common_args = ["--data", awkward_dir, "--profile", "parties"]
    feed_path = f"{awkward_dir}/feed_lines.parquet"
    main(["relay", *common_args, "--source", feed_path, "--output", landing_dir], spark)
    source_args = ["--source", landing_dir, "--source-format", "relay"]
    main(["report", *common_args, *source_args, "--output", report_dir], spark)

    receiver = Receiver(spark, report_dir, PARTIES)
    assert_results_equal(
        receiver.mention_report.read(),
        run_reference_sql(PARTY_MENTION_REPORT_SQL, awkward_dir),
    )
    hashtags_df = receiver.hashtag_report.read().select(
        "report_start", "hashtag", "count", "windows"
    )
    assert_results_equal(
        hashtags_df, run_reference_sql(PARTY_HASHTAG_REPORT_SQL, awkward_dir)
    )
    assert_results_equal(
        spark.table("parties_hashtag_report"), receiver.hashtag_report.read()
    )

    with pytest.raises(SystemExit, match="300 s"):
        main(
            [
                "report",
                *common_args,
                *source_args,
                "--output",
                report_dir,
                "--window-seconds",
                "15",
            ],
            spark,
        )
    main(["report", *common_args, *source_args, "--output", report_dir], spark)
    assert_results_equal(
        receiver.mention_report.read(),
        run_reference_sql(PARTY_MENTION_REPORT_SQL, awkward_dir),
    )


def test_rejects_unknown_profile_before_consuming_input(spark, awkward_dir, tmp_path):
    options = [
        "--data",
        awkward_dir,
        "--source",
        awkward_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(SystemExit, match="partys"):
        main(["report", "--profile", "partys", *options], spark)
    assert not (tmp_path / "out").exists()


def test_preview_prints_ten_tweets_per_batch(spark, tmp_path, capsys):
    (tmp_path / "lines").write_text("not a tweet\n" + '{"text":"hola"}\n' * 12)
    main(["preview", "--source", str(tmp_path)], spark)
    assert capsys.readouterr().out.count("hola") == 10
