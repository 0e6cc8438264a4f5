"""Test skew-safe operators against native Spark equivalents and check the main query plans."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, udf, zeroifnull

from chirptally.plans.joins import JoinSalter, join_lookup
from chirptally.plans.ranking import rank_all
from chirptally.plans.running import (
    with_preceding_max,
    with_preceding_sum,
    with_trailing_aggregates,
)
from chirptally.plans.staging import stage, staging_scope
from chirptally.queries.catalog import all_queries
from chirptally.sources.folders import CHECKPOINT_SETTING, get_checkpoint_folder
from tests.compare import assert_results_equal


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, about a third with key 0, with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(0, 3000, 1, 6).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 41) AS key",
        "id * 7919 % 1013 - 500 AS position",
        "id * 31 % 17 AS value",
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_rank_all_matches_row_number(skewed, group):
    order = [desc("value"), "id"]
    expected_rank = (
        row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint")
    )
    assert_results_equal(
        rank_all(skewed, group, order), skewed.withColumn("rank", expected_rank)
    )


@pytest.mark.parametrize(("keys", "blocks"), [([], [4, 64]), (["key"], [16])])
def test_blockwise_running_aggregates_match_window_functions(skewed, keys, blocks):
    preceding_window = Window.partitionBy(*keys).orderBy("position")
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    assert_results_equal(
        with_preceding_sum(skewed, keys, "position", "value", "result", blocks),
        skewed.withColumn("result", zeroifnull(F.sum("value").over(preceding_window))),
    )
    assert_results_equal(
        with_preceding_max(skewed, keys, "position", "id", "result", blocks),
        skewed.withColumn("result", F.max("id").over(preceding_window)),
    )


def test_trailing_aggregates_span_block_boundaries(skewed):
    trailing_window = Window.partitionBy("key").orderBy("position").rangeBetween(-3, -1)
    assert_results_equal(
        with_trailing_aggregates(
            skewed, ["key"], "position", 3, {"result": F.sum("value")}
        ),
        skewed.withColumn("result", F.sum("value").over(trailing_window)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup = skewed.sparkSession.range(0, 60, 2).selectExpr("id AS key", "-id AS found")
    salted = join_lookup(skewed, lookup, ["key"], float("inf"), how)
    assert_results_equal(salted, skewed.join(lookup, "key", how))


def test_salting_distributes_hot_key(skewed):
    salt_counts = (
        JoinSalter(skewed, ["key"])
        .scatter(skewed)
        .filter("key = 0")
        .groupBy("_salt")
        .count()
    )
    assert salt_counts.agg(F.max("count")).first()[0] < 200


def test_staging_writes_to_checkpoint_folder_and_cleans_up_on_scope_exit(spark):
    with staging_scope():
        staged = stage(spark.range(5).selectExpr("repeat('x', 1000) AS text"))
        staged_path = Path(staged.folder.path)
        assert (
            staged_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            and staged_path.exists()
        )
        assert staged.rows == 5 and staged.size >= 5000
    assert not staged_path.exists()


def test_task_retry_does_not_duplicate_staged_rows_or_metrics(spark):
    @udf("bigint")
    def fail_once(value):
        if value % 500 == 400 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")
        return value

    staged = stage(
        spark.range(0, 1000, 1, 2).select(fail_once("id").alias("id")), sum=F.sum("id")
    )
    assert (staged.rows, staged.metrics["sum"]) == (1000, sum(range(1000)))
    assert_results_equal(staged.frame, spark.range(1000))


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def final_plan(spark, sample_dir, capsys):
    def explain(name):
        result = all_queries()[name](spark, sample_dir)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "name",
    ["mention_counts", "top_hashtags", "top_hashtag_totals", "candidate_histogram"],
)
def test_main_queries_use_single_pruned_scan_and_no_python_udfs(final_plan, name):
    plan = final_plan(name)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<received_at:timestamp,text:string>"
    ]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_small_dictionary_normalizes_text_once_without_joins(final_plan):
    plan = final_plan("mention_counts")
    assert plan.count("translate(") == 1 and "Join" not in plan


def test_large_dictionary_normalizes_text_once(final_plan):
    assert final_plan("watchlist_mentions").count("translate(") == 1


def test_truncation_loss_scans_input_once(final_plan):
    assert final_plan("truncation_loss").count("FileScan") == 1


def test_top_hashtags_applies_group_limit_before_shuffle(final_plan):
    assert re.search("WindowGroupLimit.*Partial", final_plan("top_hashtags"))


def test_feed_health_parses_json_once(final_plan):
    assert final_plan("feed_health").count("from_json(") == 1
