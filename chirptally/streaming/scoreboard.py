"""Output tables of a running receiver, updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from chirptally.operators import reports
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import get_current_top_hashtags, top_hashtags
from chirptally.plans.columns import quoted
from chirptally.plans.staging import cached
from chirptally.profiles import Profile
from chirptally.sources.stored import StoredTable, sum_by

_WINDOW_TOP_SCHEMA = "window_start BIGINT, hashtag STRING, count BIGINT, rank BIGINT"


class Scoreboard:
    """Maintains the ``mentions`` and ``hashtags`` reports (cumulative by cycle) and ``window_top``.

    Each batch writes only deltas for the report rows it affects, and the report tables are the
    sums of those deltas. An in-progress report holds its running totals.
    """

    def __init__(self, spark: SparkSession, base_dir: str, profile: Profile) -> None:
        self._profile = profile
        cumulative_columns_ddl = "".join(
            f", {name} BIGINT" for name in reports.cumulative_column_names(profile)
        )
        self.mentions = StoredTable(
            spark,
            f"{base_dir}/mention_report",
            reports.mention_report_schema(profile),
            sum_by("report_start", "entity"),
        )
        self.hashtags = StoredTable(
            spark,
            f"{base_dir}/hashtag_report",
            reports.HASHTAG_REPORT_SCHEMA + cumulative_columns_ddl,
            lambda deltas: sum_by("report_start", "hashtag")(deltas).filter(
                "count > 0"
            ),
        )
        self.window_top = StoredTable(
            spark,
            f"{base_dir}/window_top",
            _WINDOW_TOP_SCHEMA,
            lambda rankings: get_current_top_hashtags(rankings, profile.top_hashtags),
        )

    def add_mentions(
        self,
        batch_counts: DataFrame,
        active_windows: DataFrame,
        dictionary: EntityDictionary,
        origin: int,
        load_id: int,
    ) -> None:
        """Add a batch's per-window mention counts to the mention report."""
        deltas = reports.mention_report(
            batch_counts, active_windows, dictionary, self._profile, origin
        )
        self.mentions.add(deltas, load_id)

    def add_hashtags(
        self,
        batch_counts: DataFrame,
        total_counts: DataFrame,
        origin: int,
        load_id: int,
    ) -> None:
        """Add a batch's hashtag counts, given the updated ``total_counts`` of its windows."""
        previous_counts = total_counts.union(
            batch_counts.withColumn("count", -col("count"))
        )
        signed_counts = total_counts.withColumn("sign", lit(1)).union(
            previous_counts.withColumn("sign", lit(-1))
        )
        signed_totals = sum_by("window_start", "hashtag", "sign")(signed_counts).filter(
            "count > 0"
        )
        if self._profile.top_hashtags is None:
            self._add_difference(signed_totals, origin, load_id)
            return
        # A hashtag that drops out of a window's top N has that count retracted from the report.
        ranked = top_hashtags(
            signed_totals, self._profile.top_hashtags, ["window_start", "sign"]
        )
        with cached(ranked) as top_counts:
            self.window_top.add(top_counts.filter("sign = 1"), load_id)
            self._add_difference(top_counts, origin, load_id)

    def _add_difference(
        self, signed_totals: DataFrame, origin: int, load_id: int
    ) -> None:
        sum_exprs = reports.cumulative_sums("sign * count", self._profile)
        deltas = (
            signed_totals.select("*", reports.report_start(self._profile, origin))
            .groupBy("report_start", "hashtag")
            .agg(
                expr("sum(sign * count) AS count"),
                expr("sum(sign) AS windows"),
                *sum_exprs,
            )
        )
        nonzero_filter = " OR ".join(f"{name} != 0" for name in deltas.columns[2:])
        self.hashtags.add(deltas.filter(nonzero_filter), load_id)


def publish_totals_view(
    table: StoredTable, view_name: str, condition: str = "true"
) -> bool:
    """Register a temp view that sums a table's deltas by report and name.

    Return whether the view will stay up to date. If the table already has files, the view lists
    them again on every query, so it never goes stale.
    """
    if not table.loads():
        table.read().createOrReplaceTempView(quoted(view_name))
        return False
    keys_sql = ", ".join(table.schema.names[:2])
    value_columns = table.schema.names[2:]
    sums_sql = ", ".join(f"sum({name}) AS {name}" for name in value_columns)
    table.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {quoted(view_name)} AS
        SELECT * FROM (SELECT {keys_sql}, {sums_sql} FROM parquet.{quoted(table.path)} GROUP BY {keys_sql})
        WHERE {condition}
        """)
    return True
