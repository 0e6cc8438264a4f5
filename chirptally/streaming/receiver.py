"""Streaming job that aggregates feed lines into hashtag and mention counts and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from chirptally.functions.text import count_split_tokens
from chirptally.functions.times import arrival_window
from chirptally.jobs.quarantine import Quarantine
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import explode_hashtags, top_hashtags
from chirptally.operators.mentions import build_match_histogram
from chirptally.operators.tracking import Subscriptions
from chirptally.plans.columns import quoted
from chirptally.plans.staging import cached, run_concurrently
from chirptally.profiles import Profile
from chirptally.sources.feed import decode_lines, without_accepted_values
from chirptally.sources.stored import TimePartitionedTable, sum_by, in_any_range
from chirptally.streaming.job import MicroBatchJob
from chirptally.streaming.scoreboard import Scoreboard, publish_totals_view

_COUNTS_SCHEMA = "window_start BIGINT, kind STRING, name STRING, count BIGINT"

_merge_counts = sum_by("window_start", "kind", "name")


class Receiver(MicroBatchJob):
    """Counts hashtags and mentions per arrival-time window, parsing each line once.

    With ``subscriptions``, only lines matching ``profile`` are counted. Mentions are counted if a
    ``dictionary`` is given, and hashtags unless ``hashtags`` is false. After every batch, the
    tables ``mention_report``, ``hashtag_report`` and ``window_top`` reflect all processed lines.

    With ``view_prefix``, four SQL views are available in the caller's session while the job runs.
    ``<prefix>_hashtags`` and ``<prefix>_popularity`` show the latest window, and
    ``<prefix>_mention_report`` and ``<prefix>_hashtag_report`` show the cumulative tables.

    Consecutive report periods start at ``origin``, in epoch seconds. If set to ``None``, it is
    inferred from the first window with a counted line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        *,
        dictionary: EntityDictionary | None = None,
        subscriptions: Subscriptions | None = None,
        hashtags: bool = True,
        view_prefix: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.profile = profile
        self.origin: int | None = 0
        self._dictionary = dictionary
        self._subscriptions = subscriptions
        self._hashtags = hashtags
        self._view_prefix = view_prefix
        self._newest_window: int | None = None
        self._lasting_views: set[str] = set()

        self.quarantine = Quarantine(spark, folder)
        self.counts = TimePartitionedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, _merge_counts
        )
        self._scoreboard = Scoreboard(spark, folder, profile)
        self.mention_report = self._scoreboard.mentions
        self.hashtag_report = self._scoreboard.hashtags
        self.window_top = self._scoreboard.window_top

    def start(
        self, stream: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        # Temp views are session-scoped, so recreate them on restart before new data arrives.
        if self._view_prefix is not None and (periods := self.counts.periods()):
            latest_counts = self.counts.read_spans([(periods[-1], periods[-1])])
            self._newest_window = self.counts.spans_of(
                _select_token_counts(latest_counts)
            )[-1][1]
        self._publish_window()
        self._publish_reports()
        return super().start(stream, interval_seconds)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return without_accepted_values(decode_lines(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._drop_untracked(batch)) as lines:
            load, _ = run_concurrently(
                lambda: self.counts.add(
                    self._tally(lines.filter("reason IS NULL")), batch_id
                ),
                lambda: self.quarantine.add(
                    lines.filter("reason IS NOT NULL"), batch_id
                ),
            )
        batch_counts = self.counts.read_load(load)
        if ranges := self.counts.spans_of(_select_token_counts(batch_counts)):
            self._revise(batch_counts, ranges, batch_id)

    def _drop_untracked(self, lines: DataFrame) -> DataFrame:
        if self._subscriptions is None:
            return lines
        matches = self._subscriptions.hits(lines)
        is_tracked = (matches["profile"] == self.profile.name) & expr(
            "size(keywords) > 0"
        )
        return matches.filter(is_tracked | isnotnull("reason")).select(*lines.columns)

    def _tally(self, lines: DataFrame) -> DataFrame:
        """Aggregate a batch's counts. The ``tokens`` rows also identify the non-empty windows."""
        texts = lines.select(arrival_window(self.profile.window_seconds), "text")
        counts = texts.selectExpr("*", "'tokens' AS kind", "'' AS name").select(
            "window_start", "kind", "name", count_split_tokens("text").alias("count")
        )
        if self._hashtags:
            hashtags = explode_hashtags(texts)
            counts = counts.union(
                hashtags.selectExpr("window_start", "'hashtag'", "hashtag", "1")
            )
        if self._dictionary is not None:
            mentions = self._dictionary.mentions(texts)
            counts = counts.union(
                mentions.selectExpr("window_start", "'mention'", "entity", "mentions")
            )
        return _merge_counts(counts)

    def _revise(
        self, batch_counts: DataFrame, ranges: list[tuple[int, int]], batch_id: int
    ) -> None:
        """Update the report tables and views for the windows in ``ranges``."""
        if self.origin is None:
            self.origin = ranges[0][0]
        if self._newest_window is None or self._newest_window < ranges[-1][1]:
            self._newest_window = ranges[-1][1]
        tasks = [self._publish_window]
        if self._dictionary is not None:
            args = (
                _select_mention_counts(batch_counts),
                _select_token_counts(batch_counts),
                self._dictionary,
            )
            tasks.append(
                partial(self._scoreboard.add_mentions, *args, self.origin, batch_id)
            )
        if self._hashtags:
            args = (_hashtags(batch_counts), _hashtags(self._counts_in(ranges)))
            tasks.append(
                partial(self._scoreboard.add_hashtags, *args, self.origin, batch_id)
            )
        run_concurrently(*tasks)
        self._publish_reports()

    def _counts_in(self, ranges: list[tuple[int, int]]) -> DataFrame:
        return self.counts.read_spans(ranges).filter(in_any_range(ranges))

    def _publish_window(self) -> None:
        """Refresh the latest window's hashtag and popularity views with counts from all batches."""
        if self._view_prefix is None:
            return
        latest_window = self._newest_window
        counts = self._counts_in(
            [] if latest_window is None else [(latest_window, latest_window)]
        )
        if self._hashtags:
            hashtag_counts = _hashtags(counts)
            if self.profile.top_hashtags is not None:
                hashtag_counts = top_hashtags(hashtag_counts, self.profile.top_hashtags)
            hashtag_counts.createOrReplaceTempView(
                quoted(f"{self._view_prefix}_hashtags")
            )
        if self._dictionary is not None:
            token_counts = counts.filter("kind IN ('mention', 'tokens')").selectExpr(
                "window_start",
                "IF(kind = 'mention', name, NULL) AS entity",
                "count AS tokens",
            )
            popularity = build_match_histogram(token_counts, self._dictionary)
            popularity.createOrReplaceTempView(
                quoted(f"{self._view_prefix}_popularity")
            )

    def _publish_reports(self) -> None:
        if self._view_prefix is None:
            return
        for table, view_name, condition in (
            (self.mention_report, f"{self._view_prefix}_mention_report", "true"),
            (self.hashtag_report, f"{self._view_prefix}_hashtag_report", "count > 0"),
        ):
            if view_name not in self._lasting_views and publish_totals_view(
                table, view_name, condition
            ):
                self._lasting_views.add(view_name)


def _hashtags(counts: DataFrame) -> DataFrame:
    return counts.filter("kind = 'hashtag'").selectExpr(
        "window_start", "name AS hashtag", "count"
    )


def _select_mention_counts(counts: DataFrame) -> DataFrame:
    mentions = counts.filter("kind = 'mention'")
    return mentions.selectExpr("window_start", "name AS entity", "count AS mentions")


def _select_token_counts(counts: DataFrame) -> DataFrame:
    return counts.filter("kind = 'tokens'").selectExpr(
        "window_start", "count AS tokens"
    )
