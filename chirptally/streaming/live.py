"""Live feed monitoring: a console preview and a single report in wall-clock time."""

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chirptally.operators.reports import cumulative_column_names
from chirptally.sources.feed import get_accepted_lines
from chirptally.streaming.job import StreamJob
from chirptally.streaming.receiver import Receiver

_POLL_SECONDS = 0.2
_PREVIEW_ROWS = 10


class PreviewJob(StreamJob):
    """Prints the first tweets of every batch to preview a feed."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def show_batch(batch: DataFrame, batch_id: int) -> None:
            print(f"Batch {batch_id}")
            batch.show(_PREVIEW_ROWS, truncate=False)

        tweets = get_accepted_lines(stream, "hashtags", "followers")
        # Avoid Spark's console sink, which would collect the whole batch just to print ten rows.
        return tweets.drop("line_id", "value").writeStream.foreachBatch(show_batch)


def run_live_report(
    receiver: Receiver,
    lines: DataFrame,
    interval_seconds: float = 1.0,
    speed: float = 1.0,
) -> DataFrame:
    """Run ``receiver`` for one report period and return the union of its two reports.

    The rows are ``(kind, name, total, cum_1, ...)``, where ``kind`` is ``mention`` or ``hashtag``.

    ``lines`` must have wall-clock timestamps, as from ``stream_socket_lines`` and
    ``stream_file_lines``, or use a replay clock that runs ``speed`` times as fast from now on. The
    first cycle is the window of the first counted line. If none arrives within one report period,
    the run ends with an empty result.
    """
    if receiver.has_output():
        raise ValueError(
            f"{receiver.folder} holds an earlier session; choose a new folder"
        )
    start_time = time.time()
    report_seconds = receiver.profile.report_seconds

    def get_report_cutoff(origin: float) -> float:
        # Allow one extra trigger interval so lines timestamped at the very end reach a batch.
        return (
            start_time
            + (origin + report_seconds - start_time) / speed
            + interval_seconds
        )

    receiver.origin = None
    query = receiver.start(lines, interval_seconds)
    try:
        _wait_until_processed(query, get_report_cutoff(start_time))
        if receiver.origin is not None:
            _wait_until_processed(query, get_report_cutoff(receiver.origin))
    finally:
        receiver.stop()

    cycle_columns = cumulative_column_names(receiver.profile)
    totals = [f"{cycle_columns[-1]} AS total", *cycle_columns]
    is_current = col("report_start") == receiver.origin
    mentions = receiver.mention_report.read().filter(is_current)
    hashtags = receiver.hashtag_report.read().filter(is_current)
    return mentions.selectExpr("'mention' AS kind", "entity AS name", *totals).union(
        hashtags.selectExpr("'hashtag'", "hashtag", *totals)
    )


def _wait_until_processed(query: StreamingQuery, cutoff_time: float) -> None:
    """Block until the lines available at ``cutoff_time`` are written or the query stops."""
    while not query.awaitTermination(_POLL_SECONDS):
        if time.time() < cutoff_time or (progress := query.lastProgress) is None:
            continue
        last_batch_start = datetime.fromisoformat(progress.timestamp).timestamp()
        # isDataAvailable is false while a trigger is still polling for data, so check both flags.
        status = query.status
        is_idle = not (status["isDataAvailable"] or status["isTriggerActive"])
        if is_idle or last_batch_start >= cutoff_time:
            return
