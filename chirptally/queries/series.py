"""Time series queries on mention counts across the archive's windows."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.functions.times import arrival_window
from chirptally.learning.forecast import forecast_mentions
from chirptally.operators import context, reports, series
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.mentions import count_mentions
from chirptally.profiles import CANDIDATES, PARTIES, Profile
from chirptally.queries.inputs import load_entity_dictionary, read_tweets
from chirptally.queries.sql_parts import (
    hashtag_uses_sql,
    mentions_sql,
    mention_series_sql,
    timeline_sql,
    window_start_sql,
)


def _window_counts(
    spark: SparkSession, data_dir: str, profile: Profile
) -> tuple[DataFrame, EntityDictionary]:
    dictionary = load_entity_dictionary(spark, data_dir, profile.name)
    window = arrival_window(profile.window_seconds)
    counts = count_mentions(read_tweets(spark, data_dir), dictionary, window)
    return counts.drop("n_tweets"), dictionary


def _timeline(spark: SparkSession, data_dir: str, profile: Profile) -> series.Timeline:
    return series.Timeline.spanning(
        read_tweets(spark, data_dir), profile.window_seconds
    )


def cycle_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle number and tweet counts of each 15-second window, including empty ones."""
    timeline = _timeline(spark, data_dir, CANDIDATES)
    return series.count_tweets_per_cycle(read_tweets(spark, data_dir), timeline)


CYCLE_INDEX_SQL = f"""
SELECT cycle, window_start, count(id) AS n_tweets,
       count(*) FILTER (len(entities.hashtags) > 0) AS with_hashtag
FROM {timeline_sql(15)} LEFT JOIN tweets ON window_start = {window_start_sql(15)}
GROUP BY ALL
"""


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per candidate and 15-second window, filling gaps with zero."""
    counts, dictionary = _window_counts(spark, data_dir, CANDIDATES)
    return series.zero_fill(counts, _timeline(spark, data_dir, CANDIDATES), dictionary)


ZERO_FILL_SQL = f"SELECT * FROM {mention_series_sql('candidates', 15)}"


def cumulative_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of each party's mentions over all 5-minute windows."""
    counts, dictionary = _window_counts(spark, data_dir, PARTIES)
    filled_counts = series.zero_fill(
        counts, _timeline(spark, data_dir, PARTIES), dictionary
    )
    return series.with_cumulative_mentions(filled_counts, PARTIES.window_seconds)


CUMULATIVE_MENTIONS_SQL = f"""
SELECT *, sum(mentions) OVER (PARTITION BY entity ORDER BY cycle)::BIGINT AS cumulative
FROM {mention_series_sql("parties", 300)}
"""


def mentions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mention report per five 5-minute cycles, with one cumulative column per cycle."""
    counts, dictionary = _window_counts(spark, data_dir, PARTIES)
    active_windows = read_tweets(spark, data_dir).select(
        arrival_window(PARTIES.window_seconds)
    )
    return reports.mention_report(counts, active_windows, dictionary, PARTIES)


_CYCLE_TOTALS = f"""(
    SELECT window_start // 1500 * 1500 AS report_start, entity, step AS cycle,
           coalesce(sum(mentions) FILTER (window_start % 1500 < step * 300), 0)::BIGINT
               AS cumulative
    FROM {mention_series_sql("parties", 300)}, range(1, 6) steps(step)
    WHERE report_start IN (SELECT {window_start_sql(1500)} FROM tweets)
    GROUP BY ALL
)"""

MENTIONS_WIDE_SQL = f"""
SELECT report_start, entity,
       {", ".join(f"max(cumulative) FILTER (cycle = {k}) AS cum_{k}" for k in range(1, 6))}
FROM {_CYCLE_TOTALS}
GROUP BY ALL
"""


def mention_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the progress chart frames: each party's cumulative series as of each cycle."""
    return reports.build_progress_frames(mentions_wide(spark, data_dir), PARTIES)


MENTION_FRAMES_SQL = f"""
SELECT report_start, entity, frame, cycle, cumulative
FROM {_CYCLE_TOTALS} JOIN range(1, 6) frames(frame) ON cycle <= frame
"""


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's share of party mentions, rank and previous share per 5-minute window."""
    counts, dictionary = _window_counts(spark, data_dir, PARTIES)
    return series.share_of_voice(counts, dictionary, PARTIES.window_seconds)


SHARE_OF_VOICE_SQL = f"""
SELECT *, lag(share) OVER (PARTITION BY entity ORDER BY window_start) AS previous_share
FROM (
    SELECT window_start, entity, mentions,
           mentions / nullif(sum(mentions) OVER (PARTITION BY window_start), 0) AS share,
           rank() OVER (PARTITION BY window_start ORDER BY mentions DESC) AS rank
    FROM {mention_series_sql("parties", 300)}
)
QUALIFY share IS NOT NULL
"""


def lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive 15-second windows in which one candidate led in mentions."""
    counts, _ = _window_counts(spark, data_dir, CANDIDATES)
    return series.lead_spells(counts, CANDIDATES.window_seconds)


LEAD_SPELLS_SQL = f"""
WITH leaders AS (
    SELECT * FROM {mention_series_sql("candidates", 15)} WHERE mentions > 0
    QUALIFY count(*) OVER (PARTITION BY cycle ORDER BY mentions DESC) = 1
)
SELECT min(window_start) AS spell_start, max(window_start) + 15 AS spell_end, entity,
       count(*) AS windows, sum(mentions)::BIGINT AS mentions
FROM (SELECT *, cycle - row_number() OVER (PARTITION BY entity ORDER BY cycle) AS spell
      FROM leaders)
GROUP BY entity, spell
"""


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows where a candidate's mentions spike above the trailing 10-minute baseline."""
    counts, _ = _window_counts(spark, data_dir, CANDIDATES)
    return series.detect_spikes(counts, _timeline(spark, data_dir, CANDIDATES))


MENTION_SPIKES_SQL = f"""
SELECT window_start, entity, mentions, total / 40 AS baseline_mean,
       sqrt(40 * squares - total * total) / 40 AS baseline_sd
FROM (
    SELECT *, sum(mentions) OVER recent AS total, sum(mentions * mentions) OVER recent AS squares
    FROM {mention_series_sql("candidates", 15)}
    WINDOW recent AS (PARTITION BY entity ORDER BY cycle ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING)
)
WHERE cycle > 40 AND mentions >= 3 AND 40 * mentions > total
  AND (40 * mentions - total) * (40 * mentions - total) > 9 * (40 * squares - total * total)
"""


def spike_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hashtags in the tweets that contributed to each spike."""
    counts, dictionary = _window_counts(spark, data_dir, CANDIDATES)
    spikes = series.detect_spikes(counts, _timeline(spark, data_dir, CANDIDATES))
    tweets = read_tweets(spark, data_dir)
    return context.get_top_spike_hashtags(
        tweets, spikes, dictionary, CANDIDATES.window_seconds, limit=3
    )


SPIKE_HASHTAGS_SQL = f"""
SELECT window_start, entity, mentions, hashtag, count,
       row_number() OVER (PARTITION BY window_start, entity ORDER BY count DESC, hashtag) AS rank
FROM ({MENTION_SPIKES_SQL})
JOIN (
    SELECT {window_start_sql(15)} AS window_start, entity, hashtag, count(*) AS count
    FROM {hashtag_uses_sql(mentions_sql("tweets", "candidates"))} GROUP BY ALL
) USING (window_start, entity)
QUALIFY rank <= 3
"""


def mention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each candidate's mentions in the final hour from five lagged windows."""
    counts, dictionary = _window_counts(spark, data_dir, CANDIDATES)
    timeline = _timeline(spark, data_dir, CANDIDATES)
    return forecast_mentions(
        counts, timeline, dictionary, lags=CANDIDATES.cycles, held_out=240
    )
