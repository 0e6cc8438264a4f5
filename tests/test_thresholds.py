"""Test ties and exact threshold values, where floating-point error could change the result."""

from chirptally.queries import mentions, series
from tests.builders import ORIGIN, tweet, write_tables
from tests.compare import collect_sorted_rows


def test_context_score_ties_are_broken_by_word(spark, tmp_path):
    # Both words score 1/6, but 2/2 - 5/6 and 1/2 - 2/6 differ in double precision.
    texts = ["faro agua luz", "faro agua", "agua luz", "agua", "agua", "hoy"]
    data_dir = write_tables(tmp_path, tweets=[tweet(1, 0, text) for text in texts])
    ranked = mentions.party_context_terms(spark, data_dir).select("rank", "word")
    assert collect_sorted_rows(ranked) == [(1, "agua"), (2, "luz")]


def test_count_exactly_three_stddevs_above_mean_is_not_a_spike(spark, tmp_path):
    # Two mentions in every other window give a mean of 1 and a standard deviation of 1.
    baseline = [tweet(1, seconds, "Almar Brenes " * 2) for seconds in range(0, 600, 30)]
    burst = tweet(2, 600, "Almar " * 4 + "Brenes " * 5)
    spikes = series.mention_spikes(
        spark, write_tables(tmp_path, tweets=[*baseline, burst])
    )
    assert collect_sorted_rows(spikes) == [(ORIGIN + 600, "brenes", 5, 1.0, 1.0)]
