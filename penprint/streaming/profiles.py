"""Incremental corpus profiling over a stream of labelled passages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.operators import labels, words
from penprint.operators.style import with_lengths
from penprint.sources.outputs import VersionedOutput
from penprint.streaming.runner import RETAINED_SNAPSHOTS, StreamRun

RANKING_SCHEMA = "author string, word_rank int, word string, occurrences bigint"


def follow_author_profile(passages: DataFrame, run: StreamRun) -> DataFrame:
    """Publish each author's passage count, percentage and mean passage length after every micro-batch."""
    author_stats_df = (
        with_lengths(labels.filter_labelled(passages))
        .groupBy("author")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("char_count").alias("mean_chars"),
            F.avg("word_count").alias("mean_words"),
        )
    )
    profile_df = run.publish_state(
        author_stats_df, "author_profile", labels.with_percent
    )
    return profile_df.select("author", "n_rows", "percent", "mean_chars", "mean_words")


def follow_top_words(
    passages: DataFrame,
    stop_words: Sequence[str],
    run: StreamRun,
    n: int = words.TOP_WORDS,
) -> DataFrame:
    """Publish each author's ``n`` most frequent words after every micro-batch.

    The state store holds exact counts for all words. Counts only increase, so the new top ``n`` must come from the
    previous top ``n`` or the words updated in this batch, and a batch never has to scan the full state.
    """
    output = VersionedOutput(passages.sparkSession, run.folder, "top_words")

    def publish_top_words(updated_counts_df: DataFrame, _: int) -> None:
        candidates_df = words.rank_words(updated_counts_df, "author", n).unionByName(
            output.read_table(RANKING_SCHEMA)
        )
        latest_counts_df = candidates_df.groupBy("author", "word").agg(
            F.max("occurrences").alias("occurrences")
        )
        output.write_table(words.rank_words(latest_counts_df, "author", n))
        output.retire(RETAINED_SNAPSHOTS)

    run.each_batch(
        words.word_counts(passages, "author", stop_words), "update", publish_top_words
    )
    return output.read_table(RANKING_SCHEMA)
