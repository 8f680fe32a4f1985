"""Count and rank content words: lowercased, purely alphabetic tokens that are not stop words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from penprint.functions import text
from penprint.operators.ranking import top_n_per_group
from penprint.runtime import broadcast_if_small, materialize

TOP_WORDS = 15


def explode_content_words(
    passages: DataFrame, group_col: str, stop_words: Sequence[str]
) -> DataFrame:
    """Return one row per content word occurrence. Words with attached punctuation are dropped, not stripped."""
    tokens = passages.dropna(subset=[group_col, "text"]).select(
        group_col, F.explode(text.words(text.lower_case("text"))).alias("word")
    )
    return tokens.filter(~F.col("word").isin(*stop_words) & text.is_alphabetic("word"))


def word_counts(
    passages: DataFrame, group_col: str, stop_words: Sequence[str]
) -> DataFrame:
    return (
        explode_content_words(passages, group_col, stop_words)
        .groupBy(group_col, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def rank_words(
    counts: DataFrame, group_col: str, n: int = TOP_WORDS, by: str = "occurrences"
) -> DataFrame:
    """Return the top ``n`` words per group, ranked on the ``by`` column with ties broken by code point order."""
    ranked = top_n_per_group(counts, [group_col], [F.desc(by), "word"], n, "word_rank")
    return ranked.select(
        group_col, "word_rank", *[name for name in counts.columns if name != group_col]
    )


def rank_words_with_share(
    counts: DataFrame, group_col: str, n: int = TOP_WORDS
) -> DataFrame:
    """Apply ``rank_words`` and add each word's share of the content word occurrences in its group."""
    totals = counts.groupBy(group_col).agg(F.sum("occurrences").alias("total"))
    ranked = rank_words(counts, group_col, n).join(totals, group_col)
    return ranked.withColumn("share", F.expr("occurrences / total")).drop("total")


def rank_distinctive_words(
    counts: DataFrame, group_col: str, n: int = TOP_WORDS
) -> DataFrame:
    """Return the ``n`` words most significantly overrepresented in each group relative to all others combined.

    ``z_score`` is the smoothed log odds ratio divided by its standard error (Monroe, Colaresi and Quinn, 2008).
    """
    word_totals = counts.groupBy("word").agg(F.sum("occurrences").alias("word_total"))
    group_totals = materialize(
        counts.groupBy(group_col).agg(F.sum("occurrences").alias("group_total")),
        "group-totals",
    )
    contingency = (
        counts.join(word_totals, "word")
        .join(broadcast_if_small(group_totals), group_col)
        .withColumn("grand_total", group_totals.select(F.sum("group_total")).scalar())
        .selectExpr(
            *counts.columns,
            "occurrences + 0.5d as own",
            "group_total - occurrences + 0.5d as own_rest",
            "word_total - occurrences + 0.5d as others",
            "grand_total - group_total - word_total + occurrences + 0.5d as others_rest",
        )
    )
    z_score = "ln(own / own_rest * others_rest / others) / sqrt(1 / own + 1 / others) as z_score"
    return rank_words(
        contingency.selectExpr(*counts.columns, z_score), group_col, n, by="z_score"
    )


def sketch_top_words(
    passages: DataFrame,
    group_col: str,
    stop_words: Sequence[str],
    n: int = TOP_WORDS,
    counters: int = 6_000,
) -> DataFrame:
    """Approximate the top ``n`` words per group using frequent-items sketches with a fixed number of counters.

    The error in ``estimate`` is at most 3.5 times ``total_words`` divided by the sketch's table size (8,192 for
    the default ``counters``). Each group's words are hash-partitioned across several sketches, so no task merges a
    whole group. An empty sketch result falls back to the exact count of its first word, so the ranking is always full.
    """
    words = explode_content_words(passages, group_col, stop_words)
    sketches = words.groupBy(
        group_col, F.pmod(F.hash("word"), 2 * n).alias("sketch")
    ).agg(
        F.expr("count(*) as n_words"),
        F.expr(f"approx_top_k(word, {n}, {counters}) as leaders"),
        F.expr("min(word) as word"),
    )
    sketches = sketches.withColumn(
        "total_words", F.sum("n_words").over(Window.partitionBy(group_col))
    )
    sketches = materialize(sketches, "word-sketches")
    candidates = sketches.selectExpr(
        group_col, "inline(leaders) as (word, estimate)", "total_words"
    )
    fallback_words = sketches.filter("size(leaders) = 0").select(
        group_col, "word", "total_words"
    )
    if not fallback_words.isEmpty():
        grouped = words.join(
            broadcast_if_small(fallback_words), [group_col, "word"]
        ).groupBy(fallback_words.columns)
        candidates = candidates.unionByName(grouped.agg(F.count("*").alias("estimate")))
    return rank_words(candidates, group_col, n, by="estimate")
