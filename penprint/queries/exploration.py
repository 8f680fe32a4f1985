"""Queries that profile the labelled passages: class distribution, lengths, style features and word frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.functions import text
from penprint.operators import boxes, labels, profile, words
from penprint.operators.style import (
    KEY_STYLE_FEATURES,
    LENGTH_FEATURES,
    STYLE_FEATURES,
    with_lengths,
    with_style,
)
from penprint.plans import exploration
from penprint.queries import shared_sql as sql
from penprint.runtime import materialize, scratch_folder
from penprint.sources.tables import read_stop_words, read_table, read_texts


def _read_style_features(spark: SparkSession, folder: str) -> DataFrame:
    return with_style(
        labels.filter_labelled(read_texts(spark, folder)),
        read_stop_words(spark, folder),
    )


def _read_length_features(spark: SparkSession, folder: str) -> DataFrame:
    return with_lengths(
        read_texts(spark, folder).filter("author is not null and text is not null")
    )


def _read_word_counts(spark: SparkSession, folder: str, group_key: str) -> DataFrame:
    return words.word_counts(
        read_texts(spark, folder), group_key, read_stop_words(spark, folder)
    )


def eda_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full EDA report and return it in long format, with one row per statistic."""
    return exploration.explore(spark, folder, scratch_folder(spark, "exploration"))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and percentage of passages per author, to show class imbalance."""
    return labels.class_distribution(read_table(spark, folder, "train_texts"))


def length_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of passage length in characters and words, per author."""
    return exploration.compute_box_stats_by_author(
        _read_length_features(spark, folder), LENGTH_FEATURES
    )


def style_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of the four key style features, per author."""
    return exploration.compute_box_stats_by_author(
        _read_style_features(spark, folder), KEY_STYLE_FEATURES
    )


def length_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passages whose length is an outlier for their author."""
    lengths = materialize(
        _read_length_features(spark, folder).select("id", "author", *LENGTH_FEATURES),
        "lengths",
    )
    values = boxes.stack_metrics(lengths, ["id", "author"], LENGTH_FEATURES)
    outliers = boxes.find_outliers(values, ["author", "metric"])
    return outliers.select(
        "id", "metric", "author", F.col("value").cast("bigint"), "side", "fence"
    )


def length_box_by_work(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of passage word counts, per source book."""
    passages = read_texts(spark, folder).filter(
        "work_id is not null and text is not null"
    )
    values = passages.select(
        "work_id", text.word_count("text").cast("double").alias("value")
    )
    return boxes.compute_box_plot_stats(
        boxes.value_counts(values, ["work_id"]), ["work_id"]
    )


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each alphabetic word per author, excluding stop words."""
    return _read_word_counts(spark, folder, "author")


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's 15 most frequent words, excluding stop words."""
    return words.rank_words(_read_word_counts(spark, folder, "author"), "author")


def top_words_by_work(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's 15 most frequent words, to help distinguish topic from author style."""
    return words.rank_words_with_share(
        _read_word_counts(spark, folder, "work_id"), "work_id"
    )


def distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's top 15 words by log-odds z-score, since the most frequent words largely overlap."""
    return words.rank_distinctive_words(
        materialize(_read_word_counts(spark, folder, "author"), "word-counts"), "author"
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the ten style features and the label-encoded author."""
    classes = list(labels.class_sizes(read_table(spark, folder, "train_texts")))
    return exploration.style_correlations(_read_style_features(spark, folder), classes)


def style_profile_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of each style feature per author."""
    return profile.feature_moments(
        _read_style_features(spark, folder), "author", STYLE_FEATURES
    )


def approx_style_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each style feature per author, for when exact quartiles are too expensive."""
    return profile.approximate_quartiles(
        _read_style_features(spark, folder), "author", STYLE_FEATURES
    )


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each author's 15 most frequent words with a sketch, avoiding an exact count of every word."""
    return words.sketch_top_words(
        read_texts(spark, folder), "author", read_stop_words(spark, folder)
    )


def _unpivot_metrics_sql(metrics: tuple[str, ...], condition: str = "true") -> str:
    return f"""(
        SELECT id, author, unnest({list(metrics)}) AS metric, unnest([{", ".join(metrics)}])::DOUBLE AS value
        FROM {sql.STYLE} WHERE author IS NOT NULL AND {condition})"""


def _iqr_bounds_sql(relation: str, group_keys: str) -> str:
    return f"""(
        SELECT *, q[1] AS q1, q[2] AS median, q[3] AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM (SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY {group_keys}) AS q FROM {relation}))"""


def _box_stats_sql(relation: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS n_rows, q1, median, q3,
            least(q1, min(value) FILTER (inside)) AS whisker_low,
            greatest(q3, max(value) FILTER (inside)) AS whisker_high,
            count(*) FILTER (NOT inside) AS n_outliers
        FROM (SELECT *, value BETWEEN low - 1e-9 AND high + 1e-9 AS inside FROM {_iqr_bounds_sql(relation, group_keys)})
        GROUP BY {group_keys}, q1, median, q3"""


def _word_counts_sql(group_key: str) -> str:
    return rf"""
        SELECT {group_key}, word, count(*) AS occurrences
        FROM (SELECT {group_key}, unnest({sql.WORDS}) AS word FROM train_texts WHERE {group_key} IS NOT NULL AND text IS NOT NULL)
        WHERE regexp_full_match(word, '\p{{L}}+') AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL"""


def _measures_sql(measures: tuple[str, ...]) -> str:
    return f"unnest({list(measures)}), unnest([{', '.join(measures)}])"


_LENGTHS = _unpivot_metrics_sql(LENGTH_FEATURES, "text IS NOT NULL")

CLASS_DISTRIBUTION_SQL = """
    SELECT author, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS percent,
        row_number() OVER (ORDER BY count(*) DESC, author)::INT AS size_rank
    FROM train_texts WHERE author IS NOT NULL GROUP BY author"""

LENGTH_BOX_SUMMARY_SQL = _box_stats_sql(_LENGTHS, "author, metric")

STYLE_BOX_SUMMARY_SQL = _box_stats_sql(
    _unpivot_metrics_sql(KEY_STYLE_FEATURES), "author, metric"
)

LENGTH_OUTLIERS_SQL = f"""
    SELECT id, metric, author, value::BIGINT AS value,
        if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
    FROM {_iqr_bounds_sql(_LENGTHS, "author, metric")} WHERE value < low OR value > high"""

LENGTH_BOX_BY_WORK_SQL = _box_stats_sql(
    f"""(SELECT work_id, len({sql.WORDS})::DOUBLE AS value
         FROM train_texts WHERE work_id IS NOT NULL AND text IS NOT NULL)""",
    "work_id",
)

WORD_FREQUENCIES_SQL = _word_counts_sql("author")

TOP_WORDS_SQL = f"""
    SELECT author, row_number() OVER (PARTITION BY author ORDER BY occurrences DESC, word)::INT AS word_rank,
        word, occurrences
    FROM ({WORD_FREQUENCIES_SQL}) QUALIFY word_rank <= 15"""

TOP_WORDS_BY_WORK_SQL = f"""
    SELECT work_id, row_number() OVER (PARTITION BY work_id ORDER BY occurrences DESC, word)::INT AS word_rank,
        word, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY work_id) AS share
    FROM ({_word_counts_sql("work_id")}) QUALIFY word_rank <= 15"""

DISTINCTIVE_WORDS_SQL = f"""
    SELECT author, row_number() OVER (PARTITION BY author ORDER BY z_score DESC, word)::INT AS word_rank,
        word, occurrences, z_score
    FROM (SELECT *, ln(a / b * d / c) / sqrt(1 / a + 1 / c) AS z_score
          FROM (SELECT *, occurrences + 0.5::DOUBLE AS a,
                    sum(occurrences) OVER (PARTITION BY author) + 1 - a AS b,
                    sum(occurrences) OVER (PARTITION BY word) + 1 - a AS c,
                    sum(occurrences) OVER () + 2 - a - b - c AS d
                FROM ({WORD_FREQUENCIES_SQL})))
    QUALIFY word_rank <= 15"""

FEATURE_CORRELATIONS_SQL = f"""
    WITH variables AS (
        SELECT id, metric, value FROM {_unpivot_metrics_sql(STYLE_FEATURES)}
        UNION ALL
        SELECT id, 'target', dense_rank() OVER (ORDER BY author) - 1 FROM train_texts WHERE author IS NOT NULL
        UNION ALL
        SELECT NULL, unnest({[*STYLE_FEATURES, "target"]}), NULL)
    SELECT a.metric AS feature_a, b.metric AS feature_b,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM variables a JOIN variables b ON a.id IS NOT DISTINCT FROM b.id GROUP BY ALL"""

STYLE_PROFILE_BY_AUTHOR_SQL = f"""
    SELECT author, metric AS feature, count(*) AS n_rows, avg(value) AS mean_value, stddev_samp(value) AS std_value,
        min(value) AS min_value, max(value) AS max_value
    FROM {_unpivot_metrics_sql(STYLE_FEATURES)} GROUP BY ALL"""

EDA_REPORT_SQL = f"""
    WITH shapes AS (
        SELECT 'train_texts' AS item, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE train_texts)) AS n_columns
        FROM train_texts
        UNION ALL SELECT 'test_texts', count(*), (SELECT count(*) FROM (DESCRIBE test_texts)) FROM test_texts)
    SELECT 'correlation' AS section, '' AS author, feature_a AS item, feature_b AS measure, correlation AS value
    FROM ({FEATURE_CORRELATIONS_SQL})
    UNION ALL SELECT 'shape', '', item, {_measures_sql(("n_rows", "n_columns"))} FROM shapes
    UNION ALL SELECT 'classes', author, '', {_measures_sql(("n_rows", "percent"))} FROM ({CLASS_DISTRIBUTION_SQL})
    UNION ALL SELECT 'lengths', author, metric, {_measures_sql(boxes.BOX_MEASURES)} FROM ({LENGTH_BOX_SUMMARY_SQL})
    UNION ALL SELECT 'style', author, metric, {_measures_sql(boxes.BOX_MEASURES)} FROM ({STYLE_BOX_SUMMARY_SQL})
    UNION ALL SELECT 'words', author, word, 'occurrences', occurrences FROM ({TOP_WORDS_SQL})"""
