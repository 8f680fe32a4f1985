"""Exploratory data analysis job: compute the summary statistics used to chart the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from penprint.functions.probabilities import class_name_to_label
from penprint.operators import boxes, labels, profile, words
from penprint.operators.style import (
    KEY_STYLE_FEATURES,
    LENGTH_FEATURES,
    STYLE_FEATURES,
    with_style,
)
from penprint.runtime import map_concurrently, staged, union_all
from penprint.sources.corpus import ValidatedTable, Corpus, open_corpus
from penprint.sources.results import Result

REPORT = "exploration"


def compute_box_stats_by_author(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per author and metric, skipping metrics that are not columns of ``df``."""
    group_cols = ["author", "metric"]
    metric_cols = [metric for metric in metrics if metric in df.columns]
    values = boxes.stack_metrics(labels.filter_labelled(df), ["author"], metric_cols)
    return boxes.compute_box_plot_stats(
        boxes.value_counts(values, group_cols), group_cols
    )


def style_correlations(style_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations among the style features and ``target``, the label-encoded author."""
    encoded = style_df.withColumn("target", class_name_to_label("author", classes))
    return profile.correlations(encoded, [*STYLE_FEATURES, "target"])


def _unpivot_measures(
    df: DataFrame, measures: Sequence[str], item: str = "''", author: str = "author"
) -> DataFrame:
    """Unpivot to ``author``, ``item``, ``measure`` and ``value``. ``item`` and ``author`` take SQL expressions."""
    return boxes.stack_metrics(
        df, [f"{author} as author", f"{item} as item"], measures, "measure"
    )


def _summarize_shape(name: str, table: ValidatedTable) -> DataFrame:
    counts = table.rows.selectExpr(
        "count(*) as n_rows", f"{table.n_columns} as n_columns"
    )
    return _unpivot_measures(counts, counts.columns, item=f"'{name}'", author="''")


def _build_report_sections(
    corpus: Corpus, style_df: DataFrame, top_words: int
) -> dict[str, DataFrame]:
    counts = words.word_counts(corpus.train.texts, "author", corpus.stop_words)
    correlations = style_correlations(style_df, list(labels.class_sizes(style_df)))
    return {
        "shape": _summarize_shape("train_texts", corpus.train).unionByName(
            _summarize_shape("test_texts", corpus.test)
        ),
        "classes": _unpivot_measures(
            labels.class_distribution(style_df), ["n_rows", "percent"]
        ),
        "lengths": _unpivot_measures(
            compute_box_stats_by_author(style_df.filter("has_text"), LENGTH_FEATURES),
            boxes.BOX_MEASURES,
            "metric",
        ),
        "style": _unpivot_measures(
            compute_box_stats_by_author(style_df, KEY_STYLE_FEATURES),
            boxes.BOX_MEASURES,
            "metric",
        ),
        "words": _unpivot_measures(
            words.rank_words(counts, "author", top_words), ["occurrences"], "word"
        ),
        "correlation": correlations.toDF("item", "measure", "value").selectExpr(
            "'' as author", "*"
        ),
    }


def explore(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    top_words: int = words.TOP_WORDS,
) -> DataFrame:
    """Publish a report of table shapes, class balance, length and style box plot stats, top words and correlations.

    Each section is written as a separate table. Returns their union in long format, with one row per value.
    """
    corpus = open_corpus(spark, input_folder)
    features = with_style(labels.filter_labelled(corpus.train.texts), corpus.stop_words)
    features = features.selectExpr(
        "author", "text is not null as has_text", *STYLE_FEATURES
    )
    with staged(features, "style") as style_df:
        sections = _build_report_sections(corpus, style_df, top_words)

        def write_section(name: str) -> DataFrame:
            section_df = sections[name].selectExpr(f"'{name}' as section", "*")
            return Result(spark, f"{output_folder}/{REPORT}", name).write_table(
                section_df
            )

        return union_all(map_concurrently(spark, write_section, sections))
