"""TF-IDF over the most frequent terms: raw counts times smoothed IDF, L2-normalized."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.operators import terms
from penprint.operators.splits import MAX_FOLDS
from penprint.runtime import (
    collect_bounded,
    map_concurrently,
    create_local_df,
    materialize,
    staged,
    run_concurrently,
    union_all,
)

# Vocabularies are collected to the driver and broadcast, so their size is capped regardless of corpus size.
MAX_TERMS = 1_000_000
FOLD_ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class TermSettings:
    """Vocabulary limits: keep the ``max_terms`` most frequent n-grams of 1 to ``max_words`` tokens."""

    max_words: int
    max_terms: int

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.max_terms <= MAX_TERMS:
            raise InputError(
                f"Terms need one word or more, and a vocabulary holds 1 to {MAX_TERMS:,} terms."
            )


BIGRAMS = TermSettings(max_words=2, max_terms=5_000)
TRIGRAMS = TermSettings(max_words=3, max_terms=10_000)


def explode_vector(
    df: DataFrame,
    keep_cols: Sequence[str],
    vector_col: str,
    index_col: str,
    value_col: str,
) -> DataFrame:
    """Explode a sparse or dense vector column into one row per non-zero entry."""
    unwrapped = df.select(*keep_cols, F.unwrap_udt(vector_col).alias("parts"))
    exploded = unwrapped.selectExpr(
        *keep_cols,
        "posexplode(arrays_zip(coalesce(parts.indices, array()), parts.values))",
    )
    # Dense vectors have no indices, so fall back to the array position.
    entries = exploded.selectExpr(
        *keep_cols,
        f"coalesce(col.`0`, pos) as {index_col}",
        f"col.values as {value_col}",
    )
    return entries.filter(f"{value_col} != 0")


class TfidfVectorizer:
    """Converts term arrays in the ``INPUT`` column to sparse TF-IDF vectors, ignoring out-of-vocabulary terms."""

    INPUT = "_terms"

    def __init__(self, names: Sequence[str], idf: Sequence[float]):
        # Spark rejects an empty vocabulary, so use the empty string as a placeholder that never matches.
        self._stages = PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    names or [""], inputCol=self.INPUT, outputCol="_counts"
                ),
                ElementwiseProduct(
                    scalingVec=Vectors.dense(idf or [1.0]),
                    inputCol="_counts",
                    outputCol="_weighted",
                ),
                Normalizer(p=2.0, inputCol="_weighted", outputCol="_unit"),
            ]
        )

    def weigh(self, df: DataFrame, output_col: str = "tfidf") -> DataFrame:
        vectors = self._stages.transform(df).withColumn(output_col, F.col("_unit"))
        return vectors.drop(self.INPUT, "_counts", "_weighted", "_unit")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A fitted vocabulary. ``entries`` follows ``SCHEMA`` and is sorted by term in code point order."""

    SCHEMA = (
        "term string, term_index int, occurrences bigint, doc_freq bigint, idf double"
    )

    settings: TermSettings
    entries: pa.Table

    @classmethod
    def fit(cls, passages: DataFrame, settings: TermSettings) -> "Vocabulary":
        """Fit a vocabulary of the most frequent terms, breaking ties by code point order."""
        max_words = min(settings.max_words, 2)
        counts = terms.with_idf(terms.corpus_term_counts(passages, max_words), passages)
        vocabulary = cls.from_table(counts, TermSettings(max_words, settings.max_terms))
        while vocabulary.settings != settings:
            vocabulary = vocabulary.extended(passages)
        return vocabulary

    @classmethod
    def from_table(cls, counts: DataFrame, settings: TermSettings) -> "Vocabulary":
        """Build a vocabulary from the most frequent terms in a table of counts and IDF, such as a saved vocabulary."""
        counts = counts.select("term", "occurrences", "doc_freq", "idf")
        top_terms = (
            terms.select_top_terms(counts, settings.max_terms).toArrow().sort_by("term")
        )
        return cls(
            settings,
            top_terms.add_column(
                1, "term_index", pa.array(range(len(top_terms)), pa.int32())
            ),
        )

    def extended(self, passages: DataFrame) -> "Vocabulary":
        """Refit on the same passages with the same size limit, allowing n-grams one token longer.

        An n-gram never outranks its prefix, so only extensions of this vocabulary's terms are counted. This
        avoids shuffling most of the long n-grams, which are nearly all unique.
        """
        settings = replace(self.settings, max_words=self.settings.max_words + 1)
        current_terms = self.table(passages.sparkSession).drop("term_index")
        extensions = terms.count_prefix_extensions(
            passages, F.broadcast(current_terms), settings.max_words
        )
        return self.from_table(
            terms.with_idf(extensions, passages).unionByName(current_terms), settings
        )

    def __len__(self) -> int:
        return len(self.entries)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.entries, self.SCHEMA)

    @cached_property
    def weigher(self) -> TfidfVectorizer:
        return TfidfVectorizer(
            self.entries["term"].to_pylist(), self.entries["idf"].to_pylist()
        )

    def with_terms(self, passages: DataFrame) -> DataFrame:
        """Add the term array column that ``weigher`` takes as input."""
        return terms.with_terms(
            passages, self.settings.max_words, output=TfidfVectorizer.INPUT
        )

    def transform(self, passages: DataFrame) -> DataFrame:
        """Add a sparse ``tfidf`` vector to each row, ignoring out-of-vocabulary terms."""
        return self.weigher.weigh(self.with_terms(passages))

    def weights(self, passages: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return TF-IDF weights in long format, with one row per passage and vocabulary ``term`` it contains."""
        term_lookup = self.table(passages.sparkSession).select("term_index", "term")
        entries = explode_vector(
            self.transform(passages), keep_cols, "tfidf", "term_index", "weight"
        )
        return entries.join(F.broadcast(term_lookup), "term_index").select(
            *keep_cols, "term", "weight"
        )

    def coverage(self, passages: DataFrame, splits: Sequence[str]) -> DataFrame:
        """Compute the fraction of term occurrences covered by the vocabulary, per ``split`` and n-gram length."""
        spark = passages.sparkSession
        max_words = self.settings.max_words
        term_lookup = F.broadcast(self.table(spark).select("term", "term_index"))
        counts = (
            terms.explode_terms(passages, ["split"], max_words)
            .join(term_lookup, "term", "left")
            .groupBy("split", "n_words")
            .agg(
                F.count("*").alias("occurrences"),
                F.count("term_index").alias("covered"),
            )
        )
        group_keys = [
            (split, length) for split in splits for length in range(1, max_words + 1)
        ]
        all_groups = create_local_df(
            spark, group_keys, "split string, n_words int"
        ).join(counts, ["split", "n_words"], "left")
        return all_groups.fillna(0).withColumn(
            "coverage", F.try_divide("covered", "occurrences")
        )


class SharedVocabularyFitter:
    """Thread-safe, caching ``Vocabulary.fit`` for callers with the same passages and any of ``expected_settings``.

    Unigrams and bigrams are counted once, by the first caller, and reused by the others.
    """

    def __init__(self, *expected_settings: TermSettings):
        self._settings = TermSettings(
            2, max(settings.max_terms for settings in expected_settings)
        )
        self._lock = Lock()
        self._leaders: Vocabulary | None = None

    def __call__(self, passages: DataFrame, settings: TermSettings) -> Vocabulary:
        if settings.max_words < 2 or settings.max_terms > self._settings.max_terms:
            return Vocabulary.fit(passages, settings)
        with self._lock:
            if self._leaders is None:
                self._leaders = Vocabulary.fit(passages, self._settings)
        vocabulary = Vocabulary.from_table(
            self._leaders.table(passages.sparkSession), replace(settings, max_words=2)
        )
        while vocabulary.settings != settings:
            vocabulary = vocabulary.extended(passages)
        return vocabulary


class SharedTermCounts:
    """Counts each passage's terms once for several vocabularies, so each only has to apply its own IDF weights."""

    def __init__(self, vocabularies: Iterable[Vocabulary]):
        self._names = sorted(
            {
                term
                for vocab in vocabularies
                for term in vocab.entries["term"].to_pylist()
            }
        ) or [""]

    def count(self, df: DataFrame) -> DataFrame:
        """Replace the ``TfidfVectorizer.INPUT`` column with term counts over the union of the vocabularies."""
        vectorizer = CountVectorizerModel.from_vocabulary(
            self._names, inputCol=TfidfVectorizer.INPUT, outputCol="_counts"
        )
        return (
            vectorizer.transform(df)
            .withColumn("_counts", F.unwrap_udt("_counts"))
            .drop(TfidfVectorizer.INPUT)
        )

    def weigh(self, counts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Replace the counts with the same ``tfidf`` vector that ``vocabulary.transform`` produces."""
        index_by_term = {
            term: index
            for index, term in enumerate(vocabulary.entries["term"].to_pylist())
        }
        shared_to_vocab_index = np.array(
            [index_by_term.get(term, -1) for term in self._names], np.int32
        )
        idf = vocabulary.entries["idf"].to_numpy()
        vector_size = max(len(vocabulary), 1)

        @F.arrow_udf(VectorUDT())
        def compute_tfidf(indices: pa.Array, counts: pa.Array) -> pa.Array:
            n_rows, term_indices = (
                len(indices),
                shared_to_vocab_index[indices.flatten().to_numpy()],
            )
            in_vocab = term_indices >= 0
            row_indices, term_indices = (
                pc.list_parent_indices(indices).to_numpy()[in_vocab],
                term_indices[in_vocab],
            )
            weights = counts.flatten().to_numpy()[in_vocab] * idf[term_indices]
            weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
            offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(
                np.int32
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_indices, weights)
            ]
            fields = [
                np.zeros(n_rows, np.int8),
                np.full(n_rows, vector_size, np.int32),
                *list_arrays,
            ]
            return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)

        return counts_df.withColumn(
            "tfidf", compute_tfidf("_counts.indices", "_counts.values")
        ).drop("_counts")


def with_folds(passages: DataFrame, folds: DataFrame) -> DataFrame:
    """Inner join the passages to the deduplicated ``folds``, returning ``id``, ``text`` and ``fold``.

    The partition count scales with input size. The result is materialized because fitting and weighting reuse it.
    """
    n_text_partitions, n_rows = run_concurrently(
        passages.sparkSession,
        lambda: terms.estimate_term_partitions(passages, 1),
        folds.count,
    )
    n_partitions = max(n_text_partitions, n_rows // FOLD_ROWS_PER_PARTITION + 1)
    texts = terms.repartition_by_key(passages.select("id", "text"), "id", n_partitions)
    distinct_folds = terms.repartition_by_key(
        folds.select("id", "fold"), "id", n_partitions
    ).distinct()
    # Force a sort-merge join: ids compress so well that Spark would otherwise broadcast millions of them.
    return materialize(
        texts.join(distinct_folds.hint("merge"), "id"), "folded-passages"
    )


def fit_fold_vocabularies(
    passages: DataFrame, settings: TermSettings, folds: Iterable[int] = ()
) -> dict[int, Vocabulary]:
    """Fit an out-of-fold vocabulary for each fold in ``passages`` or ``folds``, counting terms in a single pass."""
    observed_sizes = dict(
        collect_bounded(passages.groupBy("fold").count(), MAX_FOLDS, "folds")
    )
    fold_sizes = (dict.fromkeys(folds, 0) | observed_sizes) or {0: 0}
    if len(fold_sizes) * settings.max_terms > MAX_TERMS:
        raise InputError(
            f"The vocabularies of {len(fold_sizes)} folds together exceed {MAX_TERMS:,} terms."
        )
    fold_col = F.col("fold")
    term_counts = (
        terms.corpus_term_counts(passages, settings.max_words, ["fold"])
        .groupBy("term")
        .agg(
            *[
                F.array(
                    *[
                        F.sum(F.when(fold_col != fold, F.col(name)))
                        for fold in fold_sizes
                    ]
                ).alias(name)
                for name in ("occurrences", "doc_freq")
            ]
        )
    )
    n_passages = sum(fold_sizes.values())
    with staged(term_counts, "fold-term-counts") as counts:

        def fit_excluding_fold(fold: int) -> Vocabulary:
            fold_index = list(fold_sizes).index(fold)
            n_train = F.lit(n_passages - fold_sizes[fold])
            train_counts = counts.withColumns(
                {name: F.get(name, fold_index) for name in ("occurrences", "doc_freq")}
            )
            train_counts = train_counts.filter("occurrences > 0").withColumn(
                "idf", terms.smoothed_idf(n_train, F.col("doc_freq"))
            )
            return Vocabulary.from_table(train_counts, settings)

        return dict(
            zip(
                fold_sizes,
                map_concurrently(passages.sparkSession, fit_excluding_fold, fold_sizes),
            )
        )


def compute_out_of_fold_tfidf(passages: DataFrame, settings: TermSettings) -> DataFrame:
    """Compute each passage's TF-IDF weights using a vocabulary fitted without the passage's ``fold``.

    One pass counts terms for all folds and a second applies their vocabularies. For the second, the texts are
    repartitioned by ``id`` into bounded-size partitions, so terms are aggregated and normalized without a shuffle.
    """
    idf_tables = [
        vocabulary.table(passages.sparkSession).select(
            F.lit(fold).alias("fold"), "term", "idf"
        )
        for fold, vocabulary in fit_fold_vocabularies(passages, settings).items()
    ]
    vocabularies = F.broadcast(union_all(idf_tables))
    repartitioned = terms.repartition_by_key(
        passages, "id", terms.estimate_term_partitions(passages, settings.max_words)
    )
    weighted = (
        terms.explode_terms(repartitioned, ["id", "fold"], settings.max_words)
        .join(vocabularies, ["fold", "term"])
        .groupBy("id", "term", "fold")
        .agg(F.expr("count(*) * max(idf) as weight"))
    )
    l2_norm = F.sqrt(F.sum(F.expr("weight * weight")).over(Window.partitionBy("id")))
    return weighted.withColumn("weight", F.col("weight") / l2_norm)
