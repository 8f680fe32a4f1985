"""Convert raw text to a feature vector: style features followed by TF-IDF weights or their LSA projection."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.errors import NotFittedError
from penprint.operators.lsa import N_COMPONENTS, LatentSpace
from penprint.operators.style import STYLE_FEATURES, with_style
from penprint.operators.tfidf import (
    BIGRAMS,
    TRIGRAMS,
    SharedTermCounts,
    TermSettings,
    Vocabulary,
    fit_fold_vocabularies,
)
from penprint.runtime import run_concurrently
from penprint.sources import files


def with_vector_size(df: DataFrame, column: str, size: int) -> DataFrame:
    """Set a vector column's metadata to its size only, to avoid serializing thousands of attribute names per task."""
    return df.withMetadata(column, {"ml_attr": {"num_attrs": size}})


class Featurizer(Estimator):
    """Estimator that maps the ``text`` column to a ``features`` vector. Usable as a Spark ML ``Pipeline`` stage.

    The vector starts with the ten style features, unless ``stop_words`` is None. These are followed by the TF-IDF
    weights, or their projection onto ``n_components`` LSA components. ``log_style`` applies log(1 + x) to the style
    features, which keeps very long passages from dominating a linear model.
    """

    def __init__(
        self,
        terms: TermSettings,
        stop_words: Sequence[str] | None,
        n_components: int = 0,
        log_style: bool = False,
        seed: int = 42,
    ):
        super().__init__()
        self.terms = terms
        self.stop_words = stop_words
        self.n_components = n_components
        self.log_style = log_style
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> "FittedFeaturizer":
        return self.fit_with(Vocabulary.fit(dataset, self.terms), dataset)

    def fit_without_each_fold(
        self, passages: DataFrame, n_folds: int
    ) -> list["FittedFeaturizer"]:
        """Fit one featurizer per ``fold``, holding that fold out. Term counts are computed only once."""
        vocabularies = fit_fold_vocabularies(passages, self.terms, range(n_folds))
        return [
            self.fit_with(vocabularies[fold], passages.filter(F.col("fold") != fold))
            for fold in range(n_folds)
        ]

    def fit_with(
        self, vocabulary: Vocabulary, dataset: DataFrame
    ) -> "FittedFeaturizer":
        """Like ``fit``, but reuse a vocabulary already fitted on ``dataset``."""
        latent_space = (
            LatentSpace.fit(dataset, vocabulary, self.n_components, self.seed)
            if self.n_components
            else None
        )
        return FittedFeaturizer(
            vocabulary, self.stop_words, latent_space, self.log_style
        )

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            "The featurizer is not fitted; transform with the model that fit() returns."
        )


class FittedFeaturizer(Model, MLReadable, MLWritable):
    """Model that adds ``features`` row-wise, without a shuffle, to batch or streaming DataFrames."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        stop_words: Sequence[str] | None,
        latent_space: LatentSpace | None = None,
        log_style: bool = False,
    ):
        super().__init__()
        self.vocabulary = vocabulary
        self.stop_words = stop_words
        self.space = latent_space
        self.log_style = log_style

    @property
    def style_features(self) -> tuple[str, ...]:
        return () if self.stop_words is None else STYLE_FEATURES

    @property
    def feature_names(self) -> list[str]:
        if self.space is None:
            return [*self.style_features, *self.vocabulary.entries["term"].to_pylist()]
        return [
            *self.style_features,
            *[f"latent_{i}" for i in range(len(self.space.singular_values))],
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.assemble(self.vocabulary.transform(dataset)).drop("tfidf")

    def transform_for_trees(self, passages: DataFrame) -> DataFrame:
        """Like ``transform``, but pack dense ``features`` as binary. Only tree models read this much faster format."""
        if self.space is None:
            return self.transform(passages)
        extracted_df = self._with_style(self.vocabulary.transform(passages))
        style_array = F.array(*self.style_features).cast("array<double>")
        return self.space.transform_packed(
            extracted_df, style_array, "features"
        ).select(*passages.columns, "features")

    def assemble(self, tfidf_df: DataFrame) -> DataFrame:
        """Add ``features`` to a DataFrame that already has ``text`` and this vocabulary's ``tfidf`` column."""
        return self._with_features(self._with_style(tfidf_df)).select(
            *tfidf_df.columns, "features"
        )

    def measure(self, passages: DataFrame) -> DataFrame:
        """Extract terms and style features. This first stage of ``transform`` does not depend on fitted state."""
        return self._with_style(self.vocabulary.with_terms(passages))

    def weigh(
        self, extracted_df: DataFrame, shared_counts: SharedTermCounts | None = None
    ) -> DataFrame:
        """Add ``features`` to the output of ``measure``, reusing ``shared_counts`` if given (the second stage)."""
        tfidf_df = (
            shared_counts.weigh(extracted_df, self.vocabulary)
            if shared_counts
            else self.vocabulary.weigher.weigh(extracted_df)
        )
        return self._with_features(tfidf_df)

    def _with_style(self, df: DataFrame) -> DataFrame:
        df = df if self.stop_words is None else with_style(df, self.stop_words)
        return (
            df.withColumns({name: F.log1p(name) for name in self.style_features})
            if self.log_style
            else df
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        return (
            self._with_sparse_features(df)
            if self.space is None
            else self._with_dense_features(df)
        )

    def _with_sparse_features(self, df: DataFrame) -> DataFrame:
        tfidf_size = max(len(self.vocabulary), 1)
        assembler = VectorAssembler(
            inputCols=[*self.style_features, "tfidf"], outputCol="features"
        )
        assembled_df = assembler.transform(with_vector_size(df, "tfidf", tfidf_size))
        return with_vector_size(
            assembled_df, "features", len(self.style_features) + tfidf_size
        )

    def _with_dense_features(self, df: DataFrame) -> DataFrame:
        feature_array = F.concat(
            F.array(*self.style_features).cast("array<double>"), "latent"
        )
        return self.space.transform(df).withColumn(
            "features", array_to_vector(feature_array)
        )

    def write(self) -> MLWriter:
        return _FeaturizerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FeaturizerReader()


class _FeaturizerWriter(MLWriter):
    """Saves the stop words, vocabulary, IDF and LSA loadings to a new directory. The settings file is written last."""

    def __init__(self, model: FittedFeaturizer):
        super().__init__()
        self._fitted = model

    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self._fitted
        vocabulary = model.vocabulary
        latent_space = model.space
        settings = {
            "terms": asdict(vocabulary.settings),
            "stop_words": model.stop_words,
            "log_style": model.log_style,
        }
        writes = [
            lambda: DefaultParamsWriter.saveMetadata(model, path, spark),
            lambda: vocabulary.table(spark).write.parquet(f"{path}/vocabulary"),
        ]
        if latent_space is not None:
            settings |= {
                "singular_values": latent_space.singular_values.tolist(),
                "energy": latent_space.energy,
            }
            writes.append(
                lambda: latent_space.loadings(spark, vocabulary).write.parquet(
                    f"{path}/loadings"
                )
            )
        run_concurrently(spark, *writes)
        files.write_json(spark, f"{path}/featurizer.json", settings)


class _FeaturizerReader(MLReader):
    def load(self, path: str) -> FittedFeaturizer:
        spark = self.sparkSession
        if not files.exists(spark, f"{path}/featurizer.json"):
            raise NotFittedError(f"No fitted featurizer was saved in {path}.")
        settings = files.read_json(spark, f"{path}/featurizer.json")
        vocabulary_df = spark.read.schema(Vocabulary.SCHEMA).parquet(
            f"{path}/vocabulary"
        )
        vocabulary = Vocabulary.from_table(
            vocabulary_df, TermSettings(**settings["terms"])
        )
        latent_space = None
        if "singular_values" in settings:
            loadings_df = spark.read.schema(LatentSpace.SCHEMA).parquet(
                f"{path}/loadings"
            )
            latent_space = LatentSpace.from_loadings(
                loadings_df, settings["singular_values"], settings["energy"]
            )
        return FittedFeaturizer(
            vocabulary, settings["stop_words"], latent_space, settings["log_style"]
        )


def build_sparse_featurizer(
    stop_words: Sequence[str] | None, log_style: bool = False
) -> Featurizer:
    """Build the baseline featurizer: style features plus TF-IDF over 5,000 unigrams and bigrams."""
    return Featurizer(BIGRAMS, stop_words, log_style=log_style)


def build_latent_featurizer(
    stop_words: Sequence[str] | None, seed: int = 42
) -> Featurizer:
    """Build the tuned model's featurizer: style features plus 200 LSA components of 10,000 n-grams (n <= 3)."""
    return Featurizer(TRIGRAMS, stop_words, N_COMPONENTS, seed=seed)


def with_style_vectors(passages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector containing only the ten style features, which require no fitting."""
    features = array_to_vector(F.array(*STYLE_FEATURES))
    return with_style(passages, stop_words).select(
        *passages.columns, features.alias("features")
    )
