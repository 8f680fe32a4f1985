"""Spark ML pipeline stages for style features, text cleaning and TF-IDF on any text column.

Each stage preserves the other input columns. All stage state is stored in Params, so a fitted ``Pipeline``
can be saved and loaded as a unit.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.errors import NotFittedError
from penprint.functions import text
from penprint.operators.style import with_style
from penprint.operators.terms import with_terms
from penprint.operators.tfidf import BIGRAMS, TermSettings, TfidfVectorizer, Vocabulary


class _Stage(HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **values):
        super().__init__()
        self._set(**values)


class StyleFeatures(_Stage, Transformer):
    """Adds the ten style features of ``inputCol`` as columns."""

    stopWords = Param(
        Params._dummy(),
        "stopWords",
        "the lower-case stop list",
        TypeConverters.toListString,
    )

    def __init__(self, inputCol: str = "text", stopWords: Sequence[str] = ()):
        super().__init__(inputCol=inputCol, stopWords=list(stopWords))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_style(
            dataset, self.getOrDefault(self.stopWords), text_col=self.getInputCol()
        )


class TextCleaner(_Stage, Transformer, HasOutputCol):
    """Adds a lowercased copy of ``inputCol`` with ASCII punctuation removed and whitespace collapsed."""

    def __init__(self, inputCol: str = "text", outputCol: str = "cleaned"):
        super().__init__(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), text.cleaned(self.getInputCol()))


class _TermStage(_Stage, HasOutputCol):
    maxWords = Param(
        Params._dummy(), "maxWords", "the most tokens in a term", TypeConverters.toInt
    )


class Tfidf(_TermStage, Estimator):
    """Learns the ``maxTerms`` most frequent terms of ``inputCol`` and their IDF weights."""

    maxTerms = Param(
        Params._dummy(), "maxTerms", "the size of the vocabulary", TypeConverters.toInt
    )

    def __init__(
        self,
        inputCol: str = "text",
        outputCol: str = "tfidf",
        maxWords: int = BIGRAMS.max_words,
        maxTerms: int = BIGRAMS.max_terms,
    ):
        super().__init__(
            inputCol=inputCol, outputCol=outputCol, maxWords=maxWords, maxTerms=maxTerms
        )

    def _fit(self, dataset: DataFrame) -> "TfidfModel":
        settings = TermSettings(
            self.getOrDefault(self.maxWords), self.getOrDefault(self.maxTerms)
        )
        entries = Vocabulary.fit(
            dataset.select(F.col(self.getInputCol()).alias("text")), settings
        ).entries.to_pydict()
        return TfidfModel(
            self.getInputCol(),
            self.getOutputCol(),
            settings.max_words,
            entries["term"],
            entries["idf"],
        )

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            "The TF-IDF stage is not fitted; transform with the model that fit() returns."
        )


class TfidfModel(_TermStage, Model):
    """Adds the sparse TF-IDF vector of ``inputCol``, computed independently for each row."""

    vocabulary = Param(
        Params._dummy(),
        "vocabulary",
        "the terms in code point order",
        TypeConverters.toListString,
    )
    idf = Param(
        Params._dummy(), "idf", "each term's smoothed idf", TypeConverters.toListFloat
    )

    def __init__(
        self,
        inputCol: str = "text",
        outputCol: str = "tfidf",
        maxWords: int = BIGRAMS.max_words,
        vocabulary: Sequence[str] = (),
        idf: Sequence[float] = (),
    ):
        super().__init__(
            inputCol=inputCol,
            outputCol=outputCol,
            maxWords=maxWords,
            vocabulary=vocabulary,
            idf=idf,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectorizer = TfidfVectorizer(
            self.getOrDefault(self.vocabulary), self.getOrDefault(self.idf)
        )
        terms_df = with_terms(
            dataset,
            self.getOrDefault(self.maxWords),
            self.getInputCol(),
            TfidfVectorizer.INPUT,
        )
        return vectorizer.weigh(terms_df, self.getOutputCol())
