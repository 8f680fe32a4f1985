"""Training data container and the learner and scorer interfaces."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from threading import Semaphore
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from penprint.functions.values import array_literal
from penprint.models.columns import with_vectors
from penprint.runtime import MAX_THREADS

ROWS_PER_TASK = 100_000
# A fit caches about 0.5 KB per row, so this many cached partitions per core fit in memory.
CACHED_TASKS_PER_CORE = 8


def task_count(n_rows: int) -> int:
    """Return the training partition count. Training makes hundreds of passes, so use few, large partitions."""
    return n_rows // ROWS_PER_TASK + 2


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return the concurrency limit for fits: many if one leaves cores idle, one if it saturates the cluster."""
    task_capacity = CACHED_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(MAX_THREADS, task_capacity // task_count(n_rows)))


@dataclass(frozen=True)
class TrainingRows:
    """A ``label`` and ``features`` DataFrame, its row count per class, and a semaphore limiting concurrent fits."""

    rows: DataFrame
    class_sizes: Sequence[int]
    slots: Semaphore

    @classmethod
    def of(
        cls,
        df: DataFrame,
        class_sizes: Sequence[int],
        semaphore: Semaphore | None = None,
    ) -> "TrainingRows":
        n_rows = sum(class_sizes)
        semaphore = semaphore or Semaphore(max_concurrent_fits(df.sparkSession, n_rows))
        return cls(
            with_vectors(df.select("label", "features")).coalesce(task_count(n_rows)),
            class_sizes,
            semaphore,
        )

    @property
    def n_classes(self) -> int:
        return len(self.class_sizes)

    @property
    def has_contrast(self) -> bool:
        """Whether at least two classes have rows, the minimum needed to train a classifier."""
        return sum(size > 0 for size in self.class_sizes) > 1

    def with_rows(self, df: DataFrame) -> "TrainingRows":
        return replace(self, rows=df)

    def fit(self, estimator: Estimator) -> Model:
        with self.slots:
            return estimator.fit(self.rows)


class Scorer(Protocol):
    def score(self, df: DataFrame, output: str = "probs") -> DataFrame:
        """Add an array column of class probabilities, computed row-wise from the ``features`` vector."""


class Learner(Protocol):
    def fit(self, training_data: TrainingRows) -> Scorer: ...


@dataclass(frozen=True)
class ClassPriorScorer:
    """Fallback when no model can be trained. Predicts the class priors, which are uniform without training rows."""

    class_sizes: Sequence[int]

    def score(self, df: DataFrame, output: str = "probs") -> DataFrame:
        sizes = (
            self.class_sizes if any(self.class_sizes) else [1] * len(self.class_sizes)
        )
        return df.withColumn(
            output,
            array_literal([size / sum(sizes) for size in sizes], "array<double>"),
        )
