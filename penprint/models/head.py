"""Train a linear head on stored embeddings, saving a checkpoint after each epoch."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from penprint.models.training import TrainingRows
from penprint.operators import metrics
from penprint.operators.encoder import LinearHead
from penprint.operators.splits import Split
from penprint.sources.outputs import VersionedOutput

STEPS_PER_EPOCH = 4


@dataclass(frozen=True)
class EpochResult:
    """Validation metrics of the head after an epoch."""

    SCHEMA = "epoch int, n_training bigint, n_validation bigint, accuracy double, log_loss double"

    epoch: int
    n_training: int
    n_validation: int
    accuracy: float
    log_loss: float


def _train_epoch(head: LinearHead, train_data: TrainingRows) -> LinearHead:
    """Run one epoch, consisting of a few full-batch L-BFGS steps, and return the updated head.

    A multilayer perceptron with no hidden layers is equivalent to softmax regression and supports warm starts.
    """
    if not any(train_data.class_sizes):
        return head
    n_classes = len(head.classes)
    initial_weights = np.concatenate([np.transpose(head.weights).ravel(), head.biases])
    estimator = MultilayerPerceptronClassifier(
        layers=[head.width, n_classes],
        initialWeights=Vectors.dense(initial_weights),
        maxIter=STEPS_PER_EPOCH,
    )
    fitted_weights = (
        train_data.fit(estimator).weights.toArray().reshape(head.width + 1, n_classes)
    )
    return LinearHead(
        head.classes, fitted_weights[-1].tolist(), fitted_weights[:-1].T.tolist()
    )


class HeadTrainer:
    """Trains a linear head on a DataFrame with ``label``, ``held_out`` and ``embedding`` columns.

    Checkpoints are published under ``run_key``, which must identify the data and the split. If checkpoints already
    exist under that key, training resumes from the last complete one.
    """

    def __init__(
        self,
        rows: DataFrame,
        holdout: Split,
        width: int,
        checkpoints: VersionedOutput,
        run_key: str,
    ):
        self._rows = rows
        self._holdout = holdout
        self._width = width
        self._checkpoints = checkpoints
        self._run_key = run_key

    def train(self, epochs: int) -> list[EpochResult]:
        """Train until ``epochs`` checkpoints exist, and return their results."""
        saved_versions = self._checkpoints.versions(self._run_key)[:epochs]
        results = [
            EpochResult(**self._checkpoints.notes(version))
            for version in saved_versions
        ]
        head = self.load(len(results))
        train_df = self._rows.filter("not held_out").select(
            "label", array_to_vector("embedding").alias("features")
        )
        train_data = TrainingRows.of(train_df, self._holdout.sizes_outside(1))
        for epoch in range(len(results) + 1, epochs + 1):
            head = _train_epoch(head, train_data)
            results.append(self.evaluate(head, epoch))
            with self._checkpoints.publish(
                asdict(results[-1]), self._run_key
            ) as version:
                head.table(self._rows.sparkSession).write.parquet(version)
        return results

    def load(self, epoch: int) -> LinearHead:
        """Load the head checkpointed after ``epoch``, with its class names. Epoch 0 returns the untrained head."""
        classes = self._holdout.classes
        if epoch == 0:
            return LinearHead(
                classes, [0.0] * len(classes), [[0.0] * self._width] * len(classes)
            )
        version = self._checkpoints.versions(self._run_key)[epoch - 1]
        checkpoint_df = self._checkpoints.read_versions([version], LinearHead.SCHEMA)
        return LinearHead.from_table(checkpoint_df, classes, self._width)

    def evaluate(self, head: LinearHead, epoch: int) -> EpochResult:
        predictions_df = metrics.with_prediction_and_loss(
            head.score(self._rows.filter("held_out"))
        )
        summary = metrics.summarise_metrics(predictions_df, []).first()
        return EpochResult(
            epoch,
            self._holdout.n_rows - summary.n_rows,
            summary.n_rows,
            summary.accuracy,
            summary.log_loss,
        )


def best_epoch(results: list[EpochResult]) -> EpochResult:
    """Return the result with the lowest validation loss, breaking ties by earliest epoch."""
    return min(results, key=lambda result: result.log_loss)
