"""Column expressions for class probabilities, stored as an array with one element per class in class order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from penprint.functions.values import array_literal, named, total

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before their logarithm is taken.
EPSILON = 1e-15
# Unroll into one compiled expression per element up to this many classes. Above it, a higher-order function is much
# faster to plan.
MAX_UNROLLED_CLASSES = 32


def array_elements(values: Column | str, n_classes: int) -> list[Column]:
    return [F.get(values, index) for index in range(n_classes)]


def from_class_columns(classes: Sequence[str]) -> Column:
    return F.array(*map(named, classes))


def to_class_columns(probs: Column | str, classes: Sequence[str]) -> list[Column]:
    return [
        prob.alias(name)
        for prob, name in zip(array_elements(probs, len(classes)), classes)
    ]


def class_name_to_label(name: Column | str, classes: Sequence[str]) -> Column:
    """Return the zero-based index of a class name, or null if the name is not in ``classes``."""
    name = F.col(name) if isinstance(name, str) else name
    position = F.array_position(
        array_literal(list(classes), "array<string>"), name
    ).cast("int")
    return F.when(position > 0, position - 1)


def label_to_class_name(label: Column | str, classes: Sequence[str]) -> Column:
    return F.get(array_literal(list(classes), "array<string>"), label)


def uniform(n_classes: int) -> Column:
    return F.array_repeat(F.lit(1 / n_classes), n_classes)


def _transform_elements(
    values: Column | str, n_classes: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the element for each class. A null or short array is padded with nulls first."""
    if n_classes <= MAX_UNROLLED_CLASSES:
        return F.array(*map(func, array_elements(values, n_classes)))
    truncated = F.slice(F.coalesce(values, F.array()), 1, n_classes)
    return F.zip_with(truncated, uniform(n_classes), lambda x, _: func(x))


def fill_missing_probs(probs: Column | str, n_classes: int) -> Column:
    """Replace null and NaN probabilities with ``1 / n_classes``. Rows are not renormalised."""
    fill_value = F.lit(1 / n_classes)
    return _transform_elements(
        probs, n_classes, lambda prob: F.nanvl(F.coalesce(prob, fill_value), fill_value)
    )


def count_missing_probs(probs: Column | str, n_classes: int) -> Column:
    """Count the probabilities that are null or NaN."""
    is_missing = _transform_elements(
        probs, n_classes, lambda prob: F.isnull(prob) | F.isnan(prob)
    )
    return F.array_size(F.array_remove(is_missing, False))


def normalise(values: Sequence[Column]) -> Column:
    denominator = total(values)
    return F.array(*[value / denominator for value in values])


def softmax(scores: Column | str, n_classes: int) -> Column:
    """Convert raw scores to probabilities, subtracting the maximum score first to avoid overflow."""
    max_score = F.array_max(scores).cast("double")
    return normalise(
        [F.exp(score - max_score) for score in array_elements(scores, n_classes)]
    )


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the maximum value. Ties resolve to the lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def argmax_with_tolerance(
    values: Column | str, n_classes: int, tolerance: float
) -> Column:
    """Like ``argmax``, but treat values within ``tolerance`` of the maximum as ties."""
    threshold = F.array_max(values) - tolerance
    return F.coalesce(
        *[
            F.when(value >= threshold, i)
            for i, value in enumerate(array_elements(values, n_classes))
        ]
    )


def clipped_log_loss(probability: Column) -> Column:
    """Compute the per-row log loss from the probability of the true class. Nulls propagate."""
    clipped = F.when(probability < EPSILON, EPSILON).when(
        probability > 1 - EPSILON, 1 - EPSILON
    )
    return -F.ln(clipped.otherwise(probability))


def weighted_sum(
    prob_arrays: Sequence[Column | str], weights: Sequence[float], n_classes: int
) -> Column:
    """Compute the element-wise weighted sum of several probability arrays."""
    by_class = zip(
        *[array_elements(prob_array, n_classes) for prob_array in prob_arrays]
    )
    return F.array(
        *[
            total([prob * float(w) for prob, w in zip(probs, weights, strict=True)])
            for probs in by_class
        ]
    )
