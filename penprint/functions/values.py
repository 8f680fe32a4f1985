"""Column helpers for literals, arithmetic and validity checks."""

import json
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(value: Any, data_type: str) -> Column:
    """Encode a nested list of any length as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def total(columns: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = (len(columns) + 1) // 2
    return (
        total(columns[:mid]) + total(columns[mid:]) if len(columns) > 1 else columns[0]
    )


def dot(values: Column | str, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column and constant weights, or null if their lengths differ."""
    products = F.zip_with(
        values,
        array_literal(weights, "array<double>"),
        lambda value, weight: value * weight,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_finite_array(values: Column | str, length: int) -> Column:
    """Check whether an array has exactly ``length`` elements, all finite. Never returns null."""
    return F.coalesce(
        (F.array_size(values) == length) & F.forall(values, is_finite), F.lit(False)
    )
