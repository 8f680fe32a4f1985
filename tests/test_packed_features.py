import numpy as np
import pytest

from penprint.errors import InputError
from penprint.functions.packing import pack_rows, unpack_rows
from penprint.models.columns import FeatureColumns
from penprint.runtime import create_local_df


def labelled_passages(spark):
    """Return 60 synthetic passages in three classes, including one null and one empty text."""
    rng = np.random.default_rng(0)
    words = ["the", "red", "rose,", "Blue", "sea!", "old", "hill", "and"]
    texts = [
        None,
        "",
        *[" ".join(rng.choice(words[i % 3 :], 3 + i % 7)) for i in range(2, 60)],
    ]
    return create_local_df(
        spark, [(i % 3, text) for i, text in enumerate(texts)], "label int, text string"
    ).coalesce(2)


def test_packed_rows_round_trip_losslessly_when_sliced():
    matrix = np.random.default_rng(0).normal(size=(9, 4))
    for row_slice in (slice(0, 9), slice(2, 5), slice(9, 9)):
        assert (
            unpack_rows(pack_rows(matrix)[row_slice]).to_pylist()
            == matrix[row_slice].tolist()
        )
    assert FeatureColumns.of(pack_rows(matrix).filter([False] * 9), 4).n_rows == 0
    with pytest.raises(InputError, match="5 features"):
        FeatureColumns.of(pack_rows(matrix), 5)
