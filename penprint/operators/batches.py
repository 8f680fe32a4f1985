"""Group encoder inputs into padded batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.operators.ranking import with_running_total


def build_padded_batches(
    windows: DataFrame,
    partition_col: str,
    order_by: Sequence[str],
    batch_size: int,
    padding_id: int,
) -> DataFrame:
    """Replace ``token_ids`` with ``batch``, ``slot``, ``input_ids`` and ``attention_mask``.

    Rows are batched separately for each ``partition_col`` value, sorted by ``order_by``, which must have no ties.
    Inputs are right-padded to the longest sequence in their batch.
    """
    if batch_size < 1:
        raise InputError(f"A batch needs at least one row, not {batch_size}.")
    numbered_df = with_running_total(
        windows, [partition_col], order_by, F.lit(1), "number"
    )
    batched_df = numbered_df.withColumns(
        {
            "batch": F.expr(f"(number - 1) div {batch_size}"),
            "slot": F.expr(f"int((number - 1) % {batch_size})"),
        }
    )
    length = F.size("token_ids")
    batched_df = batched_df.withColumn(
        "n_padding",
        F.max(length).over(Window.partitionBy(partition_col, "batch")) - length,
    )
    padded_cols = {
        "input_ids": F.concat(
            "token_ids", F.array_repeat(F.lit(padding_id), "n_padding")
        ),
        "attention_mask": F.concat(
            F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), "n_padding")
        ),
    }
    return batched_df.withColumns(padded_cols).drop("token_ids", "number", "n_padding")
