"""Upserts into a Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from penprint.operators.ranking import max_row_per_key
from penprint.sources import files
from penprint.sources.outputs import VersionedOutput

# A layer is compacted only once the newer layers together reach this fraction of its size.
COMPACTION_RATIO = 0.5


class KeyedTable:
    """A merge-on-read table that keeps, for each key, the row ranked highest by the ``precedence`` columns.

    Upserts are idempotent and order-independent, so a batch may arrive late or be replayed. Each upsert writes a new
    layer, and readers merge the layers. Once there are ``max_layers``, an upsert also compacts the newest layers of
    comparable size. A row is therefore rewritten only a logarithmic number of times, and small batches never rewrite
    a large base layer.
    """

    def __init__(
        self,
        output: VersionedOutput,
        schema: str | StructType,
        keys: Sequence[str],
        precedence: Sequence[str],
        max_layers: int = 8,
    ):
        self._output = output
        self._schema = schema
        self._keys = keys
        self._precedence = precedence
        self._max_layers = max_layers

    def upsert(self, df: DataFrame) -> None:
        layers = self.layers()
        n_retained = (
            self._n_kept(layers) if len(layers) >= self._max_layers else len(layers)
        )
        if layers[n_retained:]:
            df = self._output.read_versions(
                layers[n_retained:], self._schema
            ).unionByName(df)
        self._output.write_table(
            self._winners(df),
            {"below": [layer.rsplit("/", 1)[1] for layer in layers[:n_retained]]},
        )
        # Retain the layers that predate this upsert for now, as in-flight readers may still be scanning them.
        self._output.retire(keep=1, spared=layers)

    def read(self) -> DataFrame:
        layers = self.layers()
        df = self._output.read_versions(layers, self._schema)
        return self._winners(df) if len(layers) > 1 else df

    def layers(self) -> list[str]:
        """Return the versions that make up the table, oldest first. All other versions are superseded."""
        if not self._output.exists():
            return []
        latest = self._output.current()
        return [
            *(
                f"{latest.rsplit('/', 1)[0]}/{name}"
                for name in self._output.notes(latest)["below"]
            ),
            latest,
        ]

    def _winners(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, self._keys, self._precedence)

    def _n_kept(self, layers: Sequence[str]) -> int:
        sizes = [sum(files.file_sizes(self._output.spark, layer)) for layer in layers]
        n_retained = len(layers) - 1
        while (
            n_retained
            and sum(sizes[n_retained:]) >= COMPACTION_RATIO * sizes[n_retained - 1]
        ):
            n_retained -= 1
        # Compacting only the newest layer would gain nothing.
        return n_retained if n_retained < len(layers) - 1 else len(layers)
