"""Probability files exchanged between jobs: CSV with a header, an ``id`` column and one column per class.

Each model's file is the ``Result`` at ``<folder>/<kind>_<model>.csv``. External tools may write a plain CSV file there.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.functions import probabilities as P
from penprint.runtime import map_concurrently, create_local_df, union_all
from penprint.sources import files
from penprint.sources.results import Result
from penprint.sources.tables import AUTHORS, read_table, table_path

OOF = "oof"
SUBMISSION = "submission"
HOLDOUT = "holdout"

# The fallback table of each kind for models without a file, and the fold value that marks final predictions.
STORED_TABLES = {OOF: "oof_probs", SUBMISSION: "test_probs"}
FINAL_PREDICTION_FOLD = -1


@dataclass(frozen=True)
class Probabilities:
    """Raw ``model``, ``id`` and ``probs`` rows, with the class label for each element of ``probs``."""

    rows: DataFrame
    classes: Sequence[str]

    def over(self, classes: Sequence[str]) -> DataFrame:
        """Align ``probs`` to a superset of the classes, filling in 0 for classes the model never saw."""
        prob_cols = [
            (
                F.get("probs", self.classes.index(name))
                if name in self.classes
                else F.lit(0.0)
            )
            for name in classes
        ]
        return self.rows.withColumn("probs", F.array(*prob_cols))


def pack_probabilities(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Pack the per-class columns into an array, returning ``model``, ``id``, ``fold`` and ``probs``."""
    return df.select(
        "model",
        "id",
        "fold",
        P.from_class_columns(classes).cast("array<double>").alias("probs"),
    )


def read_stored_probabilities(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return pack_probabilities(read_table(spark, folder, name), AUTHORS)


def filter_final_predictions(test_probs: DataFrame) -> DataFrame:
    return test_probs.filter(f"fold = {FINAL_PREDICTION_FOLD}").drop("fold")


def file_name(kind: str, model: str) -> str:
    return f"{kind}_{quote(model, safe='')}.csv"


def write(
    df: DataFrame,
    classes: Sequence[str],
    folder: str,
    kind: str,
    model: str,
    is_export: bool = False,
) -> None:
    """Write one model's ``id`` and ``probs`` as CSV. An export is a cleaned copy of the model's stored rows."""
    wide_df = df.select("id", *P.to_class_columns("probs", classes))
    Result(df.sparkSession, folder, file_name(kind, model)).write_csv(
        wide_df, {"is_export": is_export}
    )


def locate(spark: SparkSession, folder: str, kind: str) -> dict[str, str]:
    """Return a mapping from model name to file path."""
    paths = files.glob(spark, f"{folder}/{kind}_*.csv")
    return {
        unquote(
            path.rsplit("/", 1)[1].removeprefix(f"{kind}_").removesuffix(".csv")
        ): path
        for path in paths
    }


def _is_export(spark: SparkSession, path: str) -> bool:
    result = Result(spark, *path.rsplit("/", 1))
    return (
        files.is_folder(spark, path) and result.exists() and result.notes()["is_export"]
    )


def _read_file(
    spark: SparkSession, model: str, path: str, id_type: str
) -> Probabilities:
    """Read one probability file, resolving its class columns from the header and sorting them by name."""
    options = {"escape": '"', "mode": "FAILFAST"}
    header = [
        name or "" for name in spark.read.options(**options).csv(path).head() or ()
    ]
    if "id" not in header:
        raise InputError(f"{path} has no header with an id column.")
    id_index = header.index("id")
    class_indices = sorted(
        (index for index in range(len(header)) if index != id_index),
        key=header.__getitem__,
    )
    schema = ", ".join(
        f"_{index} {id_type if index == id_index else 'string'}"
        for index in range(len(header))
    )
    raw_df = spark.read.options(**options).schema(schema).csv(path, header=True)
    probs = F.array(*[F.col(f"_{index}").cast("double") for index in class_indices])
    probs_df = raw_df.select(
        F.lit(model).alias("model"),
        F.col(f"_{id_index}").alias("id"),
        probs.alias("probs"),
    )
    return Probabilities(probs_df, [header[index] for index in class_indices])


def read_stored_models(
    spark: SparkSession, folder: str, kind: str, models: Sequence[str] | None
) -> Probabilities:
    """Read the given models from the stored table for ``kind``, or all models if ``models`` is None."""
    stored_df = spark.read.parquet(table_path(folder, STORED_TABLES[kind]))
    classes = sorted(set(stored_df.columns) - {"id", "model", "fold"})
    probs_df = pack_probabilities(
        stored_df if models is None else stored_df.filter(F.col("model").isin(*models)),
        classes,
    )
    return Probabilities(
        (
            filter_final_predictions(probs_df)
            if kind == SUBMISSION
            else probs_df.drop("fold")
        ),
        classes,
    )


def read(
    spark: SparkSession,
    folder: str,
    kind: str,
    models: Sequence[str] | None = None,
    id_type: str = "bigint",
) -> Probabilities:
    """Read probabilities of one kind for the given models (all by default). Missing models yield no rows.

    Each model is read from its file if it has one, falling back to the stored table. If the stored table
    exists, exports are skipped so that they cannot shadow the rows they were derived from.
    """
    has_table = kind in STORED_TABLES and files.exists(
        spark, table_path(folder, STORED_TABLES[kind])
    )
    paths = {
        model: path
        for model, path in locate(spark, folder, kind).items()
        if (models is None or model in models)
        and not (_is_export(spark, path) and has_table)
    }
    sources = dict(
        zip(
            paths,
            map_concurrently(
                spark,
                lambda model: _read_file(spark, model, paths[model], id_type),
                paths,
            ),
        )
    )
    if has_table and (models is None or set(models) - paths.keys()):
        stored = read_stored_models(spark, folder, kind, models)
        sources[STORED_TABLES[kind]] = Probabilities(
            stored.rows.filter(~F.col("model").isin(*paths)), stored.classes
        )
    if not sources:
        return Probabilities(
            create_local_df(
                spark, [], f"model string, id {id_type}, probs array<double>"
            ),
            (),
        )
    classes_by_source = {name: source.classes for name, source in sources.items()}
    if len(set(map(tuple, classes_by_source.values()))) > 1:
        raise InputError(
            f"The {kind} probabilities in {folder} disagree on the classes: {classes_by_source}."
        )
    return Probabilities(
        union_all(source.rows for source in sources.values()),
        next(iter(classes_by_source.values())),
    )
