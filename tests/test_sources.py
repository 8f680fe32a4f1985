import os
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from penprint import runtime
from penprint.errors import InputError
from penprint.runtime import create_local_df
from penprint.sources import files, handoff
from penprint.sources.corpus import open_table
from penprint.sources.keyed import KeyedTable
from penprint.sources.outputs import VersionedOutput
from penprint.sources.tables import read_stop_words
from tests.support import assert_same_rows, append_parquet_file, to_local_path


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path), "result")
    assert output.read_table("id bigint").isEmpty()
    output.write_table(spark.range(2))
    with pytest.raises(PySparkException):
        output.write_table(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made-up failure'), id) as id"
            )
        )
    assert output.read_table("id bigint").count() == 2
    output.write_table(spark.range(3))
    assert output.read_table("id bigint").count() == 3


def test_version_cleanup_preserves_versions_from_other_runs(spark, tmp_path):
    (tmp_path / "result/v00000001-other").mkdir(parents=True)
    (tmp_path / "result/v00000001-other/_COMPLETE.json").write_text(
        '{"run": "earlier"}'
    )
    for run_id in range(3):
        VersionedOutput(spark, str(tmp_path), "result").write_notes({"run": run_id})
    output = VersionedOutput(spark, str(tmp_path), "result")
    output.retire(keep=1)
    assert [output.notes(version)["run"] for version in output.versions()] == [
        "earlier",
        2,
    ]


def test_fingerprint_detects_same_size_rewrite_in_partition(spark, tmp_path):
    part_file = tmp_path / "day=1/part-0"
    part_file.parent.mkdir()
    fingerprints = []
    for content, mtime in (("aa", 1000), ("aa", 1000), ("bb", 2000)):
        part_file.write_text(content)
        os.utime(part_file, (mtime, mtime))
        fingerprints.append(files.fingerprint(spark, [str(tmp_path)], None))
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_append_once_is_idempotent_per_tag(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path), "log")
    for tag in ("batch_1", "batch_11", "batch_1"):
        output.append_once(spark.range(1), tag)
    assert output.read_history("id bigint").count() == 2


def test_upsert_keeps_latest_row_across_compactions_and_replays(spark, tmp_path):
    schema = "key int, stamp int, value string"
    table = KeyedTable(
        VersionedOutput(spark, str(tmp_path), "table"),
        schema,
        ["key"],
        ["stamp"],
        max_layers=2,
    )
    batches = [
        [(1, 5, "a"), (2, 1, "b")],
        [(1, 4, "late")],
        [(2, 2, None)],
        [],
        [(1, 5, "a"), (2, 1, "b")],
        [(3, 0, "c")],
    ]
    for batch in batches:
        table.upsert(create_local_df(spark, batch, schema))
    assert_same_rows(table.read(), [(1, 5, "a"), (2, 2, None), (3, 0, "c")])


def test_small_upserts_preserve_base_layer_and_bound_version_count(spark, tmp_path):
    def open_keyed_table() -> KeyedTable:
        return KeyedTable(
            VersionedOutput(spark, str(tmp_path), "table"),
            "key bigint, stamp bigint",
            ["key"],
            ["stamp"],
            4,
        )

    open_keyed_table().upsert(
        spark.range(100_000).selectExpr("id as key", "-id as stamp")
    )
    (base_layer,) = open_keyed_table().layers()
    for batch_id in range(40):
        open_keyed_table().upsert(
            spark.range(1, numPartitions=1).selectExpr(
                f"{batch_id % 10}L as key", f"{batch_id + 1}L as stamp"
            )
        )
    assert (
        open_keyed_table().layers()[0] == base_layer
        and len(list((tmp_path / "table").iterdir())) <= 6
    )
    assert_same_rows(
        open_keyed_table().read().filter("stamp > 0"),
        [(key, key + 31) for key in range(10)],
    )


def test_handoff_round_trips_special_characters_in_model_and_class_names(
    spark, tmp_path
):
    classes = sorted(["lmr", "LMR", " lmr", 'a,"b".`c'])
    model = "../odd name=%"
    rows = [(" id,1", [0.1, 1e-300, 1 / 3, 0.0]), ("#2", [1.0, None, 0.0, 0.0])]
    handoff.write(
        create_local_df(spark, rows, "id string, probs array<double>"),
        classes,
        str(tmp_path),
        handoff.OOF,
        model,
    )
    actual = handoff.read(spark, str(tmp_path), handoff.OOF, id_type="string")
    assert actual.classes == classes
    assert_same_rows(actual.rows, [(model, *row) for row in rows])


def test_handoff_rerun_overwrites_only_its_own_model(spark, tmp_path):
    schema = "model string, id bigint, probs array<double>"
    folder = str(tmp_path)
    for row in [("a", 1, [0.1]), ("b b/", 1, [0.2]), ("b b/", 2, [0.3])]:
        handoff.write(
            create_local_df(spark, [row], schema), ["x"], folder, handoff.OOF, row[0]
        )
    assert_same_rows(
        handoff.read(spark, folder, handoff.OOF).rows,
        [("a", 1, [0.1]), ("b b/", 2, [0.3])],
    )


def test_external_handoff_files_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "oof_outside.csv").write_text("y,id,x\n0.75,7,0.25\n")
    actual = handoff.read(spark, str(tmp_path), handoff.OOF)
    assert (actual.classes, actual.rows.collect()) == (
        ["x", "y"],
        [("outside", 7, [0.25, 0.75])],
    )
    (tmp_path / "oof_other.csv").write_text("id,x,z\n7,0.5,0.5\n")
    with pytest.raises(InputError, match="disagree on the classes"):
        handoff.read(spark, str(tmp_path), handoff.OOF)


def test_open_table_reads_csv_with_header(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        'author,id,text,note\nx,007," a ""b"",\nc\\",\ny,id2,,\n'
    )
    table = open_table(spark, str(tmp_path), "train_texts")
    assert table.n_columns == 4
    assert_same_rows(table.texts, [("007", ' a "b",\nc\\', "x"), ("id2", None, "y")])


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (None, "is not in"),
        ({"id": [1], "text": ["a"]}, "lacks the column 'author'"),
        ({"id": [1], "text": [2], "author": ["a"]}, "text is bigint"),
    ],
)
def test_open_table_rejects_missing_table_or_invalid_schema(
    spark, tmp_path, columns, message
):
    if columns:
        append_parquet_file(tmp_path, "train_texts", pa.table(columns))
    with pytest.raises(InputError, match=message):
        open_table(spark, str(tmp_path), "train_texts")


def test_stop_words_default_to_english(spark, tmp_path):
    assert {"the", "and"} <= set(read_stop_words(spark, str(tmp_path)))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(InputError, match="more than 4 rows"):
        runtime.collect_bounded(spark.range(5), 4, "rows")


def test_staged_table_is_written_to_scratch_root_and_deleted_on_exit(spark):
    with runtime.staged(spark.range(3), "test") as staged_df:
        part_file = to_local_path(staged_df.inputFiles()[0])
        assert part_file.exists() and part_file.is_relative_to(
            to_local_path(runtime.get_scratch_root(spark))
        )
    assert not part_file.parent.exists()


def test_release_intermediates_preserves_results(spark):
    intermediate_file = to_local_path(
        runtime.materialize(spark.range(3), "test").inputFiles()[0]
    )
    result_df = runtime.write_and_read(
        spark.range(3), runtime.scratch_folder(spark, "test")
    )
    runtime.release_intermediates()
    assert not intermediate_file.parent.exists() and result_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
