"""Tests for results written to fixed paths and the jobs that exchange data through them."""

import json
import shutil

import pytest
from pyspark.errors import PySparkException

from penprint.errors import InputError
from penprint.plans import blend, publishing, report
from penprint.queries import evaluation, tables
from penprint.sources.results import MARKER, Result
from penprint.sources.tables import AUTHORS, table_path
from tests.support import assert_same_rows, read_csv_folder, to_tuples, run_sql


def test_overwrite_leaves_only_latest_rows_when_partition_count_changes(
    spark, tmp_path
):
    result = Result(spark, f"{tmp_path}/new", "table.csv")
    for start, n_partitions in ((0, 2), (10, 4), (20, 1)):
        result.write_csv(spark.range(start, start + 8, numPartitions=n_partitions))
        (tmp_path / "new/table.csv/_own_notes").touch()
        assert sorted(read_csv_folder(result.path)[1]) == [
            [str(id_)] for id_ in range(start, start + 8)
        ]
        assert spark.read.csv(result.path, header=True).count() == 8
    assert [path.name for path in (tmp_path / "new").iterdir()] == ["table.csv"]


def test_failed_write_keeps_previous_result_and_removes_staging_files(spark, tmp_path):
    result = Result(spark, str(tmp_path), "table")
    result.write_table(spark.range(2), {"run": 1})
    with pytest.raises(PySparkException):
        result.write_table(
            spark.range(9, numPartitions=1).selectExpr(
                "if(id = 8, raise_error('made-up'), id) as id"
            )
        )
    assert spark.read.parquet(result.path).count() == 2 and result.notes() == {"run": 1}
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_partially_overwritten_result_raises_until_rerun(spark, tmp_path):
    result = Result(spark, str(tmp_path), "table")
    marker_path = tmp_path / "table" / MARKER
    marker_path.parent.mkdir()
    marker_path.write_text(
        json.dumps({"notes": {}, "parts": ["part-0"], "complete": False})
    )
    with pytest.raises(InputError, match="run it again"):
        result.notes()
    assert result.write_table(spark.range(2)).count() == 2 and result.notes() == {}


def test_write_preserves_files_from_other_tools(spark, tmp_path):
    (tmp_path / "theirs.csv").write_text("kept")
    with pytest.raises(InputError, match="not written by this library"):
        Result(spark, str(tmp_path), "theirs.csv").write_csv(spark.range(1))
    result = Result(spark, str(tmp_path), "own.csv")
    result.write_csv(spark.range(4))
    (tmp_path / "own.csv/part-theirs").write_text("kept")
    result.write_csv(spark.range(1))
    assert (
        (tmp_path / "theirs.csv").read_text()
        == (tmp_path / "own.csv/part-theirs").read_text()
        == "kept"
    )


@pytest.fixture
def stored(tiny, tmp_path) -> str:
    """Return a writable directory containing copies of the stored tables."""
    for table_name in ("train_texts", "test_texts", "oof_probs", "test_probs"):
        shutil.copy(table_path(tiny, table_name), tmp_path)
    return str(tmp_path)


def test_oof_csv_adds_or_overrides_only_its_own_model(spark, stored, tmp_path):
    ((id_,),) = to_tuples(
        run_sql(stored, "SELECT min(id) FROM train_texts WHERE author = 'dvk'")
    )
    counts_before = dict(
        report.report_metrics(spark, stored, stored, stored)
        .select("model", "n_rows")
        .collect()
    )
    for model in ("extra", "linear"):
        (tmp_path / f"oof_{model}.csv").write_text(f"id,dvk,lmr,tzo\n{id_},1,0,0\n")
    counts_after = dict(
        report.report_metrics(spark, stored, stored, stored)
        .select("model", "n_rows")
        .collect()
    )
    assert len(counts_before) == 4 and counts_after == counts_before | {
        "extra": 1,
        "linear": 1,
    }


def test_publishing_into_input_directory_is_idempotent(spark, stored, tiny):
    for _ in range(2):
        published_names = publishing.publish_results(spark, stored, stored)
    blended, _ = blend.blend_submissions(spark, tiny, tiny, f"{stored}/apart")
    records = [
        ("submission_final_blend.csv", row.id, AUTHORS, row.probs)
        for row in blended.rows.collect()
    ]
    for kind, sql in (
        ("oof", tables.REPAIRED_OOF_SQL),
        ("submission", tables.COMPLETE_SUBMISSIONS_SQL),
    ):
        rows = [
            row
            for row in to_tuples(run_sql(tiny, sql))
            if row[0] in blend.DEFAULT_MODELS
        ]
        records += [
            (f"{kind}_{model}.csv", id_, AUTHORS, values)
            for model, id_, *values in rows
        ]
    for model, _, *values in to_tuples(run_sql(tiny, evaluation.MODEL_METRICS_SQL)):
        records.append(
            (
                "comparison_metrics.csv",
                model,
                ("Accuracy", "F1-Macro", "LogLoss"),
                values,
            )
        )
    expected = [
        (path, str(key), *pair)
        for path, key, columns, values in records
        for pair in zip(columns, values)
    ]
    assert len(published_names) == 6
    assert_same_rows(
        publishing.read_published(spark, stored, published_names), expected
    )
