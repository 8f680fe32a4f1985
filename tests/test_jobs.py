"""End-to-end job tests: published outputs and behaviour on interruption and rerun."""

import math
import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from dataclasses import field, replace
from pathlib import Path

import pytest

from penprint import cli
from penprint.plans import (
    blend,
    exports,
    head,
    ingest,
    report,
)
from penprint.queries import training, tuning
from penprint.sources import handoff
from penprint.sources.outputs import VersionedOutput
from penprint.sources.results import Result
from penprint.sources.tables import AUTHORS, read_table
from tests.plain import log_loss, class_prior_log_loss
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_authors_by_id,
    append_parquet_file,
    read_csv_folder,
    read_stored_rows,
)


def read_published_probs(spark, output_dir, kind, model) -> dict[int, dict[str, float]]:
    header, records = read_csv_folder(
        handoff.locate(spark, str(output_dir), kind)[model]
    )
    assert header == ["id", *AUTHORS] and len(records) == len(
        {record[0] for record in records}
    )
    return {
        int(id_): dict(zip(AUTHORS, map(float, values))) for id_, *values in records
    }


def compute_log_loss(probs_by_id: dict, authors_by_id: dict) -> float:
    assert all(
        sum(class_probs.values()) == pytest.approx(1)
        for class_probs in probs_by_id.values()
    )
    return log_loss(
        [class_probs[authors_by_id[id_]] for id_, class_probs in probs_by_id.items()]
    )


def raise_simulated_failure(*_):
    raise RuntimeError("made-up stop")


def test_resume_preserves_probabilities_of_completed_folds(spark, small):
    rows = training.resume_unfinished_folds(spark, small).collect()
    authors_by_id = read_authors_by_id(small)
    assert all(
        row.interim_probability == (row.probability if row.fold < 3 else 1 / 3)
        for row in rows
    )
    true_class_probs = [
        row.probability for row in rows if row.candidate == authors_by_id[row.id]
    ]
    assert len(true_class_probs) == len(authors_by_id) and log_loss(
        true_class_probs
    ) < 0.7 * class_prior_log_loss(authors_by_id.values())


def test_passages_without_valid_vector_get_uniform_probabilities(spark, awkward):
    probs = defaultdict(list)
    for row in training.encoder_head_job(spark, awkward).collect():
        probs[row.split, row.id].append(row.probability)
    assert {id_ for split, id_ in probs if split == "test"} == {
        row["id"] for row in read_stored_rows(awkward, "test_texts")
    }
    assert all(sum(class_probs) == pytest.approx(1) for class_probs in probs.values())
    assert probs["test", 100] == [1 / 6] * 6 != probs["test", 101]


def test_exports_round_trip_and_produce_same_report(spark, awkward, tmp_path, caplog):
    output_dir = str(tmp_path)
    final_predictions = handoff.filter_final_predictions(
        handoff.read_stored_probabilities(spark, awkward, "test_probs")
    )
    exported = {
        handoff.OOF: exports.export_out_of_fold(
            handoff.read_stored_probabilities(spark, awkward, "oof_probs"),
            AUTHORS,
            output_dir,
        ),
        handoff.SUBMISSION: exports.export_submissions(
            final_predictions,
            read_table(spark, awkward, "test_texts"),
            AUTHORS,
            output_dir,
        ),
    }
    for kind, exported_df in exported.items():
        reloaded_df = handoff.read(spark, output_dir, kind).rows
        assert sorted(reloaded_df.collect()) == sorted(
            exported_df.select("model", "id", "probs").collect()
        )
    keys_with_missing_probs = {
        (row["model"], row["id"])
        for row in read_stored_rows(awkward, "oof_probs")
        if any(row[author] is None or math.isnan(row[author]) for author in AUTHORS)
    }
    logged_counts = [
        record.args[:2]
        for record in caplog.records
        if "had missing probabilities" in record.message
    ]
    assert keys_with_missing_probs and logged_counts == sorted(
        Counter(model for model, _ in keys_with_missing_probs).items()
    )
    assert_same_rows(
        report.report_metrics(spark, awkward, output_dir, output_dir),
        report.report_metrics(spark, awkward, awkward, output_dir),
    )


def test_report_skips_missing_model_and_counts_unmatched_ids(spark, tmp_path, caplog):
    append_parquet_file(
        tmp_path,
        "train_texts",
        [(1, "a", "dvk", 1), (2, "b", "lmr", 1), (3, "c", "lmr", 1)],
    )
    append_parquet_file(
        tmp_path,
        "oof_probs",
        [(1, "m", 0, 0.5, 0.25, 0.25), (9, "m", 0, 1.0, 0.0, 0.0)],
    )
    report.report_metrics(
        spark, str(tmp_path), str(tmp_path), str(tmp_path), ["m", "gone"]
    )
    output = Result(spark, str(tmp_path), report.COMPARISON)
    header, records = read_csv_folder(output.path)
    assert header == ["Model", "Accuracy", "F1-Macro", "LogLoss"]
    assert records == [["m", "1.0", "1.0", str(math.log(2))]]
    assert output.notes()["alignment"] == {
        "m": {"n_without_label": 1, "n_without_prediction": 2}
    }
    assert "'gone' has no probabilities" in caplog.text


def test_batched_metrics_backfill_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        metrics_df = ingest.backfill_metrics(
            read_table(spark, awkward, "scalar_events"), str(tmp_path), n_loads=3
        )
        assert_matches_sql(metrics_df, awkward, tuning.CURRENT_METRICS_SQL)
    quarantine_df = VersionedOutput(
        spark, str(tmp_path), ingest.QUARANTINE
    ).read_history("reason string")
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        "infinite",
        "missing",
        "not_a_number",
    ]


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    """Write a two-class CSV corpus with string ids and return the CLI input and output options."""
    samples = ['"Red, red rose!",x', "deep blue sea,y"]
    lines = [f"id{i},{samples[i % 2]}\n" for i in range(20)]
    (tmp_path / "train.csv").write_text("id,text,author\n" + "".join(lines))
    (tmp_path / "test.csv").write_text("id,text\nnew,the blue sea\n")
    return ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]


def test_cli_runs_pipeline_without_encoder_head_from_csv(spark, tmp_path, folders):
    (tmp_path / "run.toml").write_text(
        "[budget]\nn_trials=1\nsearch_rounds=1\nboosted_rounds=1\nensemble_rounds=1"
    )
    assert (
        cli.main(
            [
                "run",
                "--no-head",
                "--folds",
                "2",
                "--config",
                f"{tmp_path}/run.toml",
                *folders,
            ]
        )
        == 0
    )
    _, records = read_csv_folder(f"{tmp_path}/out/comparison_metrics.csv")
    accuracies = {model: float(accuracy) for model, accuracy, *_ in records}
    assert (
        accuracies.keys() == {"ensemble", "boosted", "blend"}
        and accuracies["blend"] == 1
    )
    (tmp_path / "later").mkdir()
    (tmp_path / "later/test.csv").write_text("id,text\nnew,the blue sea\n")
    # Predict in a subprocess so that it can only use the saved files, not in-memory state.
    args = ["predict", "--input", f"{tmp_path}/later", "--output", f"{tmp_path}/out"]
    no_ui_env = {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    repo_root = Path(cli.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "penprint", *args],
        cwd=repo_root,
        env=os.environ | no_ui_env,
        check=True,
    )
    prediction = read_csv_folder(f"{tmp_path}/out/prediction_blend.csv")
    submission = read_csv_folder(f"{tmp_path}/out/submission_final_blend.csv")
    assert prediction[0] == submission[0] and float(
        prediction[1][0][1]
    ) == pytest.approx(float(submission[1][0][1]), abs=1e-9)


def test_cli_fits_and_attributes_from_csv(spark, tmp_path, folders, capsys):
    assert cli.main(["attribute", *folders]) == 1
    assert "No trained model" in capsys.readouterr().err
    assert cli.main(["fit", *folders]) == cli.main(["attribute", *folders]) == 0
    header, [(id_, _, prob_y)] = read_csv_folder(
        handoff.locate(spark, f"{tmp_path}/out", handoff.SUBMISSION)["classifier"]
    )
    assert (header, id_) == (["id", "x", "y"], "new") and float(prob_y) > 0.5
