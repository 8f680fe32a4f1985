import numpy as np
import pytest

from penprint.errors import InputError
from penprint.operators import blending
from penprint.plans import blend
from penprint.queries import blending as queries
from penprint.queries import shared_sql
from penprint.runtime import create_local_df
from penprint.sources import handoff
from penprint.sources.results import Result
from tests.plain import log_loss
from tests.support import assert_same_rows, read_csv_folder, to_tuples, run_sql


def reference_optimal_weights(true_class_probs: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the optimal weights and their log loss, using multiplicative (EM) updates that never increase the loss."""
    nonzero_rows = true_class_probs[true_class_probs.max(axis=1) > 0]
    weights = np.full(true_class_probs.shape[1], 1 / true_class_probs.shape[1])
    for _ in range(5000):
        weights *= nonzero_rows.T @ (1 / (nonzero_rows @ weights)) / len(nonzero_rows)
    return weights, log_loss(true_class_probs @ weights)


def read_true_class_probs(data_dir, models) -> tuple[np.ndarray, np.ndarray]:
    """Return per-model true-class probabilities and the first model's folds for the ids scored by every model."""
    rows = to_tuples(
        run_sql(
            data_dir,
            f"SELECT id, model, truth, fold FROM {shared_sql.OOF_SCORED_PREDICTIONS}",
        )
    )
    predictions = {(id_, model): (prob, fold) for id_, model, prob, fold in rows}
    ids = [
        id_
        for id_ in {row[0] for row in rows}
        if all((id_, model) in predictions for model in models)
    ]
    true_class_probs = np.array(
        [[predictions[id_, model][0] for model in models] for id_ in ids]
    )
    return true_class_probs, np.array([predictions[id_, models[0]][1] for id_ in ids])


def _make_blend_cases() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    strong_probs = rng.uniform(0.4, 1, 3000)
    probs_with_zero = np.column_stack([strong_probs, np.full(3000, 1 / 3)])
    probs_with_zero[0, 0] = 0
    return {
        "one model": strong_probs[:, None],
        "interior": rng.uniform(0, 1, (3000, 3)),
        "a useless model": np.column_stack([strong_probs, strong_probs / 2]),
        "a weak model alone rescues one row": probs_with_zero,
        "twins": np.column_stack(
            [strong_probs, strong_probs, rng.uniform(0.3, 1, 3000)]
        ),
        "zeros and ones": rng.integers(0, 2, (3000, 3)).astype(float),
        "many models": rng.uniform(0, 1, (3000, 12)) ** np.linspace(1, 1.5, 12),
    }


def test_blend_weights_minimise_log_loss_over_all_stored_models(spark, small):
    rows = sorted(queries.blend_weights(spark, small).collect())
    true_class_probs, _ = read_true_class_probs(small, [row.model for row in rows])
    assert len(rows) == 4 and {row.n_rows for row in rows} == {len(true_class_probs)}
    actual_loss = log_loss(true_class_probs @ [row.weight for row in rows])
    assert [rows[0].blend_log_loss, actual_loss] == pytest.approx(
        [reference_optimal_weights(true_class_probs)[1]] * 2, rel=1e-7
    )


def test_each_fold_is_scored_with_weights_fitted_on_other_folds(spark, small):
    true_class_probs, folds = read_true_class_probs(small, blend.DEFAULT_MODELS)
    rows = sorted(queries.blend_cross_validated(spark, small).collect())
    assert [(row.fold, row.n_rows) for row in rows] == list(
        enumerate(np.bincount(folds))
    )
    for row in rows:
        weights, loss = reference_optimal_weights(true_class_probs[folds != row.fold])
        assert row[2:] == pytest.approx(
            (weights[0], loss, log_loss(true_class_probs[folds == row.fold] @ weights)),
            abs=1e-6,
        )


def test_blend_job_publishes_submission_and_overwrites_on_rerun(
    spark, small, tmp_path, caplog
):
    output_dir = str(tmp_path)
    blend.blend_submissions(spark, small, small, output_dir, ["boosted"])
    _, blend_fit = blend.blend_submissions(spark, small, small, output_dir)
    weights, loss = reference_optimal_weights(
        read_true_class_probs(small, blend.DEFAULT_MODELS)[0]
    )
    assert (*blend_fit.weights, blend_fit.log_loss) == pytest.approx(
        (*weights, loss), abs=1e-6
    )
    weight_sql = (
        f"if(model = 'ensemble', {blend_fit.weights[0]}, {blend_fit.weights[1]})"
    )
    weighted_sums_sql = ", ".join(
        f"sum({weight_sql} * {name})" for name in ("dvk", "lmr", "tzo")
    )
    submissions_sql = (
        f"{shared_sql.imputed_probabilities('test_probs')} WHERE fold = -1"
    )
    expected = run_sql(
        small,
        f"SELECT id, {weighted_sums_sql} FROM {submissions_sql} GROUP BY id HAVING count(*) = 2",
    )
    header, records = read_csv_folder(
        handoff.locate(spark, output_dir, handoff.SUBMISSION)["final_blend"]
    )
    assert header == ["id", "dvk", "lmr", "tzo"]
    assert_same_rows(
        [(int(id_), *map(float, values)) for id_, *values in records], expected
    )
    assert_same_rows(
        queries.blend_job(spark, small),
        [
            (*row, blend_fit.weights[0], blend_fit.log_loss)
            for row in to_tuples(expected)
        ],
    )
    alignment = Result(spark, output_dir, blend.WEIGHTS).notes()["alignment"]
    assert (
        alignment["oof"]["n_ids"] - alignment["oof"]["n_left_out"] == blend_fit.n_rows
    )
    assert alignment["submission"]["n_ids"] - alignment["submission"][
        "n_left_out"
    ] == len(records)
    assert "fail to line up" in caplog.text


@pytest.mark.parametrize("absent", ["unknown", "linear"])
def test_blend_job_writes_nothing_if_model_is_missing(spark, tiny, tmp_path, absent):
    with pytest.raises(InputError, match=absent):
        blend.blend_submissions(spark, tiny, tiny, str(tmp_path), ["ensemble", absent])
    assert not list(tmp_path.iterdir())


def test_fixed_weights_are_normalised_and_unmatched_ids_are_logged(spark, caplog):
    rows = [
        ("a", 1, [1.0, 0.0]),
        ("a", 1, [1.0, 0.0]),
        ("b", 1, [None, 1.0]),
        ("a", 2, [0.5, 0.5]),
        ("c", 2, [0.0, 1.0]),
    ]
    predictions_df = create_local_df(
        spark, rows, "model string, id bigint, probs array<double>"
    )
    assert blend.blend_with_fixed_weights(
        predictions_df, 2, {"a": 6, "b": 2}
    ).collect() == [(1, [0.875, 0.25])]
    assert "1 of 2 ids fail to line up and are left out" in caplog.text


@pytest.mark.parametrize(
    "weights", [[0, 0], [-1, 2], [float("nan"), 1], [float("inf"), 1]]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(InputError):
        blending.normalise_weights(weights)
