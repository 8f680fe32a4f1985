"""Streaming results must match batch results regardless of micro-batch boundaries, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from penprint.operators.featurizer import build_sparse_featurizer
from penprint.operators.predictions import (
    expand_probs_to_columns,
    explode_probs_to_rows,
)
from penprint.queries import encoder, evaluation, exploration, streams
from penprint.runtime import session_settings
from penprint.sources import handoff, uploads
from penprint.sources.outputs import VersionedOutput
from penprint.sources.tables import (
    AUTHORS,
    read_stop_words,
    read_table,
    stream_table,
    table_path,
)
from penprint.streaming import deliveries, monitoring, profiles, scoring
from penprint.streaming.runner import ROCKSDB_STATE_CONF, StreamRun
from tests.support import assert_matches_sql, assert_same_rows, append_parquet_file


class CrashingRun(StreamRun):
    """Fails after a micro-batch is written but before Spark commits it to the checkpoint."""

    def each_batch(self, stream, mode, action):
        def process_and_crash(batch_df, batch_id):
            action(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            super().each_batch(stream, mode, process_and_crash)


@pytest.fixture
def in_pieces(spark, tmp_path):
    """Return a function that streams a table through a job and returns the final result.

    Rows are randomly split into three files. The job crashes after the first file and is then restarted.
    """

    def run_with_restart(folder, table_name, job):
        table = pq.read_table(table_path(folder, table_name))
        first_chunk, *remaining_chunks = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
        input_dir = str(tmp_path / "inbox")
        work_dir = str(tmp_path / "work")
        append_parquet_file(input_dir, table_name, table.take(first_chunk))
        assert (
            job(
                stream_table(spark, input_dir, table_name), CrashingRun(work_dir)
            ).count()
            > 0
        )
        for chunk in remaining_chunks:
            append_parquet_file(input_dir, table_name, table.take(chunk))
        return job(
            stream_table(spark, input_dir, table_name, files_per_batch=1),
            StreamRun(work_dir),
        )

    return run_with_restart


def test_author_profile(in_pieces, tiny):
    assert_matches_sql(
        in_pieces(tiny, "train_texts", profiles.follow_author_profile),
        tiny,
        streams.AUTHOR_PROFILE_SQL,
    )


def test_running_stream_publishes_each_batch_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    append_parquet_file(tmp_path, "train_texts", [(1, "a b", "x", 1)])
    run = StreamRun(f"{tmp_path}/work", "1 second")
    output = VersionedOutput(spark, f"{tmp_path}/work", "author_profile")

    def wait_for_versions(count):
        deadline = time.monotonic() + 120
        while len(output.versions()) < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            profiles.follow_author_profile,
            stream_table(spark, str(tmp_path), "train_texts"),
            run,
        )
        try:
            wait_for_versions(1)
            append_parquet_file(tmp_path, "train_texts", [(2, "a b c", "x", 1)])
            wait_for_versions(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().collect() == [("x", 2, 100.0, 4.0, 2.5)]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "work/progress/offsets/0").read_text()
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


def test_top_words(spark, in_pieces, tiny):
    stop_words = read_stop_words(spark, tiny)
    result_df = in_pieces(
        tiny,
        "train_texts",
        lambda stream_df, run: profiles.follow_top_words(stream_df, stop_words, run),
    )
    assert_matches_sql(result_df, tiny, exploration.TOP_WORDS_SQL)


def test_model_metrics(spark, in_pieces, awkward):
    passages_df = read_table(spark, awkward, "train_texts")

    def run_job(stream_df, run):
        return monitoring.follow_model_metrics(
            handoff.pack_probabilities(stream_df, AUTHORS), passages_df, AUTHORS, run
        )

    assert_matches_sql(
        in_pieces(awkward, "oof_probs", run_job), awkward, evaluation.MODEL_METRICS_SQL
    )


def test_model_metrics_micro_batch_does_not_shuffle_labels(
    spark, tiny, tmp_path, capsys
):
    class ExplainingRun(StreamRun):
        def each_batch(self, stream, mode, action):
            super().each_batch(
                stream,
                mode,
                lambda *args: action(*args) or spark.streams.active[0].explain(),
            )

    oof_df = handoff.pack_probabilities(stream_table(spark, tiny, "oof_probs"), AUTHORS)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        passages_df = read_table(spark, tiny, "train_texts")
        monitoring.follow_model_metrics(
            oof_df, passages_df, AUTHORS, ExplainingRun(str(tmp_path))
        )
    stream_plan, labels_plan, _ = capsys.readouterr().out.split("FileScan")
    assert "SortMergeJoin" in stream_plan and "Exchange" not in labels_plan
    assert not spark.catalog.listTables()


def test_hourly_metrics(in_pieces, awkward):
    result_df = in_pieces(awkward, "scalar_events", monitoring.follow_hourly_metrics)
    assert_matches_sql(result_df, awkward, streams.HOURLY_METRICS_SQL)


def test_blend(in_pieces, tiny):
    def run_job(stream_df, run):
        return scoring.follow_blend(
            handoff.filter_final_predictions(
                handoff.pack_probabilities(stream_df, AUTHORS)
            ),
            {"ensemble": 2, "boosted": 2},
            3,
            run,
        )

    assert_matches_sql(
        expand_probs_to_columns(in_pieces(tiny, "test_probs", run_job), AUTHORS),
        tiny,
        streams.EVEN_BLEND_SQL,
    )


def test_blend_waits_for_both_models_and_ignores_later_duplicates(spark, tmp_path):
    predictions = [
        (1, "ensemble", -1, 1.0, 0.0, 0.0),
        (1, "boosted", -1, 0.0, 1.0, 0.0),
    ]
    results = []
    for batch in (predictions[:1], predictions[1:], predictions):
        append_parquet_file(tmp_path, "test_probs", batch)
        stream_df = handoff.pack_probabilities(
            stream_table(spark, str(tmp_path), "test_probs"), AUTHORS
        )
        results.append(
            scoring.follow_blend(
                stream_df,
                {"ensemble": 3, "boosted": 1},
                3,
                StreamRun(f"{tmp_path}/work"),
            ).collect()
        )
    assert results == [[], *[[(1, [0.75, 0.25, 0.0])]] * 2]


def test_scores_valid_vectors_and_quarantines_invalid_vectors(
    spark, in_pieces, awkward, tmp_path
):
    head = encoder.load_saved_head(spark, awkward)
    result_df = in_pieces(
        awkward,
        "text_vectors",
        lambda stream_df, run: scoring.stream_vector_scores(stream_df, head, run),
    )
    assert_matches_sql(result_df, awkward, streams.USABLE_VECTOR_SCORES_SQL)
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/work/scores")
        .filter("status = 'quarantined'")
        .groupBy("reason")
        .count()
    )
    assert dict(reason_counts_df.collect()) == {
        "missing": 1,
        "wrong_length": 3,
        "not_finite": 3,
    }


def test_features(spark, in_pieces, tiny):
    featurizer = build_sparse_featurizer(read_stop_words(spark, tiny)).fit(
        read_table(spark, tiny, "train_texts")
    )
    result_df = in_pieces(
        tiny,
        "test_texts",
        lambda stream_df, run: scoring.stream_features(stream_df, featurizer, run),
    )
    assert_matches_sql(result_df, tiny, streams.TEST_FEATURES_SQL)


def test_upserts_uploads_and_quarantines_rejected_records(
    spark, in_pieces, small, tmp_path
):
    result_df = in_pieces(small, "csv_files", deliveries.follow_labelled_uploads)
    assert_same_rows(result_df, streams.stream_csv_upsert(spark, small))
    quarantine_df = VersionedOutput(
        spark, f"{tmp_path}/work", "quarantine"
    ).read_history(uploads.QUARANTINE_SCHEMA)
    assert_same_rows(
        quarantine_df,
        uploads.filter_rejected(
            uploads.parse(
                read_table(spark, small, "csv_files"), uploads.LABELLED_LAYOUT
            )
        ),
    )
