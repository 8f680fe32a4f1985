from pyspark.sql import functions as F

from penprint.operators import terms, tfidf
from penprint.operators.tfidf import TermSettings, compute_out_of_fold_tfidf
from penprint.sources.tables import read_table
from tests.support import assert_same_rows, to_tuples


def test_out_of_fold_tfidf_scales_partitions_with_text_size(spark, tiny, monkeypatch):
    passages_df = read_table(spark, tiny, "train_texts").withColumn(
        "fold", F.expr("id % 2")
    )
    settings = TermSettings(2, 80)
    expected = to_tuples(compute_out_of_fold_tfidf(passages_df, settings))
    monkeypatch.setattr(
        terms,
        "TASK_TEXT_BYTES",
        passages_df.select(F.sum(F.octet_length("text"))).first()[0] // 10,
    )
    tfidf_df = compute_out_of_fold_tfidf(passages_df, settings)
    assert tfidf_df.rdd.getNumPartitions() >= 20
    assert_same_rows(tfidf_df, expected)


def test_fold_join_is_materialized_and_scales_partitions_with_text_size(
    spark, monkeypatch
):
    passages_df = spark.range(2000).selectExpr("id", "repeat('a', 10) as text")
    folds_df = (
        spark.range(200, 4200)
        .selectExpr("id div 2 as id")
        .selectExpr("id", "int(id % 5) as fold")
    )
    monkeypatch.setattr(terms, "TASK_TEXT_BYTES", 500)
    joined_df = tfidf.with_folds(passages_df, folds_df)
    assert len(joined_df.inputFiles()) >= 40
    assert_same_rows(joined_df, [(id_, "a" * 10, id_ % 5) for id_ in range(100, 2000)])
