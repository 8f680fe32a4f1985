import pytest
from pyspark.sql import functions as F

from penprint.operators import terms
from penprint.runtime import session_settings
from penprint.sources.tables import read_table
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_chunked_term_counts_use_more_partitions_and_match_unchunked(
    spark, request, monkeypatch, tables
):
    passages_df = read_table(spark, request.getfixturevalue(tables), "train_texts")
    prefixes_df = terms.corpus_term_counts(passages_df, 2).filter("occurrences > 1")

    def compute_term_counts() -> list:
        overall_df = terms.corpus_term_counts(passages_df, 3)
        by_author_df = terms.corpus_term_counts(passages_df, 2, ["author"])
        return [
            overall_df,
            by_author_df,
            terms.count_prefix_extensions(passages_df, prefixes_df, 3),
        ]

    expected = [to_tuples(df) for df in compute_term_counts()]
    monkeypatch.setattr(
        terms,
        "TASK_TEXT_BYTES",
        passages_df.select(F.sum(F.octet_length("text"))).first()[0] // 4,
    )
    monkeypatch.setattr(terms, "CHUNK_TERMS", 900 if tables == "tiny" else 1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        chunked_dfs = compute_term_counts()
        for df, expected_rows in zip(chunked_dfs, expected):
            assert_same_rows(df, expected_rows)
    assert chunked_dfs[0].rdd.getNumPartitions() >= 12
