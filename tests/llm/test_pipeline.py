import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from penprint.llm.bpe import WORD_TOKENIZER
from penprint.llm.tables import tokenizer_path
from penprint.runtime import create_local_df
from tests.llm.support import make_documents


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, list]:
    """Write a synthetic corpus with one test case per stage, including a fake insult and a fake credential."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    words = [
        prefix + suffix
        for prefix in ("ba", "lo", "mi", "su", "ke")
        for suffix in ("ra", "vo", "pu", "gel", "dos")
    ]

    def make_text(n_words: int = 120) -> str:
        return " ".join(rng.choices(words, k=n_words))

    original = make_text()
    benchmark_text = make_text(20)
    texts = [
        original,
        original,
        f"{original} more",
        f"{make_text()} {benchmark_text}",
        f"{make_text(900)} {benchmark_text}",
        None,
        "",
    ]
    texts += [
        f"{make_text()} token = 'k9.made.up.value'",
        make_text(100_000),
        f"{make_text()} nitwit",
    ]
    texts += [make_text(12) + " nitwit" * (i % 2) for i in range(60)]
    extra_columns = {
        "n_chars": F.length("text"),
        "score": F.lit("own"),
        "spans": F.lit(None).cast("int"),
    }
    docs_df = make_documents(spark, texts).withColumns(extra_columns)
    docs_df.union(docs_df.filter("doc_id < 2")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(10, 70)]
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir), texts


def test_each_stage_affects_only_its_target_rows(spark, corpus, monkeypatch):
    (data_dir, texts), stage_inputs = corpus, []

    def capture_input(stage):
        return lambda session, df, input_dir: stage_inputs.append(df) or stage(
            session, df, input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    rows_by_stage = [{row.doc_id: row for row in df.collect()} for df in stage_inputs]
    removed_ids = [
        before.keys() - after.keys()
        for before, after in zip(rows_by_stage, rows_by_stage[1:])
    ]
    assert removed_ids == [set(range(9, 70, 2)), {1, 2}, {3}, set()] and stage_inputs[
        2
    ].count() == len(rows_by_stage[2])
    assert [
        doc_id
        for doc_id, row in rows_by_stage[-1].items()
        if row != rows_by_stage[0][doc_id]
    ] == [7]
    redacted = texts[7].replace("k9.made.up.value", "[SECRET]")
    assert rows_by_stage[-1][7][1:3] == (redacted, len(redacted))
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    assert tokens == {
        doc_id: reference_tokenizer.encode(row.text or "").ids
        for doc_id, row in rows_by_stage[-1].items()
    }


def test_every_stage_handles_empty_input(spark, corpus):
    empty_df = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, corpus[0]).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
