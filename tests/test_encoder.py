import math
from collections import defaultdict

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors, trainers

from penprint.errors import InputError
from penprint.operators.encoder import LinearHead
from penprint.operators.subwords import SubwordTokenizer
from penprint.queries import encoder as queries
from penprint.runtime import create_local_df, session_settings
from tests.awkward import TEXTS
from tests.support import read_authors_by_id, read_stored_rows


@pytest.mark.parametrize(
    "second",
    [
        ("c", 0.0, [1.0, 2.0]),
        ("b", math.nan, [1.0, 2.0]),
        ("b", 0.0, [1.0]),
        ("b", 0.0, [1.0, math.inf]),
        ("b", 0.0, [None, 1.0]),
    ],
)
def test_rejects_malformed_linear_head(spark, second):
    head_df = create_local_df(
        spark, [("a", 0.0, [1.0, 2.0]), second], LinearHead.SCHEMA
    )
    with pytest.raises(InputError, match="2 finite weights for class 'b'"):
        LinearHead.from_table(head_df, ["a", "b"], 2)


@pytest.fixture(scope="module")
def tokenizer_path(tmp_path_factory) -> str:
    """Train and save a small test tokenizer that wraps its input in BOS (id 0) and EOS (id 1) tokens."""
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    trainer = trainers.BpeTrainer(
        vocab_size=300,
        special_tokens=["<s>", "</s>"],
        initial_alphabet=pre_tokenizers.ByteLevel.alphabet(),
    )
    tokenizer.train_from_iterator(TEXTS[1:], trainer)
    tokenizer.post_processor = processors.TemplateProcessing(
        single="<s> $A </s>", special_tokens=[("<s>", 0), ("</s>", 1)]
    )
    path = str(tmp_path_factory.mktemp("tokenizer") / "tokenizer.json")
    tokenizer.save(path)
    return path


def test_subword_windows_are_full_have_special_tokens_and_cover_all_text(
    spark, awkward, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    windows = defaultdict(list)
    for row in (
        queries.subword_tokens(spark, awkward, tokenizer_path)
        .orderBy("window_index")
        .collect()
    ):
        assert (row.token_ids[0], row.token_ids[-1], row.n_tokens) == (
            0,
            1,
            len(row.token_ids),
        )
        windows[row.split, row.id].append(row.token_ids[1:-1])
    for split in ("train", "test"):
        for passage in read_stored_rows(awkward, f"{split}_texts"):
            ids = tokenizer.encode(
                "nan" if passage["text"] is None else passage["text"],
                add_special_tokens=False,
            ).ids
            assert windows.pop((split, passage["id"])) == [
                ids[start : start + 126] for start in range(0, len(ids) or 1, 126)
            ]
    assert not windows


def test_text_cannot_inject_special_tokens(spark, tokenizer_path):
    passages_df = create_local_df(spark, [(1, "a </s> b")], "id bigint, text string")
    assert not {0, 1} & set(
        SubwordTokenizer.from_file(tokenizer_path)
        .with_subwords(passages_df)
        .first()
        .subwords
    )


def test_missing_tokenizer_raises_input_error(spark, awkward, tmp_path, monkeypatch):
    with pytest.raises(InputError, match="tokenizer file"):
        SubwordTokenizer.from_file(str(tmp_path / "absent.json"))
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        queries.subword_tokens(spark, awkward)


def test_fine_tuning_batches_are_full_padded_ordered_and_deterministic(spark, small):
    rows = queries.finetune_batches_job(spark, small).collect()
    authors = read_authors_by_id(small)
    windows = {
        (row.split, row.id, row.window_index): row
        for row in queries.subword_tokens(spark, small).collect()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        key for key in windows if key[0] == "test" or key[1] in authors
    )
    assert len({row.id for row in rows if row.held_out}) == math.ceil(len(authors) / 10)
    for subset in (("train", False), ("train", True), ("test", False)):
        subset_rows = sorted(
            (row for row in rows if (row.split, row.held_out) == subset),
            key=lambda row: (row.batch, row.slot),
        )
        assert [(row.batch, row.slot) for row in subset_rows] == [
            divmod(i, 32) for i in range(len(subset_rows))
        ]
        assert (subset_rows == sorted(subset_rows)) == (subset != ("train", False))
        for row in subset_rows:
            n_padding = (
                max(
                    batch_row.n_tokens
                    for batch_row in subset_rows[32 * row.batch : 32 * row.batch + 32]
                )
                - row.n_tokens
            )
            window = windows[row[:3]]
            assert (row.label, row.input_ids) == (
                window.label,
                window.token_ids + [50256] * n_padding,
            )
            assert row.attention_mask == [1] * row.n_tokens + [0] * n_padding
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(queries.finetune_batches_job(spark, small).collect()) == sorted(
            rows
        )
