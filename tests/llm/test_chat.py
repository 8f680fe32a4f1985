import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from penprint.llm.chat import format_chats
from penprint.llm.queries import chat_digests
from penprint.runtime import create_local_df
from tests.llm.support import sha256
from tests.support import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# All chat turns in this file are synthetic test data.
FRAGMENTS = [
    "\\",
    "b",
    "h",
    "e",
    "m",
    "n",
    "#",
    "### ",
    "</turn>",
    "</turn>\n",
    "<more>",
    "<",
    "\n",
    "é🙂",
    "assistant",
]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    digests = []
    for conv_id, conv_rows in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return digests


def test_merges_consecutive_messages_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "### b"),
        (1, 0, "user", "hi </turn>"),
        (1, 1, "assistant", "é"),
        (1, 3, "user", None),
    ]
    (chat,) = format_chats(create_local_df(spark, rows, SCHEMA)).collect()
    assert (
        chat.formatted
        == "### user\nhi \\e</turn>\n### assistant\né<more>\\h b</turn>\n### user\n</turn>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "é",
        "\\h b",
    ]


@pytest.mark.parametrize("turns_per_segment", [2, 1024])
def test_adversarial_and_edge_case_conversations_round_trip(spark, turns_per_segment):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            rng.randrange(40),
            rng.randrange(6),
            rng.choice(["user", "assistant", None, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        (None, None, None, None),
        (None, 1, "assistant", None),
        (50, 0, "assistant", "ab#" * 200_000),
    ]
    messages_df = create_local_df(spark, rows, SCHEMA).withColumns(
        {"segment": F.lit("old"), "formatted": F.lit(0)}
    )
    digests_df = chat_digests(
        format_chats(messages_df, turns_per_segment=turns_per_segment)
    )
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(rows))


def test_long_conversation_is_segmented_with_one_shuffle_and_no_python_udf(
    spark, capsys
):
    messages_df = spark.range(1000).selectExpr(
        "1 as conv_id", "id as turn", "'assistant' as role", "'a' as text"
    )
    chats_df = format_chats(messages_df, turns_per_segment=100)
    chats_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    assert [len(chat.loss_spans) for chat in chats_df.collect()] == [100] * 10
    assert format_chats(messages_df.limit(0)).isEmpty()
