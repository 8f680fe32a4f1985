r"""Format conversation rows as training texts with a loss mask, using only native Spark expressions.

A turn is rendered as ``### role``, a newline, its text, ``</turn>`` and a newline. Consecutive messages with the same
role are merged into one turn, separated by ``<more>``. Control strings inside roles and texts are backslash-escaped,
so a message cannot inject a turn and the original messages can be parsed back losslessly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penprint.errors import InputError
from penprint.llm.texts import sanitize_text

TURN_START, ROLE_END, MORE, TURN_END = "### ", "\n", "<more>", "</turn>\n"
# (control string, escape sequence) pairs. Escape backslashes first, so every backslash in the output starts a sequence.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"), ("<more>", r"\m"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", r"\n"))
TURNS_PER_SEGMENT = 1024


def _escape(
    text: Column, escapes: tuple[tuple[str, str], ...] = TEXT_ESCAPES
) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(
    text: Column, escapes: tuple[tuple[str, str], ...] = TEXT_ESCAPES
) -> Column:
    for raw, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def _group_messages_by_role(messages: Column) -> Column:
    """Group sorted (role, text) messages into (role, texts) turns, merging consecutive messages with the same role."""

    def add_message(turns: Column, message: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        extended_turn = last_turn.withField(
            "texts", F.array_append(last_turn["texts"], message["text"])
        )
        merged = F.array_append(F.slice(turns, 1, F.size(turns) - 1), extended_turn)
        appended = F.array_append(
            turns,
            F.struct(
                message["role"].alias("role"), F.array(message["text"]).alias("texts")
            ),
        )
        return F.when(last_turn["role"] == message["role"], merged).otherwise(appended)

    return F.aggregate(
        messages,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_message,
    )


def _render_turn(turn: Column) -> Column:
    texts = F.array_join(turn["texts"], MORE)
    return F.concat(
        F.lit(TURN_START), turn["role"], F.lit(ROLE_END), texts, F.lit(TURN_END)
    )


def _loss_spans(turns: Column, trained_role: Column) -> Column:
    """Compute the (start, end) offsets of each ``trained_role`` text in the rendered turns."""

    def add_turn(state: Column, turn: Column) -> Column:
        def add_text(acc: Column, text: Column) -> Column:
            end = acc["position"] + F.length(text)
            appended = F.array_append(
                acc["spans"], F.struct(acc["position"].alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct((end + len(MORE)).alias("position"), spans.alias("spans"))

        def end_turn(acc: Column) -> Column:
            return acc.withField(
                "position", acc["position"] - len(MORE) + len(TURN_END)
            )

        header_len = F.length(turn["role"]) + len(TURN_START + ROLE_END)
        return F.aggregate(
            turn["texts"],
            state.withField("position", state["position"] + header_len),
            add_text,
            end_turn,
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("position"), empty_spans.alias("spans")),
        add_turn,
    )["spans"]


def format_chats(
    messages: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, segment, formatted, loss_spans).

    ``loss_spans`` holds the (start, end) code point offsets of each ``trained_role`` text, excluding delimiters. Each
    output row covers ``turns_per_segment`` turn numbers, so a very long conversation is split across rows and tasks,
    while a typical one fits in segment 0.

    Messages are ordered by turn, then role, then text. Null turns sort last in segment 0. A null role or text is
    treated as an empty string, rows with a null ``conv_id`` form one conversation, and duplicate rows are preserved.
    Other columns are ignored, and an empty input gives an empty output.
    """
    if turns_per_segment < 1:
        raise InputError("A segment needs at least one turn.")
    turn = F.col("turn").cast("bigint")
    segment = F.coalesce(
        F.call_function("div", turn, F.lit(turns_per_segment)), F.lit(0)
    )
    message = F.struct(
        turn.isNull(),
        turn,
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    sorted_messages = F.sort_array(F.collect_list(message))
    grouped = messages.groupBy("conv_id", segment.alias("segment")).agg(
        sorted_messages.alias("messages")
    )

    def escape_message(row: Column) -> Column:
        return F.struct(
            _escape(row["role"], ROLE_ESCAPES).alias("role"),
            _escape(row["text"]).alias("text"),
        )

    with_turns = grouped.withColumn(
        "turns", _group_messages_by_role(F.transform("messages", escape_message))
    )
    formatted = F.array_join(F.transform("turns", _render_turn), "")
    spans = _loss_spans(F.col("turns"), _escape(F.lit(trained_role), ROLE_ESCAPES))
    return with_turns.select(
        "conv_id", "segment", formatted.alias("formatted"), spans.alias("loss_spans")
    )


def parse_messages(formatted: Column) -> Column:
    """Parse a formatted text back into its (role, text) messages."""

    def parse_turn(turn: Column) -> Column:
        header, body = (F.split(turn, ROLE_END, 2)[index] for index in (0, 1))
        role = _unescape(F.substr(header, F.lit(len(TURN_START) + 1)), ROLE_ESCAPES)
        texts = F.split(body, re.escape(MORE))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return _unescape(F.array_join(texts, ""))
