"""Convert multi-party conversations into chat training examples, one per participant.

In each example, one participant is the assistant and the others are named users. The loss covers only the
assistant's messages. Examples are rendered as ChatML.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import (
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from offblock.llm.tokens import Encoder, load_tokenizer
from offblock.operators.sequences import Sequences
from offblock.operators.skew import find_hot_keys

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, ANONYMOUS = "system", "anonymous"

_MAX_BATCH_TEXT_BYTES = 2**22


def _escape_special_tokens(text: Column) -> Column:
    """Escape anything that looks like a special token, so that input text cannot inject a fake turn."""
    return F.regexp_replace(text, r"<\|(?=\w++\|>)", "< |")


def _build_message(turn: Column, assistant: Column) -> Column:
    role = (
        F.when(turn.speaker == SYSTEM, SYSTEM)
        .when(turn.speaker == assistant, "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", F.coalesce(turn.speaker, F.lit(ANONYMOUS)))
    return F.struct(role.alias("role"), name.alias("name"), turn.text.alias("content"))


def _render_header(message: Column) -> Column:
    name = F.concat(F.lit("name="), message["name"])
    return F.concat(F.lit(START), F.concat_ws(" ", message.role, name), F.lit("\n"))


def _loss_spans(messages: Column, rendered: Column) -> Column:
    """Return the span of each assistant message's content and end marker in the concatenated `rendered` messages."""

    def append_offset(offsets: Column, text: Column) -> Column:
        return F.array_append(offsets, F.element_at(offsets, -1) + F.length(text))

    def get_assistant_span(message: Column, start: Column) -> Column:
        content_start = start + F.length(_render_header(message))
        bounds = F.struct(
            content_start.alias("start"),
            (content_start + F.length(message.content) + len(END)).alias("end"),
        )
        return F.when(message.role == "assistant", bounds)

    return F.array_compact(
        F.zip_with(
            messages,
            F.aggregate(rendered, F.array(F.lit(0)), append_offset),
            get_assistant_span,
        )
    )


def render_chats_per_speaker(
    turns_df: DataFrame, speaker: str = "speaker", max_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, from rows of ``conv_id``, ``turn``, `speaker` and ``text``.

    Returns ``conv_id``, ``segment``, ``assistant`` (the participant in that role), ``messages`` (role, name and
    content), the rendered ``text``, and ``loss_spans`` (code point offsets, end exclusive).

    Conversations longer than `max_turns` are split into segments, numbered from 0, to bound row size without
    dropping turns. Each segment is rendered only for the participants who speak in it.

    The speaker ``system`` keeps that role. A null or blank speaker becomes the user ``anonymous``. Neither is ever
    the assistant, so a conversation with no other speakers produces no rows. Whitespace in names is replaced with
    ``_``, and null text is treated as empty. Rows are deduplicated on the four input columns. Ties on ``turn`` are
    broken by speaker, then text, and null turn numbers sort first. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError("a segment holds at least one turn")
    name = F.array_join(
        F.regexp_extract_all(
            _escape_special_tokens(F.col(speaker).cast("string")), F.lit(r"(?U)\S+"), 0
        ),
        "_",
    )
    turns_df = turns_df.select(
        F.struct("conv_id").alias("dialogue"),
        "turn",
        F.nullif(name, F.lit("")).alias("speaker"),
        _escape_special_tokens(F.coalesce("text", F.lit(""))).alias("text"),
    )
    order_cols = ["turn", "speaker", "text"]
    has_hot_keys = bool(find_hot_keys(turns_df, ["dialogue"]))
    numbered = Sequences.of(
        turns_df.distinct(), ["dialogue"], order_cols, split=has_hot_keys
    ).running_count("place", F.lit(True))
    segment = F.floor((F.col("place") - 1) / max_turns).alias("segment")
    sorted_turns = F.sort_array(F.collect_list(F.struct(*order_cols))).alias("turns")
    segments_df = numbered.rows.groupBy("dialogue", segment).agg(sorted_turns)

    participants = F.array_distinct(
        F.filter("turns.speaker", lambda speaker_name: speaker_name != SYSTEM)
    )
    per_speaker_df = segments_df.select(
        "dialogue.conv_id",
        "segment",
        "turns",
        F.explode(participants).alias("assistant"),
    )
    examples_df = per_speaker_df.withColumn(
        "messages",
        F.transform("turns", lambda turn: _build_message(turn, F.col("assistant"))),
    )
    rendered = F.transform(
        "messages",
        lambda message: F.concat(
            _render_header(message), message.content, F.lit(f"{END}\n")
        ),
    )
    return examples_df.withColumn("rendered", rendered).select(
        *["conv_id", "segment", "assistant", "messages"],
        F.array_join("rendered", "").alias("text"),
        _loss_spans(F.col("messages"), F.col("rendered")).alias("loss_spans"),
    )


def _encode_with_loss_mask(
    encoder: Encoder, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    """Split each text at its span boundaries and encode the chunks separately, so that no token is partially masked."""
    chunks, chunk_mask, chunk_counts = [], [], []
    for text, text_spans in zip(texts.fill_null("").to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(span[field] for span in text_spans or () for field in ("start", "end")),
            len(text),
        ]
        chunks += [text[start:end] for start, end in zip(bounds, bounds[1:])]
        chunk_mask += [i % 2 == 1 for i in range(len(bounds) - 1)]
        chunk_counts.append(len(bounds) - 1)
    ids, offsets = flatten_list_array(
        encoder.encode_texts(pa.array(chunks, pa.string()))
    )
    columns = [
        to_list_array(values, offsets[sizes_to_offsets(chunk_counts)])
        for values in (ids, np.repeat(chunk_mask, np.diff(offsets)))
    ]
    return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])


def with_token_masks(examples_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``input_ids`` and a boolean ``loss_mask`` to the output of `render_chats_per_speaker`.

    The ChatML start and end markers are one token each. If the vocabulary lacks them, they get the next two ids.
    """
    tokenizer_json = load_tokenizer(tokenizer)

    @F.arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def token_masks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = None
        for texts, spans in batches:
            encoder = encoder or Encoder(tokenizer_json, special_tokens=(START, END))
            yield pa.concat_arrays(
                [
                    _encode_with_loss_mask(encoder, texts[row_slice], spans[row_slice])
                    for row_slice in iter_text_slices(texts, _MAX_BATCH_TEXT_BYTES)
                ]
            )

    tokenized = token_masks("text", "loss_spans")
    return examples_df.withColumns(
        {"input_ids": tokenized.input_ids, "loss_mask": tokenized.loss_mask}
    )
