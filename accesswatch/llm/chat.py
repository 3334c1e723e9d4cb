"""Apply chat templates to conversations for fine-tuning, producing formatted text and its loss spans."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accesswatch.llm.templates import Template, unescape

ROLE_TAGS = Template(
    """
    {{- bos_token }}
    {%- for message in messages -%}
        {{ '<|' ~ message.role | escape ~ '|>\\n' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content | escape }}{% endgeneration %}
        {%- else -%}
            {{ message.content | escape }}
        {%- endif -%}
        {{ eos_token ~ '\\n' }}
    {%- endfor -%}
    """,
    # This template's markers, plus those of the common [INST] format, which a tokenizer may also treat as special tokens.
    control_strings=("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"),
    bos_token="<s>",
    eos_token="</s>",
)

_ROLE_TAGS_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)
_ROWS_PER_BATCH = 128
_CHUNK_SCHEMA = "conv_id long, first_turn long, whole boolean, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame, template: Template = ROLE_TAGS, turns_per_piece: int = 256
) -> DataFrame:
    """Render rows ``(conv_id, turn, role, text)`` as chunks ``(conv_id, first_turn, whole, text, loss_spans)``.

    Order chunks by the zero-based ``first_turn`` to reassemble a conversation. Each range of ``turns_per_piece`` turn
    numbers is rendered separately, so most conversations are one ``whole`` chunk and none has to fit in a single task.
    Spans are code point offsets into the chunk's text. Rows are ordered by turn (nulls last), then by role and text,
    and are not deduplicated. Null roles and texts become empty strings, and null IDs form one conversation. Texts may
    be any length, extra columns are ignored, and empty input produces empty output.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in ("role", "text")
    )
    turn_range = floor(col("turn") / turns_per_piece)
    partition_key = struct(
        col("conv_id").cast("long").alias("conv_id"), turn_range.alias("range")
    )
    keyed_df = turns_df.select(
        partition_key.alias("part"), "turn", role.alias("role"), text.alias("text")
    )

    conv_window = Window.partitionBy("part.conv_id")
    turn_offset = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("part.range"))
    ) - col("count")
    counts_df = keyed_df.groupBy("part").count()
    counts_df = counts_df.select(
        "part",
        turn_offset.alias("earlier"),
        F.sum("count").over(conv_window).alias("total"),
    )

    turn_index = (
        row_number().over(
            Window.partitionBy("part").orderBy(asc_nulls_last("turn"), "role", "text")
        )
        - 1
    )
    indexed_df = keyed_df.withColumn("place", turn_index).withColumn(
        "first", col("place") - col("place") % turns_per_piece
    )
    sorted_turns = sort_array(collect_list(struct("place", "role", "text")))
    chunks_df = (
        indexed_df.groupBy("part", "first")
        .agg(sorted_turns.alias("turns"))
        .join(counts_df, "part")
    )
    chunks_df = chunks_df.select(
        "part.conv_id", (col("earlier") + col("first")).alias("first"), "total", "turns"
    )
    return _map_rows(chunks_df, partial(_render, template), _CHUNK_SCHEMA)


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Parse chunks in the ``ROLE_TAGS`` format and checksum each conversation to verify that formatting is lossless.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text in the loss spans. Single-chunk conversations are hashed before the shuffle. Hashing is
    sequential, so the chunks of a longer conversation are streamed through one task in constant memory.
    """
    partial_df = _map_rows(
        pieces,
        _digest_complete_chunks,
        f"{_CHUNK_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(
        sorted_df,
        _digest_remaining_chunks,
        f"conv_id long, digest struct<{_DIGEST_SCHEMA}>",
    ).select("conv_id", "digest.*")


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` (row dicts in, tuples out) to each partition, using small batches to limit memory use."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in batched(
            func(row for batch_slice in slices for row in batch_slice.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_partition, schema)


def _render(template: Template, pieces: Iterable[dict]) -> Iterator[tuple]:
    for chunk in pieces:
        rendered = template.render(
            [(turn["role"], turn["text"]) for turn in chunk["turns"]],
            chunk["first"],
            chunk["total"],
        )
        yield chunk["conv_id"], chunk["first"], len(chunk["turns"]) == chunk[
            "total"
        ], rendered.text, rendered.generated


def _digest_complete_chunks(pieces: Iterable[dict]) -> Iterator[tuple]:
    for chunk in pieces:
        payload = (
            (None, None, _digest([chunk]))
            if chunk["whole"]
            else (chunk["text"], chunk["loss_spans"], None)
        )
        yield chunk["conv_id"], chunk["first_turn"], chunk["whole"], *payload


def _digest_remaining_chunks(pieces: Iterable[dict]) -> Iterator[tuple]:
    for (conv_id, digest), conv_chunks in groupby(
        pieces, itemgetter("conv_id", "digest")
    ):
        yield conv_id, digest or _digest(conv_chunks)


def _digest(pieces: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for chunk in pieces:
        counts["formatted_chars"] += len(chunk["text"])
        for role, text in _ROLE_TAGS_TURN.findall(chunk["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        for span in chunk["loss_spans"]:
            loss_text = unescape(chunk["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
