"""Format conversations for fine-tuning, with a loss mask aligned to token offsets.

Spark renders each conversation and records the character spans that contribute to the loss. A task then
tokenizes the rendered text once and maps each span to its tokens by binary search over the token offsets.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from airlag.llm import arrays
from airlag.llm.offsets import OffsetTokenizer, Tokens, code_point_starts
from airlag.llm.tasks import Columns, map_partitions, broadcast_value
from airlag.llm.workspace import checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join
from airlag.operators.running import running_totals

_PART_KEYS = ["conv_id", "part"]
_TURN_COLUMNS = ["turn", "role", "text"]
_FORMATTED_SCHEMA = """conv_id long, part long, formatted string, input_ids array<int>, token_starts array<int>,
    token_ends array<int>, loss_mask array<boolean>"""
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_AUDIT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening + role + divider + text + closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    any control string. That first character must therefore not appear later in any control string.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"

    @property
    def markers(self) -> list[str]:
        """The control strings of the template. Each is encoded as one special token."""
        return [self.opening, self.divider, self.closing]

    def escape(self, text: Column, reserved: Sequence[str] = ()) -> Column:
        """Reversibly escape the template's control strings and any additional ``reserved`` strings."""
        markers = sorted({*self.markers, *reserved})
        first_chars = {marker[0] for marker in markers}
        if "\\" in first_chars or any(
            len(marker) < 2 or set(marker[1:]) & {"\\", *first_chars}
            for marker in markers
        ):
            raise ValueError(
                f"Control strings need a first character that occurs nowhere else in them: {markers}"
            )
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in markers:
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of ``role, text`` structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            fields = split(
                substr(rendered_turn, lit(len(self.opening) + 1)),
                re.escape(self.divider),
            )
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def format_chats(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 2**20,
) -> DataFrame:
    """Render and tokenize conversations from ``conv_id, turn, role, text`` rows, ignoring other columns.

    Returns ``conv_id, part, formatted, input_ids, token_starts, token_ends, loss_mask``. Offsets are in code
    points. The mask covers exactly the text of the ``trained_roles``, because control strings are special
    tokens and no token crosses their boundaries. Any missing from the tokenizer file get the next unused ids.

    Each conversation produces one row (part 0) unless it exceeds ``part_bytes``. Larger ones are split at turn
    boundaries into parts of about that size, whose texts, ids and masks concatenate to the unsplit result.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as repeated turns.
    A null role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    tokenizer = OffsetTokenizer.from_file(tokenizer_path, template.markers)
    broadcast_tokenizer = broadcast_value(turns_df.sparkSession, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = broadcast_tokenizer.value.encoder()
        return (_encode(encoder, batch) for batch in batches)

    rendered_df = _render_turns(
        _in_parts(turns_df, template, part_bytes),
        template,
        tokenizer.specials,
        trained_roles,
    )
    return map_partitions(rendered_df, encode_partition, _FORMATTED_SCHEMA)


def masked_text() -> Column:
    """Extract the text selected by the loss mask from a :func:`format_chats` row, without unescaping it."""

    def boundary_filter(offset: int) -> Callable[[Column, Column], Column]:
        def is_boundary(_: Column, index: Column) -> Column:
            return get("loss_mask", index) & ~coalesce(
                get("loss_mask", index + offset), lit(False)
            )

        return is_boundary

    starts = F.filter("token_starts", boundary_filter(-1))
    ends = F.filter("token_ends", boundary_filter(1))
    return array_join(
        zip_with(
            starts, ends, lambda start, end: substr("formatted", start + 1, end - start)
        ),
        "",
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for reconciling the output of :func:`format_chats` with its input.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, both newline-terminated;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text selected by the mask; and ``formatted_chars``. Parts
    are hashed incrementally in order, so a conversation is never assembled in memory.
    """
    parts_df = formatted_df.withColumn("turns", template.parse(col("formatted")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parts_df = parts_df.select(
        *_PART_KEYS,
        size("turns").alias("turns"),
        array_join(lines, "").alias("plain"),
        template.unescape(masked_text()).alias("loss"),
        length("formatted").alias("chars"),
    )

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _audit_conversation(conv_id, parts)
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        while audit_batch := list(islice(audits, _AUDIT_BATCH_SIZE)):
            yield {name: [row[name] for row in audit_batch] for name in audit_batch[0]}

    return map_partitions(
        parts_df.repartition("conv_id").sortWithinPartitions(*_PART_KEYS),
        audit_partition,
        _AUDIT_SCHEMA,
    )


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["plain"].encode())
        loss_hash.update(part["loss"].encode())
        totals["n_turns"] += part["turns"]
        totals["loss_chars"] += len(part["loss"])
        totals["formatted_chars"] += part["chars"]
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _in_parts(
    turns_df: DataFrame, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Assign each turn to the ``part`` it starts in. Each row represents ``repeats`` identical turns in that part."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turns_df = turns_df.select(
        col("conv_id").cast("long"), col("turn").cast("long"), role, text
    )
    turn_bytes = (
        octet_length("role") + octet_length("text") + len("".join(template.markers))
    )
    oversized_df = (
        turns_df.groupBy("conv_id")
        .agg((F.sum(turn_bytes) > part_bytes).alias("large"))
        .filter("large")
    )
    turns_df = left_join(
        turns_df, Lookup.measured(checkpoint_eagerly(oversized_df), "conv_id")
    )
    unsplit_df = turns_df.filter("large IS NULL").selectExpr(
        "conv_id", *_TURN_COLUMNS, "0L AS part", "1 AS repeats"
    )

    runs_df = (
        turns_df.filter("large")
        .groupBy("conv_id", *_TURN_COLUMNS)
        .agg(F.sum(turn_bytes).alias("bytes"))
    )
    runs_df = running_totals(
        runs_df, struct(isnull("turn"), *_TURN_COLUMNS), ["bytes"], by=["conv_id"]
    )
    start = col("bytes_before")
    end = col("bytes_through")
    part_ids = sequence(
        floor(start / part_bytes), floor((end - turn_bytes) / part_bytes)
    )

    def count_turns_before(part: Column) -> Column:
        return ceil(
            greatest(least(part * part_bytes, end) - start, lit(0)) / turn_bytes
        )

    repeats = (
        count_turns_before(col("part") + 1) - count_turns_before(col("part"))
    ).cast("int")
    return unsplit_df.union(
        runs_df.withColumn("part", explode(part_ids)).select(
            "conv_id", *_TURN_COLUMNS, "part", repeats
        )
    )


def _render_turns(
    turns_df: DataFrame,
    template: ChatTemplate,
    reserved: Sequence[str],
    trained_roles: Sequence[str],
) -> DataFrame:
    """Render turns into ``conv_id, part, formatted, spans`` rows, with the loss spans in ascending order."""
    header = concat(
        lit(template.opening),
        template.escape(col("role"), reserved),
        lit(template.divider),
    )
    turns_df = turns_df.repartition(*_PART_KEYS).withColumn(
        "repeat", explode(array_repeat(lit(0), "repeats"))
    )
    turns_df = turns_df.withColumn("body", template.escape(col("text"), reserved))
    turns_df = turns_df.withColumn(
        "written", concat(header, "body", lit(template.closing))
    )
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    cumulative_length = F.sum(length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_df = turns_df.withColumn("end", cumulative_length - len(template.closing))
    span = struct((col("end") - length("body")).alias("start"), "end")
    include_in_loss = col("role").isin(list(trained_roles)) & (col("body") != "")
    return turns_df.groupBy(*_PART_KEYS).agg(
        array_join(
            sort_array(collect_list(struct("end", "written")))["written"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(include_in_loss, span))).alias("spans"),
    )


def _encode(
    encoder: Callable[[pa.StringArray], Tokens], batch: pa.RecordBatch
) -> Columns:
    """Tokenize a batch and build its loss masks. Batch-wide offsets let one binary search locate all spans."""
    tokens = encoder(batch["formatted"])
    row_offsets = code_point_starts(batch["formatted"])
    span_row_offsets = np.repeat(row_offsets, arrays.list_lengths(batch["spans"]))
    span_starts, span_ends = (
        field.to_numpy() + span_row_offsets
        for field in batch["spans"].flatten().flatten()
    )
    start_indices = np.searchsorted(tokens.ends, span_starts, "right")
    stop_indices = np.searchsorted(tokens.starts, span_ends, "left")
    loss_mask = np.zeros(len(tokens.ids), bool)
    loss_mask[arrays.concat_ranges(start_indices, stop_indices - start_indices)] = True

    token_row_offsets = np.repeat(row_offsets, tokens.counts)
    starts = tokens.starts - token_row_offsets
    ends = tokens.ends - token_row_offsets
    encoded = {
        "input_ids": tokens.ids,
        "token_starts": starts,
        "token_ends": ends,
        "loss_mask": loss_mask,
    }
    list_cols = {
        name: arrays.list_array(values, tokens.counts)
        for name, values in encoded.items()
    }
    return {name: batch[name] for name in (*_PART_KEYS, "formatted")} | list_cols
