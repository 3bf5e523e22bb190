"""Format conversations for fine-tuning and compute loss masks, using columnar byte assembly."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
)

from seriesmill.llm.arrays import (
    to_list_array,
    get_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    to_code_point_offsets,
)
from seriesmill.llm.tasks import (
    iter_slices,
    valid_text,
    rebatch_by_group,
    with_arrow_columns,
)
from seriesmill.skew.joins import estimate_broadcast_bytes, skew_join
from seriesmill.skew.ordering import OrderedGroups, running_sum
from seriesmill.storage.scratch import checkpointed, compact_with_metrics

_PART_KEYS = ["conv_id", "part"]
_SORT_COLUMNS = ["unnumbered", "turn", "role", "text", "copy"]
_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start long, end long>>"
_DIGEST_FIELDS = {
    "conv_id": pa.int64(),
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first character of every
    control string (the two markers and any ``reserved`` strings). This breaks up all control strings, so neither a
    parser nor a tokenizer can mistake content for markup. Newlines in a role are prefixed with a backslash.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    reserved: tuple[str, ...] = ()
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self._controls
        suffix_chars = set("".join(control[1:] for control in controls))
        if any(
            len(control) < 2 or control[0] in suffix_chars or set(control) & set("\\\n")
            for control in controls
        ):
            raise ValueError(
                "A control string has two characters or more, no backslash or line feed, and a first character "
                "that occurs inside none of them"
            )
        if any(
            control.startswith(self.start) for control in controls[1:]
        ) or self.start.startswith(self.end):
            raise ValueError("No control string may start with another marker")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self._controls
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]] | None:
        """Parse formatted text into ``(role, text)`` pairs, or return None if it doesn't match this template."""
        *turns, remainder = formatted.split(f"{self.end}\n")
        matches = [
            re.fullmatch(
                rf"{re.escape(self.start)}((?:\\.|[^\\\n])*)\n(.*)", turn, re.DOTALL
            )
            for turn in turns
        ]
        if remainder or not all(matches):
            return None
        return [(self.unescape(match[1]), self.unescape(match[2])) for match in matches]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 2048,
    max_bytes: int = 8 << 20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, n_turns, text, loss_spans)``.

    ``loss_spans`` holds the code point offsets of the trained roles' texts. Each conversation produces one row (part
    0) unless it exceeds ``max_turns`` rows or ``max_bytes``. Oversized conversations are split, in order and even
    between rows with the same turn number, into parts that meet both limits, excluding the bytes of each part's last
    turn. Parts are formatted in parallel and concatenate to the full conversation. A turn is never split.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are treated as empty,
    duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    role, text = (
        coalesce(valid_text(name), lit("")).alias(name) for name in ("role", "text")
    )
    normalized = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), role, text
    )
    escaped = (
        _with_parts(normalized, max_turns, max_bytes)
        .repartition(*_PART_KEYS)
        .sortWithinPartitions(*_PART_KEYS, asc_nulls_last("turn"), "role", "text")
        .select(
            *_PART_KEYS,
            col("role").isin(*template.trained_roles).alias("trained"),
            replace(template.escape(col("role")), lit("\n"), lit("\\\n")).alias("role"),
            template.escape(col("text")).alias("text"),
        )
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assemble(batch, offsets, template)
            for batch, offsets in rebatch_by_group(batches, _PART_KEYS)
        )

    return escaped.mapInArrow(format_partition, _FORMATTED_SCHEMA)


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add a ``turns`` column with the ``(role, text)`` pairs parsed from each formatted ``text``.

    ``turns`` is empty for null or empty text, and null for text that doesn't match the template. Rows are parsed
    independently with no length limit, so duplicates and empty input need no special handling. An existing ``turns``
    column is replaced.
    """

    def parse_batch(texts: pa.Array) -> list:
        return [[template.parse(text or "") for text in texts.to_pylist()]]

    return with_arrow_columns(
        formatted,
        parse_batch,
        "turns array<struct<role string, text string>>",
        col("text"),
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss-span text of each formatted conversation.

    Use these to verify that formatting was lossless. Hashing is sequential, so all parts of a conversation stream
    through a single task.

    Null texts and masks are treated as empty, and duplicate rows are counted each time. Parts with the same number are
    ordered by text. If any part doesn't match the template, ``n_turns`` and ``turns_sha256`` are null. Other columns
    are ignored, and empty input returns no rows.
    """
    schema = ", ".join(
        f"{name} {'long' if dtype == pa.int64() else 'string'}"
        for name, dtype in _DIGEST_FIELDS.items()
    )
    ordered = formatted.repartition("conv_id").sortWithinPartitions(*_PART_KEYS, "text")
    ordered = ordered.select(
        "conv_id", coalesce(valid_text(), lit("")).alias("text"), "loss_spans"
    )
    return ordered.mapInArrow(partial(_digest_partition, template=template), schema)


def _with_parts(turns: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add a ``part`` column that splits oversized conversations by cumulative row weight.

    A row's weight is its share of the turn limit or of the byte limit, whichever is greater.
    """
    row_bytes = octet_length("role").cast("long") + octet_length("text")
    key = array("conv_id").alias("key")
    totals = turns.groupBy("conv_id").agg(
        count("*").alias("turns"), F.sum(row_bytes).alias("bytes")
    )
    # Wrapping the ID in an array makes the join key null-safe.
    oversized = totals.where(
        (col("turns") > max_turns) | (col("bytes") > max_bytes)
    ).select(key)
    oversized, metrics = compact_with_metrics(
        oversized, bytes=estimate_broadcast_bytes(["key"])
    )
    default_part = lit(0).cast("long").alias("part")
    if not metrics["count"]:
        return turns.select("*", default_part)
    within_limits, oversized = (
        skew_join(
            turns.select("*", key),
            oversized,
            "key",
            ["turn", "text"],
            how,
            table_bytes=metrics["bytes"],
        )
        for how in ("left_anti", "left_semi")
    )
    capacity = max_turns * max_bytes
    weight = least(greatest(row_bytes * max_turns, lit(max_bytes)), lit(capacity))
    # A unique row ID breaks ties, so even duplicate rows can be distributed across tasks.
    helper_columns = {
        "unnumbered": col("turn").isNull(),
        "copy": monotonically_increasing_id(),
        "weight": weight,
    }
    ordered = OrderedGroups.of(
        checkpointed(oversized.withColumns(helper_columns)), ["key"], _SORT_COLUMNS
    )
    part = expr(f"(total - weight) DIV {capacity}").alias("part")
    with_running_total = ordered.scan(total=running_sum(col("weight"))).rows()
    return within_limits.select(*turns.columns, default_part).union(
        with_running_total.select(*turns.columns, part)
    )


def _assemble(
    turns: pa.RecordBatch, conv_offsets: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    """Build the formatted texts and loss spans by scattering each turn's five segments into one Arrow buffer."""
    prefix, separator, suffix = (
        pa.repeat(literal, len(turns))
        for literal in (template.start, "\n", f"{template.end}\n")
    )
    segments = [
        get_byte_buffer(column)
        for column in (prefix, turns["role"], separator, turns["text"], suffix)
    ]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    byte_offsets = lengths_to_offsets(lengths.ravel())

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    byte_starts = byte_offsets[:-1].reshape(lengths.shape)
    for chunk in iter_slices(turns["text"]):
        for i, (data, offsets) in enumerate(segments):
            output[concat_ranges(byte_starts[chunk, i], lengths[chunk, i])] = data[
                offsets[chunk.start] : offsets[chunk.stop]
            ]
    offsets_buffer = pa.py_buffer(byte_offsets[conv_offsets * len(segments)])
    texts = pa.Array.from_buffers(
        pa.large_string(), len(conv_offsets) - 1, [None, offsets_buffer, buffer]
    )

    char_lengths = np.column_stack(
        [np.diff(to_code_point_offsets(*segment)) for segment in segments]
    )
    char_starts = lengths_to_offsets(char_lengths.ravel())[:-1].reshape(
        char_lengths.shape
    )
    n_turns = np.diff(conv_offsets)
    *_, text_start, text_end = (
        char_starts - np.repeat(char_starts[conv_offsets[:-1], :1], n_turns, axis=0)
    ).T
    trained_idx = np.flatnonzero(turns["trained"].to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays(
        [text_start[trained_idx], text_end[trained_idx]], ["start", "end"]
    )
    keys = [turns[name].take(conv_offsets[:-1]) for name in _PART_KEYS]
    columns = [
        *keys,
        n_turns,
        texts.cast(pa.string()),
        to_list_array(spans, np.searchsorted(trained_idx, conv_offsets)),
    ]
    return pa.record_batch(columns, [*_PART_KEYS, "n_turns", "text", "loss_spans"])


def _digest_partition(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = (
        row
        for batch in batches
        for chunk in iter_slices(batch["text"])
        for row in batch[chunk].to_pylist()
    )
    digests = (
        (conv_id, *_digest_conversation(group, template))
        for conv_id, group in groupby(parts, lambda row: row["conv_id"])
    )
    while rows := list(islice(digests, 1 << 12)):
        yield pa.record_batch(list(map(list, zip(*rows))), pa.schema(_DIGEST_FIELDS))


def _digest_conversation(parts: Iterator[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    all_parsed = True
    for part in parts:
        text, turns = part["text"], template.parse(part["text"])
        spans = filter(None, part["loss_spans"] or [])
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns or []).encode()
        )
        loss_hash.update(loss_text.encode())
        all_parsed &= turns is not None
        n_turns += len(turns or [])
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    turn_summary = (n_turns, turns_hash.hexdigest()) if all_parsed else (None, None)
    return *turn_summary, loss_chars, loss_hash.hexdigest(), formatted_chars
