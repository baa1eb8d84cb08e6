"""Format normalized chat turns as training text with a loss mask, and parse the result."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.execution import broadcast_if_small, map_batches, materialize
from riskloom.llm.spans import slice_by_span, span_of

_MAX_LONG = 2**63 - 1
_SUMMARY_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `role_end`, text, `turn_end` and a newline.

    Within roles and texts, the escape character and the markers are encoded as the escape character plus a digit.
    Escaped content therefore never contains a literal marker that could be mistaken for a delimiter.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    escape: str = "\\"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("The escape must be one character other than a digit.")
        for marker in self._controls[1:]:
            overlaps_itself = any(
                marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if (
                not marker
                or marker[0].isdigit()
                or self.escape in marker
                or overlaps_itself
            ):
                raise ValueError(
                    f"The marker {marker!r} could not be told from the text around it."
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.escape, self.turn_start, self.turn_end, self.role_end

    def escaped(self, text: Column, is_role: bool = False) -> Column:
        for code, control in enumerate(
            self._controls if is_role else self._controls[:-1]
        ):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for code, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs."""

        def parse_turn(rendered: Column) -> Column:
            parts = F.split(
                F.substr(rendered, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            return F.struct(
                self.unescaped(parts[0]).alias("role"),
                self.unescaped(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(f"{self.turn_end}\n")), ""),
            parse_turn,
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by `loss_spans`."""
        parts = F.transform(loss_spans, lambda span: slice_by_span(formatted, span))
        return self.unescaped(F.array_join(parts, ""))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format (conv_id, turn, step, role, text) rows as (conv_id, segment, formatted, loss_spans).

    Each conversation produces one row, unless its turn numbers cross `segment_turns` or its text exceeds
    `segment_chars`. It is then split at turn boundaries into segments that separate tasks can build. Concatenating
    them in `segment` order gives the full text. `loss_spans` holds the (start, end) code point offsets of the trained
    role's texts, relative to their segment.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are broken by role, then
    text. Duplicate rows produce duplicate turns. Rows with a null conv_id form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_bucket = F.coalesce(
        F.floor(F.col("turn") / segment_turns), F.lit(_MAX_LONG)
    ).alias("stretch")
    escaped_role = template.escaped(F.col("role"), is_role=True)
    prefix = F.concat(
        F.lit(template.turn_start), escaped_role, F.lit(template.role_end)
    )
    suffix = f"{template.turn_end}\n"
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "step", "role", "text"
    )
    rendered_turns = (
        turns.select("conv_id", "turn", "step", role, text, turn_bucket)
        .repartition("conv_id", "stretch")
        .withColumn(
            "rendered", F.concat(prefix, template.escaped(F.col("text")), F.lit(suffix))
        )
        .withColumn(
            "end",
            F.sum(F.length("rendered")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("start", F.col("end") - F.length("rendered"))
    )
    text_span = span_of(F.col("start") + F.length(prefix), F.col("end") - len(suffix))
    segments = rendered_turns.groupBy(
        "conv_id", "stretch", F.floor(F.col("start") / segment_chars).alias("part")
    ).agg(
        F.min("start").alias("origin"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "rendered")))["rendered"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == template.trained_role, text_span))
        ).alias("spans"),
    )
    offset = F.col("origin")
    segment_key = F.struct("stretch", "part").alias("segment")
    relative_spans = F.transform(
        "spans", lambda span: span_of(span["start"] - offset, span["end"] - offset)
    )
    return segments.select(
        "conv_id", segment_key, "formatted", relative_spans.alias("loss_spans")
    )


def summarize_formatted(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests of their turns and trained text.

    `turns_sha256` hashes each turn as role, newline, text, newline. Single-segment conversations are hashed without
    repartitioning. A digest must be computed sequentially, so the segments of a longer conversation are streamed
    through one task in small batches.
    """
    materialized = materialize(segments)
    multi_segment_ids = materialize(
        materialized.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .filter("count > 1")
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    multi_segment_ids = broadcast_if_small(multi_segment_ids)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed = materialized.withColumn(
        "turns", template.parse(F.col("formatted"))
    ).select(
        F.col("conv_id").cast("long"),
        "segment",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        template.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").alias("chars"),
    )
    single_segment_summaries = parsed.join(
        multi_segment_ids, join_condition, "left_anti"
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256),
        F.length("trained"),
        F.sha2("trained", 256),
        "chars",
    )
    multi_segment_rows = parsed.join(
        multi_segment_ids, join_condition, "left_semi"
    ).repartition("conv_id")
    return map_batches(
        multi_segment_rows.sortWithinPartitions("conv_id", "segment"),
        _digest_segments,
        _SUMMARY_SCHEMA,
    ).union(single_segment_summaries)


def _digest_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summarize_conversation(conv_id: int | None, segments: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for segment in segments:
            turns_hash.update(segment["turns"].encode())
            loss_hash.update(segment["trained"].encode())
            n_turns += segment["n_turns"]
            loss_chars += len(segment["trained"])
            formatted_chars += segment["chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    arrow_types = {"long": pa.int64(), "string": pa.string()}
    row_type = pa.struct(
        {
            name: arrow_types[dtype]
            for name, dtype in map(str.split, _SUMMARY_SCHEMA.split(","))
        }
    )
    conversations = groupby(
        (segment for batch in batches for segment in batch.to_pylist()),
        lambda s: s["conv_id"],
    )
    for rows in batched(
        (summarize_conversation(*conversation) for conversation in conversations), 1024
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
