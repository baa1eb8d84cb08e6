"""Normalization of chat and instruction records from various JSON layouts to a canonical turn schema.

A record's schema fingerprint is the hash of its nested field paths. A corpus has few fingerprints, and each is matched
once against the declared layouts. A join on the fingerprint then selects the mapping for each record.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.execution import broadcast_if_small, materialize, sliced_udf


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for one turn, or for a list of turns if `each` is set. Paths use dot notation.

    The role is either fixed, or read from `role_field` and mapped through `aliases`. The `text` and `more_text`
    fields are joined with a blank line. An `optional` turn is dropped if its text is empty.
    """

    text: str
    role: str = ""
    role_field: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)
    more_text: str = ""
    each: str = ""
    optional: bool = False

    @property
    def required_paths(self) -> list[str]:
        prefix = f"{self.each}[]." if self.each else ""
        return (
            []
            if self.optional
            else [prefix + path for path in (self.text, self.role_field) if path]
        )

    def read(self, record: Column) -> Column:
        """Extract the record's turns as an array of (role, text) structs."""
        raw_turns = (
            F.try_variant_get(record, f"$.{self.each}", "array<variant>")
            if self.each
            else F.array(record)
        )
        turns = F.transform(
            raw_turns,
            lambda raw_turn: F.struct(self._role(raw_turn), self._text(raw_turn)),
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )

    def _role(self, raw_turn: Column) -> Column:
        role = (
            _extract_text(raw_turn, self.role_field)
            if self.role_field
            else F.lit(self.role)
        )
        return F.coalesce(
            *(F.when(role == name, alias) for name, alias in self.aliases.items()), role
        ).alias("role")

    def _text(self, raw_turn: Column) -> Column:
        parts = F.array(
            *(
                _extract_text(raw_turn, path)
                for path in (self.text, self.more_text)
                if path
            )
        )
        return F.array_join(F.array_remove(parts, ""), "\n\n").alias("text")


_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Order matters: a record matches the first layout whose required paths are all present.
LAYOUTS: Mapping[str, Sequence[TurnSpec]] = {
    "messages": (_SYSTEM_TURN, TurnSpec("content", role_field="role", each="messages")),
    "speaker_list": (
        _SYSTEM_TURN,
        TurnSpec(
            "value", role_field="from", aliases=_ROLE_ALIASES, each="conversations"
        ),
    ),
    "contents": (
        TurnSpec("parts", role_field="role", aliases=_ROLE_ALIASES, each="contents"),
    ),
    "instruction_output": (
        _SYSTEM_TURN,
        TurnSpec("instruction", "user", more_text="input"),
        TurnSpec("output", "assistant"),
    ),
    "instruction_response": (
        _SYSTEM_TURN,
        TurnSpec("instruction", "user", more_text="context"),
        TurnSpec("response", "assistant"),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        TurnSpec("prompt", "user"),
        TurnSpec("completion", "assistant"),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        TurnSpec("prompt", "user"),
        TurnSpec("response", "assistant"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        TurnSpec("question", "user"),
        TurnSpec("answer", "assistant"),
    ),
    "authored_message": (
        TurnSpec("message.content.parts", role_field="message.author.role"),
    ),
    "speaker_turn": (TurnSpec("value", role_field="from", aliases=_ROLE_ALIASES),),
    "role_content": (TurnSpec("content", role_field="role"),),
    "role_text": (TurnSpec("text", role_field="role"),),
}


def build_layout_catalog(
    records: DataFrame, layouts: Mapping[str, Sequence[TurnSpec]] = LAYOUTS
) -> DataFrame:
    """Return each fingerprint in the `record` column with its paths, record count and matching layout, if any."""

    def matches_layout(specs: Sequence[TurnSpec]) -> Column:
        return (
            F.size(
                F.array_except(
                    F.lit([path for spec in specs for path in spec.required_paths]),
                    "paths",
                )
            )
            == 0
        )

    return (
        _add_fingerprint(records.select("record"))
        .groupBy("fingerprint", "paths")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "layout",
            F.coalesce(
                *(
                    F.when(matches_layout(specs), name)
                    for name, specs in layouts.items()
                )
            ),
        )
    )


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Sequence[TurnSpec]] = LAYOUTS
) -> DataFrame:
    """Explode (conv_id, turn, record) into (conv_id, turn, step, role, text); `step` indexes turns within a record.

    Text may be a string, or a list of strings and text parts that are joined with newlines. Null roles and texts
    become empty strings. Records that are null, are not JSON objects with unique keys, or match no layout produce no
    turns; `find_unmatched_records` returns them. Duplicate rows produce duplicate turns, and other columns are ignored.
    """
    catalog_df = _get_known_fingerprints(records, layouts)
    matched_layouts = sorted(
        row.layout for row in catalog_df.select("layout").distinct().collect()
    )
    mappings = (
        F.when(
            F.col("layout") == name,
            F.concat(*(spec.read(F.col("parsed")) for spec in layouts[name])),
        )
        for name in matched_layouts
    )
    turns = F.coalesce(
        *mappings, F.array().cast("array<struct<role: string, text: string>>")
    )
    return (
        _add_fingerprint(records.select("conv_id", "turn", "record"))
        .join(broadcast_if_small(catalog_df, 64), "fingerprint")
        .withColumn("parsed", F.try_parse_json("record"))
        .select("conv_id", "turn", F.posexplode(turns).alias("step", "said"))
        .select("conv_id", "turn", "step", "said.*")
    )


def find_unmatched_records(
    records: DataFrame, layouts: Mapping[str, Sequence[TurnSpec]] = LAYOUTS
) -> DataFrame:
    """Return the (conv_id, turn, record) rows that match no layout, with their `paths` to help define a new one.

    Null and malformed records are included with empty paths. Duplicates are preserved, and other columns are ignored.
    """
    catalog_df = broadcast_if_small(_get_known_fingerprints(records, layouts), 64)
    unmatched_df = _add_fingerprint(records.select("conv_id", "turn", "record")).join(
        catalog_df, "fingerprint", "left_anti"
    )
    return unmatched_df.select("conv_id", "turn", "record", "paths")


def _get_known_fingerprints(
    records: DataFrame, layouts: Mapping[str, Sequence[TurnSpec]]
) -> DataFrame:
    return materialize(
        build_layout_catalog(records, layouts)
        .filter("layout is not null")
        .select("fingerprint", "layout")
    )


def _extract_text(raw_turn: Column, path: str) -> Column:
    def extract_part_text(part: Column) -> Column:
        is_string = F.schema_of_variant(part) == "STRING"
        return F.when(is_string, part.try_cast("string")).otherwise(
            F.try_variant_get(part, "$.text", "string")
        )

    joined_parts = F.array_join(
        F.transform(
            F.try_variant_get(raw_turn, f"$.{path}", "array<variant>"),
            extract_part_text,
        ),
        "\n",
    )
    return F.coalesce(
        joined_parts, F.try_variant_get(raw_turn, f"$.{path}", "string"), F.lit("")
    )


def _add_fingerprint(records: DataFrame) -> DataFrame:
    field_paths_udf = sliced_udf(records.sparkSession, _field_paths, "array<string>")
    return records.withColumn("paths", field_paths_udf("record")).withColumn(
        "fingerprint", F.xxhash64("paths")
    )


def _field_paths(records: pa.Array) -> pa.Array:
    def extract_paths(record: bytes | None) -> list[str]:
        try:
            value = json.loads(
                (record or b"").decode(errors="replace"),
                object_pairs_hook=_require_unique_keys,
            )
            return sorted(set(_iter_field_paths(value, "")))
        except (ValueError, RecursionError):
            return []

    return pa.array(
        map(extract_paths, records.cast(pa.binary()).to_pylist()), pa.list_(pa.string())
    )


def _require_unique_keys(pairs: list[tuple[str, object]]) -> dict[str, object]:
    if len(fields := dict(pairs)) < len(pairs):
        raise ValueError("A key is repeated.")
    return fields


def _iter_field_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield (child_path := f"{path}.{name}" if path else name).encode(
                errors="replace"
            ).decode()
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")
