"""Convert chat records in any supported layout to templated training text with a loss mask.

A table may contain records with different layouts, e.g. when Spark reads mixed JSON files. Each
record's populated field paths are hashed into a fingerprint, which selects a declarative mapping
from that layout to canonical turns. Only built-in Spark functions are used.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    floor,
    lit,
    md5,
    nullif,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


@dataclass(frozen=True)
class FieldSource:
    """Builds one turn with a fixed `role`, joining the non-empty `texts` fields with blank lines."""

    role: str
    texts: tuple[str, ...]

    @property
    def paths(self) -> tuple[str, ...]:
        return self.texts

    def turns(self, record: "_Record") -> Column:
        texts = [record.text(path) for path in self.texts]
        text = concat_ws("\n\n", *(nullif(text, lit("")) for text in texts))
        return when(coalesce(*texts).isNotNull(), array(_turn(lit(self.role), text)))


@dataclass(frozen=True)
class MessageSource:
    """Reads role and text from each element of the `within` array, or from the record if unset."""

    role: str
    text: str
    within: str | None = None
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        if not self.within:
            return self.role, self.text
        return (
            f"{self.within}[]",
            f"{self.within}[].{self.role}",
            f"{self.within}[].{self.text}",
        )

    def turns(self, record: "_Record") -> Column:
        if not self.within:
            return array(self._turn(record))
        items, item_type = record.items(self.within)
        return transform(items, lambda item: self._turn(_Record(item, item_type)))

    def _turn(self, message: "_Record") -> Column:
        role = raw_role = message.text(self.role)
        for source_role, canonical_role in self.renamed_roles.items():
            role = when(raw_role == source_role, canonical_role).otherwise(role)
        return _turn(role, message.text(self.text))


Layouts = Mapping[str, Sequence[FieldSource | MessageSource]]

_SYSTEM = FieldSource("system", ("system",))
LAYOUTS: Layouts = {
    "turn": [MessageSource("role", "text")],
    "messages": [_SYSTEM, MessageSource("role", "content", within="messages")],
    "dialogue": [
        _SYSTEM,
        MessageSource(
            "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        FieldSource("user", ("instruction", "input")),
        FieldSource("assistant", ("output",)),
    ],
    "prompt": [
        _SYSTEM,
        FieldSource("user", ("prompt",)),
        FieldSource("assistant", ("completion",)),
    ],
    "question": [
        _SYSTEM,
        FieldSource("user", ("question.text",)),
        FieldSource("assistant", ("answer.text",)),
    ],
}


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any of these three delimiters or the `reserved` strings. Escaped text contains no
    control strings, and removing the added backslashes restores the original.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError("A control string needs two characters, and no backslash.")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        controls = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"(?s)\\|(?={controls}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of segments, each with `text` and a `loss` mask flag."""
        header = concat(lit(self.turn_start), self.escape(role), lit(self.role_end))
        turn_segments = (
            (header, lit(False)),
            (self.escape(text), role.isin(*self.learned_roles)),
            (lit(self.turn_end), lit(False)),
        )
        return array(
            [
                struct(segment.alias("text"), loss.alias("loss"))
                for segment, loss in turn_segments
            ]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turn structs with `role` and `text` fields."""

        def parse_turn(formatted_turn: Column) -> Column:
            role, text = (
                split_part(formatted_turn, lit(self.role_end), lit(n)) for n in (1, 2)
            )
            role = substr(role, lit(len(self.turn_start) + 1))
            return _turn(self.unescape(role), self.unescape(text))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def classify_records(records_df: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` (structs of `role` and `text`) to each record.

    The fingerprint covers only populated paths referenced by a layout, so extra fields are ignored.
    A layout matches any non-empty subset of its paths. A record with paths from several layouts
    gets the layout with the most populated paths, with ties broken by layout order. A record with
    no such paths gets a null layout and no turns, unless the schema matches only one layout.
    """
    record = _Record(struct("*"), records_df.schema)
    presence_checks = {
        path: is_present
        for path in sorted(
            {path for layout in layouts.values() for path in _layout_paths(layout)}
        )
        if (is_present := record.fills(path)) is not None
    }
    paths = [when(is_present, path) for path, is_present in presence_checks.items()]
    fingerprint = md5(concat_ws(",", *paths))

    registry, scores, turns = {}, [], lit(None)
    for order, (name, layout) in enumerate(layouts.items()):
        available_paths = sorted(presence_checks.keys() & _layout_paths(layout))
        registry = (
            dict.fromkeys(map(_fingerprint, _subsets(available_paths)), name) | registry
        )
        score = sum(
            (when(presence_checks[path], 1).otherwise(0) for path in available_paths),
            lit(0),
        )
        scores.append(
            when(score > 0, struct(score, lit(-order), lit(name).alias("name")))
        )
        layout_turns = concat(
            *(coalesce(source.turns(record), array()) for source in layout)
        )
        turns = when(col("layout") == name, layout_turns).otherwise(turns)

    if len(candidate_layouts := set(registry.values())) == 1:
        registry[_fingerprint(())] = candidate_layouts.pop()
    layout_map = create_map(*map(lit, chain(*registry.items()))).cast(
        "map<string,string>"
    )
    best_match = array_max(array(scores))["name"]
    return (
        records_df.withColumn("fingerprint", fingerprint)
        .withColumn(
            "layout", coalesce(try_element_at(layout_map, "fingerprint"), best_match)
        )
        .withColumn("turns", coalesce(turns, array()))
    )


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
    records_per_part: int = 256,
) -> DataFrame:
    """Return `conv_id`, `part`, `formatted`, and the same text as `segments` with a loss mask.

    Records are ordered by `turn` within each `conv_id`. Each range of `records_per_part` turn
    numbers forms a separate part, so a conversation does not have to fit in one task. Concatenating
    the parts in order gives the full conversation. Most conversations have a single part.

    Null roles and texts are treated as empty. Records with a null `turn` sort last, ties are broken
    by role and text, and duplicates are retained. Records with a null `conv_id` form one
    conversation. Records with an unknown layout add no turns; use `classify_records` to find them.
    Other columns are ignored, and empty input produces an empty result.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    part = floor(turn_number / records_per_part).alias("part")
    sorted_records = sort_array(collect_list(struct(turn_number, "turns")))
    parts = classify_records(records_df, layouts).groupBy("conv_id", part)
    parts = parts.agg(flatten(sorted_records["turns"]).alias("turns"))
    segments = transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    return parts.withColumn("segments", flatten(segments)).select(
        "conv_id",
        "part",
        array_join("segments.text", "").alias("formatted"),
        "segments",
    )


@dataclass(frozen=True)
class _Record:
    """A column paired with its data type, so paths missing from the schema resolve to null."""

    value: Column
    type: DataType

    def at(self, path: str) -> "_Record | None":
        name, _, subpath = path.partition(".")
        if not isinstance(self.type, StructType) or name not in self.type.names:
            return None
        child = _Record(self.value[name], self.type[name].dataType)
        return child.at(subpath) if subpath else child

    def text(self, path: str) -> Column:
        return (lit(None) if self.fills(path) is None else self.at(path).value).cast(
            "string"
        )

    def items(self, path: str) -> tuple[Column, DataType]:
        if self.fills(f"{path}[]") is None:
            return array(), StructType()
        return self.at(path).value, self.at(path).type.elementType

    def fills(self, path: str) -> Column | None:
        """Return a predicate for whether `path` is populated, or None if the schema rules it out.

        `[]` in a path matches any array element.
        """
        prefix, array_marker, subpath = path.partition("[]")
        if (resolved := self.at(prefix)) is None:
            return None
        if not array_marker:
            is_nested = isinstance(resolved.type, ArrayType | MapType | StructType)
            return None if is_nested else resolved.value.isNotNull()
        if not isinstance(resolved.type, ArrayType):
            return None
        if not subpath:
            return F.size(resolved.value) > 0

        def has_subpath(item: Column) -> Column | None:
            return _Record(item, resolved.type.elementType).fills(
                subpath.removeprefix(".")
            )

        return (
            None
            if has_subpath(lit(None)) is None
            else exists(resolved.value, has_subpath)
        )


def _turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _layout_paths(layout: Sequence[FieldSource | MessageSource]) -> set[str]:
    return {path for source in layout for path in source.paths}


def _subsets(paths: Sequence[str]) -> Iterator[tuple[str, ...]]:
    return chain.from_iterable(
        combinations(paths, size + 1) for size in range(len(paths))
    )


def _fingerprint(paths: Sequence[str]) -> str:
    return hashlib.md5(",".join(paths).encode(), usedforsecurity=False).hexdigest()
