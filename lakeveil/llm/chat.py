"""Normalize chat records of different layouts to one template with a loss mask, in pure Spark SQL.

A record's *fingerprint* is a hash of its nested field paths. It selects a declarative
:class:`ChatLayout`, which specifies the fields that hold roles and texts. Paths that no layout
references are excluded from the fingerprint, so records may carry arbitrary metadata.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeveil.functions.names import column

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_JSON_OBJECT_SCHEMA = "map<string, variant>"


@dataclass(frozen=True)
class FixedRoleSource:
    """Extracts one turn with a fixed role by joining the top-level ``fields`` with blank lines.

    The turn is omitted if the record has none of the fields.
    """

    role: str
    fields: tuple[str, ...]

    def paths(self) -> list[str]:
        """Return the field paths that this source reads."""
        return list(self.fields)

    def turns(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array if all fields are missing."""
        texts = [
            F.nullif(_get_string_field(record, name), F.lit("")) for name in self.fields
        ]
        turn = F.array(_build_turn(F.lit(self.role), F.concat_ws("\n\n", *texts)))
        has_any_field = F.arrays_overlap(F.map_keys(record), F.lit(list(self.fields)))
        return F.when(has_any_field, turn).otherwise(F.array().cast(_TURNS_SCHEMA))


@dataclass(frozen=True)
class TurnListSource:
    """Extracts one turn per object in the array field ``within``.

    If ``within`` is not set, the record itself is treated as a single turn.
    """

    role: str
    text: str
    within: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the field paths that this source reads."""
        prefix = f"{self.within}[]." if self.within else ""
        return [prefix + self.role, prefix + self.text]

    def turns(self, record: Column) -> Column:
        """Return the record's turns, with roles mapped through ``aliases``."""
        messages = (
            _as_object_array(record[self.within]) if self.within else F.array(record)
        )
        return F.transform(
            messages,
            lambda msg: _build_turn(self._role(msg), _get_string_field(msg, self.text)),
        )

    def _role(self, message: Column) -> Column:
        raw_role = role = _get_string_field(message, self.role)
        for alias, canonical_role in self.aliases.items():
            role = F.when(raw_role == alias, canonical_role).otherwise(role)
        return role


@dataclass(frozen=True)
class ChatLayout:
    """A chat record schema: its ordered turn sources and which of their paths are optional."""

    name: str
    sources: tuple[FixedRoleSource | TurnListSource, ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """Return all field paths that this layout reads."""
        return {path for source in self.sources for path in source.paths()}

    def fingerprints(self) -> Iterator[str]:
        """Yield every record fingerprint that matches this layout."""
        for num_missing in range(len(self.optional) + 1):
            for missing_paths in combinations(self.optional, num_missing):
                paths = "\n".join(sorted(self.paths() - set(missing_paths)))
                yield hashlib.sha256(paths.encode()).hexdigest()


_SYSTEM_TURN_SOURCE = FixedRoleSource("system", ("system",))

LAYOUTS = (
    ChatLayout("turn", (TurnListSource("role", "text"),)),
    ChatLayout(
        "messages",
        (_SYSTEM_TURN_SOURCE, TurnListSource("role", "content", "messages")),
        ("system",),
    ),
    ChatLayout(
        "conversations",
        (
            _SYSTEM_TURN_SOURCE,
            TurnListSource(
                "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system",),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN_SOURCE,
            FixedRoleSource("user", ("instruction", "input")),
            FixedRoleSource("assistant", ("output",)),
        ),
        ("system", "input", "output"),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN_SOURCE,
            FixedRoleSource("user", ("prompt",)),
            FixedRoleSource("assistant", ("completion",)),
        ),
        ("system", "completion"),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN_SOURCE,
            FixedRoleSource("user", ("context", "question")),
            FixedRoleSource("assistant", ("answer",)),
        ),
        ("system", "context"),
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start`` + role + ``separator`` + text + ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker and ``reserved`` string. This prevents content from ending its turn
    early or injecting another turn.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = (self.start, self.separator, self.end)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "A control string needs two characters and can't hold a backslash."
            )
        if len(set(markers)) < 3 or any(
            a[0] in b[1:] for a in markers for b in markers
        ):
            raise ValueError(
                "Markers must differ, and begin with a character they don't repeat."
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes, markers and reserved strings in ``text``."""
        special_tokens = (self.start, self.separator, self.end, *self.reserved)
        first_char_pattern = "|".join(
            f"{re.escape(t[0])}(?={re.escape(t[1:])})" for t in special_tokens
        )
        return F.regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""
        raw_turns = F.filter(
            F.split(formatted, re.escape(self.start)), lambda _, index: index > 0
        )
        delimiter_pattern = f"{re.escape(self.separator)}|{re.escape(self.end)}"
        split_turns = F.transform(
            raw_turns, lambda turn: F.split(turn, delimiter_pattern)
        )
        return F.transform(
            split_turns,
            lambda parts: _build_turn(self.unescape(parts[0]), self.unescape(parts[1])),
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by ``loss_spans``."""

        def extract_spans(content: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: F.substring(content, span.byte_start + 1, span.bytes).cast(
                    "string"
                ),
            )

        # Bind the binary cast through a one-element array so it isn't re-evaluated for each span.
        span_texts = F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
        return self.unescape(F.array_join(span_texts, ""))


def with_json_record(df: DataFrame) -> DataFrame:
    """Add a ``record`` column with each row serialized as JSON, including null fields."""
    row_struct = F.struct(*map(column, df.columns))
    return df.withColumn("record", F.to_json(row_struct, {"ignoreNullFields": "false"}))


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    Null roles and texts become empty strings. A record that is null, isn't a JSON object or matches
    no layout gets a null layout and no turns. If several layouts match, the first one is used.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    parsed = F.try_variant_get(F.try_parse_json("record"), "$", _JSON_OBJECT_SCHEMA)
    paths = F.sort_array(
        F.array_intersect(_extract_field_paths(F.col("turns")), F.lit(known_paths))
    )
    fingerprinted_df = records.withColumn("turns", parsed).withColumn(
        "fingerprint", F.sha2(F.array_join(paths, "\n"), 256)
    )
    layout_name = F.lit(None).cast("string")
    turns = F.array().cast(_TURNS_SCHEMA)
    for layout in reversed(layouts):
        is_match = F.col("fingerprint").isin(*layout.fingerprints())
        layout_turns = F.concat(
            *(source.turns(F.col("turns")) for source in layout.sources)
        )
        layout_name = F.when(is_match, layout.name).otherwise(layout_name)
        turns = F.when(is_match, layout_turns).otherwise(turns)
    return fingerprinted_df.withColumns({"layout": layout_name, "turns": turns})


def format_turns(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Explode records into one row per turn, with no shuffle and no limit on conversation length.

    ``records`` must have ``conv_id``, ``position`` and a JSON ``record`` of one or more turns; other
    columns are ignored. A formatted turn is ``head`` + ``body`` + the template's end marker, and the
    body counts toward the loss if ``is_trained`` is true. The sort key is (``order``, ``place``),
    which orders by position, nulls last, and breaks ties by content. A record that matches no
    layout yields one row with ``is_unknown`` set and null turn columns.
    """
    normalized_df = normalize_turns(
        records.select("conv_id", "position", "record"), layouts
    )
    sort_key = F.struct(
        F.isnull("position"), "position", F.get("turns", 0), F.hash("turns")
    )
    role = F.col("turn.role")
    text = F.col("turn.text")
    head = F.concat(
        F.lit(template.start), template.escape(role), F.lit(template.separator)
    )
    return normalized_df.select(
        "conv_id",
        sort_key.alias("order"),
        F.isnull("layout").alias("is_unknown"),
        F.posexplode_outer("turns").alias("place", "turn"),
    ).select(
        "conv_id",
        "order",
        "place",
        "is_unknown",
        (role == template.trained_role).alias("is_trained"),
        head.alias("head"),
        template.escape(text).alias("body"),
    )


def with_turn_output(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add per-turn ``formatted`` and ``loss_spans`` columns to the output of :func:`format_turns`.

    Span offsets are relative to the turn. Concatenating the turns gives the conversation's text.
    """
    span = F.struct(
        F.length("head").alias("start"),
        F.length("body").alias("length"),
        F.octet_length("head").alias("byte_start"),
        F.octet_length("body").alias("bytes"),
    )
    return turns.withColumns(
        {
            "formatted": F.concat("head", "body", F.lit(template.end)),
            "loss_spans": F.array_compact(F.array(F.when(F.col("is_trained"), span))),
        }
    )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Return one row per ``conv_id`` with ``formatted``, ``loss_spans`` and ``n_unknown`` columns.

    ``n_unknown`` counts the records that match no layout. Duplicate records are kept, and records
    with a null ID form one conversation. Span offsets are zero-based and given in both code points
    and bytes. Empty input yields no rows. Each conversation is collected into a single value, so it
    must fit in memory; :func:`format_turns` has no such limit.
    """
    return _joined(format_turns(records, template, layouts), template)


def _joined(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Concatenate escaped turns into conversations and compute their loss spans.

    Duplicate records are numbered so that their turns don't interleave.
    """
    duplicate_number = F.row_number().over(
        Window.partitionBy("conv_id", "order", "place").orderBy("body")
    )
    conversation_window = Window.partitionBy("conv_id").orderBy(
        "order", "copy", "place"
    )
    cumulative_window = conversation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_text = F.concat("head", "body", F.lit(template.end))

    def build_span_cols(
        length_fn, end_marker_length: int, start_alias: str, length_alias: str
    ) -> list[Column]:
        body_start = (
            F.sum(length_fn(turn_text)).over(cumulative_window)
            - length_fn("body")
            - end_marker_length
        )
        return [
            body_start.cast("int").alias(start_alias),
            length_fn("body").alias(length_alias),
        ]

    span_cols = build_span_cols(F.length, len(template.end), "start", "length")
    span_cols += build_span_cols(
        F.octet_length, len(template.end.encode()), "byte_start", "bytes"
    )
    spans_df = turns.repartition("conv_id").withColumn("copy", duplicate_number)
    spans_df = spans_df.select(
        "conv_id", "is_unknown", "is_trained", turn_text.alias("whole"), *span_cols
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "whole")))
    loss_span = F.when(
        F.col("is_trained"), F.struct("start", "length", "byte_start", "bytes")
    )
    return spans_df.groupBy("conv_id").agg(
        F.array_join(sorted_turns.getField("whole"), "").alias("formatted"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        F.count_if("is_unknown").alias("n_unknown"),
    )


def _extract_field_paths(record: Column) -> Column:
    """Return the top-level field names, plus ``list[].name`` for fields of objects in arrays."""

    def extract_entry_paths(entry: Column) -> Column:
        objects = F.coalesce(_as_object_array(entry.value), F.array())
        names = F.flatten(
            F.transform(F.array_compact(objects), lambda obj: F.map_keys(obj))
        )
        nested_paths = F.transform(
            F.array_distinct(names), lambda n: F.concat(entry.key, F.lit("[]."), n)
        )
        return F.array_append(nested_paths, entry.key)

    return F.flatten(F.transform(F.map_entries(record), extract_entry_paths))


def _as_object_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", f"array<{_JSON_OBJECT_SCHEMA}>")


def _get_string_field(record: Column, name: str) -> Column:
    return F.try_variant_get(record[name], "$", "string")


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
