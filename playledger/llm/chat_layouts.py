"""Normalize chat records with mixed layouts into canonical turns, using only Spark expressions.

A JSON record's schema is the set of its nested field paths, such as `$.messages[].role`, and its
fingerprint is the hash of those paths. Each distinct fingerprint is matched to a declared layout
once, and that layout's mapping is applied to all records with the fingerprint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import empty_if_null
from playledger.scratch import materialize

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")|\s++'
# By default the JSON reader rejects strings longer than 20 million characters.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class TurnSpec:
    """Maps the field at the dotted path `text` to a single turn with a fixed role.

    The field at `appendix`, if non-empty, is appended after a blank line. An `optional` turn is
    omitted when its text is missing or empty, and its field is not required to match the layout.
    """

    role: str
    text: str
    appendix: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        text = empty_if_null(_read(record, self.text))
        if self.appendix:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_read(record, self.appendix), F.lit(""))
            )
        turns = F.array(_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """Maps each object in the array at `path` to a turn, or the record itself if there is no path.

    `role` and `text` are paths within the object. If `text` traverses an array, as in
    `content[].text`, the elements are concatenated. `roles` maps source role names to canonical
    ones; unmapped roles are unchanged.
    """

    path: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        prefix = f"{self.path}[]." if self.path else ""
        return [prefix + self.role, prefix + self.text]

    def turns(self, record: Column) -> Column:
        messages = (
            _read(record, self.path, "array<string>") if self.path else F.array(record)
        )
        return F.transform(
            F.array_compact(messages), lambda message: self._turn(message)
        )

    def _turn(self, message: Column) -> Column:
        role = _read(message, self.role)
        if self.roles:
            role_map = F.create_map(
                *(F.lit(name) for pair in self.roles.items() for name in pair)
            )
            role = F.coalesce(F.try_element_at(role_map, role), role)
        outer_path, _, inner_path = self.text.partition("[].")
        text = _read(message, outer_path)
        if inner_path:
            parts = _read(message, outer_path, "array<string>")
            joined_text = F.array_join(
                F.transform(parts, lambda part: _read(part, inner_path)), ""
            )
            text = F.coalesce(joined_text, text)
        return _turn(role, text)


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
# Order matters: a record matches the first layout whose required fields are all present.
LAYOUTS: Layouts = {
    "message_parts": (
        _SYSTEM_TURN,
        MessageListSpec("messages", "role", "content[].text"),
    ),
    "messages": (_SYSTEM_TURN, MessageListSpec("messages", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "input"),
        TurnSpec("assistant", "output"),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        TurnSpec("user", "question"),
        TurnSpec("assistant", "answer"),
    ),
    "turn_row": (MessageListSpec(None, "role", "text"),),
    "message_row": (MessageListSpec(None, "role", "content"),),
}


def to_json_records(df: DataFrame, conv_id: Column, position: Column) -> DataFrame:
    """Serialize each row of any layout to a JSON `record`, alongside `conv_id` and `position`."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.select(
        conv_id.alias("conv_id"), position.alias("position"), record.alias("record")
    )


def summarize_schemas(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return each `schema_fingerprint` of `record` with its `paths`, `layout` and `records` count.

    The layout is null when none matches, such as for null records or invalid JSON.
    """
    schema_counts_df = (
        _with_schema_fingerprints(records, layouts)
        .groupBy("schema_fingerprint", "paths")
        .agg(F.count("*").alias("records"))
    )
    layout_cases = (
        F.when(
            F.array_size(F.array_except(F.lit(_required_paths(specs)), "paths")) == 0,
            name,
        )
        for name, specs in layouts.items()
    )
    return schema_counts_df.withColumn("layout", F.coalesce(*layout_cases))


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Explode records into turns: `conv_id`, `position`, `step` within the record, `role`, `text`.

    `records` must have `conv_id`, the record's integer `position` in its conversation and the JSON
    `record`; other columns are ignored. Null roles and texts become empty strings, and duplicate
    records produce duplicate turns. Records that match no layout produce no turns; use
    `summarize_schemas` to count them.
    """
    layout_lookup_df = materialize(
        summarize_schemas(records, layouts).select("schema_fingerprint", "layout")
    )
    turn_cases = (
        F.when(
            F.col("layout") == name,
            F.concat(*(spec.turns(F.col("record")) for spec in specs)),
        )
        for name, specs in layouts.items()
    )
    return (
        _with_schema_fingerprints(
            records.select("conv_id", "position", "record"), layouts
        )
        .join(layout_lookup_df, "schema_fingerprint", "left")
        .select(
            "conv_id",
            "position",
            F.posexplode(F.coalesce(*turn_cases)).alias("step", "turn"),
        )
        .select("conv_id", "position", "step", "turn.*")
    )


def _with_schema_fingerprints(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Add each record's field `paths`, up to the maximum depth any layout needs, and their hash."""
    required_paths = [
        path for specs in layouts.values() for path in _required_paths(specs)
    ]
    max_depth = max(path.count(".") + path.count("[]") for path in required_paths)
    # Blank out string values so traversal is cheap and text cannot be mistaken for JSON structure.
    stripped_json = F.regexp_replace("record", _KEY_OR_STRING, "$1$2$3")
    root = F.array(F.struct(F.lit("$").alias("path"), stripped_json.alias("json")))
    paths_df = records.withColumn(
        "paths", F.sort_array(F.array_distinct(_collect_paths(root, max_depth)))
    )
    return paths_df.withColumn("schema_fingerprint", F.xxhash64("paths"))


def _collect_paths(nodes: Column, depth: int) -> Column:
    """Return the paths of an array of nodes and their descendants, up to `depth` levels down."""

    def make_node(path: Column, json: Column) -> Column:
        return F.struct(path.alias("path"), json.alias("json"))

    def collect_subtree_paths(node: Column) -> Column:
        path, json = node["path"], node["json"]
        fields = F.transform(
            F.map_entries(F.from_json(json, "map<string,string>")),
            lambda entry: make_node(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        )
        items = F.transform(
            F.array_distinct(F.from_json(json, "array<string>")),
            lambda item: make_node(F.concat(path, F.lit("[]")), item),
        )
        children = F.when(json.startswith("{"), fields).when(
            json.startswith("["), items
        )
        return F.concat(
            F.array(path), F.coalesce(_collect_paths(children, depth - 1), F.array())
        )

    return (
        F.flatten(F.transform(nodes, collect_subtree_paths)) if depth else nodes["path"]
    )


def _required_paths(specs: Sequence[TurnSpec | MessageListSpec]) -> list[str]:
    return [f"$.{path}" for spec in specs for path in spec.required_paths()]


def _read(json: Column, path: str, data_type: str = "string") -> Column:
    field_names = path.split(".")
    for name in reversed(field_names):
        data_type = f"struct<`{name}`:{data_type}>"
    value = F.from_json(json, data_type, _JSON_OPTIONS)
    for name in field_names:
        value = value[name]
    return value


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        empty_if_null(role).alias("role"), empty_if_null(text).alias("text")
    )
