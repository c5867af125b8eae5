"""Fallback parser for valid JSON bodies that Spark's variant parser rejects.

The variant parser limits size, string length, number length and depth, and rejects duplicate keys.
Rejected bodies are parsed here without those limits and pruned to the fields the decoders read.
The smaller result then goes through the variant parser like any other body.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every field a decoder may read. Dicts list object keys; lists give the per-element projection.
_PROJECTED_FIELDS = {
    "assets": [],
    "response": {
        **dict.fromkeys(["success", "accountid", "player_level", "game_count"]),
        "players": [
            dict.fromkeys(["personaname", "loccountrycode", "avatarfull", "profileurl"])
        ],
        "games": [
            dict.fromkeys(["appid", "name", "playtime_forever", "playtime_2weeks"])
        ],
    },
}

_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|([\[{])|([\]}])')
_MAX_DEPTH_PER_PASS = 200
_MAX_INTEGER_LENGTH = 20


def prune_json_column(body: Column) -> Column:
    """Prune a JSON body to the fields the decoders read, returning null for invalid JSON.

    For duplicate keys, the last value is kept.
    """

    @F.arrow_udf(StringType())
    def prune_bodies(bodies: pa.Array) -> pa.Array:
        pruned = pa.array(
            [prune_json_text(text.as_py()) for text in bodies.drop_null()], bodies.type
        )
        return pc.replace_with_mask(bodies, bodies.is_valid(), pruned)

    return prune_bodies(F.make_valid_utf8(body))


def prune_json_text(text: str) -> str | None:
    """Prune a single JSON string. See `prune_json_column`."""
    try:
        try:
            document = _parse_json(text)
        except RecursionError:
            document = _parse_json(_collapse_deep_nesting(text))
    except ValueError:
        return None
    return json.dumps(
        _project_fields(document, _PROJECTED_FIELDS), separators=(",", ":")
    )


def _parse_json(text: str) -> object:
    return json.loads(
        text, parse_int=_parse_int, parse_float=_parse_float, parse_constant=int
    )


def _parse_int(literal: str) -> int | float:
    return (
        int(literal) if len(literal) <= _MAX_INTEGER_LENGTH else _parse_float(literal)
    )


def _parse_float(literal: str) -> float:
    return max(-sys.float_info.max, min(float(literal), sys.float_info.max))


def _collapse_deep_nesting(text: str) -> str:
    """Replace deeply nested values with `[]`, validating them in chunks of levels, innermost first."""
    fragment_stack: list[list[str]] = [[]]
    depth = offset = 0
    for match in _STRING_OR_BRACKET.finditer(text):
        is_open, is_close = map(bool, match.groups())
        depth += is_open
        if (is_open or is_close) and depth > 0 and depth % _MAX_DEPTH_PER_PASS == 0:
            split_pos = match.start() if is_open else match.end()
            fragment_stack[-1].append(text[offset:split_pos])
            offset = split_pos
            if is_open:
                fragment_stack.append([])
            else:
                _parse_json("".join(fragment_stack.pop()))
                fragment_stack[-1].append("[]")
        depth -= is_close
    if depth:
        raise ValueError("the brackets do not pair up")
    return "".join(fragment_stack[0]) + text[offset:]


def _project_fields(value: object, projection: dict | list | None) -> object:
    """Apply `projection` to `value`, preserving its type and the length of projected arrays."""
    if isinstance(value, dict):
        fields = projection if isinstance(projection, dict) else {}
        projected = {
            key: _project_fields(value[key], nested)
            for key, nested in fields.items()
            if key in value
        }
        # Use a dummy key so that a non-empty object is still non-empty after pruning.
        return projected if projected or not value else {"": None}
    if not isinstance(value, list):
        return value
    if not isinstance(projection, list):
        return []
    return (
        [_project_fields(element, projection[0]) for element in value]
        if projection
        else [None] * len(value)
    )
