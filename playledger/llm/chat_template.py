"""Render canonical turns as training text with a loss mask, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.texts import empty_if_null

# Conversations are rendered in parts, each spanning at most this many positions.
POSITIONS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `role_start`, the role, `role_end`, the text, `turn_end` and a newline.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of every marker. This prevents text from injecting a turn, and removing the inserted
    backslashes restores the original.
    """

    role_start: str = "<role>"
    role_end: str = "</role>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        marker_suffixes = "".join(marker[1:] for marker in self._markers)
        if any(
            len(m) < 2 or "\\" in m or m[0] in marker_suffixes for m in self._markers
        ):
            raise ValueError(
                "a marker needs two characters or more, no backslash, "
                "and a first character that is inside no marker"
            )

    def escape(self, text: Column | str) -> Column:
        """Escape all markers and backslashes in the text. Null becomes an empty string."""
        marker_patterns = (rf"(?=\Q{marker}\E)." for marker in self._markers)
        return F.regexp_replace(
            empty_if_null(text), "|".join([r"(?s)\\", *marker_patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of `role` and `text` structs."""

        def parse_turn(block: Column) -> Column:
            segments = F.split(block, rf"\Q{self.role_start}\E|\Q{self.role_end}\E")
            role, text = (self.unescape(F.get(segments, index)) for index in (1, 2))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.turn_end}\E\n"), ""),
            parse_turn,
        )

    def masked_text(self, formatted: Column, spans: Column | str) -> Column:
        """Return the text covered by the loss mask, unescaped and joined without a separator."""
        segments = F.transform(
            spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
        )
        return F.array_join(
            F.transform(segments, lambda segment: self.unescape(segment)), ""
        )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.role_start, self.role_end, self.turn_end


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_positions: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Render the output of `normalize_turns` as `conv_id`, `part`, `formatted` and `loss_spans`.

    Each span holds the zero-based `start` and `length`, in code points, of the text of a turn whose
    role is in `loss_roles`. Long conversations are split at turn boundaries into parts that are
    rendered independently, so no task has to collect a whole conversation. Concatenating the parts
    in `part` order, nulls last, gives the full text.

    Turns are ordered by `position`, nulls last, then `step`, with ties broken by role and text.
    Duplicate turns are kept, turns with a null `conv_id` form one conversation, and other columns
    are ignored.
    """
    header = F.concat(
        F.lit(template.role_start), template.escape("role"), F.lit(template.role_end)
    )
    position = F.col("position").cast("decimal(20,0)")
    partitioned_df = turns.select(
        "conv_id",
        ((position - F.pmod(position, part_positions)) / part_positions)
        .cast("long")
        .alias("part"),
        "position",
        "step",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    ).repartition("conv_id", "part")
    partitioned_df = partitioned_df.withColumns(
        {"head": header, "body": template.escape("text")}
    )

    block = F.concat("head", "body", F.lit(template.turn_end + "\n"))
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position", "step", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = partitioned_df.withColumn(
        "offset", F.zeroifnull(F.sum(F.length(block)).over(preceding_window))
    )
    start = (F.col("offset") + F.length("head")).cast("int")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    blocks = F.sort_array(F.collect_list(F.struct("offset", block.alias("block"))))
    spans = F.sort_array(F.collect_list(F.when(F.col("role").isin(*loss_roles), span)))
    return offsets_df.groupBy("conv_id", "part").agg(
        F.array_join(blocks["block"], "").alias("formatted"), spans.alias("loss_spans")
    )
