"""Read and write per-run text reports.

    Account report for run 7

    Summary
      0.1 Date: 02.01.2024 10:00:00
      ...

    Account 1
      1.1 Nickname: ann
      ...

Each report is a session partition (see `get_report_folders`). It contains a single file, except for
very large runs, which are split into part files ordered by name. Every entry is numbered, so it can
be parsed or referenced independently of the preceding lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.functions.formats import fill_template
from playledger.sources.versions import SessionFolders

ACCOUNTS_PER_PART = 50_000

# Fields of the summary and account blocks in display order, mapped to their source columns.
_SUMMARY_FIELDS = {
    name: name
    for name in [
        "date",
        "accounts",
        "total_games",
        "average_level",
        "total_level",
        "total_value",
    ]
}
_ACCOUNT_FIELDS = {
    "nickname": "nickname",
    "account_id": "account_id",
    "country": "country",
    "account_level": "account_level",
    "parsed_at": "parsed_text",
    "games_count": "games_count",
    "library_value": "library_text",
    "inventory_value": "inventory_text",
    "profile_url": "profile_url",
}
_INDENT = "  "


def get_report_folders(spark: SparkSession, folder: str) -> SessionFolders:
    """Return the report partitions of a store or other output directory."""
    return SessionFolders(spark, f"{folder}/reports")


def write_reports(
    headers: DataFrame,
    details: DataFrame,
    folder: str,
    session_ids: Iterable[int] = (),
    accounts_per_part: int = ACCOUNTS_PER_PART,
) -> None:
    """Write or replace the report of each run in `headers` and `details`.

    The inputs come from `report_heads` and `report_details`. Runs in `session_ids` that are absent
    from them have their reports cleared.
    """
    summaries = headers.select(
        "session_id",
        F.lit(0).alias("account_no"),
        F.concat(
            fill_template("Account report for run {}\n\nSummary", "session_id"),
            _entries(F.lit(0), _SUMMARY_FIELDS),
        ).alias("text"),
    )
    account_blocks = details.select(
        "session_id",
        "account_no",
        F.concat(
            fill_template("\nAccount {}", "account_no"),
            _entries(F.col("account_no"), _ACCOUNT_FIELDS),
        ).alias("text"),
    )
    _write_blocks(
        summaries.unionByName(account_blocks), folder, session_ids, accounts_per_part
    )


def copy_reports(
    source: str, target: str, without_runs: DataFrame, without_accounts: DataFrame
) -> None:
    """Copy reports, excluding the given runs (`session_id`) and account blocks (`account_id`)."""
    paragraphs = _read_texts(without_runs.sparkSession, source, separator="\n\n")
    text = F.btrim("line", F.lit("\n"))
    is_title = text.startswith("Account report")
    account_no = F.regexp_extract(text, r"\AAccount (\d+)", 1).try_cast("bigint")
    blocks = paragraphs.select(
        "session_id",
        F.when(is_title, -1).otherwise(F.zeroifnull(account_no)).alias("account_no"),
        F.when(is_title, text).otherwise(F.concat(F.lit("\n"), text)).alias("text"),
        F.when(
            account_no > 0,
            F.regexp_extract(text, r"\n +[\d.]+ Account id: ([^\n]*)", 1),
        ).alias("shown_id"),
    )
    excluded_ids = without_accounts.select(
        _to_single_line(F.col("account_id")).alias("shown_id")
    )
    retained_blocks = blocks.join(without_runs, "session_id", "anti").join(
        excluded_ids, "shown_id", "anti"
    )
    _write_blocks(retained_blocks, target, (), ACCOUNTS_PER_PART)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all report entries into `field` and `value`, with their `line_no` within the report."""
    lines = _read_texts(spark, folder, separator="\n")
    label = F.substring_index("line", ": ", 1)
    entry_no = F.substring_index(F.ltrim(label), " ", 1)
    entries = lines.filter(F.col("line").startswith(_INDENT)).select(
        "session_id",
        F.substring_index(entry_no, ".", 1).cast("bigint").alias("block"),
        F.substring_index(entry_no, ".", -1).cast("int").alias("item"),
        F.substr("line", F.length(label) + len(": ") + 1).alias("value"),
    )
    block_no, item_no = F.col("block"), F.col("item")
    in_summary = block_no == 0
    line_offset = F.when(in_summary, 0).otherwise(
        len(_SUMMARY_FIELDS) + (block_no - 1) * len(_ACCOUNT_FIELDS)
    )
    fields = F.when(in_summary, F.lit([*_SUMMARY_FIELDS])).otherwise(
        F.lit([*_ACCOUNT_FIELDS])
    )
    return entries.select(
        "session_id",
        (line_offset + item_no).alias("line_no"),
        F.element_at(fields, item_no).alias("field"),
        "value",
    )


def _write_blocks(
    blocks: DataFrame, folder: str, session_ids: Iterable[int], accounts_per_part: int
) -> None:
    part_no = F.expr(f"account_no div {accounts_per_part}")
    sorted_blocks = (
        blocks.repartitionByRange("session_id", part_no)
        .sortWithinPartitions("session_id", "account_no")
        .select("session_id", "text")
    )
    writer = sorted_blocks.write.partitionBy("session_id")
    get_report_folders(blocks.sparkSession, folder).replace(writer.text, session_ids)


def _read_texts(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    reports = get_report_folders(spark, folder)
    schema = StructType.fromDDL("line string, session_id bigint")
    return reports.scan(reports.current().values(), schema, "text", lineSep=separator)


def _to_single_line(value: Column) -> Column:
    for line_break in "\r\n":
        value = F.replace(value, F.lit(line_break), F.lit(" "))
    return value


def _entries(block_no: Column, fields: Mapping[str, str]) -> Column:
    """Format one line per field. Line breaks in values become spaces to prevent entry injection."""
    template, template_args = "", []
    for item_no, (field, column) in enumerate(fields.items(), start=1):
        template += (
            f"\n{_INDENT}{{}}.{item_no} {field.replace('_', ' ').capitalize()}: {{}}"
        )
        template_args += [block_no, _to_single_line(F.col(column).cast("string"))]
    return fill_template(template, *template_args)
