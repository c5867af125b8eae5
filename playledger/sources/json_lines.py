"""JSON Lines I/O for landed account lists and API responses, and for downstream exports.

Round trips are lossless. Null fields are written explicitly, timestamps keep microsecond precision,
and a record that does not match the schema fails the job instead of becoming an all-null row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.schemas import ENDPOINTS, INPUTS, RESPONSES, TableSpec
from playledger.sources import folders
from playledger.sources.versions import VersionedTable

_TIMEZONE_OPTIONS = {"timeZone": "UTC"}
_WRITE_OPTIONS = {
    **_TIMEZONE_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_READ_OPTIONS = {
    **_TIMEZONE_OPTIONS,
    "mode": "FAILFAST",
    "maxStringLen": str(2**31 - 1),
}
_SCHEMAS = {INPUTS: INPUTS.ddl, RESPONSES: f"{RESPONSES.ddl}, endpoint_group string"}

# Responses from unknown endpoints share this partition, so arbitrary text never ends up in a path.
OTHER_ENDPOINTS = "other"


@dataclass(frozen=True)
class LandingZone:
    """The directory where collectors write each run's API responses, followed by its account list.

    Account lists are stored in `account_inputs/session_id=<id>` and responses in
    `api_responses/session_id=<id>/endpoint_group=<name>`. The directory is append-only. Landing the
    same rows twice is safe because they are deduplicated downstream.
    """

    spark: SparkSession
    location: str

    def path(self, table: TableSpec) -> str:
        """Return the directory of the inputs or responses table."""
        return f"{self.location}/{table.name}"

    def has(self, table: TableSpec) -> bool:
        """Return whether the table is a landing table and its directory exists."""
        return table in _SCHEMAS and folders.exists(self.spark, self.path(table))

    def land_lists(self, inputs: DataFrame) -> None:
        """Append account lists."""
        writer = folders.partitioned_session_writer(INPUTS.conform(inputs))
        writer.mode("append").options(**_WRITE_OPTIONS).json(self.path(INPUTS))

    def land_answers(
        self, responses: DataFrame, compression: str | None = None
    ) -> None:
        """Append API responses, storing their bodies as plain text.

        `compression` is the file codec, such as `gzip`. Readers support any mix of codecs.
        """
        endpoint = F.col("endpoint")
        endpoint_group = F.when(endpoint.isin(ENDPOINTS), endpoint).otherwise(
            OTHER_ENDPOINTS
        )
        output_df = RESPONSES.conform(responses).withColumn(
            "endpoint_group", endpoint_group
        )
        writer = folders.partitioned_session_writer(
            output_df, ["session_id", "endpoint_group"]
        )
        writer = writer.mode("append").options(**_WRITE_OPTIONS)
        writer.json(self.path(RESPONSES), compression=compression)

    def listed_runs(self) -> set[int]:
        """Return the ids of runs whose account list has landed."""
        return set(folders.session_folders(self.spark, self.path(INPUTS)))

    def used_runs(self) -> set[int]:
        """Return the ids of runs with any landed data."""
        return self.listed_runs().union(
            folders.session_folders(self.spark, self.path(RESPONSES))
        )

    def lists(self) -> DataFrame:
        """Return all landed account list entries."""
        return INPUTS.conform(self.read(INPUTS))

    def answers(self, *endpoint_groups: str) -> DataFrame:
        """Return the landed responses, optionally pruned to the given endpoint partitions."""
        df = self.read(RESPONSES)
        if endpoint_groups:
            df = df.filter(F.col("endpoint_group").isin(*endpoint_groups))
        return RESPONSES.conform(df)

    def read(self, table: TableSpec) -> DataFrame:
        """Read inputs or responses with their partition columns; empty if none have landed yet."""
        if not folders.exists(self.spark, self.location):
            raise FileNotFoundError(f"no landing folder at {self.location}")
        if not self.has(table):
            return folders.create_empty_df(self.spark, _SCHEMAS[table])
        reader = self.spark.read.schema(_SCHEMAS[table]).options(**_READ_OPTIONS)
        return reader.json(self.path(table))

    def stream(self, table: TableSpec) -> DataFrame:
        """Read inputs or responses as a file stream."""
        reader = self.spark.readStream.options(
            **_READ_OPTIONS, **folders.STREAM_OPTIONS
        )
        return table.conform(reader.schema(_SCHEMAS[table]).json(self.path(table)))


def export_by_session(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as the latest version of the export `name` in `folder`, and read it back.

    Spark omits partition columns from data files. The export is therefore partitioned by a copy of
    the column, `session=<id>`, so each record stays complete for tools without partition discovery.
    """
    writer = folders.partitioned_session_writer(
        df.withColumn("session", F.col("session_id")), ["session"]
    )
    export_table = VersionedTable(df.sparkSession, f"{folder}/{name}.jsonl")
    latest_version = export_table.add(writer.options(**_WRITE_OPTIONS).json)
    reader = df.sparkSession.read.schema(df.schema).options(**_READ_OPTIONS)
    return reader.json(latest_version.folder).select(df.columns)
