"""Versioned tables where each write adds a directory. Files are never overwritten or deleted.

A directory becomes visible only once committed. Readers therefore never see a partial write, a
failed job leaves the previous state intact, and a job can read the state that it is replacing.
`superseded` lists obsolete directories for the owner of the location to clean up.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.sources import folders

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+(-changes)?")
_SESSION_PATH_PATTERN = re.compile(r".*/write=([^/]+)/(_cleared_)?session_id=(-?\d+)")

# Callback that writes files to the given new directory.
SaveFn = Callable[[str], None]


class Version(NamedTuple):
    """A directory containing either a table's full state or a delta from the previous version."""

    number: int
    is_whole: bool
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table made up of its latest full version plus subsequent deltas.

    Delta rows are upserted by `key`, or appended if there is no key. Once there are `max_changes`
    deltas, the next update compacts them first.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    max_changes: int = 32

    def versions(self, before: int | None = None) -> Iterator[Version]:
        """Yield the committed versions of the state, latest first, optionally prior to `before`."""
        for version in self._started():
            in_range = before is None or version.number < before
            if in_range and folders.is_complete(self.spark, version.folder):
                yield version
                if version.is_whole:
                    return

    def read(
        self, schema: StructType | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current state, or the latest state prior to version `before`.

        If there is no such state and `schema` is given, return an empty DataFrame.
        """
        versions = list(self.versions(before))
        if schema is None:
            if not versions:
                raise FileNotFoundError(f"no complete version in {self.path}")
            latest_df = self.spark.read.parquet(versions[0].folder)
            if "_gone" in latest_df.columns and not self.key:
                raise ValueError(
                    f"{self.path} holds changed rows, so reading it takes its key"
                )
            schema = latest_df.drop("_version", "_gone").schema
        if not self.key or all(version.is_whole for version in versions):
            return self._scan(versions, schema)

        delta_schema = (
            StructType([*schema]).add("_version", "long").add("_gone", "boolean")
        )
        delta_df = self._scan(
            [version for version in versions if not version.is_whole], delta_schema
        )
        base_df = self._scan(
            [version for version in versions if version.is_whole], schema
        )
        latest_first_window = Window.partitionBy(*self.key).orderBy(
            F.desc("_version"), "_gone"
        )
        row_num = F.row_number().over(latest_first_window)
        latest_df = delta_df.withColumn("_age", row_num).filter(
            (F.col("_age") == 1) & ~F.col("_gone")
        )
        unchanged_df = base_df.join(delta_df.select(*self.key), list(self.key), "anti")
        return latest_df.select(schema.names).unionByName(unchanged_df)

    def write(
        self, rows: DataFrame, *, version: int | None = None, by_session: bool = False
    ) -> DataFrame:
        """Write `rows` as the next full version and read them back.

        If `version` is already the latest, the write is skipped, which makes replays idempotent.
        """
        writer = folders.partitioned_session_writer(rows) if by_session else rows.write
        return self._scan([self.add(writer.parquet, version)], rows.schema)

    def update(
        self,
        rows: DataFrame,
        *,
        gone: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Write a delta that upserts `rows` and deletes the keys in `gone` that are not in `rows`.

        Returns the rows of the written version. As in `write`, replaying a `version` is idempotent.
        """
        versions = list(self.versions())
        latest_number = versions[0].number if versions else -1
        version_number = latest_number + 1 if version is None else version
        if (
            version_number > latest_number
            and sum(not v.is_whole for v in versions) >= self.max_changes
        ):
            self.compact(rows.schema)
        delta_df = rows
        if self.key and versions:
            delta_df = rows.withColumn("_gone", F.lit(False))
            if gone is not None:
                tombstones = gone.select(*self.key, F.lit(True).alias("_gone"))
                delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
            delta_df = delta_df.withColumn(
                "_version", F.lit(version_number).cast("long")
            )
        return self._scan(
            [self.add(delta_df.write.parquet, version_number, not versions)],
            rows.schema,
        )

    def compact(
        self, schema: StructType | None = None, before: int | None = None
    ) -> None:
        """Rewrite the state, optionally prior to `before`, as a full version with the same number."""
        latest = next(self.versions(before), None)
        if latest and not latest.is_whole:
            self._save(
                self.read(schema, before).write.parquet, latest.number, is_whole=True
            )

    def add(
        self, save_fn: SaveFn, version_number: int | None = None, is_whole: bool = True
    ) -> Version:
        """Write the next version with `save_fn`, unless `version_number` is already the latest."""
        latest = next(self.versions(), Version(-1, True, ""))
        version_number = latest.number + 1 if version_number is None else version_number
        if version_number < latest.number:
            raise ValueError(
                f"{self.path} is at version {latest.number}, past {version_number}"
            )
        return (
            self._save(save_fn, version_number, is_whole)
            if version_number > latest.number
            else latest
        )

    def superseded(self, before: int | None = None) -> list[str]:
        """List directories used by neither the current state nor, if given, that prior to `before`."""
        active_versions = {*self.versions(), *self.versions(before)}
        return [
            version.folder
            for version in self._started()
            if version not in active_versions
        ]

    def _started(self) -> list[Version]:
        names = folders.list_child_names(self.spark, self.path)
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
        all_versions = (
            Version(int(match[1]), not match[2], f"{self.path}/{match[0]}")
            for match in matches
        )
        return sorted(all_versions, reverse=True)

    def _save(self, save_fn: SaveFn, version_number: int, is_whole: bool) -> Version:
        folder = f"{self.path}/{_new_version_name(version_number)}{'' if is_whole else '-changes'}"
        save_fn(folder)
        folders.mark_complete(self.spark, folder)
        return Version(version_number, is_whole, folder)

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            return folders.create_empty_df(self.spark, schema)
        paths = [version.folder for version in versions]
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)


@dataclass(frozen=True)
class SessionFolders:
    """A dataset replaced one session partition at a time: `write=<version>/session_id=<id>`.

    Each session is read from the latest write that contains it. A write is committed once its name
    is in the `log` directory, which a stream can follow to see every change exactly once.
    """

    spark: SparkSession
    path: str

    @property
    def log(self) -> str:
        """The commit log directory, with one file per committed write containing the write's name."""
        return f"{self.path}/log"

    def writes(self) -> list[str]:
        """Return the names of the committed writes."""
        return list(
            filter(
                _VERSION_NAME_PATTERN.fullmatch,
                folders.list_child_names(self.spark, self.log),
            )
        )

    def changed_by(self, write_names: Iterable[str]) -> dict[int, str | None]:
        """Map each session changed by the given writes to its latest path, or None if cleared."""
        version_numbers = {name: _parse_version_number(name) for name in write_names}
        entries = (entry for entry in self._entries() if entry[1] in version_numbers)
        sorted_entries = sorted(entries, key=lambda entry: version_numbers[entry[1]])
        return {
            int(entry[3]): None if entry[2] else entry[0] for entry in sorted_entries
        }

    def current(self) -> dict[int, str]:
        """Return the current partition path of each session that has one."""
        return {
            session_id: path
            for session_id, path in self.changed_by(self.writes()).items()
            if path
        }

    def replace(self, save_fn: SaveFn | None, session_ids: Iterable[int] = ()) -> None:
        """Replace the partitions written by `save_fn`, and clear any others in `session_ids`."""
        name = _new_version_name(
            max(map(_parse_version_number, self.writes()), default=-1) + 1
        )
        folder = f"{self.path}/write={name}"
        session_ids = set(session_ids)
        if save_fn:
            save_fn(folder)
        if session_ids:
            written_sessions = folders.session_folders(self.spark, folder)
            for session_id in session_ids.intersection(self.current()).difference(
                written_sessions
            ):
                folders.touch(self.spark, f"{folder}/_cleared_session_id={session_id}")
        folders.write_marker_file(self.spark, self.log, name)

    def scan(
        self,
        paths: Iterable[str],
        schema: StructType,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the session partitions at `paths`."""
        paths = sorted(paths)
        if not paths:
            return folders.create_empty_df(self.spark, schema)
        df = self.spark.read.load(
            paths, file_format, schema, basePath=self.path, **options
        )
        return df.selectExpr(*schema.names)

    def superseded(self) -> list[str]:
        """List the session partitions that were replaced, cleared or never committed."""
        written_paths = {entry[0] for entry in self._entries() if not entry[2]}
        return sorted(written_paths.difference(self.current().values()))

    def _entries(self) -> list[re.Match]:
        paths = folders.glob(self.spark, f"{self.path}/write=*/*session_id=*")
        return list(filter(None, map(_SESSION_PATH_PATTERN.fullmatch, paths)))


def publish(
    rows: DataFrame, folder: str, name: str, *, by_session: bool = False
) -> DataFrame:
    """Write `rows` as the latest version of the table `name` in `folder`, and read them back."""
    return VersionedTable(rows.sparkSession, f"{folder}/{name}").write(
        rows, by_session=by_session
    )


def _new_version_name(version_number: int) -> str:
    return f"v{version_number:06d}-{uuid.uuid4().hex[:12]}"


def _parse_version_number(name: str) -> int:
    return int(_VERSION_NAME_PATTERN.fullmatch(name)[1])
