"""Versioned Parquet tables that stay consistent when a load fails or is retried.

Overwriting a Parquet folder deletes its contents first, so a failed job leaves a partial table.
Instead, every write goes to a new folder and is then committed by a small version file listing the
table's folders. Each table supports one writer at a time. Columns prefixed with an underscore are
internal to writers and hidden from other readers.
"""

import json
import time
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from starkiln.sources import change_parts
from starkiln.sources.folders import Folder, OwnFolder
from starkiln.sources.literals import create_literal_df

RETENTION_SETTING = "spark.starkiln.retentionHours"
DEFAULT_RETENTION_HOURS = 7 * 24

FULL_TABLE_PART = "full"
APPEND_PARTITION_SCHEMA = "load_part string"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RELEASES = "_releases"


class Partitioning(NamedTuple):
    """A derived date or integer column that splits a table into replaceable partitions.

    Rows are shuffled into a few large files unless ``presorted`` marks them as already clustered.
    """

    name: str
    kind: str
    value: Column
    presorted: bool = False

    @property
    def ddl(self) -> str:
        return f"{self.name} {self.kind}"


class StagedWrite(NamedTuple):
    """Written data that can be read back but is not part of the table until ``commit``."""

    read: Callable[[], DataFrame]
    commit: Callable[..., None]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. A missing schema means the table does not exist.

    ``table_id`` is stable until the table is dropped, and ``mark`` is the latest writer-defined
    marker. A table with a ``key`` has change parts that are merged on read. A version with a
    ``release`` becomes visible only once that release is committed.
    """

    number: int = 0
    table_id: str | None = None
    schema: str | None = None
    partition_column: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    mark: str | None = None
    key: str | None = None
    release: str | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


class _WriteResult(NamedTuple):
    target: OwnFolder
    schema: StructType
    folders: dict[str, str]
    partition_column: str | None = None
    key: str | None = None


class Table:
    """A versioned table at ``location``; ``register_callback`` publishes it as ``sql_name``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sql_name: str | None = None,
        register_callback: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.sql_name = sql_name
        self._announce = register_callback
        self._versions = Folder(spark, f"{location}/versions")
        self._latest = TableVersion()
        self._drafted: set[OwnFolder] = set()
        self._unused_since: dict[OwnFolder, float | None] = {}

    def version(self) -> TableVersion:
        """Return the latest committed version.

        Version numbers are contiguous, so an exponential search avoids listing the folder.
        """
        latest = self._latest
        number, stride = latest.number, 1
        while stride:
            if self._versions.has(_format_version_filename(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number > latest.number:
            self._latest = latest = self._stored_version(number)
        while latest.release and not self._versions.has(
            f"../../{_RELEASES}/{latest.release}"
        ):
            latest = self._stored_version(latest.number - 1)
        return replace(latest, number=number)

    def exists(self) -> bool:
        return self.version().schema is not None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        version = self.version()
        if version.schema is None:
            self._save(
                TableVersion(
                    version.number + 1, uuid4().hex, schema.toNullable().json()
                )
            )
            self.register()

    def drop(self) -> None:
        """Drop the table, leaving its data files in place; see ``unused_folders``."""
        self._save(TableVersion(self.version().number + 1))

    def read(self, hidden: bool = False) -> DataFrame:
        """Read the current snapshot, isolated from later writes and valid for the retention period."""
        version = self._existing_version()
        if version.key:
            storage_schema = change_parts.with_change_metadata(version.columns)
            change_folders = [
                version.folders[part] for part in self.change_parts(version)
            ]
            rows = self.spark.sql(
                change_parts.merge_on_read_sql(version.columns, version.key),
                stored=self._scan(storage_schema, version.folders.values()),
                changes=self._scan(storage_schema, change_folders),
            )
        else:
            rows = self._scan(version.columns, version.folders.values())
        return rows if hidden else rows.drop(*get_hidden_column_names(version.columns))

    def paths(self, version: TableVersion) -> dict[str, str]:
        """Return the path of each part or partition in ``version``."""
        return {part: self._path(folder) for part, folder in version.folders.items()}

    def draft(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        mark: str | None = None,
    ) -> StagedWrite:
        """Stage a full overwrite of the table."""
        return self._draft(self._write(rows, partitioning), mark=mark)

    def replace(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        mark: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.draft(rows, partitioning, mark).commit()

    def draft_sifted(
        self, rows: DataFrame, reject_col: str, mark: str
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage rows with a null ``reject_col`` struct, and return its fields for rejected rows.

        A single partitioned write separates the two, so an expensive input is computed only once.
        """
        target = self._new_folder()
        rows.withColumn("kept", isnull(reject_col)).write.partitionBy("kept").parquet(
            target.path
        )
        folders = _list_partition_folders(target)
        valid_folders = (
            {FULL_TABLE_PART: folders.pop("true")} if "true" in folders else {}
        )
        rejected_df = self._scan(
            rows.select(reject_col).schema, folders.values()
        ).select(f"{reject_col}.*")
        return (
            self._draft(
                _WriteResult(target, rows.drop(reject_col).schema, valid_folders),
                mark=mark,
            ),
            rejected_df,
        )

    def draft_part(self, rows: DataFrame, part: str) -> StagedWrite:
        """Stage ``rows`` as a named part, replacing any part of the same name on commit."""
        return self._draft(self._write_part(rows, part), replaced={part}, mark=part)

    def append(self, rows: DataFrame, part: str) -> None:
        """Append ``rows`` as a named part. Reusing a name replaces it, so retries are idempotent."""
        self.draft_part(rows, part).commit()

    def append_changes(
        self, changes_df: DataFrame, key: str, is_deleted: Column
    ) -> None:
        """Append upserts and deletes that supersede all earlier rows with the same ``key``."""
        version = self._existing_version()
        rows = change_parts.tag_changes(
            changes_df, version.columns, version.number, is_deleted
        )
        self._commit_changes(rows, key, replaced=[])

    def change_parts(self, version: TableVersion | None = None) -> list[str]:
        parts = (version or self.version()).folders
        return [part for part in parts if part.startswith(change_parts.PREFIX)]

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        """Read the given parts as stored, including superseded rows."""
        version = self._existing_version()
        storage_schema = (
            change_parts.with_change_metadata(version.columns)
            if version.key
            else version.columns
        )
        return self._scan(storage_schema, [version.folders[part] for part in parts])

    def read_partitions(
        self, partitioning: Partitioning, values: Collection
    ) -> DataFrame:
        """Read the given partitions, scanning only their folders."""
        return self.read_parts(
            _format_partition_values(values) & self._cut_by(partitioning).folders.keys()
        )

    def replace_partitions(
        self, rows: DataFrame, partitioning: Partitioning, values: Collection
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving all other files untouched."""
        self._cut_by(partitioning)
        self._draft(
            self._write(rows, partitioning), replaced=_format_partition_values(values)
        ).commit()

    def merge_parts(self, parts: Collection[str], *order_by: str) -> None:
        """Compact appended parts into one with fewer, larger files, optionally sorted."""
        version = self._existing_version()
        rows = self.read_parts(parts)
        rows = rows.orderBy(*order_by) if order_by else rows
        if version.key:
            self._commit_changes(rows, version.key, replaced=parts)
        else:
            merged_part = f"merged-{version.number}"
            self._draft(
                self._write_part(rows, merged_part), replaced={*parts, merged_part}
            ).commit()

    def discard_drafts(self) -> None:
        """Delete this writer's uncommitted staged data, including partial writes."""
        while self._drafted:
            self._drafted.pop().remove()

    def register(self) -> None:
        """Register the current version in the catalog. In-memory catalogs need this at startup."""
        if self._announce and self.exists():
            self._announce()

    def unused_folders(self) -> list[str]:
        """List data folders left by old versions and failed loads, for a retention job to delete."""
        referenced_folders = _get_top_level_folders(self.version())
        entries = Folder(self.spark, self._path("")).entries()
        return [
            self._path(entry.name)
            for entry in entries
            if entry.name not in referenced_folders
        ]

    def _new_folder(self) -> OwnFolder:
        folder = OwnFolder(self.spark, self._path(""))
        self._drafted.add(folder)
        return folder

    def _write(
        self, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> _WriteResult:
        """Write ``rows`` to a new folder, optionally partitioned.

        Rebalancing coalesces small partitions into a few files and splits large ones across tasks.
        """
        target = self._new_folder()
        if partitioning is None:
            rows.write.parquet(target.path)
            return _WriteResult(target, rows.schema, {FULL_TABLE_PART: target.name})
        keyed_df = rows.withColumn(partitioning.name, partitioning.value)
        balanced_df = (
            keyed_df
            if partitioning.presorted
            else keyed_df.hint("rebalance", partitioning.name)
        )
        balanced_df.write.partitionBy(partitioning.name).parquet(target.path)
        return _WriteResult(
            target, rows.schema, _list_partition_folders(target), partitioning.ddl
        )

    def _write_part(self, rows: DataFrame, part: str) -> _WriteResult:
        if self.version().partition_column not in (None, APPEND_PARTITION_SCHEMA):
            raise ValueError(
                f"{self.location} is partitioned; replace its partitions instead"
            )
        write_result = self._write(rows)
        return write_result._replace(
            folders={part: write_result.target.name},
            partition_column=APPEND_PARTITION_SCHEMA,
        )

    def _commit_changes(
        self, rows: DataFrame, key: str, replaced: Collection[str]
    ) -> None:
        version = self.version()
        part = f"{change_parts.PREFIX}{version.number}"
        write_result = self._write_part(rows, part)._replace(
            schema=version.columns, key=key
        )
        self._draft(write_result, replaced={*replaced, part}).commit()

    def _draft(
        self,
        write_result: _WriteResult,
        replaced: set[str] | None = None,
        mark: str | None = None,
    ) -> StagedWrite:
        """Stage a write that overwrites the ``replaced`` parts or partitions (all by default)."""
        if replaced is not None and not write_result.folders.keys() <= replaced:
            raise ValueError(
                f"rows for {self.location} lie outside the replaced partitions"
            )

        def commit(release: str | None = None) -> None:
            previous = self.version()
            removed_parts = previous.folders if replaced is None else replaced
            retained_folders = {
                part: folder
                for part, folder in previous.folders.items()
                if part not in removed_parts
            }
            self._drafted.discard(write_result.target)
            self._unused_since[write_result.target] = None
            self._save(
                TableVersion(
                    number=previous.number + 1,
                    table_id=previous.table_id or uuid4().hex,
                    schema=write_result.schema.toNullable().json(),
                    partition_column=write_result.partition_column,
                    folders=retained_folders | write_result.folders,
                    mark=mark or previous.mark,
                    key=write_result.key,
                    release=release or previous.release,
                )
            )
            if release is None:
                self.register()

        def read() -> DataFrame:
            rows = self._scan(write_result.schema, write_result.folders.values())
            return rows.drop(*get_hidden_column_names(write_result.schema))

        return StagedWrite(cache(read), commit)

    def _save(self, version: TableVersion) -> None:
        self._versions.create_text(
            _format_version_filename(version.number), json.dumps(asdict(version))
        )
        self._latest = version
        self._remove_own_old_folders(
            _get_top_level_folders(version) | _get_top_level_folders(self.version())
        )

    def _remove_own_old_folders(self, referenced_folders: set[str]) -> None:
        """Delete this writer's unreferenced folders after the retention period.

        This limits storage growth for long-running writers while giving readers time to finish.
        """
        retention_hours = float(
            self.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_HOURS))
        )
        now = time.monotonic()
        for folder, unused_since in list(self._unused_since.items()):
            if folder.name in referenced_folders:
                continue
            if unused_since is None:
                self._unused_since[folder] = now
            elif now - unused_since >= 3600 * retention_hours:
                folder.remove()
                del self._unused_since[folder]

    def _stored_version(self, number: int) -> TableVersion:
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._versions.read_text(_format_version_filename(number)))
        )

    def _existing_version(self) -> TableVersion:
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return version

    def _cut_by(self, partitioning: Partitioning) -> TableVersion:
        version = self._existing_version()
        if version.folders and version.partition_column != partitioning.ddl:
            raise ValueError(
                f"{self.location} is not stored by {partitioning.name}; reload it"
            )
        return version

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [self._path(folder) for folder in folders]
        if not paths:
            return create_literal_df(self.spark, [], schema.toNullable())
        return self.spark.read.schema(schema).parquet(*paths)

    def _path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"


def commit_atomically(
    spark: SparkSession, folder: str, staged_writes: Iterable[StagedWrite]
) -> None:
    """Atomically commit staged writes for tables stored directly under ``folder``.

    The new versions share a release ID and become visible only once its marker file is created.
    """
    release = f"{time.time_ns()}_{uuid4().hex[:8]}"
    for staged_write in staged_writes:
        staged_write.commit(release)
    Folder(spark, f"{folder}/{_RELEASES}").create_text(release, "")


def get_hidden_column_names(schema: StructType) -> list[str]:
    return [name for name in schema.names if name.startswith("_")]


def _format_version_filename(number: int) -> str:
    return f"{number:010}.json"


def _list_partition_folders(target: OwnFolder) -> dict[str, str]:
    return {
        name.partition("=")[2]: f"{target.name}/{name}" for name, _ in target.entries()
    }


def _format_partition_values(values: Iterable) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}


def _get_top_level_folders(version: TableVersion) -> set[str]:
    return {folder.split("/")[0] for folder in version.folders.values()}
