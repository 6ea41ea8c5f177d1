"""A Parquet table store with atomic, manifest-based commits.

Spark's overwrite deletes the old files before the new ones exist, so a job that fails midway leaves readers
with no data. Here every write goes to a new folder, and a small versioned manifest then lists the folders that
make up each table. One manifest atomically commits multiple tables and a job's progress metadata (``notes``).

A table may be divided into slices (logical partitions, such as one per school year and window) that a job
overwrites selectively, or it may be a change log that a stream appends to. A store supports one writer at a time.
Files from earlier runs are never deleted: ``superseded_folders`` lists what a retention policy can remove.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    isnull,
    lit,
    month,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from chalkline.operators.combine import create_literal_df, filter_by_keys
from chalkline.operators.latest import latest
from chalkline.session import get_parquet_codec, map_in_parallel
from chalkline.sources.files import FileSystem

# Boolean column that marks a change record as a delete of its key.
TOMBSTONE_COLUMN = "_is_gone"

_WHOLE_TABLE_LABEL = ""
_SLICE_COLUMN = "slice"
_MIN_TASKS_PER_SLICE = 4
_VERSION_COLUMN = "_version"
_COMPACTION_MARKER = "-m"


def _null_safe_hash(columns: Sequence[str]) -> Column:
    return xxhash64(*(part for name in columns for part in (isnull(name), name)))


def slice_label(*columns: str) -> Column:
    """Build a folder name for each combination of values in the string ``columns``.

    A hash follows the readable prefix to distinguish values that could collide on a file system: null versus
    empty string, and differences in case or whitespace.
    """
    prefix = regexp_replace(
        substring(concat_ws("_", *columns), 1, 60), "[^0-9A-Za-z-]", "_"
    )
    return concat_ws("_", prefix, F.hex(_null_safe_hash(columns)))


def relative_file_path() -> Column:
    """Return the source file path of a row in a sliced table, relative to the store root."""
    return substring_index("_metadata.file_path", "/", -4)


def month_label(time_column: Column | str) -> Column:
    """Return the calendar month as a ``yyyyMM`` slice label."""
    return (year(time_column) * 100 + month(time_column)).cast("string")


@dataclass(frozen=True)
class Table:
    """Metadata for one table version: its schema and the folders or files in each slice.

    A table with a ``key`` is a change log. ``partitions`` maps each partition column to its value in each
    partition folder.
    """

    schema: dict[str, Any]
    slices: dict[str, list[str]]
    key: list[str] = field(default_factory=list)
    partitions: dict[str, dict[str, str | None]] = field(default_factory=dict)


def _compaction_level(folder: str) -> int:
    """Return the number of times a folder's rows have been compacted."""
    return folder.split("/")[1].count(_COMPACTION_MARKER)


class Store:
    """A snapshot of the tables under one root folder, as of when this instance was created or last published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.tables: dict[str, Table] = {}
        self.notes: dict[str, Any] = {}
        self._files = FileSystem(spark)
        self._codec = get_parquet_codec(spark)
        self._written_here: set[str] = set()
        if latest_manifest_path := self._files.last_match(
            f"{self.root}/_manifests/*.json"
        ):
            manifest = json.loads(self._files.read_text(latest_manifest_path))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: Table(**table) for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def _new_folder(self, name: str, suffix: str = "") -> str:
        self._written_here.add(folder_name := f"{uuid.uuid4().hex}{suffix}")
        return f"{name}/{folder_name}"

    def read(
        self,
        name: str,
        labels: Collection[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a published table, optionally filtered by slice ``labels`` and by ``keys``."""
        if name not in self:
            raise KeyError(f"No table {name} has been published in {self.root}")
        return self.open(self.tables[name], labels, keys)

    def open(
        self,
        table: Table,
        labels: Collection[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table version, whether published or still a draft."""
        selected_labels = (
            table.slices
            if labels is None
            else sorted(table.slices.keys() & set(labels))
        )
        df = self._scan(
            table,
            [folder for label in selected_labels for folder in table.slices[label]],
        )
        if keys is not None:
            df = filter_by_keys(df, keys)
        return (
            latest(df, table.key, [_VERSION_COLUMN])
            .filter(~col(TOMBSTONE_COLUMN))
            .drop(_VERSION_COLUMN, TOMBSTONE_COLUMN)
            if table.key
            else df
        )

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not folders:
            return create_literal_df(self.spark, [], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )
        # Derive these columns from the folder name so that filters on them enable partition pruning.
        partition_exprs = {
            name: from_json(lit(json.dumps(values)), "map<string, string>")[
                col(_SLICE_COLUMN).cast("string")
            ]
            for name, values in table.partitions.items()
            if values
        }
        return (
            df.withColumns(partition_exprs).drop(_SLICE_COLUMN)
            if partition_exprs
            else df
        )

    def draft(
        self, name: str, df: DataFrame, partitioned_by: Sequence[str] = ()
    ) -> Table:
        """Stage a new version of a whole table. It is not visible to readers until published."""
        folder, partitions = self._new_folder(name), {}
        if partitioned_by:
            labelled_df = df.withColumn(_SLICE_COLUMN, _null_safe_hash(partitioned_by))
            path = f"{self.root}/{folder}"
            labelled_df.write.partitionBy(_SLICE_COLUMN).parquet(
                path, compression=self._codec
            )
            # These columns are constant in each file, so reading them back is cheaper than observing every row.
            written_df = (
                self.spark.read.schema(labelled_df.schema)
                .parquet(path)
                .select(_SLICE_COLUMN, *partitioned_by)
            )
            partition_rows = [
                (str(label), *values)
                for label, *values in written_df.distinct().collect()
            ]
            partitions = {
                column: {row[0]: row[i] for row in partition_rows}
                for i, column in enumerate(partitioned_by, 1)
            }
        else:
            df.write.parquet(f"{self.root}/{folder}", compression=self._codec)
        return Table(
            df.schema.jsonValue(), {_WHOLE_TABLE_LABEL: [folder]}, partitions=partitions
        )

    def draft_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Table]:
        """Stage several whole tables in parallel."""
        return map_in_parallel(
            self.spark, lambda name: self.draft(name, tables[name]), tables
        )

    def draft_slices(
        self,
        name: str,
        df: DataFrame,
        label: Column,
        replacing: Collection[str] = (),
        base: Table | None = None,
    ) -> Table:
        """Stage a version of a sliced table that drops the slices in ``replacing`` and appends ``df``.

        All other slices of ``base`` (the published version by default) keep their files. New rows are rebalanced
        so that a slice's file count scales with its size, and sorted by the first column to speed up lookups.
        """
        folder, base = self._new_folder(name), base or self.tables.get(name)
        salt = pmod(xxhash64(*df.columns[:2]), lit(_MIN_TASKS_PER_SLICE))
        labelled_df = (
            df.withColumns({_SLICE_COLUMN: label, "_lane": salt})
            .hint("rebalance", _SLICE_COLUMN, "_lane")
            .drop("_lane")
        )
        sorted_df = labelled_df.sortWithinPartitions(_SLICE_COLUMN, df.columns[0])
        sorted_df.write.partitionBy(_SLICE_COLUMN).parquet(
            f"{self.root}/{folder}", compression=self._codec
        )
        slices = {
            base_label: list(paths)
            for base_label, paths in (base.slices if base else {}).items()
            if base_label not in replacing
        }
        for entry in self._files.entries(f"{self.root}/{folder}"):
            slices.setdefault(entry.name.removeprefix(f"{_SLICE_COLUMN}="), []).append(
                f"{folder}/{entry.name}"
            )
        return Table(df.schema.jsonValue(), slices)

    def split_off(self, name: str, files: Collection[str]) -> tuple[DataFrame, Table]:
        """Return the rows in ``files`` (paths from ``relative_file_path``) and the sliced table without those files."""
        table, files = self.tables[name], set(files)
        files_by_folder = {
            folder: [
                f"{folder}/{entry.name}"
                for entry in self._files.entries(f"{self.root}/{folder}")
            ]
            for folder in {file.rpartition("/")[0] for file in files}
        }
        slices = {
            label: remaining_paths
            for label, paths in table.slices.items()
            if (
                remaining_paths := [
                    file
                    for path in paths
                    for file in files_by_folder.get(path, [path])
                    if file not in files
                ]
            )
        }
        return self._scan(table, sorted(files)), replace(table, slices=slices)

    def draft_append(self, name: str, df: DataFrame) -> Table:
        """Stage a version of an unsliced table that appends ``df`` to the published data."""
        return self.appended(name, self.draft(name, df))

    def appended(self, name: str, draft: Table) -> Table:
        """Return a version of an unsliced table that appends an existing ``draft`` to the published data."""
        existing_folders = (
            self.tables[name].slices[_WHOLE_TABLE_LABEL] if name in self else []
        )
        return Table(
            draft.schema,
            {_WHOLE_TABLE_LABEL: existing_folders + draft.slices[_WHOLE_TABLE_LABEL]},
        )

    def draft_changes(self, name: str, df: DataFrame, key: Sequence[str]) -> Table:
        """Stage upserts from ``df`` (one row per ``key``), deleting keys where ``TOMBSTONE_COLUMN`` is true.

        This is merge-on-read: only the changes are written, nothing is read, and readers take the latest per key.
        """
        changes = df.withColumn(_VERSION_COLUMN, lit(self.version).cast("bigint"))
        return replace(
            self.draft_append(
                name, changes.hint("rebalance").sortWithinPartitions(*key)
            ),
            key=list(key),
        )

    def publish(self, drafts: Mapping[str, Table], **notes: Any) -> None:
        """Atomically commit the drafts and notes. Fails if another writer has published since this snapshot."""
        version = self.version + 1
        tables = self.tables | dict(drafts)
        notes = self.notes | notes
        manifest = {
            "version": version,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "notes": notes,
        }
        with self._files.create(f"{self.root}/_manifests/{version:012}.json") as stream:
            stream.write(json.dumps(manifest).encode())
        self.version, self.tables, self.notes = version, tables, notes

    def require_settings(self, **settings: Any) -> None:
        """Record the settings that a job's stored state depends on, raising if they differ from an earlier run's."""
        stored_settings = {
            name: self.notes[name] for name in settings if name in self.notes
        }
        if not stored_settings:
            self.publish({}, **settings)
        elif stored_settings != settings:
            raise ValueError(
                f"{self.root} was started with {stored_settings}; use a new folder for {settings}"
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table with ``df`` and return the published table."""
        self.publish({name: self.draft(name, df)})
        return self.read(name)

    def compact(self, name: str, max_folders: int = 15) -> None:
        """Within each slice, merge the folders of any compaction level that has more than ``max_folders``.

        Tiered compaction avoids rewriting large old folders along with small new ones, so a row is rewritten only
        a logarithmic number of times. Compacting a change log also drops superseded rows.
        """
        table, slices = self.tables[name], {}
        for label, folders in table.slices.items():
            slices[label] = []
            for level, level_folders in groupby(
                sorted(folders, key=_compaction_level, reverse=True), _compaction_level
            ):
                level_folders = list(level_folders)
                if len(level_folders) > max_folders:
                    df = self._scan(table, level_folders)
                    df = latest(df, table.key, [_VERSION_COLUMN]) if table.key else df
                    level_folders = [
                        self._new_folder(name, _COMPACTION_MARKER * (level + 1))
                    ]
                    df = df.sortWithinPartitions(table.key or df.columns[:1])
                    df.write.parquet(
                        f"{self.root}/{level_folders[0]}", compression=self._codec
                    )
                slices[label] += level_folders
        if slices != table.slices:
            self.publish({name: replace(table, slices=slices)})

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from older versions and abandoned drafts. Call only while no job is writing."""
        referenced_folders = {
            tuple(folder.split("/")[:2])
            for table in self.tables.values()
            for folders in table.slices.values()
            for folder in folders
        }
        return [
            entry.path
            for name in sorted(self.tables)
            for entry in self._files.entries(f"{self.root}/{name}")
            if (name, entry.name) not in referenced_folders
        ]

    def discard_own_superseded(self) -> None:
        """Delete only the superseded folders that this instance wrote."""
        for folder in self.superseded_folders():
            if folder.rpartition("/")[2] in self._written_here:
                self._files.remove_own(folder)
