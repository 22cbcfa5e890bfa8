"""Versioned sets of Parquet tables with atomic commits and snapshot isolation.

Data is written to new, immutable folders: ``<table>/write=<id>/[<column>=<value>/]``.
Version ``n`` is committed when its manifest, ``_versions/<n>.json``, which lists each table's
folders, is renamed into place. A failed write therefore corrupts nothing, a reader stays on the
version it opened, and an update rewrites only the partitions it replaces. Nothing is deleted:
:meth:`Snapshot.unused_folders` lists what a retention job can remove.

A table that is always fully refreshed can instead alternate between ``<table>/slot-0`` and ``slot-1``.
Each refresh overwrites the inactive slot, including any files left by a failed attempt. This caps
storage at twice the table's size, but a reader's version survives only one further refresh.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from salescube.runtime.actions import create_literal_df
from salescube.runtime.files import Folder
from salescube.runtime.scratch import overwrite_writer

SLOTS = ("slot-0", "slot-1")
WRITE = "write"


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: schema, optional integer partition column, data folders and optional slot."""

    schema: dict
    partition_by: str | None
    folders: list[str]
    slot: str | None = None

    def folders_of(self, partitions: Collection[int] | None) -> list[str]:
        if partitions is None:
            return self.folders
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]


class Snapshot:
    """The tables under a root folder at a given version. Version 0 has no tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        version: int,
        tables: dict[str, StoredTable],
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``partitions`` without listing files in the others."""
        if name not in self:
            raise LookupError(
                f"{self.root.path} has no table {name} at version {self.version}"
            )
        return self._read_folders(name, self.tables[name].folders_of(partitions))

    def register_views(self) -> None:
        """Register each table as a Spark SQL temporary view with the same name."""
        for name in self.tables:
            self[name].createOrReplaceTempView(name)

    def partitions(self, name: str) -> list[int]:
        """Return the sorted partition values of a partitioned table."""
        return sorted(
            {int(folder.rpartition("=")[2]) for folder in self.tables[name].folders}
        )

    def draft(self) -> Draft:
        """Create a draft of the next version based on this snapshot."""
        return Draft(
            self.spark,
            self.root,
            self.version + 1,
            dict(self.tables),
            copy.deepcopy(self.notes),
            base=self,
        )

    def unfinished_draft(self) -> Draft | None:
        """Restore the next version's draft from an interrupted writer's last saved progress, if any."""
        folder = _progress_folder(self.version + 1)
        progress_files = self.root.names(folder)
        if not progress_files:
            return None
        saved_state = _parse_manifest(
            self.root.read_text(f"{folder}/{progress_files[-1]}")
        )
        return Draft(self.spark, self.root, self.version + 1, *saved_state, base=self)

    def unused_folders(self) -> list[str]:
        """List the data folders that this version does not reference and no later version will overwrite."""
        unused = []
        for name, table in self.tables.items():
            existing = [entry for entry in self.root.names(name) if entry not in SLOTS]
            if table.partition_by:
                existing = [
                    f"{write_dir}/{part}"
                    for write_dir in existing
                    for part in self._partition_folders(name, write_dir)
                ]
            unused += [
                f"{self.root.path}/{name}/{folder}"
                for folder in sorted(set(existing) - set(table.folders))
            ]
        return unused

    def _partition_folders(self, name: str, write_dir: str) -> list[str]:
        prefix = f"{self.tables[name].partition_by}="
        return [
            entry
            for entry in self.root.names(f"{name}/{write_dir}")
            if entry.startswith(prefix)
        ]

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name].schema)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        base_path = f"{self.root.path}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            schema.names
        )


class Draft(Snapshot):
    """An uncommitted version, visible only to its writer. Threads may write different tables concurrently."""

    def __init__(self, *args, base: Snapshot):
        super().__init__(*args)
        self.base = base
        self._saving = threading.Lock()

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        use_slots: bool = False,
    ) -> None:
        """Create or replace an empty table. With ``use_slots``, assign it the inactive slot."""
        active_slot = self.base.tables[name].slot if name in self.base else None
        slot = (
            next(slot for slot in SLOTS if slot != active_slot) if use_slots else None
        )
        self.tables[name] = StoredTable(
            schema.toNullable().jsonValue(), partition_by, [], slot
        )

    def append(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Append rows, cast to the table's schema, and return them as stored. Create the table if missing.

        ``options`` are passed to Spark's Parquet writer.
        """
        options = options or {}
        if name not in self:
            self.create(name, df.schema)
        table = self.tables[name]
        path = f"{self.root.path}/{name}"
        typed_df = df.select(
            [col(f.name).cast(f.dataType) for f in StructType.fromJson(table.schema)]
        )
        partition_cols = [table.partition_by] if table.partition_by else []
        if table.slot is None:
            write_dir = f"{WRITE}=v{self.version}-{uuid.uuid4().hex[:12]}"
            typed_df.write.options(**options).parquet(
                f"{path}/{write_dir}", partitionBy=partition_cols
            )
        elif write_count := len({folder.split("/")[1] for folder in table.folders}):
            write_dir = f"{table.slot}/{WRITE}={write_count}"
            overwrite_writer(typed_df, f"{path}/{write_dir}", partition_cols).options(
                **options
            ).parquet(f"{path}/{write_dir}")
        else:
            write_dir, slot_path = f"{table.slot}/{WRITE}=0", f"{path}/{table.slot}"
            overwrite_writer(
                typed_df.withColumn(WRITE, lit(0)), slot_path, [WRITE, *partition_cols]
            ).options(**options).parquet(slot_path)
        new_folders = (
            [f"{write_dir}/{part}" for part in self._partition_folders(name, write_dir)]
            if partition_cols
            else [write_dir]
        )
        new_folders = new_folders if self.root.exists(f"{name}/{write_dir}") else []
        self.tables[name] = replace(table, folders=table.folders + new_folders)
        return self._read_folders(name, new_folders)

    def overwrite(
        self, name: str, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite a table, or only the given partitions. Partitions left empty are dropped."""
        if name in self:
            table = self.tables[name]
            if table.slot:
                raise ValueError(f"{name} lies in a slot; create it anew to replace it")
            superseded = set(table.folders_of(partitions))
            self.tables[name] = replace(
                table, folders=[f for f in table.folders if f not in superseded]
            )
        self.append(name, df)

    def compact(self, most_folders: int = 32) -> None:
        """Compact the smaller folders of each unpartitioned table that has more than ``most_folders`` folders."""
        for name, table in list(self.tables.items()):
            if table.partition_by is None and len(table.folders) > most_folders:
                by_size = sorted(
                    table.folders,
                    key=lambda folder: self.root.size(f"{name}/{folder}"),
                    reverse=True,
                )
                self.tables[name] = replace(table, folders=by_size[: most_folders // 2])
                self.append(
                    name, self._read_folders(name, by_size[most_folders // 2 :])
                )

    def save_progress(self) -> None:
        """Save the draft's manifest so that :meth:`Snapshot.unfinished_draft` can restore it."""
        with self._saving:
            folder = _progress_folder(self.version)
            self.root.create_text(
                f"{folder}/{len(self.root.names(folder)):010d}.json", self._describe()
            )

    def publish(self) -> Snapshot:
        """Commit this version atomically. Raise ``FileExistsError`` if another writer committed it first."""
        manifest_json = self._describe()
        self.root.create_text(_version_file(self.version), manifest_json)
        return Snapshot(
            self.spark, self.root, self.version, *_parse_manifest(manifest_json)
        )

    def _describe(self) -> str:
        # Copy the notes first so they never refer to a concurrent write missing from the serialised tables.
        notes = copy.deepcopy(self.notes)
        return json.dumps(
            {
                "notes": notes,
                "tables": {name: asdict(t) for name, t in dict(self.tables).items()},
            }
        )


def open_snapshot(
    spark: SparkSession, path: str, version: int | None = None
) -> Snapshot:
    """Open the snapshot under ``path`` at ``version``, defaulting to the latest published version."""
    root = Folder(spark, path)
    version = _latest_version(root) if version is None else version
    if version == 0:
        return Snapshot(spark, root, 0, {}, {})
    return Snapshot(
        spark, root, version, *_parse_manifest(root.read_text(_version_file(version)))
    )


def _latest_version(root: Folder) -> int:
    """Find the latest version. Versions are contiguous, so binary search avoids listing a long history."""
    low, high = 0, 1
    while root.exists(_version_file(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if root.exists(_version_file(mid)) else (low, mid)
    return low


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _progress_folder(version: int) -> str:
    return f"_progress/{version:010d}"


def _parse_manifest(manifest_json: str) -> tuple[dict[str, StoredTable], dict]:
    manifest = json.loads(manifest_json)
    return {
        name: StoredTable(**table) for name, table in manifest["tables"].items()
    }, manifest["notes"]
