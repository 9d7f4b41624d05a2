"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and each commit adds a numbered JSON manifest listing the folders
of each table. Readers use the latest manifest, so partial loads are never visible and a failed job
needs no recovery. Data is never overwritten or deleted.

Large tables that are upserted by key are hash-bucketed on that key, with one folder per bucket. An
upsert then reads and writes only the buckets containing its keys.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rosterlake.operators.joins import union_all
from rosterlake.operators.sieve import is_large, semi_join, anti_join
from rosterlake.session import run_concurrently
from rosterlake.sources.files import Location
from rosterlake.sources.parquet import MAX_OPEN_FILES, write_parquet

# Target bucket size. A table is rebucketed once its buckets grow to several times this size.
BUCKET_BYTES = 64 << 20
_MAX_BUCKET_GROWTH = 4
# Upserts are stored as merge-on-read patches, and compacted above this fraction of the base size.
_MAX_PATCH_SHARE = 0.25
MAX_APPENDED_FOLDERS = 64

_BUCKET = "key_bucket"
_PART = "table_part"
# Marker columns written by an upsert, flagging key-only rows (tombstones) and incoming rows.
_IS_KEY_ROW = "_is_key_row"
_IS_NEW = "_is_new"


@dataclass(frozen=True)
class _Table:
    """A manifest entry describing a table's schema and storage layout.

    Rows in `patches` supersede base rows with the same key. `compacted` maps each compacted folder
    to a store version that already contained all of its rows.
    """

    schema: dict[str, Any]
    folders: list[str]
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    buckets: int = 1
    compacted: dict[str, int] = field(default_factory=dict)

    def bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.buckets))

    def only(self, predicate: Callable[[str], bool]) -> _Table:
        folders, patches = (
            list(filter(predicate, dirs)) for dirs in (self.folders, self.patches)
        )
        return replace(self, folders=folders, patches=patches)

    def split(self, keys: DataFrame) -> tuple[_Table, _Table]:
        """Split the table into the buckets that `keys` hash to and the remaining buckets."""
        if self.buckets == 1:
            return self, self.only(lambda _: False)
        names = {
            f"{_BUCKET}={row[0]}"
            for row in keys.select(self.bucket()).distinct().collect()
        }

        def is_affected(folder: str) -> bool:
            return folder.rpartition("/")[2] in names

        return self.only(is_affected), self.only(lambda folder: not is_affected(folder))


class Store:
    """A snapshot of the tables under a root folder at a given commit.

    Changes are visible through this instance immediately, and to other readers after `commit`.
    Supports any number of concurrent readers, but only one writer at a time.

    Attributes:
        version: The commit version that this instance reads; 0 before the first commit.
        notes: Commit metadata recorded by writers, with the latest value for each key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, folder)
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _Table(**entry) for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later changes do not affect the returned DataFrame."""
        return self._rows(self._table(name))

    def read_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Read rows matching `keys`, scanning only their buckets. Upserts must use the same key."""
        affected, _ = self._table(name).split(keys)
        return semi_join(self._rows(affected), keys)

    def read_appended(self, name: str, since: Store) -> DataFrame:
        """Read the rows appended or attached to a table after the `since` snapshot."""
        table = self._table(name)
        compacted = (
            path
            for path, version in table.compacted.items()
            if version <= since.version
        )
        excluded = {*since._folders(name), *compacted}
        return self._scan(
            table, [folder for folder in table.folders if folder not in excluded]
        )

    def sole_folder(self, name: str) -> str | None:
        """Return the table's folder if it has exactly one and no patches, otherwise None."""
        table = self._table(name)
        return (
            table.folders[0] if len(table.folders) == 1 and not table.patches else None
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with `rows` and return the stored table."""
        self._tables[name] = _Table(rows.schema.jsonValue(), [self._write(name, rows)])
        return self.read(name)

    def replace_split(
        self,
        rows: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace several tables in one pass, routing rows by `table_name`.

        Each table gets the columns listed for it in `columns_by_table`.
        """
        routed = rows.withColumn(_PART, table_name)
        folder = self._write(
            next(iter(columns_by_table)), routed, [_PART, *partition_by]
        )
        for name, columns in columns_by_table.items():
            path = f"{folder}/{_PART}={name}"
            empty_df = rows.select(*columns).where(lit(False))
            if not Location(self.spark, path).exists():
                empty_df.write.parquet(path)
            self._tables[name] = _Table(empty_df.schema.jsonValue(), [path])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table. Not supported for partitioned or upserted tables."""
        self._add_folder(name, rows.schema, self._write(name, rows))

    def compact(self, name: str, up_to: Store | None = None) -> None:
        """Compact the smaller half of an append-only table's folders once there are too many.

        Attached data is never compacted. Neither are rows added after `up_to`, which keeps
        `read_appended` exact from that version on. From earlier versions it may repeat rows.
        """
        table = self._table(name)
        snapshot_folders = set((up_to or self)._folders(name))
        managed = [
            path for path in table.folders if path.startswith(f"{self._root}/{name}/")
        ]
        eligible = [folder for folder in managed if folder in snapshot_folders]
        if len(eligible) <= MAX_APPENDED_FOLDERS:
            return
        smallest = sorted(eligible, key=lambda path: self._size([path]))[
            : len(eligible) // 2 + 1
        ]
        merged = self._write(name, self._scan(table, smallest).hint("rebalance"))
        versions = {
            **table.compacted,
            merged: up_to.version if up_to else self.version + 1,
        }
        folders = [
            folder for folder in (*table.folders, merged) if folder not in smallest
        ]
        compacted = {
            folder: versions[folder] for folder in folders if folder in versions
        }
        self._tables[name] = replace(table, folders=folders, compacted=compacted)

    def attach(self, name: str, path: str, schema: str) -> None:
        """Add existing Parquet data to a table without copying it. No-op if already attached."""
        folder = str(Location(self.spark, path))
        if folder not in self._folders(name):
            self._add_folder(name, StructType.fromDDL(schema), folder)

    def upsert(self, name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Upsert `rows` for the distinct `keys` and return the new rows as stored.

        A key may have any number of new rows; a key with none is deleted. Unaffected buckets are
        neither read nor written, unless the table has grown enough to need rebucketing.
        """
        if name not in self:
            return self.replace(name, rows)
        affected, other = self._split_into_small_buckets(name, keys)
        new_rows = rows.withColumn(_IS_NEW, lit(True))
        if self._size(affected.patches) > _MAX_PATCH_SHARE * self._size(
            affected.folders
        ):
            unchanged_rows = anti_join(self._rows(affected), keys)
            new_paths = self._write_buckets(
                name, affected, union_all([new_rows, unchanged_rows])
            )
            self._tables[name] = replace(other, folders=other.folders + new_paths)
        else:
            patch_dfs = [new_rows, keys.withColumn(_IS_KEY_ROW, lit(True))]
            if affected.patches:
                existing_patches = self._scan(affected, affected.patches, _IS_KEY_ROW)
                patch_dfs.append(anti_join(existing_patches, keys))
            new_paths = self._write_buckets(
                name, affected, union_all(patch_dfs), like=keys
            )
            folders = other.folders + affected.folders
            self._tables[name] = replace(
                other, folders=folders, patches=other.patches + new_paths
            )
        return self._scan(affected, new_paths, _IS_NEW).where(_IS_NEW).drop(_IS_NEW)

    def commit(self, **notes: Any) -> None:
        """Commit all changes atomically. Raises FileExistsError on a conflicting commit."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        self.notes = {**self.notes, **notes}
        manifest_json = json.dumps({"notes": self.notes, "tables": tables})
        self._commit_file(self.version + 1).create_text(manifest_json)
        self.version += 1

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.append(name, tables[name]), tables
        )

    def unused_folders(self, since_version: int) -> list[str]:
        """List folders unreferenced by commits from `since_version` on, including failed writes."""
        used = {
            folder
            for version in range(since_version, self.version + 1)
            for table in Store(self.spark, str(self._root), version)._tables.values()
            for folder in (*table.folders, *table.patches)
        }
        used_parents = {folder.rpartition("/")[0] for folder in used}
        table_dirs = [self._root / name for name in self._tables]
        data_dirs = (
            f"{parent}/{child}" for parent in table_dirs for child in parent.names()
        )
        candidates = (
            self._subfolders(d) if d in used_parents else [d] for d in data_dirs
        )
        return [
            folder for folders in candidates for folder in folders if folder not in used
        ]

    def _table(self, name: str) -> _Table:
        if name not in self:
            raise LookupError(f"{self._root} holds no table {name!r}")
        return self._tables[name]

    def _folders(self, name: str) -> list[str]:
        return self._tables[name].folders if name in self else []

    def _add_folder(self, name: str, schema: StructType, folder: str) -> None:
        compacted = self._tables[name].compacted if name in self else {}
        folders = [*self._folders(name), folder]
        self._tables[name] = _Table(schema.jsonValue(), folders, compacted=compacted)

    def _rows(self, table: _Table) -> DataFrame:
        base_df = self._scan(table, table.folders)
        if not table.patches:
            return base_df
        patch_df = self._scan(table, table.patches, _IS_KEY_ROW)
        unchanged = anti_join(base_df, patch_df.where(_IS_KEY_ROW).select(table.key))
        return union_all([unchanged, patch_df.where(isnull(_IS_KEY_ROW))]).select(
            base_df.columns
        )

    def _scan(
        self, table: _Table, folders: Sequence[str], marker: str | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if marker:
            schema = schema.add(marker, "boolean")
        return self.spark.read.schema(schema).parquet(*folders).select(schema.names)

    def _split_into_small_buckets(
        self, name: str, keys: DataFrame
    ) -> tuple[_Table, _Table]:
        table = replace(self._table(name), key=keys.columns)
        affected, other = table.split(keys)
        mean_size = self._size(affected.folders) // max(len(affected.folders), 1)
        if mean_size <= _MAX_BUCKET_GROWTH * BUCKET_BYTES:
            return affected, other
        rebucketed = replace(
            table, patches=[], buckets=table.buckets * mean_size // BUCKET_BYTES
        )
        folders = self._write_buckets(name, rebucketed, self._rows(table))
        return replace(rebucketed, folders=folders).split(keys)

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{self._root}/{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        write_parquet(rows, folder, partition_by)
        return folder

    def _write_buckets(
        self, name: str, layout: _Table, rows: DataFrame, like: DataFrame | None = None
    ) -> list[str]:
        """Write rows to hash buckets, estimating their size from `like` or the existing buckets.

        Large writes to few buckets skip the shuffle, as each task can fill a file per bucket.
        """
        if layout.buckets == 1:
            return [self._write(name, rows)]
        bucketed = rows.withColumn(_BUCKET, layout.bucket())
        like = self._scan(layout, layout.folders) if like is None else like
        if layout.buckets > MAX_OPEN_FILES or not is_large(like):
            bucketed = bucketed.hint("rebalance", _BUCKET)
        return self._subfolders(self._write(name, bucketed, [_BUCKET]))

    def _subfolders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, folder).names()
            if "=" in name
        ]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(Location(self.spark, folder).size() for folder in folders)

    def _commit_file(self, version: int) -> Location:
        return self._root / f"_commits/{version:08d}.json"

    def _newest_version(self) -> int:
        names = [
            name for name in (self._root / "_commits").names() if name.endswith(".json")
        ]
        return int(names[-1].removesuffix(".json")) if names else 0
