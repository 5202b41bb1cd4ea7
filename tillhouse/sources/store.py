"""Parquet tables with atomic commits.

Spark can't overwrite a Parquet directory that it is reading, and readers would see a partial
overwrite. Every write therefore goes to a new directory, and a journal lists the directories that
make up each table. A write returns a ``Draft``, which is invisible to readers until committed.
Files are never deleted, so a DataFrame keeps showing the table as of the time it was read.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillhouse.operators.frames import literal_frame
from tillhouse.sources.files import Folder
from tillhouse.sources.journal import Journal
from tillhouse.sources.layouts import PartitionLayout
from tillhouse.sources.schemas import require_schema

JOURNAL_FOLDER = "_journal"
WRITE_COLUMN, SPLIT_COLUMN = "write", "into_table"

# A collection of partition values, or a predicate on the partition column.
PartitionFilter = Collection[int] | Callable[[Column], Column]


@dataclass(frozen=True)
class Draft:
    """A table version whose data files have been written.

    ``parts`` are directories relative to the store's root. If the table has a ``partition`` column,
    each is a partition directory ``<partition>=<number>``.
    """

    table: str
    schema: StructType
    parts: tuple[str, ...]
    partition: str | None = None

    def folder_numbers(self) -> list[int]:
        """Return each part's partition value, or an empty list if the table is unpartitioned."""
        return [int(part.rpartition("=")[2]) for part in self.parts if self.partition]

    def only(self, partitions: Collection[int]) -> "Draft":
        """Return this version pruned to the given partitions, or unchanged if unpartitioned."""
        parts = [
            part
            for part, value in zip(self.parts, self.folder_numbers())
            if value in partitions
        ]
        return replace(self, parts=tuple(parts)) if self.partition else self


@dataclass(frozen=True)
class Snapshot:
    """A store's tables and commit metadata as of one commit, unaffected by later commits."""

    store: "TableStore"
    versions: Mapping[str, Draft]
    notes: Mapping[str, object]

    def read(
        self,
        table: str,
        like: DataFrame | None = None,
        folders: PartitionFilter | None = None,
    ) -> DataFrame:
        """Read a table as of this snapshot.

        A missing table is read as empty with the schema of ``like``, or raises without ``like``.
        """
        if table in self.versions:
            return self.store.preview(self.versions[table], folders)
        if like is None:
            raise LookupError(f"{self.store.path} holds no table {table}")
        return literal_frame(self.store.spark, [], like.schema)


class TableStore:
    """A group of tables under one root directory, with a single writer process."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/{JOURNAL_FOLDER}")

    # Reading

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        state = self._journal.read()
        versions = {
            table: Draft(
                table,
                StructType.fromJson(entry["schema"]),
                tuple(entry["parts"]),
                entry.get("partition"),
            )
            for table, entry in state.get("tables", {}).items()
        }
        return Snapshot(self, versions, state.get("notes", {}))

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return sorted(self.snapshot().versions)

    def notes(self) -> Mapping[str, object]:
        """Return the metadata recorded with commits."""
        return self.snapshot().notes

    def read(
        self,
        table: str,
        like: DataFrame | None = None,
        folders: PartitionFilter | None = None,
    ) -> DataFrame:
        """Read the latest committed version of a table.

        A missing table is read as empty with the schema of ``like``, or raises without ``like``.
        """
        return self.snapshot().read(table, like, folders)

    def preview(
        self, draft: Draft, folders: PartitionFilter | None = None
    ) -> DataFrame:
        """Return the rows that readers will see once the draft is committed.

        ``folders`` prunes partitions. An unpartitioned table is read in full.
        """
        if isinstance(folders, Collection):
            return self.preview(draft.only(folders))
        if not draft.parts:
            return literal_frame(self.spark, [], draft.schema)
        paths = [f"{self.path}/{part}" for part in draft.parts]
        if not (folders and draft.partition):
            return self.spark.read.schema(draft.schema).parquet(*paths)
        base, *parent_dirs, _ = draft.parts[0].split("/")
        parent_fields = [
            StructField(directory.partition("=")[0], StringType())
            for directory in parent_dirs
        ]
        schema = StructType(
            [*draft.schema, *parent_fields, StructField(draft.partition, LongType())]
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{base}"
        )
        rows = reader.parquet(*paths)
        return rows.filter(folders(col(draft.partition))).select(*draft.schema.names)

    # Writing drafts

    def replace(
        self, table: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> Draft:
        """Write a draft containing only ``rows``, partitioned by ``layout`` if given."""
        folder = _new_folder(table)
        if layout:
            layout.gathered(rows).write.partitionBy(layout.name).parquet(
                f"{self.path}/{folder}"
            )
        else:
            rows.write.parquet(f"{self.path}/{folder}")
        return self._written(table, rows.schema, folder, layout)

    def split(
        self,
        rows: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
        layout: PartitionLayout | None = None,
    ) -> list[Draft]:
        """Write replacement drafts for several tables in one pass over ``rows``, without a shuffle.

        ``destination`` gives each row's target table, and ``table_columns`` each table's columns.
        """
        folder = _new_folder(next(iter(table_columns)))
        partition_cols = {SPLIT_COLUMN: destination} | (
            {layout.name: layout.number} if layout else {}
        )
        rows.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{folder}"
        )
        return [
            self._written(
                table,
                StructType([rows.schema[name] for name in columns]),
                f"{folder}/{SPLIT_COLUMN}={table}",
                layout,
            )
            for table, columns in table_columns.items()
        ]

    def extend(self, draft: Draft, stale: Collection[int] = ()) -> Draft:
        """Combine a draft with the committed version, minus the latter's ``stale`` partitions."""
        current = self.snapshot().versions.get(draft.table)
        if current is None:
            return draft
        require_schema(draft.table, draft.schema, current.schema)
        if current.partition != draft.partition:
            raise ValueError(
                f"{draft.table} is stored in another layout; rebuild it first"
            )
        retained = current.only(set(current.folder_numbers()).difference(stale))
        return replace(current, parts=retained.parts + draft.parts)

    def append(
        self, table: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> Draft:
        """Write a draft that appends ``rows`` to the committed table."""
        return self.extend(self.replace(table, rows, layout))

    def rewrite(
        self,
        table: str,
        layout: PartitionLayout,
        stale: Collection[int],
        merge_fn: Callable[[DataFrame], DataFrame],
        like: DataFrame | None = None,
    ) -> Draft:
        """Write a draft that replaces only the ``stale`` partitions.

        ``merge_fn`` receives their rows and returns the replacement, which may also include new
        rows for other partitions. A missing table is read as empty with the schema of ``like``. A
        table that is not yet partitioned is rewritten in full.
        """
        current = self.snapshot().versions.get(table)
        draft = self.replace(table, merge_fn(self.read(table, like, stale)), layout)
        return self.extend(draft, stale) if current and current.partition else draft

    # Committing

    def commit(
        self, *drafts: Draft, retired: Collection[str] = (), **notes: object
    ) -> None:
        """Atomically publish the drafts and record ``notes`` as commit metadata.

        The tables and notes named in ``retired`` are unregistered first. Their files are kept.
        """
        with self._journal.edit() as state:
            for section in ("tables", "notes"):
                entries = state.get(section, {})
                state[section] = {
                    name: entries[name] for name in entries if name not in retired
                }
            state["notes"].update(notes)
            for draft in drafts:
                state["tables"][draft.table] = {
                    "schema": draft.schema.jsonValue(),
                    "parts": draft.parts,
                    "partition": draft.partition,
                }

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace one table, commit it and read it back."""
        draft = self.replace(table, rows)
        self.commit(draft)
        return self.preview(draft)

    def retire_all(self) -> None:
        """Unregister all tables and commit metadata without deleting any files."""
        snapshot = self.snapshot()
        self.commit(retired=[*snapshot.versions, *snapshot.notes])

    def _written(
        self,
        table: str,
        schema: StructType,
        folder: str,
        layout: PartitionLayout | None,
    ) -> Draft:
        names = Folder(self.spark, self.path).names(folder)
        if not layout:
            return Draft(table, schema.toNullable(), (folder,) if names else ())
        parts = tuple(
            f"{folder}/{name}" for name in names if name.startswith(f"{layout.name}=")
        )
        return Draft(table, schema.toNullable(), parts, layout.name)


def _new_folder(table: str) -> str:
    return f"{table}/{WRITE_COLUMN}={uuid.uuid4().hex}"
