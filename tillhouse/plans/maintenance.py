"""Maintenance utilities for a table store such as ``<root>/silver``."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import literal_frame
from tillhouse.sources.files import Folder, filter_visible_names
from tillhouse.sources.store import TableStore


def unused_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the folders of superseded versions and uncommitted drafts.

    These are never deleted automatically, because readers may still be using an old version.
    """
    store_folder = Folder(spark, store_dir)
    versions = TableStore(spark, store_dir).snapshot().versions.values()
    referenced_paths = {f"{part}/" for version in versions for part in version.parts}

    def find_unreferenced(folder: str) -> Iterator[str]:
        for entry in (
            f"{folder}{name}/"
            for name in filter_visible_names(store_folder.names(folder))
        ):
            if not any(part.startswith(entry) for part in referenced_paths):
                yield f"{store_folder.path}/{entry}"
            elif entry not in referenced_paths:
                yield from find_unreferenced(entry)

    return literal_frame(
        spark, [[path] for path in find_unreferenced("")], "path string"
    )
