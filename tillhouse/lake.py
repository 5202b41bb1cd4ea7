"""Directory layout of the data lake."""

import logging
import re
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.scratch import new_scratch_path
from tillhouse.shop import Shop
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.control import ControlTable
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.files import Folder
from tillhouse.sources.journal import Journal
from tillhouse.sources.store import JOURNAL_FOLDER, TableStore

log = logging.getLogger(__name__)

PRODUCTION_TARGET = "gold"

# Table name prefix for held builds, which are stored but not published to readers.
HELD_PREFIX = "held_"


class Lake:
    """Storage for all job output. Defaults to a new, empty lake in the shared scratch directory."""

    AREAS = (
        "bronze",
        "silver",
        "control",
        "runs",
        "typed",
        "streams",
        "models",
        "exports",
    )

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "lake")).rstrip("/")
        if not root:
            log.info("no root was given, so the output goes to %s", self.root)

    def path(self, area: str, *segments: str) -> str:
        """Build a path under one of the lake's ``AREAS``."""
        if area not in self.AREAS:
            raise ValueError(f"a lake has no area {area!r}")
        return "/".join([self.root, area, *segments])

    @cached_property
    def bronze(self) -> Bronze:
        """The raw layer."""
        return Bronze(self.spark, self.path("bronze"))

    @cached_property
    def silver(self) -> TableStore:
        """The cleaned layer."""
        return TableStore(self.spark, self.path("silver"))

    @cached_property
    def control(self) -> ControlTable:
        """The control table of load rules and high-water marks."""
        return ControlTable(self.spark, self.path("control"))

    @cached_property
    def landing_progress(self) -> Journal:
        """The journal tracking the date ``through`` which dated extracts have landed in Bronze."""
        return Journal(self.spark, self.path("bronze", "_landed"))

    def gold(self, target: str = PRODUCTION_TARGET) -> TableStore:
        """Return a target's star schema. Targets share no files, so one can't corrupt another."""
        if target in self.AREAS or not re.fullmatch(r"\w[\w-]*", target):
            raise ValueError(f"{target!r} can't name a Gold target")
        return TableStore(self.spark, f"{self.root}/{target}")

    def targets(self) -> list[str]:
        """List the Gold targets that have been built."""
        root = Folder(self.spark, self.root)
        candidates = [name for name in root.names() if name not in self.AREAS]
        return [name for name in candidates if root.has(f"{name}/{JOURNAL_FOLDER}")]

    def landed(self) -> Shop:
        """Return a ``Shop`` derived only from the Bronze batches."""

        def raise_missing_bronze(table: str) -> DataFrame:
            raise LookupError(f"{self.root} has no Bronze layer to read {table} from")

        if not Folder(self.spark, self.root).has("bronze"):
            return Shop(raise_missing_bronze)
        return Shop(cache(self.bronze.read), delivered=cache(self.bronze.stored))

    def shop(self, target: str | None = None, through: date | None = None) -> Shop:
        """Return a ``Shop`` backed by stored Bronze and Silver, plus Gold if ``target`` is given.

        Reads are pinned to a snapshot of the current commits, so a report never mixes two builds.
        Bronze batches dated after ``through`` are excluded.
        """
        bronze_shop = self.landed().as_of(through) if through else self.landed()
        stores = [self.silver, self.gold(target)] if target else [self.silver]
        snapshots = [store.snapshot() for store in stores]
        # Reading a table that exists only in a held build must raise, not recompute it from Silver.
        snapshot_by_table = {
            name.removeprefix(HELD_PREFIX): snapshot
            for snapshot in snapshots
            for name in snapshot.versions
        }
        return Shop(bronze_shop.raw, snapshot_by_table, bronze_shop.delivered)


def open_shop(
    spark: SparkSession, data_dir: str, target: str | None = PRODUCTION_TARGET
) -> Shop:
    """Open the ``Shop`` at ``data_dir``, either a lake root or a directory of raw extracts.

    Jobs that write Gold pass ``target=None`` to recompute it from Silver.
    """
    if {"bronze", "silver", PRODUCTION_TARGET}.intersection(
        Folder(spark, data_dir).names()
    ):
        return Lake(spark, data_dir).shop(target)
    extracts = Extracts(spark, data_dir)
    return Shop(cache(extracts.read), delivered=cache(extracts.read_checked))
