"""Bronze: what each source said on each night, as Parquet in ``<table>/ingest_date=<night>``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.frames import literal_frame
from tillhouse.sources.files import Folder, filter_visible_names
from tillhouse.sources.journal import Journal
from tillhouse.sources.schemas import (
    CSV_FEEDS,
    DATE,
    RAW_TABLES,
    TEXT,
    to_string_schema,
)

# Spark includes the same UUID in the name of every part file from a single write.
WRITE_ID_PATTERN = r"^part-\d+-([0-9a-f-]{36})"


def _stored_schema(table: str) -> StructType:
    """Return the storage schema: raw strings for CSV feeds, otherwise the declared schema."""
    if table in CSV_FEEDS:
        return to_string_schema(CSV_FEEDS[table]).add("ingest_date", DATE)
    return RAW_TABLES[table]


def _to_stored_schema(table: str, df: DataFrame) -> DataFrame:
    if table in CSV_FEEDS:
        columns = CSV_FEEDS[table].names
        return df.withColumns({name: df[name].cast("string") for name in columns})
    return df


class Bronze:
    """The raw layer of a lake. Silver can always be rebuilt from it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._reloads = Journal(spark, f"{path}/_reloads")

    def location(self, table: str) -> str:
        """Return the folder containing the table's partitions."""
        return f"{self._folder.path}/{self._folder_name(table)}"

    def has_night(self, table: str, ingest_date: date) -> bool:
        """Return whether a partition exists for ``ingest_date``, even an empty one."""
        return self._folder.has(f"{self._folder_name(table)}/ingest_date={ingest_date}")

    def write_night(self, table: str, ingest_date: date, df: DataFrame) -> None:
        """Overwrite one partition, even if ``df`` is empty, so that retries are idempotent."""
        batch = _to_stored_schema(table, df.drop("ingest_date"))
        batch.write.mode("overwrite").parquet(
            f"{self.location(table)}/ingest_date={ingest_date}"
        )

    def write_nights(self, table: str, df: DataFrame) -> None:
        """Overwrite every ``ingest_date`` partition present in ``df`` in a single write."""
        writer = _to_stored_schema(table, df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy("ingest_date").parquet(
            self.location(table)
        )

    def stored(self, table: str) -> DataFrame:
        """Read all partitions as stored, merging their schemas."""
        folder = self._folder_name(table)
        if table in RAW_TABLES and not filter_visible_names(self._folder.names(folder)):
            return literal_frame(self.spark, [], _stored_schema(table))
        return self.spark.read.parquet(self.location(table), mergeSchema=True)

    def read(self, table: str, *text_columns: str) -> DataFrame:
        """Read all partitions with the declared schema, plus ``text_columns`` (null where absent).

        Filters on ``ingest_date`` prune partitions. A declared table with no batches is empty.
        """
        if table not in RAW_TABLES:
            return self.stored(table)
        schema = StructType(
            [*_stored_schema(table), *[StructField(n, TEXT) for n in text_columns]]
        )
        if not self._folder.has(self._folder_name(table)):
            return _to_declared_schema(table, literal_frame(self.spark, [], schema))
        return _to_declared_schema(
            table, self.spark.read.schema(schema).parquet(self.location(table))
        )

    def stream(self, table: str, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream, adding each row's write ID as the ``delivery`` column.

        Files deleted by a retry are skipped, since their replacements are picked up later.
        """
        reader = self.spark.readStream.schema(_stored_schema(table))
        rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        df = reader.options(ignoreMissingFiles=True, **rate_limit).parquet(
            self.location(table)
        )
        write_id = regexp_extract("_metadata.file_name", WRITE_ID_PATTERN, 1)
        return _to_declared_schema(table, df.withColumn("delivery", write_id))

    def retire(self, *tables: str) -> None:
        """Switch the tables to new folders for a reload. Old partitions stay on disk, unread."""
        with self._reloads.edit() as reload_counts:
            for table in tables:
                reload_counts[table] = reload_counts.get(table, 0) + 1

    def _folder_name(self, table: str) -> str:
        reload_count = self._reloads.read().get(table)
        return f"{table}.reload{reload_count}" if reload_count else table


def _to_declared_schema(table: str, df: DataFrame) -> DataFrame:
    schema = CSV_FEEDS.get(table, ())
    return df.withColumns(
        {field.name: df[field.name].try_cast(field.dataType) for field in schema}
    )
