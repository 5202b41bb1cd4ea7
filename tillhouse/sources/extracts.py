"""A folder of raw extracts: one Parquet dataset per input, named ``<table>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.nights import list_ingest_dates
from tillhouse.sources.control import LoadRule
from tillhouse.sources.schemas import DATABASE_TABLES, INPUT_SCHEMAS, require_schema


class Extracts:
    """Reader for raw extracts. Can also replace the shop's database as an ingestion source."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, table: str) -> DataFrame:
        """Read an input with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )

    def read_checked(self, table: str) -> DataFrame:
        """Read all columns of an input and validate that it contains the declared ones."""
        df = self.spark.read.parquet(f"{self.path}/{table}.parquet")
        require_schema(table, df.schema, INPUT_SCHEMAS[table])
        return df

    def schema_of(self, rule: LoadRule) -> StructType | None:
        """Return the declared schema of the rule's table, or None if it is not a database table."""
        return DATABASE_TABLES.get(rule.table_name)

    def extract(self, rule: LoadRule, after: datetime) -> DataFrame:
        """Extract the rows changed since ``after``, or the latest snapshot for a full load."""
        df = self.read_checked(rule.table_name)
        if rule.is_incremental:
            predicate = col(rule.watermark_column) > timestamp_literal(after)
        else:
            predicate = col("ingest_date").isin(list_ingest_dates([df])[-1:])
        return df.filter(predicate).drop("ingest_date")
