"""Shared corpus helpers for reading tables, matching words, document keys, folds and sharding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, struct, xxhash64

from tillhouse.sources.files import resolve_hadoop_path

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning if it is too small to give each core a split."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    num_splits = (
        file_system.getContentSummary(hadoop_path).getLength() // MIN_SPLIT_BYTES
    )
    return df if num_splits >= parallelism else df.repartition(parallelism)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Encode a text column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(col_name).cast("binary")


def long_id(col_name: str = "doc_id") -> Column:
    """Cast an integer id column of any width to bigint."""
    return col(col_name).cast("bigint").alias(col_name)


def document_key(*extra_cols: str) -> Column:
    """Build a composite key of id and text checksum, since ids may be duplicated or null."""
    return struct(long_id(), F.hash(text_bytes()).alias("checksum"), *extra_cols)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def compute_shard_count(df: DataFrame, row_size: Column, target_shard_size: int) -> int:
    """Return the number of shards needed to keep shard size bounded as the table grows."""
    return int(df.agg(F.sum(row_size)).first()[0] or 0) // target_shard_size + 1


def assign_shard(num_shards: int | Column, *keys: str | Column) -> Column:
    """Assign a shard by hashing the keys, which is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_shards)).alias("shard")
