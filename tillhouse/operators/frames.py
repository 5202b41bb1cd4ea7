"""Helpers for creating, unioning and counting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to scan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row, without a join."""
    unioned = union_by_name(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Return a generator that expands each input row into the given rows of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def count_table_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_col: str = "row_count"
) -> DataFrame:
    """Return each ``table_name`` and its row count, including empty tables, in a single shuffle."""
    zeros = literal_frame(
        spark, [(table, 0) for table in tables], "table_name string, tally int"
    )
    ones = [
        df.select(lit(table).alias("table_name"), lit(1).alias("tally"))
        for table, df in tables.items()
    ]
    return (
        union_by_name([zeros, *ones])
        .groupBy("table_name")
        .agg(F.sum("tally").alias(output_col))
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
