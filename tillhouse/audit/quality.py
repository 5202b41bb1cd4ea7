"""Data quality log reports and source database constraint checks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    regexp_replace,
    when,
)

from tillhouse.functions.numbers import zero_if_null, safe_divide
from tillhouse.lake import Lake, open_shop
from tillhouse.models.rules import CONFORMED_COLUMNS
from tillhouse.operators.expectations import Expectation, check
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.shop import Shop
from tillhouse.sources.schemas import (
    DATABASE_TABLES,
    PARENT_TABLES,
    id_column,
    silver_name,
)

SOURCE_CONSTRAINTS = (
    Expectation("silver_customers", "email", unique=True),
    *[
        Expectation(silver_name(table), key, parent=(silver_name(parent), key))
        for table, parents in PARENT_TABLES.items()
        for parent, key in zip(parents, map(id_column, parents))
    ],
)


def dq_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Summarise the data quality log by table and rule, and export it to ``exports/dq_report``."""
    report_df = (
        open_shop(spark, data_dir)
        .dq_log.groupBy("table_name", "rule")
        .agg(
            F.sum("rows_affected").alias("rows_affected"),
            F.count("*").alias("runs"),
            max_by("rows_affected", "run_date").alias("latest_rows_affected"),
        )
    )
    path = Lake(spark, root).path("exports", "dq_report")
    # The report has only one row per rule, so export it as a single sorted file.
    export_df = report_df.repartition(1).sortWithinPartitions("table_name", "rule")
    export_df.write.csv(path, mode="overwrite", header=True)
    return spark.read.csv(path, schema=report_df.schema, header=True)


def dq_jump_alerts(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Flag rule counts above ``factor`` times the previous run's, which suggest a source change."""
    rule_window = Window.partitionBy("table_name", "rule").orderBy("run_date")
    current = col("rows_affected")
    previous = col("previous_rows")
    log_df = open_shop(spark, data_dir).dq_log
    return log_df.withColumn(
        "previous_rows", lag(current).over(rule_window)
    ).withColumns(
        {
            "growth": safe_divide(current, previous) - 1,
            "alert": coalesce(current > factor * previous, lit(False)),
        }
    )


def conformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value in the conformed Silver columns. Unmapped values count as null."""
    shop = open_shop(spark, data_dir)
    values_df = union_by_name(
        shop.table(silver_name(table)).select(
            lit(silver_name(table)).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("value"),
        )
        for table, column in CONFORMED_COLUMNS
    )
    return values_df.groupBy(*values_df.columns).agg(F.count("*").alias("row_count"))


def _count_violations(df: DataFrame, table: str, **checks: Column) -> DataFrame:
    entries = [
        {"table_name": table, "check_name": name, "violations": zero_if_null(count)}
        for name, count in checks.items()
    ]
    return df.agg(explode_rows(*entries))


def _check_primary_key(raw_df: DataFrame, table: str) -> DataFrame:
    key, row_count = id_column(table), col("count")
    return _count_violations(
        raw_df.groupBy(key, "ingest_date").count(),
        table,
        id_not_null=F.sum(when(isnull(key), row_count)),
        id_unique=count_if(isnotnull(key) & (row_count > 1)),
    )


def _check_unique_and_foreign_keys(shop: Shop) -> DataFrame:
    """Count uniqueness and foreign-key violations, reported under the raw table names."""
    column = col("column_name")
    check_name = when(
        col("test_name") == "unique", concat(column, lit("_unique"))
    ).otherwise(regexp_replace(column, "_id$", "_known"))
    return check(shop.table, SOURCE_CONSTRAINTS).select(
        regexp_replace("table_name", "^silver_", "raw_").alias("table_name"),
        check_name.alias("check_name"),
        col("failures").alias("violations"),
    )


def source_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the source's primary-key, unique, range and foreign-key constraints."""
    shop = open_shop(spark, data_dir)
    negative_prices = count_if(col("unit_price") < 0)
    invalid_quantities = count_if(col("quantity") < 1)
    return union_by_name(
        [
            *[_check_primary_key(shop.raw(table), table) for table in DATABASE_TABLES],
            _count_violations(
                shop.silver_products, "raw_products", price_not_negative=negative_prices
            ),
            _count_violations(
                shop.silver_order_items,
                "raw_order_items",
                quantity_positive=invalid_quantities,
            ),
            _check_unique_and_foreign_keys(shop),
        ]
    )
