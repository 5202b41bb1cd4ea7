"""Ad hoc SQL queries on the shop's tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake import PRODUCTION_TARGET, open_shop


def query(
    spark: SparkSession, data_dir: str, sql: str, target: str = PRODUCTION_TARGET
) -> DataFrame:
    """Run a Spark SQL query that can reference any raw, Silver, staging or Gold table by name."""
    shop = open_shop(spark, data_dir, target)
    tokens = set(re.findall(r"\w+", sql.lower()))
    for table in tokens.intersection(shop.table_names()):
        shop.table(table).createOrReplaceTempView(table)
    return spark.sql(sql)
