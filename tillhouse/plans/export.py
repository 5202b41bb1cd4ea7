"""Export Gold as plain Parquet at stable paths, for dashboards and other external consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE
from tillhouse.functions.times import DAY
from tillhouse.lake import PRODUCTION_TARGET, Lake, open_shop
from tillhouse.models.gold import TABLES
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.gold import RAW_INPUTS, build_gold, get_table_layout
from tillhouse.scratch import materialize

# The column summed for each table in the export report.
AMOUNT_COLUMNS = {"fact_sales": "gross_revenue", "dim_product": "unit_margin"}


class GoldNotValidated(RuntimeError):
    """Raised when the Gold tables have failed their tests or changed since they were tested."""


def export_path(lake: Lake, table: str, target: str = PRODUCTION_TARGET) -> str:
    """Return the path from which external consumers read a Gold table."""
    return lake.path("exports", "star", target, table)


def export_gold(
    spark: SparkSession, root: str, target: str = PRODUCTION_TARGET, force: bool = False
) -> DataFrame:
    """Export a target's five tables to ``<root>/exports/star/<target>/<table>`` and report totals.

    Each table overwrites its previous export, and facts stay partitioned by month. Unless ``force``
    is set, tables that have not passed their tests are rejected and the previous export is kept.
    Plain directories can't be swapped atomically, so schedule this for when no readers are active.
    """
    lake = Lake(spark, root)
    gold = lake.gold(target).snapshot()
    tables = {table: gold.read(table) for table in TABLES}
    passed = gold.notes.get("passed")
    if not (passed or force):
        raise GoldNotValidated(
            f"{target} {'is untested' if passed is None else 'has failed its tests'}"
        )

    def export_table(table: str) -> DataFrame:
        df = tables[table]
        layout = get_table_layout(table)
        path = export_path(lake, table, target)
        # An empty partitioned write produces no files for readers to infer the schema from.
        if layout and gold.versions[table].parts:
            writer = df.withColumn(*layout).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(path, "overwrite", layout.name)
        else:
            df.write.parquet(path, "overwrite")
        total = F.sum(AMOUNT_COLUMNS[table]) if table in AMOUNT_COLUMNS else lit(None)
        return spark.read.parquet(path).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            total.cast(MONEY_TOTAL_TYPE).alias("amount_total"),
            lit(passed).cast("boolean").alias("build_passed"),
        )

    return materialize(
        union_by_name(
            run_concurrently(spark, [partial(export_table, table) for table in TABLES])
        )
    )


def gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two forced exports in a new lake: first without the last ingest date, then with it."""
    shop = open_shop(spark, data_dir, target=None)
    lake = Lake(spark)
    reports = []
    for export_number, source in enumerate(
        [shop.as_of(shop.last_night(RAW_INPUTS) - DAY), shop], start=1
    ):
        build_gold(source, lake.gold())
        report = export_gold(spark, lake.root, force=True)
        reports.append(report.select(lit(export_number).alias("export_number"), "*"))
    return union_by_name(reports)
