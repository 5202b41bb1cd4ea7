"""Recovery drills that crash or rerun the real jobs and report the state visible to readers."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit.totals import lake_fingerprint
from tillhouse.functions.times import DAY, now_truncated_to_second
from tillhouse.lake import PRODUCTION_TARGET, Lake
from tillhouse.operators.frames import literal_frame, count_table_rows
from tillhouse.plans.ingest import controlled_lake, ingest, ingest_report
from tillhouse.plans.nightly import checked_source, from_batches, run_night
from tillhouse.plans.runs import BeforeCommit
from tillhouse.plans.silver import SEQUENTIAL_TABLES
from tillhouse.sources.extracts import Extracts


class SimulatedCrash(RuntimeError):
    """Raised by a drill to simulate a job failure."""


class NotIdempotent(RuntimeError):
    """Raised when rerunning a nightly load changes the stored tables."""


def stop_before_commit_of(target: str) -> BeforeCommit:
    """Return a ``BeforeCommit`` hook that simulates a crash before the ``target`` table commits."""

    def crash_hook(table: str) -> None:
        if table == target:
            raise SimulatedCrash(table)

    return crash_hook


def bronze_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime | None = None,
    stop_at: str = "raw_orders",
) -> DataFrame:
    """Crash an ingest between copying a table and committing its watermark, then rerun it twice."""
    source = Extracts(spark, data_dir)
    run_start = run_start or now_truncated_to_second()
    lake = controlled_lake(source)

    def crash_hook(table: str) -> None:
        if table >= stop_at:
            raise SimulatedCrash(table)

    with suppress(SimulatedCrash):
        ingest(lake, source, run_start, one_by_one=True, before_commit=crash_hook)
    watermarks_at_crash = Lake(spark, lake.root).control.marks("mark_at_stop")
    for _ in range(2):
        ingest(Lake(spark, lake.root), source, run_start)
    report = ingest_report(lake, source, run_start).drop("outcome")
    return watermarks_at_crash.join(report, "table_name")


def nightly_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the last nightly run during Silver and count visible rows before and after resuming."""
    source = checked_source(spark, data_dir)
    root = Lake(spark).root
    land_batches = from_batches(source)
    last_ingest_date = source.last_night()

    def count_visible_rows(output_col: str) -> DataFrame:
        reader = Lake(spark, root).shop(PRODUCTION_TARGET)
        tables = {
            table: reader.table(table) for table in (*SEQUENTIAL_TABLES, "fact_sales")
        }
        return count_table_rows(spark, tables, output_col)

    # Each run gets a new Lake, so that only persisted state carries over between runs.
    run_night(Lake(spark, root), land_batches, last_ingest_date - DAY)
    with suppress(SimulatedCrash):
        crash_hook = stop_before_commit_of("silver_payments")
        run_night(
            Lake(spark, root), land_batches, last_ingest_date, before_commit=crash_hook
        )
    counts_at_crash = count_visible_rows("rows_at_stop")
    run_night(Lake(spark, root), land_batches, last_ingest_date)
    return counts_at_crash.join(count_visible_rows("rows_after"), "table_name")


def nightly_rerun_proof(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run every stage twice for the last ingest date, and fail if the fingerprint changes."""
    source = checked_source(spark, data_dir)
    lake = Lake(spark, root)
    last_ingest_date = source.last_night()
    fingerprints = []
    for _ in range(2):
        run_night(lake, from_batches(source), last_ingest_date)
        fingerprints.append(lake_fingerprint(spark, lake.root).first())
    if fingerprints[0] != fingerprints[1]:
        raise NotIdempotent(
            f"{last_ingest_date} gave {fingerprints[0]}, then {fingerprints[1]}"
        )
    return literal_frame(
        spark,
        [
            (run_number, *values)
            for run_number, values in enumerate(fingerprints, start=1)
        ],
        "run_number int, fact_rows bigint, total_gross_revenue decimal(38,2), dq_log_rows bigint",
    )
