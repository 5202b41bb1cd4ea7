"""Tests for atomic table commits, the journal, Bronze partitions and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, expr, floor, lit, when

from tests.shops import INGEST_DATES, make_click_event
from tillhouse.lake import Lake, open_shop
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.maintenance import unused_folders
from tillhouse.scratch import (
    materialize,
    materialized,
    get_checkpoint_folder,
    make_iteration_materializer,
)
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.files import Folder
from tillhouse.sources.journal import Journal
from tillhouse.sources.keyed import upsert_into
from tillhouse.sources.layouts import PartitionLayout, by_id_range
from tillhouse.sources.schemas import CLICKSTREAM, RAW_TABLES, SchemaMismatch
from tillhouse.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def lines(spark, *ingest_dates):
    return literal_frame(
        spark,
        [make_click_event(day, "e") for day in ingest_dates],
        RAW_TABLES[CLICKSTREAM],
    )


def test_staged_writes_become_visible_atomically_on_commit(spark, store):
    snapshot_df = store.overwrite("left", spark.range(1))
    reader = TableStore(spark, store.path)
    staged_writes = store.append("left", spark.range(2)), store.replace(
        "right", spark.range(5)
    )
    assert (reader.tables(), reader.read("left").count()) == (["left"], 1)

    store.commit(*staged_writes, batch=1)
    assert [reader.read(table).count() for table in reader.tables()] == [3, 5]
    assert reader.notes() == {"batch": 1}
    assert snapshot_df.count() == 1


def test_shop_reads_snapshot_from_when_it_was_opened(spark):
    lake = Lake(spark)
    lake.gold().overwrite("fact_sales", spark.range(1))
    shop = lake.shop("gold")
    lake.gold().overwrite("fact_sales", spark.range(2))
    assert (shop.fact_sales.count(), lake.shop("gold").fact_sales.count()) == (1, 2)


def test_split_writes_multiple_tables_that_support_partition_rewrites(spark, store):
    source_df = spark.range(0, 10, 1, 2).withColumn("version", lit(1))
    destination = when(col("id") > 0, "some").otherwise("one")
    tables = {"one": ["id"], "some": source_df.columns, "none": ["version"]}
    layout = PartitionLayout("half", floor(col("id") / 5))
    store.commit(*store.split(source_df, destination, tables, layout))
    assert {table: store.read(table).columns for table in tables} == tables
    assert [store.read(table).count() for table in tables] == [1, 9, 0]

    store.commit(store.rewrite("some", layout, [1], lambda df: df.filter("id < 9")))
    assert sorted(row.id for row in store.read("some").collect()) == list(range(1, 9))


def test_append_rejects_schema_mismatch(spark, store):
    store.overwrite("t", spark.range(1))
    with pytest.raises(SchemaMismatch):
        store.append("t", spark.range(1).withColumn("id", lit("text")))


def test_append_rejects_partition_layout_mismatch(spark, store):
    store.overwrite("t", spark.range(1))
    with pytest.raises(ValueError, match="another layout"):
        store.append("t", spark.range(1), by_id_range("id"))


def test_replaced_and_uncommitted_folders_are_listed_as_unused(spark, store):
    layout = by_id_range("id")
    initial = store.replace("t", spark.range(4096), layout)
    store.commit(initial)
    assert unused_folders(spark, store.path).isEmpty()

    store.commit(store.rewrite("t", layout, [2048], lambda df: df))
    uncommitted = store.replace("t", spark.range(1))
    unused = {row.path for row in unused_folders(spark, store.path).collect()}
    assert unused == {
        f"{store.path}/{part}/" for part in (initial.parts[1], *uncommitted.parts)
    }


def test_reading_missing_table_raises_without_fallback_schema(spark, store):
    with pytest.raises(LookupError):
        store.read("absent")
    assert store.read("absent", like=spark.range(3)).collect() == []


@pytest.mark.usefixtures("like_a_cluster")
def test_upsert_rewrites_only_changed_id_ranges(spark, store):
    def upsert(version_expr):
        batch_df = (
            spark.range(16_000).withColumn("version", expr(version_expr)).dropna()
        )
        store.commit(*upsert_into(store, "t", batch_df, "id", "version"))
        return set(store.read("t").inputFiles())

    before = upsert("if(id < 15990, 1, NULL)")
    after = upsert("if(id < 15985, 1, 2)")
    assert (len(before), len(before - after)) == (8, 1)
    assert upsert("1") == after
    assert dict(store.read("t").groupBy("version").count().collect()) == {
        1: 15_985,
        2: 15,
    }


def test_id_range_partition_count_is_bounded(spark):
    ids_df = spark.range(50_000).select(
        expr("shiftright(xxhash64(id), int(id % 64))").alias("id")
    )
    layout = by_id_range("id")
    assert len(layout.numbers_in(ids_df)) < 2000
    assert ids_df.filter(layout.number > col("id")).isEmpty()


def test_failed_edit_leaves_journal_unchanged(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with journal.edit() as state:
        state["città"] = 1
    with pytest.raises(ZeroDivisionError), journal.edit() as state:
        state["città"] = 2
        state["other"] = 1 / 0
    assert journal.read() == Journal(spark, str(tmp_path)).read() == {"città": 1}


def test_new_reader_loads_latest_journal_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(20):
        with journal.edit() as state:
            state["number"] = number
        assert Journal(spark, str(tmp_path)).read() == {"number": number}


def test_deriving_table_without_bronze_raises(spark):
    lake = Lake(spark)
    lake.gold().overwrite("fact_sales", spark.range(1))
    with pytest.raises(LookupError, match="no Bronze"):
        open_shop(spark, lake.root).table("dim_customer")


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_bronze_retry_overwrites_only_its_partition_even_with_empty_batch(spark):
    bronze = Lake(spark).bronze

    def read_ingest_dates():
        return sorted(row.ingest_date for row in bronze.read(CLICKSTREAM).collect())

    assert read_ingest_dates() == []
    bronze.write_nights(
        CLICKSTREAM, lines(spark, INGEST_DATES[0], INGEST_DATES[1], INGEST_DATES[1])
    )
    bronze.write_nights(CLICKSTREAM, lines(spark, INGEST_DATES[1]))
    assert read_ingest_dates() == INGEST_DATES[:2]
    bronze.write_night(CLICKSTREAM, INGEST_DATES[1], lines(spark))
    assert read_ingest_dates() == INGEST_DATES[:1]


def test_corrupt_batch_raises_instead_of_reading_as_empty(spark, tmp_path):
    bronze = Lake(spark, str(tmp_path)).bronze
    bronze.write_night(CLICKSTREAM, INGEST_DATES[0], lines(spark, INGEST_DATES[0]))
    # Simulate corruption with a synthetic invalid Parquet file.
    Path(
        bronze.location(CLICKSTREAM), f"ingest_date={INGEST_DATES[0]}", "x.parquet"
    ).write_text("junk")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        bronze.read(CLICKSTREAM).count()


def test_inputs_are_validated_against_declared_schema(spark, tmp_path):
    invalid_df = lines(spark).drop("file_name").withColumn("value", lit(1))
    invalid_df.write.parquet(f"{tmp_path}/{CLICKSTREAM}.parquet")
    with pytest.raises(SchemaMismatch, match="value is int, .* file_name is missing"):
        Extracts(spark, str(tmp_path)).read_checked(CLICKSTREAM)


@pytest.mark.parametrize("target", ["silver", "../gold", "", "a/b"])
def test_gold_rejects_targets_pointing_to_other_folders(spark, target):
    with pytest.raises(ValueError):
        Lake(spark).gold(target)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    for file in materialize(spark.range(3)).inputFiles():
        assert spark.conf.get("spark.checkpoint.dir") in file


def test_materialized_cleans_up_only_its_own_table(spark):
    retained_df = materialize(spark.range(2))
    with materialized(spark.range(3)) as temp_df:
        folder = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert (temp_df.count(), folder.exists()) == (3, True)
    assert (retained_df.count(), folder.exists()) == (2, False)


def test_iteration_materializer_retains_only_latest_table(spark):
    materialize_next = make_iteration_materializer()
    df = spark.range(1)
    folders = []
    for _ in range(3):
        df = materialize_next(df.union(df))
        folders.append(Path(urlparse(df.inputFiles()[0]).path).parent)
    assert (df.count(), [folder.exists() for folder in folders]) == (
        8,
        [False, False, True],
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
