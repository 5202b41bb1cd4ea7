"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last preserve their input columns and recompute ``n_chars`` when the text changes.
Every stage accepts nulls, duplicate rows and empty input; see each operator's documentation for
how they are handled.

    spark-submit corpus_pipeline.py <data_dir> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tillhouse.llm.corpus import read_table
from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.packing import DEFAULT_VOCABULARY, LOW_PADDING_RATIO, pack_documents
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality import filter_by_quality_score, train_quality_model
from tillhouse.llm.tokens import get_tokenizer_path
from tillhouse.scratch import make_iteration_materializer
from tillhouse.session import build_session


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects."""
    return filter_by_quality_score(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Drop documents this empties."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    filtered_df = deduped_df.filter("removed_words = 0 OR text != ''")
    updated_row = col("row").withField("text", col("text")).alias("row")
    return _recompute_char_counts(filtered_df.select(updated_row).select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words."""
    return _recompute_char_counts(apply_mix(docs, plan_mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their token IDs and sequence positions."""
    chunks_df = pack_documents(
        docs, get_tokenizer_path(DEFAULT_VOCABULARY), max_padding=LOW_PADDING_RATIO
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    does not recompute earlier stages. Each output is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_iteration_materializer()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
