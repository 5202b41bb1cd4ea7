"""The additive model and the quality scores. The junk texts are made up for the tests."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    stored,
)
from tillhouse.llm import quality
from tillhouse.llm.additive import BoostingConfig, fit_additive_model
from tillhouse.llm.corpus import in_fold
from tillhouse.operators.frames import literal_frame


def test_main_effects_learn_nonlinearity_and_pairwise_term_learns_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    x_train, x_test = features[:3000], features[3000:]

    def fit_and_evaluate(label_fn, config):
        model = fit_additive_model(x_train, label_fn(x_train).astype(int), config)
        return np.mean((model.probabilities(x_test) > 0.5) == label_fn(x_test)), model

    def label_by_interaction(x):
        return x[:, 1] * x[:, 3] > 0

    assert (
        fit_and_evaluate(lambda x: np.sin(6 * x[:, 0]) > 0, BoostingConfig(pairs=0))[0]
        > 0.97
    )
    assert fit_and_evaluate(label_by_interaction, BoostingConfig(pairs=0))[0] < 0.6
    pairwise_accuracy, model = fit_and_evaluate(
        label_by_interaction, BoostingConfig(pairs=1)
    )
    assert pairwise_accuracy > 0.95 and model.terms[-1].features == (1, 3)


@pytest.mark.usefixtures("like_a_cluster")
def test_filters_low_quality_documents_and_scores_edge_cases(spark):
    clean_rows = [(n, generate_text(n, 30 + n)) for n in range(60)]
    low_quality_rows = [
        (100 + n, generate_text(n, 30 + n).replace(" ", "$$$ ")) for n in range(60)
    ]
    label_rows = [
        *[(n, 1) for n in range(0, 60, 2)],
        *[(n, 0) for n in range(100, 160, 2)],
    ]
    label_rows += [label_rows[0], (1, None), (None, 1), (3, 7), (5000, 0)]
    labels_df = with_conflicting_columns(
        literal_frame(spark, label_rows, "doc_id bigint, quality int")
    )
    documents_df = create_documents_df(
        spark, [*clean_rows, *clean_rows[:5], *low_quality_rows]
    )
    model = quality.train_quality_model(documents_df, labels_df, max_examples=50)
    single_partition_model = quality.train_quality_model(
        documents_df.coalesce(1), labels_df.coalesce(1), max_examples=50
    )
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(model.terms, single_partition_model.terms)
    )

    filtered_df = quality.filter_by_quality_score(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row[:2] for row in filtered_df.collect()) == sorted(
        clean_rows + clean_rows[:5]
    )

    noisy_suffix_text = generate_text(1, 3000) + " x$$$" * 50_000
    edge_case_df = create_documents_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, noisy_suffix_text]]
    )
    scores = dict(edge_case_df.select("text", quality.quality_score(model)).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[None] == scores[""]
        and scores[noisy_suffix_text] < quality.MIN_QUALITY_SCORE
    )


def test_score_defaults_to_one_half_without_training_examples(spark):
    labels_df = literal_frame(spark, [], "doc_id bigint, quality int")
    model = quality.train_quality_model(create_documents_df(spark, []), labels_df)
    assert (
        quality.filter_by_quality_score(create_documents_df(spark, []), model).collect()
        == []
    )
    assert (
        create_documents_df(spark, [(1, "a")])
        .select(quality.quality_score(model))
        .first()[0]
        == 0.5
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = when(in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    rows = sorted(quality.quality_scores(spark, sample_dir).collect())
    assert rows == sorted(quality.quality_scores(spark, str(tmp_path)).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    true_labels = dict(stored(sample_dir, "labels", "doc_id, quality"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )
