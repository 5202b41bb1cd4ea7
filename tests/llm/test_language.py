"""Tests for language identification: vector algebra, edge cases and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored,
)
from tillhouse.llm import language
from tillhouse.llm.corpus import in_fold

SYLLABLES = {
    "aa": "ka lo mi nu",
    "bb": "sch ung ei ße",
    "cc": "жи ла то ну",
    "dd": "日 本 語 の",
}


def test_text_vector_is_weighted_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language, "TRIGRAMS_AT_ONCE", 5)
    vectorizer = language.TrigramVectorizer(256, seed=3)
    words = generate_text(1, 30).split()

    def encode_letter(character, position):
        return np.roll(
            1 - 2.0 * np.unpackbits(vectorizer._letter_bits(ord(character))),
            8 * position,
        )

    trigram_counts = Counter(
        f" {word} "[i : i + 3] for word in words for i in range(len(word))
    )
    expected = sum(
        count.bit_length()
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigram_counts.items()
    )
    profiles = [
        vectorizer.profile(text.encode()) for text in ("", ", 7 ".join(words).upper())
    ]
    assert np.array_equal(vectorizer.bundle(profiles, [0, 1]), [0 * expected, expected])


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_case_rows_and_preserves_columns(spark):
    examples = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(3)
    ]
    examples += [
        (7, None, "ee"),
        (8, "12 34", "ee"),
        (9, "unlabelled", None),
        examples[0],
    ]
    model = language.train_language_classifier(create_documents_df(spark, examples))
    assert model.languages == list(SYLLABLES)

    expected_langs = {
        generate_text("new", 8, syllables): lang
        for lang, syllables in SYLLABLES.items()
    }
    expected_langs[
        generate_text(1, 5, SYLLABLES["aa"])
        + " "
        + generate_text(1, 50_000, SYLLABLES["cc"])
    ] = "cc"
    docs_df = create_documents_df(
        spark,
        [
            (None, text)
            for text in [*expected_langs, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
        ],
    )
    predictions_df = language.identify_languages(
        docs_df.withColumn("score", lit("old")), model
    )
    assert set(predictions_df.columns) == {*docs_df.columns, "lang_pred", "score"}
    rows = predictions_df.collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred == expected_langs.get(row.text, row.lang_pred)
            and 0 <= row.score <= 1
        )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_df = create_documents_df(
        spark, [(1, "same text", "zz"), (2, "same text", "aa")]
    )
    assert (
        language.train_language_classifier(same_text_df).identify([b"same"])[0][0]
        == "aa"
    )
    empty_model = language.train_language_classifier(same_text_df.limit(0))
    assert empty_model.identify([b"same"]) == [("und", 0.0)]
    assert (
        language.identify_languages(same_text_df.limit(0), empty_model).collect() == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_lang = when(in_fold(2, 4), "leak").otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    true_labels = dict(stored(sample_dir, "documents", "doc_id, lang"))
    rows = language.language_predictions(spark, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in true_labels
    ]
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
