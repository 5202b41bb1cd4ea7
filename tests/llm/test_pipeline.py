"""The pipeline on planted cases. All texts, the junk too, are made up for the tests."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length, udf

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tillhouse.operators.frames import literal_frame
from tillhouse.scratch import materialize

PASSAGE = generate_text("passage", 100)
CLEAN_DOCS = {n: generate_text(n, 60 + 5 * n) for n in range(40)}
LOW_QUALITY_DOCS = {
    100 + n: generate_text(100 + n, 80).replace(" ", "### ") for n in range(20)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: f"{CLEAN_DOCS[30]} and more"}
SHARED_PASSAGE_DOCS = {
    300 + n: f"{generate_text(300 + n, 90)} {PASSAGE}" for n in range(3)
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, 400)) | {None: generate_text(-1, 70)}


@pytest.fixture
def data_dir(spark, tmp_path):
    label_rows = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
    ]
    labels_df = literal_frame(spark, label_rows, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stage_outputs_propagate_despite_task_failures(spark, data_dir):
    @udf("boolean")
    def fail_on_first_attempt(doc_id):
        if doc_id == 7 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return True

    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | EDGE_CASE_DOCS
    )
    rows = [
        (doc_id, text, None, [None, "b", "c"][len(text or "") % 3])
        for doc_id, text in texts.items()
    ]
    documents_df = create_documents_df(spark, rows + rows[:3]).withColumn(
        "n_chars", length("text")
    )
    schema, results = documents_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == schema
        documents_df = materialize(
            stage(spark, documents_df.filter(fail_on_first_attempt("doc_id")), data_dir)
        )
        results.append(documents_df.collect())
    filtered, doc_deduped, passage_deduped, mixed, packed = results

    def count_doc_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows if row.doc_id in range(400))

    assert set(count_doc_ids(filtered)) == {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *SHARED_PASSAGE_DOCS,
    }
    assert (
        count_doc_ids(doc_deduped)
        == count_doc_ids(passage_deduped)
        == Counter([*CLEAN_DOCS, *SHARED_PASSAGE_DOCS])
    )
    assert {row.doc_id for row in passage_deduped if row.text != texts[row.doc_id]} == {
        301,
        302,
    }
    assert all(
        row.n_chars == len(row.text) for row in passage_deduped + mixed if row.text
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (passage_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=1.5)
    assert count_doc_ids(row for row in packed if row.start == 0) == count_doc_ids(
        mixed
    )


@pytest.mark.parametrize("texts", [CLEAN_DOCS, {}], ids=["some", "none"])
def test_run_packs_retained_documents(spark, data_dir, texts):
    create_documents_df(spark, texts.items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(texts)
