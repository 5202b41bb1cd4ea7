"""Text quality scoring using an additive model with interpretable lookup tables."""

import math
import operator
import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from tillhouse.llm.additive import AdditiveModel, BoostingConfig, fit_additive_model
from tillhouse.llm.corpus import in_fold, read_table, text_bytes
from tillhouse.llm.tasks import make_column_udf

MIN_QUALITY_SCORE = 0.3

# Each class defines one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "punctuation_share": b".,;:",
    "exclamation_share": b"!?",
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(128, 256)),
}
BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(members)) for members in BYTE_CLASSES.values()]
)

FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def _duplicate_ratio(items: list) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0


def extract_text_features(text: bytes) -> list[float]:
    """Compute ``FEATURES`` over a full UTF-8 text. All features are 0 for an empty text."""
    words = text.lower().split()
    word_count = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(BYTE_CLASS_MASKS @ byte_counts / max(len(text), 1)),
        math.log1p(len(words)),
        lengths.sum() / word_count,
        np.count_nonzero((lengths == 2) | (lengths == 3)) / word_count,
        len(set(words)) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        _duplicate_ratio(list(zip(words, words[1:], words[2:]))),
        _duplicate_ratio([line for line in text.split(b"\n") if line.strip()]),
    ]


def _build_feature_matrix(rows: Iterator[tuple]) -> np.ndarray:
    return np.array([extract_text_features(text) for (text,) in rows]).reshape(
        -1, len(FEATURES)
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_examples`` are sampled by id hash, which bounds the broadcast and collect sizes
    and makes the model independent of row order. Null labels and labels with no matching document
    are ignored, and duplicate rows count once. With no examples, every text scores 0.5.
    """
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(id_hash, "doc_id", "quality")
        .limit(max_examples)
    )
    features = make_column_udf(_build_feature_matrix, "array<double>")(text_bytes())
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .distinct()
        .orderBy(id_hash, "doc_id", "quality", "features")
        .take(max_examples)
    )
    rows = np.array([example.features for example in examples]).reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(
        rows, np.array([example.quality for example in examples]), boosting
    )


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that ``text`` is high quality. Null text is scored as empty."""
    return make_column_udf(
        lambda rows: model.probabilities(_build_feature_matrix(rows)), "double"
    )(text_bytes())


def filter_by_quality_score(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all columns. Rows are scored independently."""
    return documents.filter(quality_score(model) >= min_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with one fifth of the labels held out and score every row of ``documents``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
