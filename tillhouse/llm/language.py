"""Language identification with hyperdimensional vectors.

Each letter is assigned a random vector of +1 and -1 values. A trigram is encoded by multiplying
its letter vectors, each rotated by its position (binding). A text vector is the sum of its trigram
vectors (bundling), and a language prototype is the sum of its text vectors. The prediction is the
language whose prototype has the highest cosine similarity to the text. See
Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.llm.corpus import in_fold, read_table, text_bytes
from tillhouse.llm.tasks import (
    make_column_udf,
    batch_by_count,
    map_rows,
    evaluate_once,
    run_starts,
    tally,
)

UNDETERMINED = "und"

CODE_POINT_BITS = 21

# Number of texts and distinct trigrams per matrix multiplication. These bound task memory usage.
TEXT_BATCH_SIZE = 256
TRIGRAMS_AT_ONCE = 1024

# A text's distinct trigrams (three code points packed into each integer) and their weights.
Profile = tuple[np.ndarray, np.ndarray]


class _CaseFoldingTable(dict):
    """A ``str.translate`` table that lowercases letters, keeps marks and maps the rest to space."""

    def __missing__(self, point: int) -> int:
        character = chr(point)
        is_word_char = unicodedata.category(character)[0] in "LM"
        self[point] = ord(character.lower()[0] if is_word_char else " ")
        return self[point]


class TrigramVectorizer:
    """Vectorizes texts. Letter vectors are derived from the seed, so tasks need no shared table."""

    def __init__(self, dimensions: int, seed: int):
        if dimensions < 64 or dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8, and at least 64")
        self.dimensions, self.seed = dimensions, seed
        self._folding = _CaseFoldingTable()

    def profile(self, text: bytes) -> Profile:
        """Return the weighted trigrams of the text's words, or empty arrays if it has no letters.

        A trigram's weight is the bit length of its count, so frequent trigrams do not dominate.
        Integer weights also keep sums exact regardless of summation order.
        """
        normalized = text.decode(errors="replace").translate(self._folding)
        padded = f" {normalized} " if any(map(str.isalpha, normalized)) else "  "
        points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
        codes = (
            points[:-2] << CODE_POINT_BITS | points[1:-1]
        ) << CODE_POINT_BITS | points[2:]
        trigrams, counts = tally(codes[points[1:-1] != ord(" ")])
        return trigrams, np.frexp(counts)[1]

    def _letter_bits(self, point: int) -> np.ndarray:
        digest = hashlib.shake_128(f"{self.seed}:{point}".encode()).digest(
            self.dimensions // 8
        )
        return np.frombuffer(digest, np.uint8)

    def trigram_bits(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's bit vector, with 0 for +1 and 1 for -1 so that binding is XOR."""
        packed_bits = np.zeros((len(trigrams), self.dimensions // 8), np.uint8)
        for position in range(3):
            points = (trigrams >> position * CODE_POINT_BITS) % (1 << CODE_POINT_BITS)
            letters, inverse = np.unique(points, return_inverse=True)
            vectors = np.stack([self._letter_bits(point) for point in letters.tolist()])
            packed_bits ^= np.roll(vectors, position, axis=1)[inverse]
        return np.unpackbits(packed_bits, axis=1)

    def bundle(
        self, profiles: Sequence[Profile], group_ids: Sequence[int]
    ) -> np.ndarray:
        """Return one vector per group ID: the weighted sum of its profiles' trigram vectors."""
        codes, weights = map(np.concatenate, zip(*profiles))
        row_ids = np.repeat(group_ids, [len(trigrams) for trigrams, _ in profiles])
        order = np.argsort(codes)
        codes = codes[order]
        weights = weights[order]
        row_ids = row_ids[order]
        starts = run_starts(codes)
        bounds = np.append(starts, len(codes))

        sums = np.zeros((max(group_ids) + 1, self.dimensions))
        for batch_start in range(0, len(starts), TRIGRAMS_AT_ONCE):
            offsets = bounds[batch_start : batch_start + TRIGRAMS_AT_ONCE + 1]
            width = len(offsets) - 1
            batch = slice(offsets[0], offsets[-1])
            flat_indices = row_ids[batch] * width + np.repeat(
                np.arange(width), np.diff(offsets)
            )
            matrix = np.bincount(
                flat_indices, weights[batch], len(sums) * width
            ).reshape(-1, width)
            neg_weights = matrix.astype("f4") @ self.trigram_bits(
                codes[offsets[:-1]]
            ).astype("f4")
            sums += matrix.sum(axis=1, keepdims=True) - 2 * neg_weights
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted languages and their prototype vectors, as encoded by ``space``."""

    space: TrigramVectorizer
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: Sequence[bytes]) -> list[tuple[str, float]]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        vectors = self.space.bundle(
            [self.space.profile(text) for text in texts], range(len(texts))
        )
        norms = np.linalg.norm(vectors, axis=1)
        norm_products = np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
        cosines = vectors @ self.prototypes.T / np.maximum(norm_products, 1)
        best_indices = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).clip(0, 1).tolist()
        return [
            (self.languages[index] if norm else UNDETERMINED, score)
            for index, norm, score in zip(best_indices, norms, scores)
        ]


def train_language_classifier(
    docs_df: DataFrame, dimensions: int = 2048, seed: int = 0, max_languages: int = 2000
) -> LanguageModel:
    """Train one prototype per ``lang`` by summing the vectors of each row's full ``text``.

    Each task pre-aggregates its rows into one vector per language, so skewed labels add no cost.
    Raises an error if there are more than ``max_languages`` labels, which bounds the model size.
    Rows with no label or no letters are ignored, and duplicate rows count each time.
    """
    vectorizer = TrigramVectorizer(dimensions, seed)

    def sum_by_language(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals = defaultdict(float)
        for batch in batch_by_count(rows, TEXT_BATCH_SIZE):
            lang_ids = {}
            group_ids = [lang_ids.setdefault(lang, len(lang_ids)) for lang, _ in batch]
            vectors = vectorizer.bundle(
                [vectorizer.profile(text) for _, text in batch], group_ids
            )
            for lang, vector in zip(lang_ids, vectors):
                totals[lang] += vector
            if len(totals) > max_languages:
                raise ValueError(f"there are more than {max_languages} languages")
        yield from ((lang, vector) for lang, vector in totals.items() if vector.any())

    labelled_df = docs_df.filter(isnotnull("lang")).select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    prototypes = (
        map_rows(labelled_df, sum_by_language, "lang string, vector array<double>")
        .select("lang", posexplode("vector").alias("dimension", "part"))
        .groupBy("lang", "dimension")
        .agg(F.sum("part").alias("total"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "total")))["total"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(prototypes) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    vectors = np.array([row.vector for row in prototypes])
    return LanguageModel(vectorizer, [row.lang for row in prototypes], vectors)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) using only ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties are broken alphabetically. All rows and all other columns are preserved.
    """

    def predict(rows: Iterator[tuple]) -> Iterator[tuple[str, float]]:
        for batch in batch_by_count(rows, TEXT_BATCH_SIZE):
            yield from model.identify([text for (text,) in batch])

    prediction = make_column_udf(predict, "lang_pred string, score double")(
        text_bytes()
    )
    pred_df = docs_df.withColumn("lang_pred", evaluate_once(prediction))
    return pred_df.withColumns(
        {name: pred_df.lang_pred[name] for name in ("lang_pred", "score")}
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every row of ``documents``, holding out 25% from training."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_classifier(docs_df.filter(~col("held_out")))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
