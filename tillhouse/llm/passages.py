"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends after each word whose hash is the
minimum of a sliding window (twelve words by default). Boundaries depend only on local content, so
an insertion shifts only nearby ones, and copies of a passage are chunked alike at any position.

Short chunks can also repeat by chance, so each chunk's digest extends over the following chunks
until it reaches a minimum length. If all copies of such a run have the same context, the later
ones are removed on their digests alone. If the contexts differ, the duplicate either ends nearby
or is too short to qualify, and only those ranges are checked word by word.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    isnull,
    rank,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillhouse.functions.numbers import zero_if_null
from tillhouse.llm.corpus import WORD_PATTERN, document_key, read_table, text_bytes
from tillhouse.llm.tasks import (
    make_column_udf,
    evaluate_once,
    run_starts,
    iter_arrow_rows,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import freeing_shuffles, materialize, materialized

# The gear hash shifts left and adds a random value per byte, so 16 bits cover the last 16 bytes.
GEAR_BYTES = 16
GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(2 * 256), "<u2")

# Number of chunks a task buffers and compares locally before the shuffle.
CHUNK_BATCH_SIZE = 1 << 19

# Sentinel context for a digest that a task has seen in more than one context.
MIXED_CONTEXTS = 0


class Chunks(NamedTuple):
    """Word ranges of a text. Ranges with the same digest and context contain the same words."""

    digests: np.ndarray
    contexts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class _NormalisedText:
    """Text with a single space around each word, so whitespace differences are ignored."""

    def __init__(self, text: bytes):
        self.spaced = b" ".join([b"", *text.split(), b""])
        self.spaces = np.flatnonzero(np.frombuffer(self.spaced, np.uint8) == ord(" "))
        self.count = len(self.spaces) - 1

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        text = self.spaced
        bounds = zip(self.spaces[starts].tolist(), self.spaces[stops].tolist())
        digests = [xxh3_64_intdigest(text[start:stop]) for start, stop in bounds]
        return np.array(digests, np.uint64).view(np.int64)


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte by doubling the window."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    window_bytes = 1
    while window_bytes < GEAR_BYTES:
        hashes[window_bytes:] += hashes[:-window_bytes] << window_bytes
        window_bytes *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Chunks texts so that duplicates of at least ``passage_words`` words always share a digest."""

    passage_words: int = 50
    max_chunk_words: int = 12

    def __post_init__(self):
        if not 0 < self.max_chunk_words <= self.run_words:
            raise ValueError("passage_words is too small for chunks of max_chunk_words")

    @property
    def run_words(self) -> int:
        """The minimum number of words per digest: a passage's usable length in the worst case.

        The hashes of its first words depend on the preceding text, and a chunk at either end may
        extend beyond the passage.
        """
        return self.passage_words - (GEAR_BYTES // 2 - 1) - 2 * self.max_chunk_words + 1

    def cuts(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return chunk boundaries as word offsets, given the gear hash at the end of each word."""
        boundaries = [[0], [len(word_hashes)]]
        if len(word_hashes) >= self.max_chunk_words:
            windows = sliding_window_view(word_hashes, self.max_chunk_words)
            boundaries.insert(
                1, windows.argmin(axis=1) + np.arange(1, len(windows) + 1)
            )
        boundaries = np.concatenate(boundaries)
        return boundaries[run_starts(boundaries)]

    def runs(self, text: bytes) -> Chunks:
        """Hash each run of chunks and its context, which spans all passages containing the run."""
        words = _NormalisedText(text)
        width = self.passage_words
        if words.count < width:
            return Chunks(*np.empty((4, 0), np.int64))
        boundaries = self.cuts(compute_gear_hashes(words.spaced)[words.spaces[1:]])
        starts = boundaries[boundaries + self.run_words <= words.count]
        stops = boundaries[boundaries.searchsorted(starts + self.run_words)]
        ctx_starts = np.maximum(stops - width, 0)
        ctx_stops = np.minimum(starts + width, words.count)
        # Include the run's offset, since two identical runs in a short text can share a context.
        contexts = words.digests(ctx_starts, ctx_stops) ^ (starts - ctx_starts)
        return Chunks(words.digests(starts, stops), contexts, ctx_starts, ctx_stops)

    def passages(self, text: bytes, ranges: np.ndarray) -> Chunks:
        """Hash every window of ``passage_words`` words within the (start, length) word ranges."""
        words = _NormalisedText(text)
        width = self.passage_words
        is_start = np.zeros(words.count, bool)
        for start, length in ranges.reshape(-1, 2).tolist():
            is_start[start : start + length - width + 1] = True
        starts = np.flatnonzero(is_start)
        stops = starts + width
        return Chunks(words.digests(starts, stops), np.ones_like(starts), starts, stops)


def _mark_local_duplicates(doc_chunks: dict[tuple, Chunks]) -> pa.RecordBatch:
    """Flag duplicate chunks in a batch of documents, keeping each digest on its first occurrence.

    Later occurrences need no further comparison, and their result is stored in ``is_repeat``.
    """
    keys = sorted(doc_chunks, key=lambda key: (key[0] is None, key[0] or 0, key[1]))
    digests, contexts, starts, stops = map(
        np.concatenate, zip(*[doc_chunks[key] for key in keys])
    )
    doc_indices = np.repeat(
        np.arange(len(keys)), [len(doc_chunks[key].digests) for key in keys]
    )
    _, unique_idx, inverse_idx = np.unique(
        digests, return_index=True, return_inverse=True
    )
    first_idx = unique_idx[inverse_idx]
    is_first = first_idx == np.arange(len(first_idx))
    same_context = contexts == contexts[first_idx]
    contexts[first_idx[~same_context]] = MIXED_CONTEXTS
    doc_ids, checksums = zip(*keys)
    return pa.record_batch(
        {
            "digest": pa.array(digests, mask=~is_first),
            "context": pa.array(contexts, mask=~is_first),
            "is_repeat": pa.array(same_context, mask=is_first),
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "checksum": pa.array(checksums, pa.int32()).take(doc_indices),
            "start": pa.array(starts, pa.int32()),
            "words": pa.array(stops - starts, pa.int32()),
        }
    )


def _find_duplicate_ranges(
    texts: DataFrame, chunk_fn: Callable[..., Chunks]
) -> DataFrame:
    """Return the ``repeated`` and ``unsure`` ranges of each ``document`` with a shared digest.

    ``chunk_fn`` receives the other columns of ``texts``. Ranges are (start, length) in words.
    """

    def compare_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_chunks, num_buffered = {}, 0
        for batch in batches:
            for doc_id, checksum, *args in iter_arrow_rows(batch.columns):
                chunks = chunk_fn(*args)
                if len(chunks.digests):
                    doc_chunks[doc_id, checksum] = chunks
                    num_buffered += len(chunks.digests)
                if num_buffered >= CHUNK_BATCH_SIZE:
                    yield _mark_local_duplicates(doc_chunks)
                    doc_chunks, num_buffered = {}, 0
        if doc_chunks:
            yield _mark_local_duplicates(doc_chunks)

    chunks = texts.select("document.*", *texts.drop("document").columns).mapInArrow(
        compare_locally,
        "digest bigint, context bigint, is_repeat boolean,"
        " doc_id bigint, checksum int, start int, words int",
    )
    # Partition locally resolved chunks by document, so that even a passage found in a third of all
    # texts does not create a hot partition.
    digest_window = Window.partitionBy(
        coalesce("digest", xxhash64("doc_id", "checksum"))
    ).orderBy(asc_nulls_last("doc_id"), "checksum", "start")
    full_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_context = F.min("context").over(full_window)
    max_context = F.max("context").over(full_window)
    is_repeat = (
        when(isnull("digest"), col("is_repeat"))
        .when((min_context != max_context) | (col("context") == MIXED_CONTEXTS), False)
        .when(rank().over(digest_window) > 1, True)
    )
    repeated, ambiguous = (
        flatten(collect_list(when(col("is_repeat") == flag, array("start", "words"))))
        for flag in (True, False)
    )
    return (
        chunks.withColumn("is_repeat", is_repeat)
        .filter(isnotnull("is_repeat"))
        .groupBy(struct("doc_id", "checksum").alias("document"))
        .agg(repeated.alias("repeated"), ambiguous.alias("unsure"))
    )


def _find_repeated_runs(documents: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each ``document`` that repeats earlier text, with its duplicate word ``runs``."""
    texts = documents.select(
        document_key().alias("document"), text_bytes().alias("text")
    )
    with (
        freeing_shuffles(documents.sparkSession),
        materialized(_find_duplicate_ranges(texts, chunker.runs)) as chunk_ranges,
    ):
        ambiguous = chunk_ranges.filter(size("unsure") > 0).select("document", "unsure")
        with materialized(
            lookup_join(texts, ambiguous, "document", "inner")
        ) as candidates:
            ranges = chunk_ranges.unionByName(
                _find_duplicate_ranges(candidates, chunker.passages)
            )
            return materialize(
                ranges.filter(size("repeated") > 0)
                .groupBy("document")
                .agg(flatten(collect_list("repeated")).alias("runs"))
            )


def remove_word_runs(
    text: str, runs: Iterable[tuple[int, int]]
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove (start, length) word runs; return the new text, removed word count and removed spans.

    Spans are measured in code points and include trailing whitespace.
    """
    word_offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
        len(text)
    ]
    word_offsets[0] = 0
    is_removed = np.zeros(len(word_offsets) + 1, bool)
    for start, length in runs:
        is_removed[start + 1 : start + length + 1] = True
    boundaries = [
        word_offsets[word_idx] for word_idx in np.flatnonzero(np.diff(is_removed))
    ]
    retained_spans = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
    removed_spans = list(zip(boundaries[::2], boundaries[1::2]))
    return (
        "".join(text[start:stop] for start, stop in retained_spans),
        int(is_removed.sum()),
        removed_spans,
    )


def remove_repeated_passages(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in it or in a document with a smaller id.

    By default, every duplicate of 50 or more words is removed in full, and all other text is kept.
    Digests are 64-bit, so among a trillion passages checked word by word, about one in 40 million
    is wrongly removed because of a hash collision.

    Adds or replaces ``removed_words`` and ``removed_spans`` (in code points of the original text).
    All rows and other columns are preserved. Null, empty and short texts are unchanged. Rows with
    the same id and text count as one document and get the same result; null ids sort last.
    """

    def rewrite_texts(rows: Iterator[tuple]) -> Iterator[tuple | None]:
        for text, runs in rows:
            yield text and remove_word_runs(
                text.decode(errors="replace"), runs.reshape(-1, 2).tolist()
            )

    spans_type = "array<struct<start: bigint, stop: bigint>>"
    rewrite_udf = make_column_udf(
        rewrite_texts, f"text string, words bigint, spans {spans_type}"
    )
    rewritten = rewrite_udf(when(isnotnull("runs"), text_bytes("row.text")), "runs")
    row = (
        col("row")
        .withField("text", coalesce("cut.text", "row.text"))
        .withField("removed_words", zero_if_null("cut.words"))
        .withField("removed_spans", coalesce("cut.spans", array().cast(spans_type)))
    )
    rows = documents.select(document_key().alias("document"), struct("*").alias("row"))
    return (
        lookup_join(rows, _find_repeated_runs(documents, chunker), "document")
        .select("row", evaluate_once(rewritten).alias("cut"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text in ``documents`` with duplicate passages removed, plus the removed spans."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_words", "removed_spans")
