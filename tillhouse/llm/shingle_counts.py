"""Compute each shingle's document frequency and sort every shingle set by it.

Exploding to one row per shingle would be many times the size of the texts. Instead, each shard
pre-aggregates its shingle counts and sends one packed block to each bucket, which returns the
totals for shingles that occur more than once. A frequent shingle thus costs one entry per shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tillhouse.llm.corpus import long_id, compute_shard_count, assign_shard, text_bytes
from tillhouse.llm.shingles import JaccardThreshold, shingle_set
from tillhouse.llm.tasks import run_starts, tally

# Per-document overhead in bytes, added to the text length when sizing shards.
ROW_BYTES = 200

# Cap on posting list length in the scan cost estimate. A longer list belongs to a group of
# duplicates, which is resolved by a single probe rather than scanned once per member.
MAX_SCANNED_LIST_SIZE = 1000

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "cells": pa.binary(),
        "counts": pa.binary(),
    }
)
SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "spare": pa.int64(),
        "list_entries": pa.int64(),
        "centrality": pa.float64(),
    }
)


def _hash_to_cells(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map shingles to counter cells, with the bucket in the high 32 bits and 32 hash bits below.

    Occasional collisions overestimate the frequency of the shingles involved. All sets still use
    the same global order, so no matches are missed.
    """
    return (shingles >> 32) % buckets << 32 | shingles & 0xFFFFFFFF


def _packed(shards: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack each run of entries with the same shard and bucket into one block."""
    buckets = (cells >> 32).astype(np.int64)
    starts = run_starts(shards << 32 | buckets)
    offsets = pa.py_buffer((4 * np.append(starts, len(cells))).astype(np.int32))
    binary_columns = [
        pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
        for values in (
            cells.astype(np.uint32),
            counts.clip(max=0xFFFFFFFF).astype(np.uint32),
        )
    ]
    return pa.table(
        [shards[starts], buckets[starts], *binary_columns], schema=BLOCK_SCHEMA
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard, cell and count of every entry in the blocks."""
    lengths = pc.binary_length(blocks["cells"]).to_numpy() // 4
    shards, buckets = (
        blocks[name].to_numpy().repeat(lengths) for name in ("shard", "bucket")
    )
    low_bits, counts = (
        np.frombuffer(b"".join(blocks[name].to_numpy()), np.uint32)
        for name in ("cells", "counts")
    )
    return shards, buckets.astype(np.uint64) << 32 | low_bits, counts


def _count_shard_shingles(width: int, buckets: int, texts: pa.Table) -> pa.Table:
    shingle_sets = [shingle_set(text, width) for text in texts["text"].to_pylist()]
    cells, counts = tally(_hash_to_cells(np.concatenate(shingle_sets), buckets))
    return _packed(np.full(len(cells), texts["shard"][0].as_py()), cells, counts)


def _sum_bucket_counts(blocks: pa.Table) -> pa.Table:
    shards, cells, counts = _unpack_blocks(blocks)
    cell_indices = np.unique(cells.astype(np.uint32), return_inverse=True)[1]
    totals = np.bincount(cell_indices, counts)[cell_indices]
    is_shared = totals > 1
    return _packed(shards[is_shared], cells[is_shared], totals[is_shared])


def _sort_shard_shingles(
    width: int,
    buckets: int,
    similarity: JaccardThreshold,
    texts: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    _, shared_cells, totals = _unpack_blocks(replies.sort_by("bucket"))
    # Append a sentinel larger than any cell to keep searchsorted results in bounds.
    shared_cells = np.append(shared_cells, np.uint64(buckets << 32))

    def build_set_row(doc_id: int | None, text: bytes) -> dict:
        shingles = shingle_set(text, width)
        cells = _hash_to_cells(shingles, buckets)
        indices = shared_cells.searchsorted(cells)
        is_shared = shared_cells[indices] == cells
        counts = totals[indices[is_shared]]
        slack = len(counts) - similarity.least_overlap(len(shingles))
        row = {"doc_id": doc_id, "size": len(shingles)}
        if doc_id is None or slack < 0 or not len(shingles):
            return row
        order = np.argsort(counts, kind="stable")
        return row | {
            "digest": xxh3_128_digest(shingles.tobytes()),
            "shared": shingles[is_shared][order].tobytes(),
            "spare": slack,
            "list_entries": int(
                counts[order[: slack + 1]].clip(max=MAX_SCANNED_LIST_SIZE).sum()
            ),
            "centrality": float(np.log(counts).sum() / len(shingles)),
        }

    rows = map(build_set_row, texts["doc_id"].to_pylist(), texts["text"].to_pylist())
    return pa.Table.from_pylist(list(rows), SHINGLE_SET_SCHEMA)


def build_ordered_shingle_sets(
    documents_df: DataFrame, width: int, similarity: JaccardThreshold, shard_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` and shingle set ``size``, plus the set if it could match.

    A set with enough shared shingles has a ``digest``, its ``shared`` shingles in ascending
    frequency order, their surplus over the minimum overlap (``spare``), the number of postings a
    probe would scan (``list_entries``), and a ``centrality`` score, which is highest for the text
    that the other near-duplicates in its group are variants of.
    """
    texts_df = documents_df.select(long_id(), text_bytes().alias("text"))
    num_shards = compute_shard_count(texts_df, length("text") + ROW_BYTES, shard_bytes)
    # Both passes over the texts reuse this shuffle.
    sharded_df = texts_df.select(
        "*", assign_shard(num_shards, "doc_id", "text")
    ).repartition("shard")
    count_shingles = partial(_count_shard_shingles, width, num_shards)
    sort_shingles = partial(_sort_shard_shingles, width, num_shards, similarity)
    totals_df = (
        sharded_df.groupBy("shard")
        .applyInArrow(
            lambda rows: count_shingles(rows), from_arrow_schema(BLOCK_SCHEMA)
        )
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, from_arrow_schema(BLOCK_SCHEMA))
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(totals_df.groupBy("shard"))
        .applyInArrow(
            lambda rows, totals: sort_shingles(rows, totals),
            from_arrow_schema(SHINGLE_SET_SCHEMA),
        )
    )
