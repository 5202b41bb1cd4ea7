"""Packing tokenized documents into training sequences by multiway differencing.

Based on Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982).
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    floor,
    length,
    lit,
    sort_array,
    struct,
)

from tillhouse.llm.corpus import (
    long_id,
    read_table,
    compute_shard_count,
    assign_shard,
    text_bytes,
)
from tillhouse.llm.tasks import batch_by_weight, map_groups, map_rows
from tillhouse.llm.tokens import (
    TokenEncoder,
    get_id_typecode,
    load_tokenizer,
    get_tokenizer_path,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# A padding ratio with negligible training cost that still lets the smallest gaps stay unfilled.
LOW_PADDING_RATIO = 0.005

# Tokenization batch size in bytes, and the per-row overhead added to each text's size.
BYTES_AT_ONCE, ROW_BYTES = 8 << 20, 100

# Number of low bits of a sequence id that hold the window index. The high bits hold the shard.
WINDOW_BITS = 24

# A window is a (load, item indices) pair. A partial partition is a min-heap of its non-empty
# windows.
Window = tuple[int, list[int]]


def _merge_partitions(
    left: list[Window], right: list[Window], num_windows: int
) -> tuple[list[Window], int]:
    """Merge two partial partitions, pairing the fullest windows of one with the other's emptiest.

    Returns the merged partition and the maximum load among the windows that changed.
    """
    larger, smaller = (left, right) if len(left) >= len(right) else (right, left)
    smaller.sort(reverse=True)
    num_unused = num_windows - len(larger)
    changed = smaller[:num_unused]
    for load, items in smaller[num_unused:]:
        min_load, merged_items = heapq.heappop(larger)
        merged_items += items
        changed.append((min_load + load, merged_items))
    for window in changed:
        heapq.heappush(larger, window)
    return larger, max(load for load, _ in changed)


def balance_windows(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Distribute the items across ``num_windows`` windows of near-equal load.

    Each item starts as its own partition. The two partitions with the largest spread between
    maximum and minimum load are merged, so that their imbalances cancel, until one remains.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, left = heapq.heappop(partitions)
        _, _, right_max_load, right = heapq.heappop(partitions)
        windows, changed_max_load = _merge_partitions(left, right, num_windows)
        max_load = max(max_load, right_max_load, changed_max_load)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, windows)
        )
    return partitions[0][3] if partitions else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows of at most ``capacity`` and return each window's item indices.

    The window count starts at its lower bound. While the fullest window overflows, the count grows
    by half the extra windows that would be needed if every window overflowed by that amount.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"every size must be between 1 and {capacity}")
    num_windows = -(-sum(sizes) // capacity)
    while True:
        windows = balance_windows(sizes, num_windows)
        overflow = max((load for load, _ in windows), default=0) - capacity
        if overflow <= 0:
            return sorted(sorted(items) for _, items in windows)
        num_windows += max(1, num_windows * overflow // (2 * capacity))


def compact_windows(
    windows: list[list[int]], sizes: Sequence[int], capacity: int, max_padding: float
) -> list[list[tuple[int, int, int]]]:
    """Return windows of (item, start, stop) slices with a padding ratio of at most ``max_padding``.

    Drops as few of the emptiest windows as needed and splits their items to fill the largest gaps
    in the rest. If the target is unreachable, returns the minimum possible number of windows.
    """
    slices = [[(item, 0, sizes[item]) for item in items] for items in windows]
    gaps = [capacity - sum(sizes[item] for item in items) for items in windows]
    fullest_first = sorted(range(len(windows)), key=gaps.__getitem__)
    total_size = sum(sizes)
    pending, allocated = [], capacity * len(windows)
    while (
        allocated - total_size > max_padding * allocated
        and allocated - capacity >= total_size
    ):
        pending += slices[fullest_first.pop()]
        allocated -= capacity
    for window in reversed(fullest_first):
        while pending and gaps[window]:
            item, start, stop = pending.pop()
            split_at = min(stop, start + gaps[window])
            slices[window].append((item, start, split_at))
            gaps[window] -= split_at - start
            if split_at < stop:
                pending.append((item, split_at, stop))
    return [slices[window] for window in sorted(fullest_first)]


def _slice_piece(piece: tuple, start: int, stop: int) -> tuple:
    doc_id, piece_start, doc_tokens, ids = piece
    return doc_id, piece_start + start, doc_tokens, ids[start:stop]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    pieces_per_shard: int = 8192,
    max_padding: float = 1.0,
) -> DataFrame:
    """Tokenize ``text`` and pack the token ids into sequences of at most ``capacity`` tokens.

    Each document is encoded with the tokenizer at ``tokenizer_path``, terminated with ``end_id``,
    and split if it is longer than a sequence. The pieces are hashed into shards of about
    ``pieces_per_shard``, and each shard is packed independently, so the ids are shuffled once.
    Shorter documents are split only to reduce a shard's padding ratio to ``max_padding``.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers.

    A null or empty text encodes to just ``end_id``. All rows are packed, including those with null
    or duplicate ids. Ties are broken by id, so the result does not depend on partitioning. Other
    columns are ignored, and empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must be between 0 and 1")
    texts = documents.select(long_id(), text_bytes().alias("text"))
    # Every token is at least one byte, so this overestimates the number of pieces.
    num_shards = compute_shard_count(
        texts, 1 + floor(length("text") / capacity), pieces_per_shard
    )
    tokenizer = load_tokenizer(tokenizer_path)
    type_code = get_id_typecode(tokenizer, end_id)
    # Python workers reuse broadcast values, so the word cache persists across tasks.
    encoder_state = documents.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = TokenEncoder(*encoder_state.value, type_code)
        for batch in batch_by_weight(
            rows, lambda row: ROW_BYTES + len(row[1]), BYTES_AT_ONCE
        ):
            doc_ids, contents = zip(*batch)
            for doc_id, ids in zip(doc_ids, encoder.encode_all(contents, end_id)):
                for start in range(0, len(ids), capacity):
                    yield doc_id, start, len(ids), ids[
                        start : start + capacity
                    ].tobytes()

    def pack_shard(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        pieces = [(*row[:3], np.frombuffer(row[3], type_code)) for row in rows]
        partial = [piece for piece in pieces if len(piece[3]) < capacity]
        windows = [[piece] for piece in pieces if len(piece[3]) == capacity]
        sizes = [len(piece[3]) for piece in partial]
        for slices in compact_windows(
            pack_windows(sizes, capacity), sizes, capacity, max_padding
        ):
            windows.append(
                [
                    _slice_piece(partial[item], start, stop)
                    for item, start, stop in slices
                ]
            )
        for sequence_id, window in enumerate(windows, key[0] << WINDOW_BITS):
            offset = 0
            for doc_id, start, doc_tokens, ids in window:
                id_bytes = ids.astype("<u4").tobytes()
                yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, id_bytes
                offset += len(ids)

    pieces = map_rows(
        texts,
        tokenize_and_split,
        "doc_id bigint, start bigint, doc_tokens bigint, ids binary",
    )
    return map_groups(
        pieces.select("*", assign_shard(num_shards, "doc_id", "start", "ids")),
        ["shard"],
        pieces.columns,
        pack_shard,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint,"
        " sequence_id bigint, offset bigint, ids binary",
    )


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output to one row per sequence, with ``ids`` and ``offsets``.

    A trainer needs the piece offsets to mask attention across document boundaries.
    """
    ordered = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(ordered["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        ordered["offset"].alias("offsets"),
        ids.alias("ids"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into 2,048-token sequences; return each piece's position and checksum."""
    tokenizer_path = get_tokenizer_path(DEFAULT_VOCABULARY, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, tokenizer_path, max_padding=LOW_PADDING_RATIO)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
