"""Euclidean nearest-neighbour search using sharded vantage-point trees.

Vectors are hash-partitioned by id, so duplicate vectors do not cause skew. Queries are batched
into blocks, each block is run against each tree, and the top results per query are merged.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
)

from tillhouse.llm.corpus import long_id, read_table, assign_shard
from tillhouse.llm.tasks import map_groups, map_rows
from tillhouse.llm.vantage import NearestNeighbours, VantageTree
from tillhouse.scratch import materialize

PACKED_VECTORS_SCHEMA = (
    "dimensions int, shard bigint, shards bigint, ids binary, points binary"
)


def _shard_vectors(vectors: DataFrame, rows_per_shard: int) -> DataFrame:
    """Assign each valid vector to a shard, with the ``shards`` count set per dimensionality."""
    embedding = col("embedding")
    # NaN sorts above infinity, and a null component makes the comparison null.
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        isnotnull("vec_id") & is_finite & exists(embedding, lambda value: value != 0)
    ).select(size(embedding).alias("dimensions"), long_id("vec_id"), embedding)
    # A table of n values has fewer than sqrt(2n) distinct lengths, which bounds the broadcast size.
    counts = valid.groupBy("dimensions").agg(
        ceil(count("*") / rows_per_shard).alias("shards")
    )
    return valid.join(broadcast(counts), "dimensions").select(
        "dimensions",
        assign_shard(col("shards"), "vec_id"),
        "shards",
        "vec_id",
        "embedding",
    )


def _packed(vectors: DataFrame, rows_per_shard: int, as_trees: bool) -> DataFrame:
    """Materialize one row per shard with its ids and points, plus tree radii if ``as_trees``."""

    def pack_shard(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        vectors_by_id = {}
        for vec_id, embedding in rows:
            vectors_by_id.setdefault(vec_id, embedding.astype(np.float64))
        arrays = np.array(list(vectors_by_id), np.int64), np.stack(
            list(vectors_by_id.values())
        )
        fields = VantageTree.build(*arrays) if as_trees else arrays
        yield *key, *[field.tobytes() for field in fields]

    sharded = _shard_vectors(vectors, rows_per_shard)
    schema = (
        f"{PACKED_VECTORS_SCHEMA}, radii binary" if as_trees else PACKED_VECTORS_SCHEMA
    )
    keys = sharded.columns[:3]
    order = sharded.columns[3:]
    return materialize(map_groups(sharded, keys, order, pack_shard, schema, lot_size=1))


def build_index(vectors: DataFrame, rows_per_shard: int = 4096) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` as a table of trees that can be saved and reloaded.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite component. For duplicate ids, the smallest vector is kept. Other columns are ignored.
    """
    return _packed(vectors, rows_per_shard, as_trees=True)


def _replicate_across_shards(
    df: DataFrame, other_df: DataFrame, shard_col: str
) -> DataFrame:
    """Replicate each row per ``other_df`` shard of equal dimensionality, adding ``shard_col``."""
    counts = other_df.select("dimensions", col("shards").alias("count")).distinct()
    shard_id = explode(sequence(lit(0), col("count") - 1))
    replicated = df.join(broadcast(counts), "dimensions").withColumn(
        shard_col, shard_id
    )
    return replicated.drop("count", "shards")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 2.0,
    skip_own: bool = True,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return the ``k`` nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A ``relaxation`` of 1 gives an exact search. Higher values prune more, and each distance is then
    within that factor of the true distance at its rank. Scores are exact double-precision
    distances, with ties broken by the smaller id. ``skip_own`` excludes the query's own id.

    Queries are filtered as in ``build_index`` and compared only with vectors of the same length. A
    query with fewer than ``k`` candidates returns them all, and empty input produces no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_tiles(tiles: Iterator[tuple]) -> Iterator[tuple]:
        for dims, ids, points, radii, query_ids, query_points in tiles:
            points, query_points = (
                np.frombuffer(buf).reshape(-1, dims) for buf in (points, query_points)
            )
            ids, query_ids = (np.frombuffer(buf, np.int64) for buf in (ids, query_ids))
            nearest = NearestNeighbours(query_ids, k, skip_own)
            VantageTree(ids, points, np.frombuffer(radii)).search(
                query_points, nearest, relaxation
            )
            is_match = np.isfinite(nearest.distances)
            yield query_ids[is_match.nonzero()[0]], nearest.ids[
                is_match
            ], nearest.distances[is_match]

    packed = _packed(queries, queries_per_block, as_trees=False)
    blocks = packed.toDF("dimensions", "block", "shards", "query_ids", "query_points")
    join_keys = ["dimensions", "shard", "block"]
    # Force a sort-merge join: a broadcast would leave a row's replicas in the task that made them.
    tiles = (
        _replicate_across_shards(index, blocks, "block")
        .hint("merge")
        .join(_replicate_across_shards(blocks, index, "shard"), join_keys)
        .select("dimensions", "ids", "points", "radii", "query_ids", "query_points")
    )
    candidates = map_rows(
        tiles,
        search_tiles,
        "query_id array<bigint>, vec_id array<bigint>, score array<double>",
        1,
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.select(inline(arrays_zip(*candidates.columns)))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, relaxation: float = 2.0
) -> DataFrame:
    """Find the ten nearest other rows for each ``embeddings`` row whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return search_index(build_index(vectors), queries, relaxation=relaxation)
