"""Near-duplicate detection using an exact, size-aware Jaccard join on word shingles.

Small sets are matched on their two-element subsets and large sets by scanning posting lists, with
a cost-based size boundary, following Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (2018). The steps:

1. Sort each set by shingle frequency and deduplicate identical sets.
2. Generate each set's posting list keys. Two similar sets always share at least one key.
3. Use the most central set of each list to probe the shards containing the list's other members.
4. If a list still spans multiple components, also probe with all but the largest component.

Step 3 connects a group of any number of near duplicates in linear time, and step 4 checks every
remaining pair that could merge two components. Pairs within a component are never enumerated.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.llm.corpus import (
    document_key,
    read_table,
    compute_shard_count,
    assign_shard,
)
from tillhouse.llm.shingle_counts import ROW_BYTES, build_ordered_shingle_sets
from tillhouse.llm.shingles import InvertedIndex, KeyedSet, JaccardThreshold
from tillhouse.llm.tasks import make_column_udf, map_groups
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import freeing_shuffles, materialize, materialized

# Shuffling one extra key costs about as much as scanning this many posting entries in a task.
KEY_COST = 100

# Largest boundary considered. Subset counts are quadratic in set size and never pay off above it.
MAX_BOUNDARY = 256


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the set size at which scanning lists becomes cheaper than enumerating subsets."""
    prefix_length = col("spare") + 1
    saving = col("list_entries") - KEY_COST * prefix_length * (prefix_length - 1) / 2
    savings = dict(
        sets.filter(col("size") < MAX_BOUNDARY)
        .select("digest", "size", saving.alias("saving"))
        .distinct()
        .groupBy("size")
        .agg(F.sum("saving"))
        .collect()
    )
    cumulative = list(
        accumulate((savings.get(size, 0) for size in range(MAX_BOUNDARY)), initial=0)
    )
    return cumulative.index(max(cumulative))


def _build_keyed_sets(
    sets: DataFrame, similarity: JaccardThreshold, boundary: int
) -> DataFrame:
    """Deduplicate identical sets, keeping the smallest id, and add their posting list keys."""

    def compute_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for size, shared in rows:
            yield similarity.keys(size, np.frombuffer(shared, np.uint64), boundary)

    key_struct = make_column_udf(
        compute_keys, "keys array<bigint>, reaches array<bigint>"
    )("size", "shared")
    distinct_sets = keep_first(
        sets.drop("spare", "list_entries"), ["digest"], ["doc_id"]
    )
    return distinct_sets.withColumns(
        {name: key_struct[name] for name in ("keys", "reaches")}
    )


def _build_posting_entries(sets: DataFrame, priority_col: str) -> DataFrame:
    """Return the entries of posting lists that span multiple components, with their ``leader``.

    A list's leader is the component of the member with the highest ``priority_col`` value.
    """
    entries = sets.select(
        "doc_id",
        "shard",
        "component",
        "size",
        priority_col,
        inline(arrays_zip("keys", "reaches")).alias("key", "reach"),
    )
    leaders = (
        entries.groupBy("key")
        .agg(
            F.max(struct(priority_col, "component"))["component"].alias("leader"),
            (F.min("component") < F.max("component")).alias("is_open"),
        )
        .filter("is_open")
    )
    return lookup_join(
        entries.drop(priority_col), leaders.drop("is_open"), "key", "inner"
    )


def _get_leader_probes(sets: DataFrame) -> DataFrame:
    """Return the leaders' (``doc_id``, ``shard``) probes. Assumes each set is its own component."""
    non_leaders = _build_posting_entries(sets, "centrality").filter(
        col("component") != col("leader")
    )
    return non_leaders.select(col("leader").alias("doc_id"), "shard").distinct()


def _get_non_leader_probes(entries: DataFrame) -> DataFrame:
    """Pair each member outside its list's leader component with shards that may hold a match."""
    shard_stats = entries.groupBy("key", "shard").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only"
        ),
    )
    non_leaders = entries.filter(col("component") != col("leader")).drop("shard")
    return (
        lookup_join(non_leaders, shard_stats, "key", "inner")
        .filter(
            "size <= most_reach AND least_size <= reach AND NOT component <=> `only`"
        )
        .select("doc_id", "shard")
        .distinct()
    )


def _probed_links(
    sets: DataFrame, visits: DataFrame, similarity: JaccardThreshold, boundary: int
) -> DataFrame:
    """Return verified edges between components by indexing each shard and streaming its probes.

    Each set's keys are recomputed in the task, which is cheaper than shuffling them.
    """

    def probe_shard(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        indexed_sets, index = [], None
        for is_probe, _centrality, component, size, shared in rows:
            keys = similarity.keys(size, np.frombuffer(shared, np.uint64), boundary)
            keyed_set = KeyedSet(component, size, shared, *keys)
            if not is_probe:
                indexed_sets.append(keyed_set)
                continue
            index = index or InvertedIndex(indexed_sets, similarity)
            yield from (
                (keyed_set.component, dst) for dst in index.new_links(keyed_set)
            )

    columns = ["shard", "is_visitor", "centrality", "component", "size", "shared"]
    probe_sets = lookup_join(visits, sets.drop("shard"), "doc_id", "inner")
    rows = union_by_name(
        df.withColumn("is_visitor", lit(df is probe_sets)).select(*columns)
        for df in (sets, probe_sets)
    )
    order = ["is_visitor", desc("centrality"), "component", "shared"]
    return map_groups(rows, ["shard"], order, probe_shard, "src bigint, dst bigint")


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    joined = lookup_join(rows, components.toDF("component", "merged"), "component")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _find_remaining_merges(
    sets: DataFrame, groups: DataFrame, similarity: JaccardThreshold, boundary: int
) -> DataFrame:
    """Return the connected components of the edges between the ``groups`` found so far."""
    group_sizes = groups.groupBy("component").agg(count("*").alias("members"))
    grouped = lookup_join(
        _relabel_components(sets.drop("shared"), groups), group_sizes, "component"
    )
    with materialized(_build_posting_entries(grouped, "members")) as entries:
        unresolved_ids = entries.select("doc_id", "component").distinct()
        unresolved_sets = sets.drop("component", "keys", "reaches").join(
            unresolved_ids, "doc_id"
        )
        with materialized(unresolved_sets) as candidates:
            edges = _probed_links(
                candidates, _get_non_leader_probes(entries), similarity, boundary
            )
            return connected_components(edges)


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    boundary: int | None = None,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Two documents match if the Jaccard similarity of their sets of ``width``-word shingles, after
    ASCII lowercasing, is at least ``threshold``; matches are grouped transitively. ``boundary``
    overrides the size at which sets are treated as large, and never changes the result. Two large
    groups that fall just below the threshold are compared pairwise.

    A text with fewer than ``width`` words is one shingle. A null or empty text has no shingles and
    matches nothing. Rows with the same id share a component, and rows with a null id have none.
    Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    similarity = JaccardThreshold(Fraction(threshold).limit_denominator(1_000_000))
    spark = documents.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    with (
        freeing_shuffles(spark),
        materialized(
            build_ordered_shingle_sets(documents, width, similarity, shard_bytes)
        ) as all_sets,
    ):
        candidates = all_sets.filter(isnotnull("digest"))
        boundary = choose_size_boundary(candidates) if boundary is None else boundary
        with materialized(_build_keyed_sets(candidates, similarity, boundary)) as sets:
            num_shards = max(
                compute_shard_count(sets, 8 * col("size") + ROW_BYTES, shard_bytes),
                num_partitions,
            )
            sets = sets.select(
                "*",
                assign_shard(num_shards, "digest"),
                col("doc_id").alias("component"),
            )
            canonical_ids = sets.select("digest", col("doc_id").alias("dst"))
            exact_edges = lookup_join(
                candidates.withColumnRenamed("doc_id", "src"), canonical_ids, "digest"
            )
            leader_edges = materialize(
                _probed_links(sets, _get_leader_probes(sets), similarity, boundary)
            )
            groups = connected_components(
                union_by_name([exact_edges.select("src", "dst"), leader_edges])
            )
            merges = _find_remaining_merges(sets, groups, similarity, boundary)

        rows = all_sets.select("doc_id", "size", col("doc_id").alias("component"))
        labelled = _relabel_components(_relabel_components(rows, groups), merges)
        return materialize(labelled.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the documents with the smallest id in each group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id have no group and are kept.
    """
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    rows = documents.select(document_key().alias("key"), struct("*").alias("row"))
    canonical_rows = rows.select("key.*", "row").join(duplicate_ids, "doc_id", "anti")
    return canonical_rows.dropDuplicates(["doc_id", "checksum"]).select("row.*")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ``documents`` table using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
