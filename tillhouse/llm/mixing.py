"""Mix sources to target weights on a golden-ratio schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
The training run is a sequence of slots. Each slot is assigned to the source whose cumulative weight
interval contains the slot's golden-ratio point, and a source's n-th slot gets its n-th block. This
keeps the sources close to their target proportions in any window of the run, however short.

Neither the list of sources nor a source's documents are ever collected into a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.llm.corpus import WORD_PATTERN, document_key, read_table, text_or_empty
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_previous, with_preceding_sum
from tillhouse.scratch import materialize

GOLDEN_SECTION = (math.sqrt(5) - 1) / 2

# Weights keyed by source name, or a sequence cycled over the sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a training run.

    ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target``.
    ``sizes`` has one row per ``document`` with its ``size``. ``spans`` defines the run: each row
    places ``words`` words of a ``document``, starting at ``first_word``, at ``offset`` within block
    ``slot``, for a given ``epoch``.
    """

    sources: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (``taken``)."""
        sampled_df = self.spans.groupBy("document").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return lookup_join(
            lookup_join(self.sizes, self.sources, "origin"), sampled_df, "document"
        ).select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            zero_if_null("taken").alias("taken"),
            "source",
            "first_slot",
        )


def _get_source_weight(weights: Weights) -> Column:
    """Look up a source's weight by name, or by ``number``, its index in code point order."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("weights must be given, finite and not negative")
    lookup = array(*[lit(float(value)) for value in values])
    if not isinstance(weights, Mapping):
        return get(lookup, (col("number") % len(values)).cast("int"))
    names = array(
        *[struct(lit(name).cast("string").alias("source")) for name in weights]
    )
    return zero_if_null(
        get(lookup, array_position(names, col("origin")).cast("int") - 1)
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's epoch limit."""
    limit = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = limit <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        new_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if new_rate <= words_per_weight:
            return sources_df.withColumn(
                "target", least(limit, weight * words_per_weight)
            )
        words_per_weight = new_rate


def golden_stride(num_slots: int) -> int:
    """Return a stride near the golden section of ``num_slots`` that visits each slot exactly once.

    The points ``slot * stride / num_slots`` then lie on a uniform grid, so each source gets exactly
    its share. Their discrepancy is bounded by the sum of the continued fraction terms of
    ``stride / num_slots``, so the candidate with the smallest sum is chosen.
    """

    def sum_partial_quotients(stride: int) -> float:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(num_slots * GOLDEN_SECTION)
    candidates = range(max(1, ideal - 100), min(max(num_slots, 1), ideal + 100) + 1)
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def build_source_schedule(sources_df: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``block``, its rank among that source's slots.

    ``sources_df`` gives the count of ``blocks`` to schedule for each source ``number``.
    """
    active_df = sources_df.filter(col("blocks") > 0).select("number", "blocks")
    num_slots = active_df.agg(F.sum("blocks")).first()[0] or 0
    ranges_df = with_preceding_sum(active_df, [], ["number"], point=col("blocks")).drop(
        "blocks"
    )
    point = col("id").cast("decimal(19)") * golden_stride(num_slots) % max(num_slots, 1)
    points_df = sources_df.sparkSession.range(num_slots).select(
        col("id").alias("slot"), point.cast("bigint").alias("point")
    )
    # Range rows have a null slot, so each sorts before the first point in its range.
    assigned_df = (
        with_previous(
            union_by_name([ranges_df, points_df]),
            [],
            ["point", "slot"],
            owner=col("number"),
        )
        .filter(isnotnull("slot"))
        .select("slot", col("owner").alias("number"))
    )
    return with_preceding_sum(assigned_df, ["number"], ["slot"], block=lit(1))


def _build_source_blocks(
    sizes_df: DataFrame, sources_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans in each source's blocks, reshuffling documents every epoch."""
    epochs_df = (
        lookup_join(
            sizes_df.filter("size > 0"),
            sources_df.filter("quota > 0"),
            "origin",
            "inner",
        )
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("(quota - 1) div source_size")))
        )
        .select("number", "quota", "epoch", "document", "size")
        .withColumn("lot", xxhash64(lit(seed), "epoch", "document"))
    )
    offsets_df = (
        with_preceding_sum(
            epochs_df, ["number"], ["epoch", "lot", "document"], start=col("size")
        )
        .filter(col("start") < col("quota"))
        .withColumn("stop", least(col("start") + col("size"), "quota"))
    )
    block_ids = expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    return offsets_df.withColumn("block", explode(block_ids)).select(
        "number",
        "block",
        (span_start - block_start).alias("offset"),
        "document",
        "epoch",
        (span_start - col("start")).alias("first_word"),
        (least("stop", block_start + block_words) - span_start).alias("words"),
    )


def plan_mix(
    docs_df: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a run of ``budget`` times the corpus word count, allocated to sources by weight.

    Each source is capped at ``max_epochs`` epochs, and any excess is redistributed to the others.
    Targets are rounded to whole words, so a source's last block may be short and its last document
    truncated. The plan is deterministic for the given rows and seed.

    A null ``source`` is treated as a separate source and sorts last. Sources missing from a weight
    mapping get weight 0. Null or empty texts have size 0 and are never sampled. Rows are
    deduplicated on id, text and source. Other columns are ignored. Empty input gives an empty plan.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    num_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    # Wrap the source in a struct to get a null-safe join key.
    sizes_df = materialize(
        docs_df.select(
            document_key("source").alias("document"), num_words.alias("size")
        ).distinct()
    ).withColumn("origin", struct("document.source"))

    totals_df = (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumns(
            {"source": col("origin.source"), "unnamed": isnull("origin.source")}
        )
    )
    indexed_df = with_preceding_sum(totals_df, [], ["unnamed", "source"], number=lit(1))
    weighted_df = materialize(
        indexed_df.drop("unnamed").withColumn("weight", _get_source_weight(weights))
    )
    sources_df = (
        _with_targets(weighted_df, budget, max_epochs)
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
    )
    blocks_df = _build_source_blocks(sizes_df, sources_df, block_words, seed)
    spans_df = (
        build_source_schedule(sources_df)
        .join(blocks_df, ["number", "block"])
        .drop("number", "block")
    )
    return MixPlan(sources_df, sizes_df, spans_df)


def apply_mix(docs_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs_df`` sampled by the plan, once for each epoch they appear in.

    If a source's last block ends mid-document, ``text`` is truncated at that point.
    """
    epochs_df = plan.spans.groupBy("document", "epoch").agg(
        F.sum("words").alias("words")
    )
    sampled_df = (
        epochs_df.groupBy("document")
        .agg(collect_list("words").alias("portions"))
        .join(plan.sizes.drop("origin"), "document")
    )
    # Cast to the stored key's exact type so the join reuses the deduplication shuffle.
    join_key = document_key("source").cast(sampled_df.schema["document"].dataType)
    keyed_df = docs_df.select(join_key.alias("document"), struct("*").alias("row"))
    words_with_space = regexp_extract_all(
        "row.text", lit(rf"\G\s*+{WORD_PATTERN}"), lit(0)
    )
    truncated = array_join(F.slice(words_with_space, 1, col("words").cast("int")), "")
    text = when(col("words") < col("size"), truncated).otherwise(col("row.text"))
    return (
        keyed_df.dropDuplicates(["document"])
        .join(sampled_df, "document")
        .withColumn("words", explode("portions"))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per row of ``documents`` at a 150% budget and source weights 5, 2, 1."""
    return plan_mix(read_table(spark, data_dir, "documents")).report()
