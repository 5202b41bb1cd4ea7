"""Evaluate quality rules into a ledger of failure bitmasks, using only DataFrame operations.

The texts are scanned once to store each document's metrics and one bit per failed rule.
Policies and ablations are then bitwise operations on that narrow table.
"""

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import WORD_PATTERN, read_table, text_or_empty
from tillhouse.operators.frames import explode_rows
from tillhouse.scratch import materialize

# Failure condition per rule. Append only: stored ledgers use a rule's position as its bit index.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_flood": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` warning rules."""

    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether the ``failures`` bitmask passes this policy."""
        warning_count = bit_count(failures.bitwiseAND(rule_bitmask(self.warnings)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = FilterPolicy(fatal=("too_short", "repeated_phrases"))

# Published versions are immutable so that earlier corpora stay reproducible.
POLICIES = {
    "v1": BASE_POLICY,
    "v2": FilterPolicy(
        fatal=(
            *BASE_POLICY.fatal,
            "symbol_flood",
            "odd_word_length",
            "mostly_capitals",
        ),
        warnings=("few_letters", "many_symbols", "repeated_lines"),
        tolerated=1,
    ),
}
CURRENT_VERSION = "v2"


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key = key(get(sorted_items, index - 1))
            next_key = key(get(sorted_items, index + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return _bind_once(sort_array(items), keep_duplicates)


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as packed integers, with a hash in the high 32 bits and the position
    in the low 32 bits. Only those with matching hashes are then compared as text.
    """

    def get_trigram(index: Column) -> list[Column]:
        return [words[index], words[index + 1], words[index + 2]]

    def decode_trigram(code: Column) -> Column:
        index = code.bitwiseAND((1 << 31) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(index)).alias("phrase"), index.alias("at")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    codes = transform(
        start_words,
        lambda _, index: shiftleft(xxhash64(*get_trigram(index)), 32) + index,
    )
    candidates = _filter_duplicate_keys(codes, lambda code: shiftright(code, 32))
    duplicates = _filter_duplicate_keys(
        transform(candidates, decode_trigram), lambda item: item["phrase"]
    )
    covered_positions = transform(
        duplicates["at"], lambda index: array(index, index + 1, index + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _compute_text_metrics(documents_df: DataFrame) -> DataFrame:
    text = text_or_empty()
    tokenized_df = documents_df.select(
        "doc_id",
        regexp_extract_all(text, lit(WORD_PATTERN), lit(0)).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("ink", concat_ws("", "words"))
    metrics = {
        "n_words": size("words"),
        "word_chars": length("ink"),
        "n_symbols": regexp_count("ink", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _bind_once(col("words"), _repeated_word_count),
        "n_lines": size("lines"),
        "n_letters": length(regexp_replace("ink", r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count("ink", lit(r"\p{Lu}")),
    }
    return tokenized_df.select(
        "doc_id",
        *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
    )


def evaluate_rules(documents_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, metrics over its full ``text``, and ``failures`` bitmask.

    Requires no shuffle. Persist the result and apply policies to the persisted table.

    Null text is treated as empty: all metrics are zero and it fails ``too_short``. Every input row
    produces an output row, including those with null or duplicate ids. Other columns are ignored.
    """
    bits = [
        when(expr(condition), rule_bitmask([rule])).otherwise(0)
        for rule, condition in RULES.items()
    ]
    failures = reduce(operator.add, bits).cast("bigint")
    return _compute_text_metrics(documents_df).withColumn("failures", failures)


def apply_policy(ledger_df: DataFrame, version: str = CURRENT_VERSION) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version applied, and the ``failed_rules`` names."""
    failures = col("failures")
    failed_rules = F.filter(lit(list(RULES)), lambda _, bit: getbit(failures, bit) == 1)
    is_kept = POLICIES[version].keeps(failures)
    return ledger_df.withColumns(
        {"kept": is_kept, "policy": lit(version), "failed_rules": failed_rules}
    )


def compute_rule_ablations(
    ledger_df: DataFrame, policies: Mapping[str, FilterPolicy] = POLICIES
) -> DataFrame:
    """Count failures per policy and rule, and the documents and words recovered by disabling it.

    The ledger is pre-aggregated by failure bitmask, so extra policies add almost no cost. An empty
    ledger produces no rows.
    """
    failures = col("failures")
    ablations = [
        {
            "policy": version,
            "rule": rule,
            "fails": failures.bitwiseAND(rule_bitmask([rule])) != 0,
            "kept": policy.keeps(failures),
            "kept_if_waived": policy.keeps(failures.bitwiseAND(~rule_bitmask([rule]))),
        }
        for version, policy in policies.items()
        for rule in RULES
    ]

    def sum_if(metric: str, condition: Column) -> Column:
        return F.sum(when(condition, col(metric)).otherwise(0))

    is_recovered = col("kept_if_waived") & ~col("kept")
    return (
        ledger_df.groupBy("failures")
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("documents", "words", explode_rows(*ablations))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", col("kept")).alias("documents_kept"),
            sum_if("documents", col("fails")).alias("documents_failing"),
            sum_if("documents", is_recovered).alias("documents_regained"),
            sum_if("words", is_recovered).alias("words_regained"),
        )
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, version: str = CURRENT_VERSION
) -> DataFrame:
    """Return the ledger for ``documents`` with the results of the base and selected policies."""
    ledger_df = materialize(evaluate_rules(read_table(spark, data_dir, "documents")))
    return apply_policy(ledger_df, version).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )
