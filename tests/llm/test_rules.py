"""The rule ledger against its SQL definition. The junk texts are made up for the tests."""

import random
import re
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql.functions import col, count_if

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tillhouse.definitions import definition
from tillhouse.llm import rules
from tillhouse.scratch import materialize

CLEAN_TEXT = generate_text(1, 200)

# Maps each text to all the rules it fails. Every rule is triggered by at least one text.
EXPECTED_RULE_FAILURES = {
    CLEAN_TEXT: [],
    generate_text(2, 49): ["too_short"],
    f"{CLEAN_TEXT} {CLEAN_TEXT}": ["repeated_phrases"],
    CLEAN_TEXT.replace(" ", "# "): ["symbol_flood", "many_symbols"],
    CLEAN_TEXT.replace(" ", "x" * 20 + " "): ["odd_word_length"],
    CLEAN_TEXT.upper(): ["mostly_capitals"],
    CLEAN_TEXT.replace(" ", "12345 "): ["few_letters"],
    CLEAN_TEXT.replace(" ", "# ", 30): ["many_symbols"],
    CLEAN_TEXT.replace(" ", "# ", 30)
    + "\nagain" * 3: ["many_symbols", "repeated_lines"],
}


def assert_rule_results_match_sql(spark, data_dir, file_pattern):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT doc_id, text FROM '{data_dir}/{file_pattern}'"
    )
    expected = connection.sql(definition("rule_verdicts")).to_arrow_table()
    assert_same_rows(rules.rule_verdicts(spark, str(data_dir)).toArrow(), expected)


def test_rule_results_match_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["a ", "b ", "A ", "\n", "\r\n", "😀", "<", "\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EXPECTED_RULE_FAILURES,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(0, 150_000),
    ]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rule_results_match_sql(spark, tmp_path, "documents.parquet/*.parquet")


def test_rule_results_match_sql_on_sample_corpus(spark, sample_dir):
    assert_rule_results_match_sql(spark, sample_dir, "documents.parquet")


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [*enumerate(EXPECTED_RULE_FAILURES), (0, CLEAN_TEXT), (None, None)]
    return materialize(rules.evaluate_rules(create_documents_df(spark, rows)))


def test_apply_policy_reports_failed_rules_and_keeps_documents_by_version(ledger):
    v1_rows, v2_rows = (
        rules.apply_policy(ledger, version).collect() for version in ("v1", "v2")
    )
    failed_rules = {row.doc_id: row.failed_rules for row in v2_rows}
    assert failed_rules == dict(enumerate(EXPECTED_RULE_FAILURES.values())) | {
        None: ["too_short"]
    }
    assert sorted(row.doc_id for row in v1_rows if row.kept) == [0, 0, 3, 4, 5, 6, 7, 8]
    assert sorted(row.doc_id for row in v2_rows if row.kept) == [0, 0, 6, 7]


def test_ablation_matches_policy_with_rule_removed(ledger):
    def count_retained(policy, excluded_rule):
        fatal, warnings = (
            set(names) - {excluded_rule} for names in (policy.fatal, policy.warnings)
        )
        return count_if(
            replace(policy, fatal=fatal, warnings=warnings).keeps(col("failures"))
        )

    ablations = rules.compute_rule_ablations(ledger).collect()
    expected = ledger.agg(
        *[count_retained(rules.POLICIES[row.policy], row.rule) for row in ablations]
    ).first()
    assert len(ablations) == len(rules.POLICIES) * len(rules.RULES)
    assert [row.documents_kept + row.documents_regained for row in ablations] == list(
        expected
    )


def test_plan_has_no_shuffle_or_python_udf_and_empty_input_returns_no_rows(
    spark, sample_dir
):
    rule_results_df = rules.evaluate_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(rule_results_df))
    assert (
        rules.compute_rule_ablations(
            rules.evaluate_rules(create_documents_df(spark, []))
        ).collect()
        == []
    )
