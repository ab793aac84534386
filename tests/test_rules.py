"""Tests for data quality rules and key checks."""

import pytest

from tests.support import assert_rows_equal
from tillhouse.operators.keys import (
    PrimaryKeyError,
    find_key_violations,
    find_orphan_keys,
    require_primary_key,
)
from tillhouse.operators.rules import (
    to_flag_rules,
    get_failed_rows,
    flag_failures,
    passes,
    passes_without_parentheses,
    rule_report,
)

RULES = {
    "has_order": "order_id IS NOT NULL",
    "good_quantity": "quantity IS NULL OR quantity > 0",
}


@pytest.fixture
def lines(spark):
    rows = [("a", 1), ("a", None), ("a", 0), (None, 2), (None, None), (None, -1)]
    return spark.createDataFrame(rows, "order_id string, quantity bigint")


def test_empty_rule_set_raises(lines):
    for check in (flag_failures, rule_report, lambda _, rules: passes(rules)):
        with pytest.raises(ValueError, match="at least one rule"):
            check(lines, {})


def test_flag_failures_lists_all_failed_rules_per_row(lines):
    expected = [
        ("a", 1, "", False),
        ("a", None, "", False),
        ("a", 0, "good_quantity", True),
        (None, 2, "has_order", True),
        (None, None, "has_order", True),
        (None, -1, "good_quantity,has_order", True),
    ]
    assert_rows_equal(flag_failures(lines, RULES), expected)


def test_null_rule_result_counts_as_failure_without_losing_rows(lines):
    rules = {"positive": "quantity > 0"}
    assert_rows_equal(
        lines.where(passes(rules)).union(
            get_failed_rows(lines, rules).select(*lines.columns)
        ),
        lines,
    )
    assert_rows_equal(rule_report(lines, rules), [("positive", 6, 4)])


def test_unparenthesized_rules_can_pass_invalid_rows_or_return_null(lines):
    results = lines.where("order_id IS NULL").select(
        "quantity", passes_without_parentheses(RULES)
    )
    assert_rows_equal(results, [(2, True), (None, None), (-1, False)])


def test_report_from_failure_flags_matches_report_from_raw_rows(lines):
    expected = [("has_order", 6, 3), ("good_quantity", 6, 2)]
    assert_rows_equal(rule_report(lines, RULES), expected)
    assert_rows_equal(
        rule_report(flag_failures(lines, RULES), to_flag_rules(RULES)), expected
    )
    assert_rows_equal(
        rule_report(lines.limit(0), RULES),
        [("has_order", 0, 0), ("good_quantity", 0, 0)],
    )


def test_primary_key_must_be_non_null_and_unique(lines):
    require_primary_key(lines.dropna(), ["order_id", "quantity"])
    for df, keys in ((lines.dropna(), ["order_id"]), (lines, ["order_id", "quantity"])):
        with pytest.raises(PrimaryKeyError):
            require_primary_key(df, keys)


def test_key_violations_distinguish_exact_duplicates_from_conflicts(spark):
    rows = [
        ("once", 1.0),
        ("again", 0.0),
        ("again", -0.0),
        ("clash", 1.0),
        ("clash", None),
        (None, 1.0),
    ]
    violations = find_key_violations(
        spark.createDataFrame(rows, "id string, price double"), "id"
    )
    expected = [
        ("again", "repeated_key", 2, 1),
        ("clash", "repeated_key", 2, 2),
        (None, "null_key", 1, 1),
    ]
    assert_rows_equal(violations, expected)


def test_orphan_check_ignores_null_foreign_keys(spark, lines):
    parent_df = spark.createDataFrame([("b",), (None,)], "order_id string")
    assert_rows_equal(
        find_orphan_keys({"lines": lines.select("order_id")}, [parent_df]),
        [("lines", "order_id", "a", 3)],
    )
