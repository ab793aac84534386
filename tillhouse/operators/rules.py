"""Row-level data quality rules, defined as named SQL conditions. A row fails if a condition is false or null."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct

Rules = Mapping[str, str]

FAILED_RULES = "_failed_rules"
IS_QUARANTINED = "is_quarantined"


def _require_rules(rules: Rules) -> Rules:
    if not rules:
        raise ValueError("a rule set needs at least one rule")
    if invalid_names := [name for name in rules if not name or set(name) & set(",'\\")]:
        raise ValueError(
            f"a rule needs a name without commas, quotes and backslashes, unlike {invalid_names[0]!r}"
        )
    return rules


def _fails(condition: str) -> Column:
    return ~expr(condition).eqNullSafe(True)


def passes(rules: Rules) -> Column:
    """Return a predicate that is true if all rules pass, otherwise false or null. Supports predicate pushdown."""
    return reduce(operator.and_, map(expr, _require_rules(rules).values()))


def passes_without_parentheses(rules: Rules) -> Column:
    """Join the conditions with AND without parentheses, so an OR in one rule overrides the preceding rules.

    Only for reconciling with reports that were built this way; use ``passes`` for anything else.
    """
    return expr(" AND ".join(_require_rules(rules).values()))


def flag_expressions(rules: Rules) -> dict[str, str]:
    """Return the SQL expressions for the two columns added by ``flag_failures``."""
    exprs = [
        f"if(({condition}) <=> true, NULL, '{name}')"
        for name, condition in sorted(_require_rules(rules).items())
    ]
    failed_rules_sql = f"concat_ws(',', {', '.join(exprs)})"
    return {FAILED_RULES: failed_rules_sql, IS_QUARANTINED: f"{failed_rules_sql} != ''"}


def flag_failures(rows: DataFrame, rules: Rules) -> DataFrame:
    """Add each row's failed rule names (sorted and comma-separated) and a non-null quarantine flag."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in flag_expressions(rules).items()}
    )


def get_failed_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return exactly the rows rejected by ``where(passes(rules))``, with the names of the rules they fail."""
    return flag_failures(rows, rules).where(IS_QUARANTINED).drop(IS_QUARANTINED)


def to_flag_rules(rules: Rules) -> Rules:
    """Rewrite the rules against the output of ``flag_failures``, so that they read only one small column."""
    return {name: f"find_in_set('{name}', {FAILED_RULES}) = 0" for name in rules}


def rule_report(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with ``checked_rows`` and ``failed_rows`` counts, computed in a single pass."""
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("checked_rows"),
            count_if(_fails(condition)).alias("failed_rows"),
        )
        for name, condition in _require_rules(rules).items()
    ]
    return rows.agg(array(*rule_counts).alias("failures")).select(inline("failures"))
