"""Checks for primary key and foreign key constraints, which Parquet tables do not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.operators.joins import union_all


class PrimaryKeyError(ValueError):
    """Raised when rows about to be published have a null or duplicate primary key."""


def require_primary_key(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``PrimaryKeyError`` unless every key is unique and contains no nulls."""
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    violations = rows.groupBy(*keys).count().where(has_null_key | (col("count") > 1))
    if top_violation := violations.orderBy(desc("count")).first():
        raise PrimaryKeyError(f"null or repeated primary key: {top_violation.asDict()}")


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate values of ``key`` with their total and distinct row counts."""
    variants = rows.groupBy(col(key).alias("key_value"), *row_digest(rows)).count()
    counts = variants.groupBy("key_value").agg(
        F.sum("count").alias("row_count"), count("*").alias("variant_count")
    )
    violation = when(isnull("key_value"), "null_key").when(
        col("row_count") > 1, "repeated_key"
    )
    report = counts.select(
        "key_value", violation.alias("violation"), "row_count", "variant_count"
    )
    return report.where(isnotnull("violation"))


def row_digest(rows: DataFrame) -> list[Column]:
    """Return a 128-bit hash to shuffle instead of the full row. Includes null flags, as Spark's hashes skip nulls."""
    hash_inputs = [*rows.columns, *map(isnull, rows.columns)]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"_digest_{seed}") for seed in (0, 1)
    ]


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with ``row_count`` and ``key_count``, the number of distinct non-null values of ``key``."""
    return rows.agg(
        count("*").alias("row_count"), count_distinct(key).alias("key_count")
    )


def find_orphan_keys(
    children: Mapping[str, DataFrame], parents: Sequence[DataFrame]
) -> DataFrame:
    """Return the non-null foreign key values in child tables that are in no parent column of the same name.

    Each child table is scanned once for all of its foreign keys and aggregated by value before the join.
    """
    foreign_keys = union_all(
        _unpivot_keys(child).withColumn("child_table", lit(name))
        for name, child in children.items()
    )
    counts = foreign_keys.groupBy("child_table", "column_name", "key_value").agg(
        count("*").alias("row_count")
    )
    parent_keys = union_all(map(_unpivot_keys, parents)).distinct()
    return counts.join(parent_keys, ["column_name", "key_value"], "left_anti").select(
        *counts.columns
    )


def _unpivot_keys(rows: DataFrame) -> DataFrame:
    return rows.unpivot([], rows.columns, "column_name", "key_value").where(
        isnotnull("key_value")
    )
