"""Read and write bucketed Parquet directories, which can be joined on their bucket keys without a shuffle.

Spark tracks bucketing only in its catalog, so reads and writes go through an external table. Dropping an external
table does not affect its files or the DataFrames created from it.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import HadoopFileSystem
from tillhouse.sources.feeds import Columns, to_ddl
from tillhouse.sources.formats import PARQUET_WRITE_OPTIONS

BUCKETS_SETTING = "spark.tillhouse.buckets"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count for new writes, defaulting to the number of shuffle partitions."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory, bucketed by ``keys`` with one file per bucket."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .options(**PARQUET_WRITE_OPTIONS)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=HadoopFileSystem(df.sparkSession).qualified(path),
        )


def register_bucketed_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    columns: Columns,
    keys: Sequence[str],
    num_buckets: int,
) -> None:
    """Register a directory written by ``write_bucketed`` as an external table in the catalog."""
    location = (
        HadoopFileSystem(spark)
        .qualified(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    storage_clause = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(columns)}) USING parquet {storage_clause}"
    )


def read_bucketed(
    spark: SparkSession,
    path: str,
    columns: Columns,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by ``write_bucketed``, preserving its bucketing."""
    with _temporary_table(spark) as table_name:
        register_bucketed_table(spark, table_name, path, columns, keys, num_buckets)
        return spark.table(table_name)


def bucketed_join_condition(
    left: str, right: str, keys: Sequence[str], bucket_by: Sequence[str]
) -> str:
    """Build a SQL join condition on ``keys`` that avoids shuffling a table bucketed by a subset of them.

    Spark uses bucketing only if it covers every equi-join key, so the remaining keys use range predicates.
    """
    if not bucket_by:
        return " AND ".join(f"{left}.{key} <=> {right}.{key}" for key in keys)
    range_predicates = [
        f"{left}.{key} BETWEEN {right}.{key} AND {right}.{key}"
        for key in keys
        if key not in bucket_by
    ]
    return " AND ".join(
        [f"{left}.{key} = {right}.{key}" for key in bucket_by] + range_predicates
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
