"""Versioned tables retain every write, so each write must be compressed."""

import pytest

from tests.support import assert_rows_equal, get_parquet_codecs
from tillhouse.sources.tables import TableDefinition, VersionedTable


@pytest.mark.parametrize("bucket_by", [[], ["id"]], ids=["plain", "bucketed"])
def test_snapshots_and_upserts_are_compressed(spark, tmp_path, bucket_by):
    definition = TableDefinition(
        "things", "", {"id": "bigint"}, keys=["id"], bucket_by=bucket_by
    )
    table = VersionedTable(spark, str(tmp_path), definition)
    table.write(0, spark.range(100))
    table.write(1, spark.range(50, 150))
    assert_rows_equal(table.read(), spark.range(150))
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}
