"""Tests for byte-balanced sharding and contiguous slot assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.event_log import SessionActivity
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus, create_docs_df
from tests.support import assert_rows_equal
from tillhouse.llm.queries import byte_balanced_shards
from tillhouse.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_balances_skewed_text_with_single_shuffle(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (i, "the same" * 4 if i % 3 == 0 else f"{i}" + "é" * rng.randint(0, 40))
        for i in range(30_000)
    ]
    docs = spark.read.parquet(
        write_corpus(tmp_path / "in", documents=rows) + "/documents.parquet"
    )
    sharded = assign_shards(docs, 7, tolerance=0.002, range_bytes=100_000)
    activity = SessionActivity(spark)
    actual = sharded.collect()
    shuffle_counts = activity.shuffled_rows_per_task()
    assert (
        sum(shuffle_counts) == len(actual) == len(rows)
        and max(shuffle_counts) < len(rows) / 14
    )
    assert_contiguous_slots(actual)
    sizes = Counter()
    for row in actual:
        sizes[row.shard] += row["size"]
    assert all(abs(sizes[shard] * 7 / sizes.total() - 1) <= 0.004 for shard in range(7))

    write_shards(sharded, str(tmp_path / "out"))
    files = sorted((tmp_path / "out/shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(
        range(sum(row.shard == 3 for row in actual))
    )


def test_balances_skewed_text_with_null_ids(spark):
    rows = [
        (None, "the same" * 4) if i % 3 == 0 else (i, f"{i:032}") for i in range(9_000)
    ]
    sharded = assign_shards(create_docs_df(spark, rows), 12, tolerance=0.002)
    actual = sharded.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_contiguous_slots(actual)
    assert all(
        abs(count - 750) <= 3 for count in Counter(row.shard for row in actual).values()
    )


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = create_docs_df(spark, [(i, "word " * (i % 50)) for i in range(500)])
    assert_rows_equal(assign_shards(docs, 5), assign_shards(docs.repartition(7), 5))


def test_query_shards_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "a"),
        (3, "one"),
        (3, "other"),
        (99, "y" * 3_000_000),
    ]
    result = byte_balanced_shards(spark, write_corpus(tmp_path, documents=rows))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_rows_equal(result.drop("shard", "slot"), expected)
    actual = result.collect()
    assert_contiguous_slots(actual)
    assert all(0 <= row.shard < 40 for row in actual)
