"""Tests for WARC round trips and reads at different split sizes. The corrupt files are damaged on purpose."""

import gzip
import random

import pytest
from pyspark.errors import PythonException

from tests.llm.support import EDGE_CASE_TEXTS, run_reference_sql, write_corpus, table
from tests.support import assert_rows_equal
from tillhouse.llm.queries import warc_round_trip
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def test_round_trip_matches_reference_sql(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(7).randbytes(1_500_000).hex(),
    ]
    pages = [
        (page_id, f"http://example.com/é {page_id}\r\nInjected: 1", html)
        for page_id, html in enumerate(bodies + ["hot"] * 50)
    ]
    pages += [
        pages[-1],
        pages[-2],
        (None, None, "hot"),
        (None, None, "alone"),
        (3, None, "same id"),
    ]
    folder = write_corpus(tmp_path, pages=pages)
    assert_rows_equal(
        warc_round_trip(spark, folder), run_reference_sql(folder, "warc_round_trip")
    )


def test_writes_standard_gzip_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    pages = [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
        (3, "u", "large enough"),
        (4, "u", "large enough"),
    ]
    folder = tmp_path / "an [odd] näme%20"
    files = write_warc(
        spark.createDataFrame(table("pages", pages)), str(folder), min_revisit_bytes=5
    ).collect()
    content = b"".join(gzip.decompress(file.read_bytes()) for file in folder.iterdir())
    assert sum(file.n_records for file in files) == content.count(b"WARC/1.1\r\n") == 4
    actual_df = read_warc(spark, str(folder)).selectExpr(
        "int(headers['page-id'])", "record_type", "string(payload)"
    )
    small_records = [(1, "response", "tiny"), (2, "response", "tiny")]
    assert_rows_equal(
        actual_df, [*small_records, (3, "revisit", ""), (4, "response", "large enough")]
    )


def test_resolve_revisits_restores_page_payloads(spark, tmp_path):
    pages = [
        (page_id, "u", html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "lost"])
    ]
    pages += [pages[3], pages[-2]]
    write_warc(
        spark.createDataFrame(table("pages", [*pages, (99, "u", "lost")])),
        str(tmp_path),
    )
    records = read_warc(spark, str(tmp_path)).where("string(payload) != 'lost'")
    resolved_df = resolve_revisits(
        records.selectExpr("*", "'mine' AS original", "'mine' AS `values`")
    )
    actual_df = resolved_df.selectExpr(
        "int(headers['page-id'])", "string(payload)", "original", "`values`"
    )
    assert_rows_equal(
        actual_df,
        [
            (page_id, None if html == "lost" else html or "", "mine", "mine")
            for page_id, _, html in pages
        ],
    )


@pytest.mark.parametrize("split_bytes", [9_973, 65_536, 1 << 26])
def test_reads_each_record_once_when_payloads_resemble_gzip_members(
    spark, tmp_path, split_bytes
):
    rng = random.Random(8)
    nested_archive = b"".join(
        gzip.compress(record(rng.randbytes(300))) for _ in range(400)
    )
    blocks = [
        rng.randbytes(rng.randint(0, 900)) + b"\x1f\x8b\x08\0" * 3 for _ in range(300)
    ]
    blocks = [*blocks[:150], nested_archive, *blocks[150:], nested_archive[:40_000]]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc.gz").touch()
    actual = read_warc(spark, str(tmp_path), split_bytes).toArrow().sort_by("offset")
    assert actual["payload"].to_pylist() == blocks


@pytest.mark.parametrize("damage", ["flipped", "cut", "whole"])
def test_corruption_raises_even_just_after_split_boundary(spark, tmp_path, damage):
    records = [record(random.Random(seed).randbytes(1000)) for seed in range(200)]
    content = bytearray(b"".join(map(gzip.compress, records)))
    if damage == "flipped":
        content[105_000] ^= 0xFF
    content = {
        "flipped": content,
        "cut": content[:-9],
        "whole": gzip.compress(b"".join(records)),
    }[damage]
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="a.warc.gz: damaged"):
        read_warc(spark, str(tmp_path), 100_000).count()
